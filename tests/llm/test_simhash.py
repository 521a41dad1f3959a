import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fixledger.llm.simhash import (
    find_pairs_within_radius,
    drop_near_duplicates,
    link_fingerprints,
    cluster_near_duplicates,
)
from tests.llm.corpus import make_documents_df, prose
from tests.support import assert_same_rows, collect_rows, table

ORIGINAL = prose(0, 600)
ROWS = [
    *((doc_id, f"{ORIGINAL} {prose(doc_id, doc_id // 4)}") for doc_id in range(1, 60)),
    *((doc_id, prose(doc_id, 50)) for doc_id in range(60, 70)),
    (70, "Two\tWORDS"),
    (71, " two\r\n\x0bwords "),
    (72, "É"),
    (73, "é"),
    (74, prose(74, 50_000)),
    (75, "x" * 250_000 + " y"),
    *[(76, prose(76, 20))] * 2,
    (76, prose(77, 20)),
    (78, None),
    (79, ""),
    (80, " \n"),
    (None, "two words"),
    (None, prose(81, 20)),
]


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def cluster_by_hamming_distance(fingerprints, radius: int) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return connected_components(
        fingerprints,
        (
            (left, right)
            for left, right in pairs
            if (left ^ right).bit_count() <= radius
        ),
    )


def brute_force(rows) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in rows]
    clusters = cluster_by_hamming_distance(fingerprints, 2)
    min_id_by_cluster = {}
    for doc_id, value in sorted(
        (doc_id, value)
        for (doc_id, _), value in zip(rows, fingerprints)
        if doc_id is not None
    ):
        min_id_by_cluster.setdefault(clusters[value], doc_id)
    return [
        (doc_id, value, min_id_by_cluster.get(clusters[value]))
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_bit_plane_search_finds_exactly_the_pairs_within_radius(radius):
    rng = np.random.default_rng(radius)
    bucket_sizes = np.array([1, 200, 3, 60, 64, 65])
    flip_masks = np.uint64(1) << rng.choice(
        64, (bucket_sizes.sum(), radius // 2 + 1)
    ).astype(np.uint64)
    fingerprints = np.bitwise_xor.reduce(
        flip_masks * (rng.random(flip_masks.shape) < 0.8), axis=1
    ) ^ np.uint64(0xF00DFACE12345678)
    buckets = np.arange(len(bucket_sizes)).repeat(bucket_sizes)
    is_close = (np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius) & (
        buckets[:, None] == buckets
    )
    pairs = find_pairs_within_radius(fingerprints.view(np.int64), bucket_sizes, radius)
    assert sorted(pairs.T.tolist()) == np.argwhere(np.triu(is_close, 1)).tolist() != []


def test_clusters_match_brute_force(spark):
    result = collect_rows(cluster_near_duplicates(make_documents_df(spark, ROWS)))
    assert_same_rows(
        [(doc_id, value % 2**64, min_id) for doc_id, value, min_id in result],
        brute_force(ROWS),
    )


def test_splitting_skewed_buckets_preserves_connected_components(spark):
    rng = random.Random(1)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(0, 60, 3), 5)) for _ in range(300)
    }
    edges_df = link_fingerprints(
        table(spark, "fingerprint long", [(value,) for value in fingerprints]),
        2,
        bucket_rows=16,
    )
    expected = cluster_by_hamming_distance(fingerprints, 2)
    assert connected_components(fingerprints, edges_df.collect()) == expected
    assert 1 < len(set(expected.values())) < 200


def test_keeps_one_row_per_cluster(spark):
    docs_df = make_documents_df(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(deduplicated_df, "doc_id"),
        [(row[0],) for row in set(brute_force(ROWS)) if row[0] == row[2]],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        cluster_near_duplicates(make_documents_df(spark, [])).count()
        == drop_near_duplicates(make_documents_df(spark, [])).count()
        == 0
    )
