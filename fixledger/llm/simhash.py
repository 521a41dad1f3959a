"""Near-duplicate clustering with SimHash fingerprints, compared 64 at a time using bit planes.

Fingerprints within Hamming distance ``radius`` match on at least one of ``radius + 1`` disjoint sets of bits, so
only those in the same *bucket* are compared. Oversized buckets are split recursively on their remaining bits, which
loses no matches. Identical fingerprints are deduplicated, and tasks emit a spanning forest instead of all pairs.
"""

import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    lit,
)
from xxhash import xxh64_intdigest

from fixledger.errors import InputError
from fixledger.functions.expressions import (
    ColumnOrName,
    collection_literal,
    let,
    make_struct,
)
from fixledger.llm.batches import (
    bounded_slices,
    apply_text_kernel,
    apply_text_kernel_with_arg,
    concat_ranges,
    struct_array,
)
from fixledger.llm.frames import (
    as_bytes,
    digest,
    unused_column_name,
    split_by_keys,
    stage,
    with_struct_fields,
)
from fixledger.operators.graph import connected_components, find_local_components
from fixledger.operators.keys import join_lookup, with_group_aggregates

SHINGLE_SEED = 42
_BIT_MASKS = [1 << bit for bit in range(63)] + [-(1 << 63)]
_ALL_LANES = ~np.uint64(0)
_FINGERPRINTS_PER_BATCH = 1 << 15
# Matches a chunk of text that ends on a word boundary and contains fewer than 2**16 words.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,100000}\S*", re.DOTALL)


def cluster_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    radius: int = 2,
    bucket_rows: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are linked when their Hamming distance is at most ``radius``. Null and empty texts have fingerprint
    zero and are linked as usual. Rows are clustered by text, even if their ids are duplicated or null; a cluster with
    only null ids has a null ``component_id``. Other columns are ignored. ``bucket_rows`` limits the bucket size for
    pairwise comparison and does not affect the result.
    """
    members = _assign_components(docs, doc_id, text, shingle_words, radius, bucket_rows)
    clusters = with_group_aggregates(
        members, ["root"], ["key"], component_id=F.min("doc_id")
    )
    return clusters.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    radius: int = 2,
    bucket_rows: int = 1024,
    cuts: DataFrame | None = None,
) -> DataFrame:
    """Keep exactly one unchanged row per ``cluster_near_duplicates`` cluster, choosing the smallest id (nulls last).

    Ties on id are broken by digest, and ties on both id and text arbitrarily. If an earlier step shortened some
    texts, ``cuts`` maps each such ``text`` to its ``uncut`` original, whose matches then also apply to it.
    Documents without a near duplicate are not shuffled.
    """
    members = _assign_components(
        docs, doc_id, text, shingle_words, radius, bucket_rows, cuts
    )
    key_col = unused_column_name(docs, "_key")
    canonical_key = F.min(
        make_struct(unnamed=isnull("doc_id"), doc_id="doc_id", key="key")
    )["key"]
    clusters = with_group_aggregates(
        members,
        ["root"],
        ["key"],
        col("size") > 1,
        size=count("*"),
        keeper=canonical_key,
    )
    clusters = stage(clusters.select("key", "keeper"), "near-copies")
    duplicate_docs, unique_docs = split_by_keys(
        docs, key_col, digest(doc_id, text), clusters.select("key")
    )
    canonical_docs = duplicate_docs.join(
        clusters.filter("key != keeper").select(col("key").alias(key_col)),
        key_col,
        "left_anti",
    )
    return unique_docs.unionByName(canonical_docs.dropDuplicates([key_col])).drop(
        key_col
    )


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a full text as a long: the bits set in over half of its shingles' XXH64 hashes.

    Only A to Z are lowercased, and words are split on ASCII whitespace. Shingles are space-joined and weighted by
    frequency. A text with fewer than ``shingle_words`` words is one shingle, and one with no words hashes to zero.
    """
    return apply_text_kernel(
        partial(_fingerprint_batch, shingle_words=shingle_words), "long", text
    )


def link_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Return ``node`` to ``root`` edges that transitively connect all ``fingerprint`` values within ``radius`` bits."""
    if not 0 <= radius < 64 or bucket_rows < 1:
        raise InputError("radius must be from 0 to 63, and bucket_rows positive")
    can_split = 64 - bit_count("mask") > max(radius, bucket_rows.bit_length() - 1)
    needs_split = (col("size") > bucket_rows) & can_split
    pending = fingerprints.select(
        "fingerprint", lit(0).cast("long").alias("mask")
    ).distinct()
    leaf_buckets = []
    while not leaf_buckets or pending.count():
        bucketed = pending.select(
            "fingerprint", explode(_extend_mask(col("mask"), radius + 1)).alias("mask")
        )
        bucketed = bucketed.withColumn("value", expr("fingerprint & mask"))
        with_sizes = with_group_aggregates(
            bucketed,
            ["mask", "value"],
            ["fingerprint"],
            col("size") > 1,
            size=count("*"),
        )
        with_sizes = stage(with_sizes, "buckets")
        leaf_buckets.append(with_sizes.filter(~needs_split))
        pending = with_sizes.filter(needs_split)
    buckets = reduce(DataFrame.union, leaf_buckets).groupBy("mask", "value")
    bucket_fingerprints = buckets.agg(
        collect_set("fingerprint").alias("prints")
    ).select("prints")
    return bucket_fingerprints.mapInArrow(
        partial(_link_buckets, radius=radius), "node long, root long"
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> np.ndarray:
    """Return index pairs ``i < j`` within Hamming distance ``radius`` for each bucket concatenated in ``fingerprints``.

    Plane ``p`` packs bit ``p`` of 64 fingerprints into each word. Each comparison tests one fingerprint against one
    such block, with a per-lane binary counter initialized to overflow once the distance exceeds the radius. A
    carry-save adder accumulates two planes at a time, and a comparison is pruned once all its lanes have overflowed.
    """
    bits = np.unpackbits(
        fingerprints.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1
    ).T
    bits = np.ascontiguousarray(np.pad(bits, [(0, 0), (0, -len(fingerprints) % 64)]))
    planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")

    starts = np.arange(1, len(fingerprints) + 1)
    ends = bucket_sizes.cumsum().repeat(bucket_sizes)
    block_counts = ((ends - 1) // 64 - starts // 64 + 1) * (starts < ends)
    rows, blocks = np.arange(len(fingerprints)).repeat(block_counts), concat_ranges(
        starts // 64, block_counts
    )
    active_lanes = _lane_masks_from(starts[rows] - 64 * blocks) & ~_lane_masks_from(
        ends[rows] - 64 * blocks
    )

    counter_bits = max(1, radius.bit_length())
    initial_count = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(rows), _ALL_LANES * (initial_count >> bit & 1))
        for bit in range(counter_bits)
    ]
    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[p][blocks] ^ bits[p][rows] * _ALL_LANES for p in (plane, plane + 1)
        )
        partial_sum = diff_a ^ diff_b
        counters[0], carry = (
            counters[0] ^ partial_sum,
            diff_a & diff_b | counters[0] & partial_sum,
        )
        for bit in range(1, counter_bits):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        active_lanes &= ~carry
        if plane % 8 == 6:
            active_idx = np.flatnonzero(active_lanes)
            rows, blocks, active_lanes, *counters = (
                array[active_idx] for array in (rows, blocks, active_lanes, *counters)
            )

    match_idx, lanes = (
        np.unpackbits(active_lanes.astype("<u8").view(np.uint8), bitorder="little")
        .reshape(-1, 64)
        .nonzero()
    )
    return np.stack([rows[match_idx], 64 * blocks[match_idx] + lanes])


def _assign_components(
    docs: DataFrame,
    doc_id: str,
    text: str,
    shingle_words: int,
    radius: int,
    bucket_rows: int,
    cuts: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``fingerprint`` and ``root``, the lowest fingerprint in its component."""
    columns = digest(doc_id, text), doc_id, fingerprint(text, shingle_words)
    fingerprints = stage(
        docs.select(*columns).toDF("key", "doc_id", "fingerprint"), "fingerprints"
    )
    if cuts is None:
        edges = link_fingerprints(fingerprints, radius, bucket_rows)
    else:
        edges_to_originals = stage(
            _edges_to_originals(cuts, shingle_words), "uncut-fingerprints"
        )
        all_fingerprints = fingerprints.select("fingerprint").union(
            edges_to_originals.select("root")
        )
        edges = link_fingerprints(all_fingerprints, radius, bucket_rows).union(
            edges_to_originals
        )
    roots = connected_components(edges, "node", "root")
    return join_lookup(fingerprints, roots, {"node": "fingerprint"}).withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _edges_to_originals(cuts: DataFrame, shingle_words: int) -> DataFrame:
    """Link each text's fingerprint to its original's, using a single UDF to avoid two Python workers per task."""

    def kernel(originals: pa.Array, texts: pa.Array) -> pa.Array:
        return struct_array(
            node=_fingerprint_batch(texts, shingle_words),
            root=_fingerprint_batch(originals, shingle_words),
        )

    edge = apply_text_kernel_with_arg(
        kernel, "node long, root long", "uncut", as_bytes("text"), slice_bytes=4 << 20
    )
    return with_struct_fields(cuts, edge).select("node", "root")


def _fingerprint_batch(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        np.frombuffer(
            b"".join(
                _fingerprint_text(data, shingle_words) for data in texts.to_pylist()
            ),
            "<i8",
        )
    )


def _fingerprint_text(data: bytes, shingle_words: int) -> bytes:
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in _TEXT_CHUNK_PATTERN.finditer(data):
        words = (
            words[max(0, len(words) - shingle_words + 1) :] + chunk[0].lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return xxh64_intdigest(b" ".join(words), SHINGLE_SEED).to_bytes(8, "little")
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _extend_mask(mask: Column, num_bands: int) -> Column:
    """Split the unset bits of ``mask`` into ``num_bands`` disjoint bands and return one extended mask per band."""

    def add_band(bits: Column, band: int) -> Column:
        band_bits = F.filter(bits, lambda _, index: index % num_bands == band)
        return aggregate(band_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    unset_bits = F.filter(
        collection_literal(_BIT_MASKS, "array<long>"),
        lambda bit: bit.bitwiseAND(mask) == 0,
    )
    return let(
        unset_bits,
        lambda bits: F.array(*(add_band(bits, band) for band in range(num_bands))),
    )


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bucket_sizes = batch["prints"].value_lengths().to_numpy()
        for chunk in bounded_slices(bucket_sizes, _FINGERPRINTS_PER_BATCH):
            fingerprints = batch["prints"][chunk].flatten().to_numpy()
            yield find_local_components(
                fingerprints[
                    find_pairs_within_radius(fingerprints, bucket_sizes[chunk], radius)
                ]
            )


def _lane_masks_from(first_lane: np.ndarray) -> np.ndarray:
    """Return 64-bit masks with all lanes at or above ``first_lane`` set."""
    return np.where(
        first_lane < 64,
        _ALL_LANES << first_lane.clip(0, 63).astype(np.uint64),
        np.uint64(0),
    )
