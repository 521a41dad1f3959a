"""Test the built-in jobs on a full data directory against brute-force results or held-out labels."""

import hashlib
import math
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from fixledger.llm import queries
from tests.llm import (
    test_clustering,
    test_line_dedup,
    test_simhash,
    test_substring_dedup,
    test_window_dedup,
)
from tests.support import assert_same_rows, collect_rows


def read(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def docs(data_dir) -> list[tuple]:
    return sorted(read(data_dir, "documents", "doc_id", "text"))


def test_line_dedup_matches_brute_force_keeps_distinct_lines_and_empties_duplicates(
    spark, data_dir, docs
):
    deduped_rows = collect_rows(queries.dedup_lines(spark, data_dir))
    assert_same_rows(deduped_rows, test_line_dedup.brute_force(docs))
    result = [row[:2] for row in deduped_rows]
    seen_texts = set()
    lines_before, lines_after = (
        {line for _, text in rows if text for line in text.split("\n")}
        for rows in (docs, result)
    )
    assert lines_before == lines_after
    for (_, text), (_, deduped_text) in zip(docs, result, strict=True):
        assert deduped_text == "" or text not in seen_texts or "\n" not in (text or "")
        seen_texts.add(text)


def test_flags_only_documents_containing_benchmark_items(spark, data_dir, docs):
    def normalize_text(text: str | None) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', (text or '').lower()))} "

    items = [
        normalize_text(text) for (text,) in read(data_dir, "benchmark", "text") if text
    ]
    expected = [
        (doc_id, any(map(normalize_text(text).__contains__, items)))
        for doc_id, text in docs
    ]
    assert (
        collect_rows(queries.benchmark_leaks(spark, data_dir), "doc_id", "contaminated")
        == expected
    )


def test_held_out_quality_accuracy(spark, data_dir, docs):
    labels = dict(read(data_dir, "labels", "doc_id", "quality"))
    result = collect_rows(queries.quality_scores(spark, data_dir))
    assert [row[:2] for row in result] == [
        (doc_id, is_held_out(doc_id)) for doc_id, _ in docs
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, _, score, predicted in result
    )
    is_correct = [
        row[3] == labels[row[0]]
        for row in result
        if row[1] and labels.get(row[0]) is not None
    ]
    assert np.mean(is_correct) >= 0.95


def test_held_out_language_accuracy(spark, data_dir):
    rows = read(data_dir, "documents", "doc_id", "lang", "text")
    labels = {doc_id: lang for doc_id, lang, text in rows if text and lang}
    result = collect_rows(
        queries.document_languages(spark, data_dir), "doc_id", "held_out", "lang_pred"
    )
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, held_out, lang in result
                if held_out and doc_id in labels
            ]
        )
        >= 0.98
    )


def test_neighbour_recall(spark, data_dir):
    ids, vectors = map(
        np.array,
        zip(
            *(
                row
                for row in read(data_dir, "embeddings", "vec_id", "embedding")
                if row[1]
            )
        ),
    )
    scores = np.where(ids[:, None] == ids, -np.inf, vectors @ vectors.T)
    top_k_ids = ids[scores.argsort()[:, -20:]]
    expected = {
        (query_id, neighbour_id)
        for query_id, neighbour_ids in zip(ids, top_k_ids)
        if query_id % 20 == 0
        for neighbour_id in neighbour_ids
    }
    result = collect_rows(
        queries.nearest_embeddings(spark, data_dir), "query_id", "vec_id"
    )
    assert len(result) == len(expected) and len(
        expected.intersection(result)
    ) >= 0.98 * len(expected)


def test_tokenization_round_trips_every_document(spark, data_dir, docs):
    result = collect_rows(
        queries.tokenize_documents(spark, data_dir), "doc_id", "round_trip"
    )
    assert result == [(doc_id, True) for doc_id, _ in docs]


def test_substring_dedup_matches_brute_force(spark, data_dir, docs):
    expected = []
    for (doc_id, text), (spans, deduped_bytes) in zip(
        docs, test_substring_dedup.brute_force([text for _, text in docs], 200)
    ):
        n_bytes = len((text or "").encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(deduped_bytes),
                len(spans),
                hashlib.sha256(deduped_bytes).hexdigest(),
            )
        )
    assert_same_rows(collect_rows(queries.dedup_substrings(spark, data_dir)), expected)


def test_near_duplicates_match_brute_force(spark, data_dir, docs):
    expected = [
        (doc_id, f"{fingerprint:016x}", min_doc_id)
        for doc_id, fingerprint, min_doc_id in test_simhash.brute_force(docs)
    ]
    assert_same_rows(collect_rows(queries.near_copies(spark, data_dir)), expected)


def test_embedding_clusters_match_brute_force(spark, data_dir):
    def is_valid_embedding(vector: list | None) -> bool:
        return len(vector or ()) == 64 and all(
            value is not None and math.isfinite(value) for value in vector
        )

    vectors = read(data_dir, "embeddings", "vec_id", "embedding")
    points = [
        (vec_id, [math.floor(64 * value) for value in vector])
        for vec_id, vector in vectors
        if is_valid_embedding(vector)
    ]
    assignments, centroids = test_clustering.brute_force(points, k=16, rounds=3)
    inertias = [
        sum(
            distance
            for _, assigned_cluster, distance in assignments
            if assigned_cluster == cluster_id
        )
        for cluster_id in range(16)
    ]
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (*assignment, inertias[assignment[1]], sum(inertias), digests[assignment[1]])
        for assignment in assignments
    ]
    assert_same_rows(
        collect_rows(queries.embedding_clusters(spark, data_dir)), expected
    )


def test_window_dedup_matches_brute_force(spark, data_dir, docs):
    expected = [
        (*row[:3], hashlib.sha256(row[4].encode()).hexdigest())
        for row in test_window_dedup.brute_force(docs)
    ]
    assert_same_rows(collect_rows(queries.dedup_windows(spark, data_dir)), expected)
