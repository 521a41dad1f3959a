import math

import numpy as np
import pytest

from fixledger.llm.neighbours import build_index, nearest
from fixledger.session import session_settings
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_rows, table


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "vec_id long, embedding array<float>", rows)
    )


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    rng = np.random.default_rng(0)
    return (
        (rng.standard_normal((3000, 48)) * rng.uniform(0.5, 2, (3000, 1)) + 0.3)
        .astype(np.float32)
        .astype(float)
    )


@pytest.fixture(scope="module")
def index(spark, vectors):
    return build_index(make_embeddings_df(spark, enumerate(vectors.tolist())))


def test_estimates_are_unbiased_and_mostly_within_error_bounds(index, vectors):
    _, codes, scales, errors = zip(
        *collect_rows(index.entries, "vec_id", "code", "scale", "error")
    )
    signs = (
        np.unpackbits(np.frombuffer(b"".join(codes), np.uint8)).reshape(
            len(vectors), 256
        )
        * 2.0
        - 1
    )
    queries = vectors[:50] / np.linalg.norm(vectors[:50], axis=1, keepdims=True)
    z_scores = (
        (queries @ index.rotation @ signs.T) * scales
        - queries @ (vectors - index.centre).T
    ) / errors
    assert abs(z_scores.mean()) < 0.05
    assert 0.98 < (np.abs(z_scores) < 2.5).mean() < 1


@pytest.mark.parametrize("block_rows", [16384, 100])
def test_recall_against_brute_force(spark, index, vectors, block_rows):
    queries_df = make_embeddings_df(spark, enumerate(vectors[:450].tolist()))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": block_rows}
    ):
        result = collect_rows(nearest(index, queries_df, k=10, block_rows=block_rows))
    query_ids, ranks, neighbour_ids, scores = map(np.array, zip(*result))
    exact_scores = vectors[:450] @ vectors.T
    np.fill_diagonal(exact_scores, -np.inf)
    assert ranks.tolist() == list(range(1, 11)) * 450
    assert scores == pytest.approx(exact_scores[query_ids, neighbour_ids], rel=1e-12)
    assert (np.diff(scores.reshape(-1, 10)) <= 0).all()
    assert (
        exact_scores[query_ids, neighbour_ids] >= np.sort(exact_scores)[query_ids, -10]
    ).mean() > 0.99


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (3, [2.0, -1.0]),
        (4, [-1.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    result = collect_rows(nearest(build_index(embeddings_df), embeddings_df))
    assert result[:3] == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]
    assert len(result) == 4 * 3


def test_handles_many_duplicate_vectors(spark, vectors):
    embeddings_df = make_embeddings_df(
        spark, enumerate(vectors[:400].tolist() + [(9 * vectors[0]).tolist()] * 600)
    )
    result = collect_rows(
        nearest(build_index(embeddings_df), embeddings_df.filter("vec_id = 402"), k=5),
        "rank",
        "vec_id",
    )
    assert result == [(1, 400), (2, 401), (3, 403), (4, 404), (5, 405)]


def test_handles_empty_inputs(spark, index):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    assert (
        nearest(index, empty_df).count()
        == nearest(build_index(empty_df), single_row_df).count()
        == 0
    )
    assert nearest(build_index(single_row_df), single_row_df).count() == 0
