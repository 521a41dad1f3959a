import hashlib
import random

import numpy as np
import pytest

from fixledger.errors import InputError
from fixledger.llm.clustering import cluster_points, quantize, update_dot_products
from fixledger.llm.queries import embedding_clusters
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, table


def brute_force(
    rows: list[tuple], k: int, rounds: int
) -> tuple[list[tuple], list[list[int]]]:
    """Run reference k-means (Lloyd's algorithm) in integer arithmetic, recomputing all distances each iteration."""

    def sampling_key(row: tuple) -> tuple:
        return (
            row[0] is None,
            hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    def find_nearest_centroid(point: list[int]) -> tuple[int, int]:
        distances = [
            sum((p - c) ** 2 for p, c in zip(point, centroid)) for centroid in centroids
        ]
        return min(distances), distances.index(min(distances))

    centroids = [point for _, point in sorted(rows, key=sampling_key)[:k]]
    for _ in range(rounds):
        clusters = [[] for _ in centroids]
        for _, point in rows:
            clusters[find_nearest_centroid(point)[1]].append(point)
        centroids = [
            [sum(axis) // len(cluster) for axis in zip(*cluster)] or centroid
            for cluster, centroid in zip(clusters, centroids)
        ]
    return [
        (vec_id, *find_nearest_centroid(point)[::-1]) for vec_id, point in rows
    ], centroids


def make_points_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "vec_id long, point array<long>", rows).repartition(3)
    )


def generate_random_points(count: int, dimensions: int, max_abs: int) -> list[tuple]:
    rng = random.Random(count)
    return [
        (i - 5, [rng.randint(-max_abs, max_abs) for _ in range(dimensions)])
        for i in range(count)
    ]


@pytest.mark.parametrize(
    ("rows", "k", "rounds"),
    [
        pytest.param(generate_random_points(300, 8, 40), 16, 3, id="plain"),
        pytest.param(
            generate_random_points(200, 2, 1), 12, 20, id="ties and empty clusters"
        ),
        pytest.param(
            [
                *generate_random_points(40, 3, 9),
                *[(7, [1, 2, 3])] * 30,
                (None, [9, 9, 9]),
            ],
            5,
            2,
            id="repeats, null id",
        ),
        pytest.param(generate_random_points(3, 4, 5), 16, 3, id="fewer than k"),
        pytest.param(
            generate_random_points(50, 4, 1 << 29),
            3,
            2,
            id="beyond the precision of doubles",
        ),
    ],
)
def test_clusters_match_reference_kmeans(spark, rows, k, rounds):
    invalid_rows = [(900, None), (901, []), (902, [None] * len(rows[0][1]))]
    clustering = cluster_points(make_points_df(spark, rows + invalid_rows), k, rounds)
    expected_members, expected_centroids = brute_force(rows, k, rounds)
    assert_same_rows(collect_rows(clustering.members), expected_members)
    assert clustering.centroids.tolist() == expected_centroids
    assert sum(clustering.inertias()) == sum(
        distance for *_, distance in expected_members
    )


def test_update_dot_products_reads_only_changed_dimensions():
    vectors = np.arange(12.0).reshape(4, 3)
    old_centroids = np.array([[1, 2, 3], [4, 5, 6]])
    new_centroids = np.array([[1, -7, 3], [4, 5, 6]])
    dot_products = vectors @ old_centroids.T
    expected = vectors @ new_centroids.T
    vectors[:, [0, 2]] = np.nan
    update_dot_products(dot_products, vectors, new_centroids - old_centroids)
    assert np.array_equal(dot_products, expected)


def test_quantize_returns_null_for_invalid_vectors(spark):
    vectors = [
        [-0.01, 0.999],
        [0.0, -0.0],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, -np.inf],
        None,
    ]
    df = table(spark, "id int, vector array<float>", enumerate(vectors))
    result = collect_rows(df.select("id", quantize("vector", dimensions=2, scale=64)))
    assert [point for _, point in result] == [[-1, 63], [0, 0], *[None] * 6]


@pytest.mark.parametrize("odd", [[1, 2, 3], [1 << 31, 0]])
def test_rejects_mismatched_dimensions_and_out_of_range_values(spark, odd):
    with pytest.raises(InputError):
        cluster_points(make_points_df(spark, [(1, [1, 2]), (2, odd)]))


def test_empty_input_returns_no_clusters(spark, tmp_path):
    table(spark, "vec_id long, embedding array<float>", []).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert embedding_clusters(spark, str(tmp_path)).collect() == []
