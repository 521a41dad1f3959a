"""Exact k-means over integer vectors, with an incrementally updated distance matrix.

The squared distance from a vector to a centroid is ``|x|^2 - 2 dot(x, c) + |c|^2``. Each vector is stored with its
dot products against all centroids. After a centroid update, only the changed components are multiplied again, and
only reassigned vectors update the cluster sums. All arithmetic uses integers, so the result does not depend on
partitioning or retries. Vectors are never shuffled, and only one row per cluster and component is collected.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    floor,
    forall,
    inline,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    when,
)

from fixledger.errors import InputError
from fixledger.functions.expressions import ColumnOrName, make_struct
from fixledger.llm.batches import list_array
from fixledger.llm.frames import stage

# Below this squared norm, every distance fits in a long.
MAX_SQUARED_NORM = 2.0**60
_STATE_SCHEMA = "vec_id long, point array<long>, norm long, dots array<long>, previous int, cluster int, distance long"


class ClusteringResult(NamedTuple):
    """Cluster assignments (``vec_id``, ``cluster``, squared ``distance``) and ``centroids``, one row per cluster."""

    members: DataFrame
    centroids: np.ndarray

    def inertias(self) -> list[int]:
        """Return the exact sum of squared distances for each cluster."""
        totals = dict(
            self.members.groupBy("cluster")
            .agg(F.sum(col("distance").cast("decimal(19)")))
            .collect()
        )
        return [int(totals.get(cluster, 0)) for cluster in range(len(self.centroids))]


def quantize(vector: ColumnOrName, dimensions: int, scale: float) -> Column:
    """Quantize a vector as ``floor(scale * x)``. Return null unless it has exactly ``dimensions`` finite components."""
    is_valid = (size(vector) == dimensions) & forall(
        vector, lambda x: F.abs(x) < float("inf")
    )
    return when(is_valid, transform(vector, lambda x: floor(x.cast("double") * scale)))


def cluster_points(
    df: DataFrame,
    k: int = 16,
    rounds: int = 3,
    id_col: str = "vec_id",
    vector_col: str = "point",
    seed: int = 1,
) -> ClusteringResult:
    """Run k-means on equal-length integer vectors, with ``k`` capped at the number of vectors.

    Centroids are initialized to the vectors with the lowest SHA-256 of ``<seed>:<id>``, in hash order. Each of the
    ``rounds`` iterations assigns every vector to its nearest centroid, breaking ties by lowest index, and updates each
    centroid to the floor of its cluster's mean. Empty clusters keep their centroid. A final assignment step follows.

    Null vectors, empty vectors and vectors with a null component are dropped, and other columns are ignored. All
    remaining rows are used, including duplicates. Equal ids are ordered by vector, and null ids sort last. Empty input
    produces no clusters. Raises ``InputError`` if vector lengths differ or a distance could overflow a long.
    """
    if k < 1 or rounds < 0:
        raise InputError("k must be positive, and rounds not negative")
    points_df = df.select(
        col(id_col).cast("long").alias("vec_id"),
        col(vector_col).cast("array<long>").alias("point"),
    )
    state_df = stage(
        points_df.filter(
            (size("point") > 0) & forall("point", lambda x: x.isNotNull())
        ),
        "points",
    )
    _validate_norms(state_df)
    seeded_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    seed_rows = (
        state_df.orderBy(seeded_hash.asc_nulls_last(), "point")
        .limit(k)
        .select("point")
        .collect()
    )
    centroids = np.array([row.point for row in seed_rows] or np.zeros((0, 1)), np.int64)

    # Initialize the dot product matrix as an update from all-zero centroids.
    state_df = _reassign_clusters(state_df, np.zeros_like(centroids), centroids)
    sums = np.zeros(centroids.shape, object)
    counts = np.zeros(centroids.shape, object)
    for _ in range(rounds):
        for cluster, component, sum_delta, count_delta in _centroid_deltas(
            state_df
        ).collect():
            sums[cluster, component] += int(sum_delta)
            counts[cluster, component] += count_delta
        new_centroids = np.where(
            counts > 0, sums // np.maximum(counts, 1), centroids
        ).astype(np.int64)
        if np.array_equal(new_centroids, centroids):
            break
        state_df = _reassign_clusters(state_df, centroids, new_centroids)
        centroids = new_centroids
    return ClusteringResult(state_df.select("vec_id", "cluster", "distance"), centroids)


def update_dot_products(
    dots: np.ndarray, points: np.ndarray, deltas: np.ndarray
) -> None:
    """Update the dot products in place, using only the changed components of each centroid."""
    for cluster, delta in enumerate(deltas):
        if len(components := np.flatnonzero(delta)):
            dots[:, cluster] += points[:, components] @ delta[components]


def _validate_norms(df: DataFrame) -> None:
    squared_norm = aggregate("point", lit(0.0), lambda acc, x: acc + F.pow(x, lit(2)))
    min_dim, max_dim, max_sq_norm = df.agg(
        F.min(size("point")), F.max(size("point")), F.max(squared_norm)
    ).first()
    if min_dim != max_dim:
        raise InputError(
            f"the vectors have from {min_dim} to {max_dim} components, and must all have as many"
        )
    if (max_sq_norm or 0) > MAX_SQUARED_NORM:
        raise InputError(
            "some vector is too long for exact 64-bit distances; quantize with a smaller scale"
        )


def _reassign_clusters(
    state_df: DataFrame, old: np.ndarray, new: np.ndarray
) -> DataFrame:
    """Materialize the dot products for the ``new`` centroids, with each vector's nearest and ``previous`` cluster."""
    return stage(
        state_df.drop("previous", "distance").mapInArrow(
            partial(_assign_batches, old=old, new=new), _STATE_SCHEMA
        ),
        "matrix",
    )


def _assign_batches(
    batches: Iterator[pa.RecordBatch], old: np.ndarray, new: np.ndarray
) -> Iterator[pa.RecordBatch]:
    def to_matrix(vectors: pa.Array) -> np.ndarray:
        return vectors.flatten().to_numpy().reshape(len(vectors), -1)

    for batch in batches:
        points = to_matrix(batch["point"])
        if "dots" in batch.schema.names:
            squared_norms = batch["norm"].to_numpy()
            dots = to_matrix(batch["dots"]).copy()
            prev_clusters = batch["cluster"]
        else:
            squared_norms = (points * points).sum(axis=1)
            dots = np.zeros((len(batch), len(new)), np.int64)
            prev_clusters = pa.nulls(len(batch), pa.int32())
        update_dot_products(dots, points, new - old)
        distances = squared_norms[:, None] - 2 * dots + (new * new).sum(axis=1)
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "point": batch["point"],
                "norm": squared_norms,
                "dots": list_array(np.full(len(batch), len(new)), dots.ravel()),
                "previous": prev_clusters,
                "cluster": distances.argmin(axis=1).astype(np.int32),
                "distance": distances.min(axis=1),
            }
        )


def _centroid_deltas(state_df: DataFrame) -> DataFrame:
    """Compute the sum and count deltas from reassigned vectors, per cluster and component."""
    signed_clusters = array(
        make_struct(cluster="cluster", sign=lit(1)),
        make_struct(cluster="previous", sign=lit(-1)),
    )
    reassigned_df = state_df.filter(~col("cluster").eqNullSafe(col("previous"))).select(
        "point", inline(signed_clusters)
    )
    components_df = reassigned_df.dropna(subset="cluster").select(
        "*", posexplode("point").alias("component", "value")
    )
    sum_delta = F.sum((col("sign") * col("value")).cast("decimal(18)"))
    return components_df.groupBy("cluster", "component").agg(sum_delta, F.sum("sign"))
