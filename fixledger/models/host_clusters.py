"""Cluster hosts by their distribution of finding categories so that each cluster can share a remediation plan.

Implements k-means with k-means++ seeding instead of using MLlib, to provide three guarantees: no cluster is empty,
the result is independent of partitioning (sampling uses id hashes and sums are exact), and any number of
categories is supported.

A host's shares of the *common* categories form a dense array of bounded length, so each iteration scans the hosts
once and shuffles only a few sums per task. The remaining *rare* categories carry equal weight. Their shares and
centroids are long-format tables that are joined on category and never collected to the driver.
"""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    ln,
    posexplode,
    shiftrightunsigned,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fixledger.errors import InputError
from fixledger.functions.expressions import collection_literal
from fixledger.functions.text import upper
from fixledger.operators.keys import join_lookup
from fixledger.session import materialize, create_small_df

_HOST_COLUMNS = ["object_map_id", "finding_rows", "shares"]
# Sums keep 24 decimal places, so any smaller squared distance is rounding error.
_SQUARED_DISTANCE_EPSILON = 1e-24


class HostClusters(NamedTuple):
    """Clustering result. ``hosts`` has each host's ``cluster_no`` and ``distance`` to its centroid.

    ``centres`` has a row per cluster and ``category`` in it, with the mean ``share`` and cluster size (``hosts``).
    """

    hosts: DataFrame
    centres: DataFrame


class _HostProfiles(NamedTuple):
    """Host features: dense ``shares`` of the ``common`` categories in ``hosts``, and any others as rows in ``rare``."""

    common: list[str]
    hosts: DataFrame
    rare: DataFrame | None


class _Centroid(NamedTuple):
    """A cluster's host count and mean shares of the common categories. Defaults to an empty cluster."""

    size: int = 0
    shares: list[float] | None = None


def cluster_hosts(
    production: DataFrame,
    k: int = 5,
    tolerance: float = 0.015,
    common_categories: int = 64,
) -> HostClusters:
    """Group hosts into ``k`` clusters, or one per distinct profile if there are fewer.

    Iterates until the fraction of hosts closer to another centroid than their own is at most ``tolerance`` (called
    ``unsettled_share`` in error messages). Clusters are numbered from 1 by their lowest map id. A null category is
    treated as an empty string. ``common_categories`` caps the array length and affects distances only by rounding.
    """
    if k < 1 or common_categories < 1 or tolerance < 0:
        raise InputError(
            "k and common_categories must be positive, and unsettled_share not negative"
        )
    profiles = _build_host_profiles(production, common_categories)
    assigned_df, centroids = (
        profiles.hosts.withColumn("cluster", lit(None).cast("int")),
        [_Centroid()] * k,
    )
    while True:
        members_df = assigned_df.select("object_map_id", "cluster")
        is_seeded = False
        distances_df, rare_centroids_df = _compute_centroid_distances(
            assigned_df, centroids, profiles.rare, members_df
        )
        # Seed each empty cluster with one host, which also counts in its old cluster until the next assignment step.
        while _Centroid() in centroids and (
            seed := _drawn(distances_df, empty_idx := centroids.index(_Centroid()))
        ):
            centroids[empty_idx], is_seeded = _Centroid(1, seed.shares), True
            members_df = members_df.union(
                create_small_df(
                    assigned_df.sparkSession,
                    [(seed.object_map_id, empty_idx)],
                    "id long, to int",
                )
            )
            distances_df, rare_centroids_df = _compute_centroid_distances(
                assigned_df, centroids, profiles.rare, members_df
            )
        reassignments = _aggregate_reassignments(distances_df, len(profiles.common))
        n_reassigned = sum(
            row.size for row in reassignments if row.cluster != row.nearest
        )
        if not is_seeded and n_reassigned <= tolerance * sum(
            row.size for row in reassignments
        ):
            break
        assigned_df = distances_df.select(
            *_HOST_COLUMNS, col("nearest").alias("cluster")
        )
        centroids = [
            _compute_centroid([row for row in reassignments if row.nearest == cluster])
            for cluster in range(k)
        ]

    cluster_order = list(
        dict.fromkeys(
            row.cluster for row in sorted(reassignments, key=lambda row: row.lowest_id)
        )
    )
    cluster_no = (
        array_position(collection_literal(cluster_order, "array<int>"), col("cluster"))
        .cast("int")
        .alias("cluster_no")
    )
    size = collection_literal([centroid.size for centroid in centroids], "array<long>")[
        col("cluster")
    ].alias("hosts")
    return HostClusters(
        distances_df.select(
            "object_map_id",
            "finding_rows",
            cluster_no,
            expr("sqrt(gaps[cluster]) AS distance"),
        ),
        _mean_shares(profiles, centroids, rare_centroids_df).select(
            cluster_no, size, "category", "share"
        ),
    )


def _exact_sum(value: Column) -> Column:
    return F.sum(value.cast("decimal(25, 24)"))


def _build_host_profiles(
    production: DataFrame, common_categories: int
) -> _HostProfiles:
    """Compute each host's category shares. The common categories are the top ones by host count, then by name."""
    category = coalesce(upper("finding_category"), lit("")).alias("category")
    counts_df = materialize(
        production.groupBy("object_map_id", category).count(), "host-categories"
    )
    ranked_df = counts_df.groupBy("category").count().orderBy(desc("count"), "category")
    top_categories = [row.category for row in ranked_df.take(common_categories + 1)]
    common = top_categories[:common_categories]

    shares = [
        F.sum(when(col("category") == name, col("count")).otherwise(0)) / F.sum("count")
        for name in common
    ]
    hosts = counts_df.groupBy("object_map_id").agg(
        F.sum("count"), array(*shares).cast("array<double>")
    )
    hosts = materialize(hosts.toDF(*_HOST_COLUMNS), "host-profiles")
    if top_categories == common:
        return _HostProfiles(common, hosts, None)
    rare_df = join_lookup(
        counts_df.filter(~col("category").isin(common)), hosts, ["object_map_id"]
    )
    rare_df = rare_df.selectExpr(
        "object_map_id", "category", "count / finding_rows AS share"
    )
    return _HostProfiles(common, hosts, materialize(rare_df, "rare-shares"))


def _compute_centroid_distances(
    assigned_df: DataFrame,
    centroids: Sequence[_Centroid],
    rare_df: DataFrame | None,
    members_df: DataFrame,
) -> tuple[DataFrame, DataFrame | None]:
    """Add each host's squared centroid distances (``gaps``, null for an empty cluster) and ``nearest`` cluster.

    Also returns the centroids' rare-category coordinates, computed from ``members_df``.
    """

    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with(
            "shares", centroid, lambda share, coord: (share - coord) * (share - coord)
        )
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    distances = transform(
        collection_literal(
            [centroid.shares for centroid in centroids], "array<array<double>>"
        ),
        squared_distance,
    )
    nearest = expr("int(array_position(gaps, array_min(gaps))) - 1")
    sizes = [centroid.size for centroid in centroids]
    if rare_df is None or not any(sizes):
        return (
            assigned_df.withColumn("gaps", distances).withColumn("nearest", nearest),
            None,
        )
    rare_centroids_df = _rare_category_centroids(rare_df, members_df, sizes)
    total_distances = zip_with(
        distances, "rare_gaps", lambda common, rare: common + rare
    )
    distances_df = _with_rare_distances(
        assigned_df, rare_df, rare_centroids_df, len(centroids)
    ).withColumn("gaps", total_distances)
    return (
        materialize(
            distances_df.drop("rare_gaps").withColumn("nearest", nearest), "gaps"
        ),
        rare_centroids_df,
    )


def _rare_category_centroids(
    rare_df: DataFrame, members_df: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Return one row per rare category, with its mean share in each cluster as the array ``at``."""
    totals = (
        _exact_sum(when(col("cluster") == cluster, col("share")))
        for cluster in range(len(sizes))
    )
    means = [
        coalesce(total.cast("double") / max(size, 1), lit(0.0))
        for total, size in zip(totals, sizes)
    ]
    assigned_df = join_lookup(rare_df, members_df, ["object_map_id"], "inner")
    return materialize(
        assigned_df.groupBy("category").agg(array(*means).alias("at")), "centres"
    )


def _with_rare_distances(
    hosts: DataFrame, rare_df: DataFrame, rare_centroids_df: DataFrame, k: int
) -> DataFrame:
    """Add ``rare_gaps``, the rare categories' contribution to a host's squared distance from each centroid."""
    coordinates = [coalesce(col("at")[cluster], lit(0.0)) for cluster in range(k)]
    squared_norms = [
        norm or Decimal(0)
        for norm in rare_centroids_df.agg(
            *(_exact_sum(coord * coord) for coord in coordinates)
        ).first()
    ]

    def squared_distance(coord: Column, squared_norm: Decimal) -> Column:
        """Sum squared differences over the host's categories, plus the centroid's squared norm over the others."""
        return (
            _exact_sum((col("share") - coord) ** 2)
            + (lit(squared_norm) - _exact_sum(coord * coord))
        ).cast("double")

    by_host = join_lookup(rare_df, rare_centroids_df, ["category"]).groupBy(
        "object_map_id"
    )
    distances_df = by_host.agg(
        array(*map(squared_distance, coordinates, squared_norms)).alias("rare_gaps")
    )
    default_distances = collection_literal(
        [float(norm) for norm in squared_norms], "array<double>"
    )
    return hosts.join(distances_df, "object_map_id", "left").withColumn(
        "rare_gaps", coalesce("rare_gaps", default_distances)
    )


def _drawn(measured: DataFrame, salt: int) -> Row | None:
    """Sample a seed host weighted by squared distance to its nearest centroid, or uniformly if there are none yet.

    Returns None if every host coincides with a centroid.
    """
    weight = coalesce(array_min("gaps"), lit(1.0))
    uniform = (
        shiftrightunsigned(xxhash64("object_map_id", lit(salt)), 12) + 0.5
    ) / 2.0**52
    ranked_df = measured.orderBy(
        when(weight > _SQUARED_DISTANCE_EPSILON, weight / -ln(uniform)).desc(),
        desc("object_map_id"),
    )
    rows = (
        ranked_df.limit(1)
        .filter(weight > _SQUARED_DISTANCE_EPSILON)
        .select("object_map_id", "shares")
        .collect()
    )
    return rows[0] if rows else None


def _aggregate_reassignments(measured: DataFrame, n_common: int) -> list[Row]:
    """Collect the host count, minimum id and summed common shares for each (``cluster``, ``nearest``) pair."""
    totals = array(*(_exact_sum(col("shares")[idx]) for idx in range(n_common))).alias(
        "totals"
    )
    aggregates = (
        count("*").alias("size"),
        F.min("object_map_id").alias("lowest_id"),
        totals,
    )
    return measured.groupBy("cluster", "nearest").agg(*aggregates).collect()


def _compute_centroid(reassignments: Sequence[Row]) -> _Centroid:
    size = sum(row.size for row in reassignments)
    shares = [
        float(sum(totals) / size)
        for totals in zip(*(row.totals for row in reassignments))
    ]
    return _Centroid(size, shares) if size else _Centroid()


def _mean_shares(
    profiles: _HostProfiles,
    centroids: Sequence[_Centroid],
    rare_centroids_df: DataFrame | None,
) -> DataFrame:
    """Return the non-zero mean ``share`` for each ``cluster`` and ``category``, common or rare."""
    rows = [
        (category, cluster, share)
        for cluster, centroid in enumerate(centroids)
        for category, share in zip(profiles.common, centroid.shares or [])
    ]
    shares_df = create_small_df(
        profiles.hosts.sparkSession, rows, "category string, cluster int, share double"
    )
    if rare_centroids_df is not None:
        shares_df = shares_df.union(
            rare_centroids_df.select("category", posexplode("at"))
        )
    return shares_df.filter("share > 0")
