from datetime import datetime, timedelta

import numpy as np
import pytest

from fixledger import schemas
from fixledger.models import host_clusters
from fixledger.models.fix_time import FEATURES, FixTimeModel
from fixledger.models.host_clusters import cluster_hosts
from fixledger.models.severity import SeverityModel
from fixledger.queries import forecasts
from fixledger.session import session_settings
from fixledger.sources.store import Store
from fixledger.sources.tables import read_table
from tests.awkward_data import generate_edge_case_tables, write_data_folder
from tests.support import assert_same_rows, collect_rows, table

FINDINGS_SCHEMA = "object_map_id long, finding_category string"


def test_holdout_labels_do_not_leak_into_models(spark, tmp_path_factory):
    def predict_with_holdout_labels(severity: str, days: int) -> list:
        tables = generate_edge_case_tables(seed=2)
        start = datetime(2025, 1, 1)
        for finding in tables["raw_findings"]:
            if finding["raw_finding_id"] % 5 == 0:
                finding["severity"] = severity
        for row in tables["prod_findings"]:
            if (row["finding_object_id"] or 0) % 5 == 0:
                row |= {"start_date": start, "end_date": start + timedelta(days=days)}
        folder = write_data_folder(tmp_path_factory.mktemp("held-out"), tables)
        return [
            collect_rows(
                forecasts.predict_severity(spark, folder).drop("actual_severity")
            ),
            collect_rows(forecasts.predict_fix_days(spark, folder).drop("fix_days")),
        ]

    assert predict_with_holdout_labels("Low", 1) == predict_with_holdout_labels(
        "Critical", 500
    )


def test_saved_severity_model_scores_new_data(spark, store):
    new_df = table(
        spark,
        schemas.RAW,
        [(1, "Ops", None, "no backup"), (2, "Tuning", None, "never seen"), (3,)],
    )
    assert (
        collect_rows(SeverityModel(store).train(new_df).predict(new_df), "confidence")
        == [(None,)] * 3
    )
    train_rows = [
        (0, "Ops", "Critical", "No backup"),
        (0, "Tuning", "low", "Autogrow"),
        *[(0, "Ops", "High", "Weak")] * 3,
    ]
    SeverityModel(store).train(table(spark, schemas.RAW, train_rows))
    predictions_df = SeverityModel(Store(spark, store.root)).predict(new_df)
    assert collect_rows(predictions_df, "raw_finding_id", "predicted_severity") == [
        (1, "CRITICAL"),
        (2, "LOW"),
        (3, "HIGH"),
    ]


def test_saved_fix_time_model_predicts_more_days_for_slow_assignees(spark, store):
    schema = ", ".join(["fix_days int", *(f"{name} string" for name in FEATURES)])
    new_df = table(
        spark, schema, [{"assigned_to": name} for name in ("fast", "new", "slow")]
    )
    assert (
        collect_rows(
            FixTimeModel(store).train(new_df).predict(new_df), "predicted_days"
        )
        == [(None,)] * 3
    )
    train_rows = [
        {"assigned_to": name, "fix_days": days}
        for name, days in [("FAST", 0), ("x", 10), ("SLOW", 90)] * 50
    ]
    FixTimeModel(store).train(table(spark, schema, train_rows))
    days = dict(
        collect_rows(
            FixTimeModel(Store(spark, store.root)).predict(new_df),
            "assigned_to",
            "predicted_days",
        )
    )
    assert 0 <= days["fast"] < days["new"] < days["slow"] <= 90 and days[
        "new"
    ] == pytest.approx(10)


def test_clusters_do_not_depend_on_partitioning(spark, data_root):
    findings_df = read_table(spark, str(data_root / "sf0.001"), "prod_findings")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        repartitioned_result = collect_rows(
            cluster_hosts(findings_df.repartition(7)).hosts
        )
    assert repartitioned_result == collect_rows(cluster_hosts(findings_df).hosts)


def test_fewer_distinct_profiles_than_k_yields_one_cluster_per_profile(spark):
    categories_by_host = {9: "abb", 4: "aABBbb", 5: "c", 2: "cc"}
    rows = [
        (host, category)
        for host, categories in categories_by_host.items()
        for category in categories
    ]
    hosts_df, centroids_df = cluster_hosts(table(spark, FINDINGS_SCHEMA, rows))
    assert collect_rows(hosts_df) == [
        (2, 2, 1, 0.0),
        (4, 6, 2, 0.0),
        (5, 1, 1, 0.0),
        (9, 3, 2, 0.0),
    ]
    assert collect_rows(centroids_df) == [
        (1, 2, "C", 1.0),
        (2, 2, "A", 1 / 3),
        (2, 2, "B", 2 / 3),
    ]


def test_clustering_supports_high_cardinality_categories(spark):
    findings_df = spark.range(120_000).selectExpr(
        "id % 2 AS object_map_id", "string(id) AS finding_category"
    )
    hosts_df, centroids_df = cluster_hosts(findings_df, k=2)
    assert collect_rows(hosts_df) == [(0, 60_000, 1, 0.0), (1, 60_000, 2, 0.0)]
    assert centroids_df.count() == 120_000


def test_empty_cluster_is_reseeded(spark, monkeypatch):
    original_draw = host_clusters._drawn
    duplicate_ids = [3, 1]

    def draw_duplicate_profiles_first(df, salt):
        return (
            df.filter(df.object_map_id == duplicate_ids.pop()).first()
            if duplicate_ids
            else original_draw(df, salt)
        )

    monkeypatch.setattr(host_clusters, "_drawn", draw_duplicate_profiles_first)
    findings_df = table(spark, FINDINGS_SCHEMA, [(1, "a"), (2, "b"), (3, "a")])
    assert collect_rows(cluster_hosts(findings_df, k=2).hosts) == [
        (1, 1, 1, 0.0),
        (2, 1, 2, 0.0),
        (3, 1, 1, 0.0),
    ]


@pytest.mark.parametrize("common_categories", [2, 64])
def test_rare_and_common_categories_are_weighted_equally(spark, common_categories):
    names = [None, "A", "B", "C", "D"]
    counts = np.array(
        [
            [0, 3, 1, 0, 0],
            [0, 2, 1, 0, 0],
            [1, 1, 1, 7, 0],
            [0, 1, 1, 6, 1],
            [2, 5, 2, 0, 0],
        ]
    )
    rows = [
        (host, name)
        for host, row in enumerate(counts)
        for name, count in zip(names, row)
        for _ in range(count)
    ]
    hosts_df, centroids_df = cluster_hosts(
        table(spark, FINDINGS_SCHEMA, rows), k=2, common_categories=common_categories
    )

    profiles = counts / counts.sum(axis=1, keepdims=True)
    clusters = np.array([1, 1, 2, 2, 1])
    means = {cluster: profiles[clusters == cluster].mean(axis=0) for cluster in (1, 2)}
    distances = [
        np.linalg.norm(profile - means[cluster])
        for profile, cluster in zip(profiles, clusters)
    ]
    assert_same_rows(
        collect_rows(hosts_df), zip(range(5), counts.sum(axis=1), clusters, distances)
    )
    shares = [
        (cluster, name or "", share)
        for cluster in means
        for name, share in zip(names, means[cluster])
        if share
    ]
    assert_same_rows(
        collect_rows(centroids_df, "cluster_no", "category", "share"), shares
    )


def test_clustering_common_categories_has_bounded_job_count(spark, data_root):
    findings_df = read_table(spark, str(data_root / "sf0.001"), "prod_findings")
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "clustering")
    try:
        cluster_hosts(findings_df)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("clustering")) <= 40
