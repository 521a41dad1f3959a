"""Test that skewed keys are split across tasks without changing results, and plans avoid extra scans and shuffles."""

import io
import random
import re
from contextlib import redirect_stdout
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, spark_partition_id, when

from fixledger.operators import sequences, staging
from fixledger.operators.graph import connected_components
from fixledger.operators.host_audits import approx_hosts_per_issue
from fixledger.operators.keys import join_lookup
from fixledger.operators.ordering import sort_rows
from fixledger.plans import steps
from fixledger.queries import sql
from fixledger.queries.catalog import all_queries
from fixledger.schemas import FINDING_COLUMNS
from fixledger.session import session_settings
from fixledger.sources.files import read_files
from fixledger.streaming.ingest import FileIngest, watch_csv_folder
from tests.awkward_data import write_data_folder
from tests.support import assert_same_rows, connect_duckdb, collect_rows, table

# Disable automatic broadcast joins and partition coalescing so small inputs get the same plans as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def explain_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def hot_folder(tmp_path_factory) -> str:
    """Write a dataset skewed to one assessment or value, with runs of blank and equal values longer than a block."""
    rng = random.Random(7)
    size = 4 << sequences.BLOCK_BITS
    ids = sorted(
        {
            *range(-size // 2, size // 2),
            *(rng.randrange(-(2**62), 2**62) for _ in range(500)),
        }
    )
    raw_rows = [
        {
            "raw_finding_id": id,
            "assessment_id": rng.choice([None] * 8 + [1, 2]),
            "category": str(id) if id % 40_000 == 9 else "",
            "severity": rng.choice(["High", "HIGH", "Low", None]) if id > 0 else "Low",
            "notes": str(id),
        }
        for id in ids
    ]
    shared_fields = {
        "finding_name": "same",
        "finding_category": "same",
        "risk_level": "Low",
        "object_map_id": 1,
    }
    snapshots = [
        {
            "snapshot_row_id": id,
            "snapshot_date": date(2025, rng.choice([1, 2]), 1),
            **shared_fields,
        }
        for id in ids
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("hot"),
        {"raw_findings": raw_rows, "report_snapshots": snapshots},
    )


@pytest.mark.parametrize(
    "name",
    [
        "forward_fill_findings",
        "severity_run_subtotals",
        "consolidate_multiline",
        "snapshot_compare_rows",
    ],
)
def test_multi_block_groups_match_sql_reference(spark, hot_folder, name):
    with session_settings(spark, LARGE_DATA_CONF):
        rows = collect_rows(all_queries()[name](spark, hot_folder))
    assert_same_rows(
        rows, connect_duckdb(hot_folder).sql(sql.render_statement(name)).fetchall()
    )


def test_assign_ids_splits_skewed_group_across_partitions(spark):
    df = spark.range(300_000).withColumn("group", when(col("id") % 3 == 0, col("id")))
    with session_settings(spark, LARGE_DATA_CONF):
        skewed_df = sequences.assign_ids(df, "number", ["id"], ["group"]).filter(
            "group IS NULL"
        )
        stats_df = skewed_df.groupBy(spark_partition_id()).agg(
            count("*"), expr("count_if(number <> id - id div 3)")
        )
        _, partition_sizes, mismatch_counts = zip(*stats_df.collect())
    assert (
        sum(partition_sizes) == 200_000
        and max(partition_sizes) < 70_000
        and not any(mismatch_counts)
    )


def test_sort_positions_do_not_depend_on_partitioning(spark):
    df = spark.range(5_000).withColumn("key", (col("id") % 3).cast("string"))
    expected = [
        (id, position)
        for position, id in enumerate(
            sorted(range(5_000), key=lambda id: (id % 3, -id)), 1
        )
    ]
    with session_settings(spark, LARGE_DATA_CONF):
        for num_partitions in (1, 13):
            sorted_df = sort_rows(
                df.repartition(num_partitions), ["key", desc("id")], "place"
            )
            assert collect_rows(sorted_df, "id", "place") == sorted(expected)


def test_host_estimates_do_not_depend_on_partitioning_or_duplicates(spark):
    raw_df = spark.range(20_000, numPartitions=1).selectExpr(
        "'Weak' AS issue_name", "'SQL' || id AS affected_targets"
    )
    [(_, _, estimate)] = collect_rows(approx_hosts_per_issue(raw_df))
    [(_, _, estimate_with_duplicates)] = collect_rows(
        approx_hosts_per_issue(raw_df.union(raw_df).repartition(5))
    )
    assert estimate == estimate_with_duplicates == pytest.approx(20_000, rel=0.03)


def test_join_to_own_aggregate_uses_skew_join(spark):
    df = spark.range(200_000).withColumn(
        "key", when(col("id") % 10 == 0, col("id")).otherwise(1)
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, LARGE_DATA_CONF | skew_join_conf):
        joined_df = join_lookup(df, df.groupBy("key").count(), ["key"]).agg(
            F.max("count"), F.max("id")
        )
        assert tuple(joined_df.collect()[0]) == (180_000, 199_999)
        assert "skew=true" in explain_plan(joined_df)


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    nodes = random.Random(3).sample(range(-5_000, 5_000), 3_000)
    chain = nodes[:1_500]
    star = nodes[1_500:2_900]
    pairs = list(zip(nodes[2_900::2], nodes[2_901::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *pairs,
        (9_999, 9_999),
        (None, 1),
    ]
    expected = [
        (node, min(group))
        for group in (chain, star, *pairs)
        for node in group
        if node != min(group)
    ]
    with session_settings(spark, LARGE_DATA_CONF):
        assert collect_rows(
            connected_components(table(spark, "a long, b long", edges), "a", "b")
        ) == sorted(expected)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("discover_hosts", {"raw_finding_id", "affected_targets"}),
        (
            "fix_time_bins",
            {
                "prod_finding_id",
                "finding_object_id",
                "risk_level",
                "start_date",
                "end_date",
            },
        ),
        (
            "flag_vs_average",
            {"prod_finding_id", "finding_object_id", "start_date", "end_date"},
        ),
        ("backlog_trend", {"snapshot_date", "object_map_id", "finding_name", "fixed"}),
    ],
)
def test_plans_prune_columns_and_avoid_cross_joins_and_python_udfs(
    spark, data_dir, name, columns
):
    plan = explain_plan(all_queries()[name](spark, data_dir))
    assert (
        set(
            re.findall(
                r"(\w+):", ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
            )
        )
        == columns
    )
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", plan)


def test_staging_validates_names_per_host_without_shuffling_findings(spark):
    raw_df = spark.range(9).selectExpr(
        "id AS raw_finding_id", *(f"string(id) AS {name}" for name in FINDING_COLUMNS)
    )
    hosts_df = spark.range(9).selectExpr(
        "id AS object_map_id", "string(id) AS object_name"
    )
    plan = explain_plan(
        staging.filter_staged_pairs(
            staging.build_target_category_pairs(raw_df, hosts_df, ".corp.example")
        )
    )
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert not re.search(r"Condition : .*RLIKE", plan)


def shuffled_columns(df) -> set[str]:
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", explain_plan(df)
    )
    return set(re.findall(r"(\w+)#", ", ".join(exchange_inputs)))


def test_file_contents_and_target_text_are_not_shuffled(
    spark, store, data_dir, tmp_path, monkeypatch
):
    def capture_shuffles(writer, *args, **kwargs):
        shuffled.update(shuffled_columns(writer._df))
        original_write(writer, *args, **kwargs)

    shuffled, original_write = set(), DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_shuffles)
    monkeypatch.setattr("fixledger.sources.tables._MIN_SPLIT_BYTES", 0)
    (input_dir := tmp_path / "inbox").mkdir()
    (input_dir / "1_a.csv").write_text("Category\nOps")
    with session_settings(spark, LARGE_DATA_CONF):
        shuffled |= shuffled_columns(all_queries()["flag_duplicates"](spark, data_dir))
        assert "_digest" in shuffled and not shuffled & {
            "affected_targets",
            "issue_name",
        }
        steps.load_csv_files(store, read_files(spark, str(input_dir)))
        job = FileIngest(store, table(spark, "server_name string", [("SQL01",)]))
        job.start(watch_csv_folder(spark, str(input_dir))).awaitTermination()
        shuffled |= shuffled_columns(all_queries()["sheets_to_csv"](spark, data_dir))
    assert "file_path" in shuffled and not shuffled & {
        "content",
        "file_bytes",
        "text",
        "record_texts",
    }


def test_only_ranking_shuffles_staged_rows_between_staging_and_production(
    spark, store, monkeypatch
):
    def capture_shuffles(writer, *args, **kwargs):
        shuffles.extend(
            re.findall(
                r"Exchange\nInput .*impacted_objects.*\nArguments: (.*)",
                explain_plan(writer._df),
            )
        )
        original_write(writer, *args, **kwargs)

    shuffles = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_shuffles)
    column_exprs = [
        "'A;B' AS category",
        "'Low' AS severity",
        "'Weak' AS issue_name",
        "'SQL' || id % 4 AS affected_targets",
    ]
    raw_df = spark.range(40).selectExpr("id * 5000 AS raw_finding_id", *column_exprs)
    hosts_df = spark.range(3).selectExpr(
        "id AS object_map_id", "'SQL' || id AS object_name"
    )
    staged_df = steps.stage(store, raw_df, hosts_df, None).rows
    assert not shuffles
    published_df = steps.publish(
        store, steps.rank(store, staged_df).rows, hosts_df
    ).rows
    assert len(shuffles) == 1 and "stg_finding_id" in shuffles[0]
    expected = [
        (id * 5000, category, id % 4 + 1)
        for id in range(40)
        if id % 4 < 3
        for category in "AB"
    ]
    assert collect_rows(
        published_df,
        "prod_finding_id",
        "raw_finding_id",
        "finding_category",
        "priority_rank",
    ) == [(finding_id, *row) for finding_id, row in enumerate(expected, 1)]


@pytest.mark.parametrize("findings", [0, 3])
def test_staging_reports_counts_when_output_is_empty(spark, store, findings):
    column_exprs = (f"string(id) AS {name}" for name in FINDING_COLUMNS)
    raw_df = store.replace(
        "raw.input",
        spark.range(findings).selectExpr("id AS raw_finding_id", *column_exprs),
    )
    hosts_df = table(spark, "object_map_id long, object_name string", [(1, "Unknown")])
    zero_counts = {"linked": 0, "duplicates_removed": 0, "staged": 0}
    assert steps.stage(store, raw_df, hosts_df, None).counts == {
        "exploded": findings,
        "rejected": findings,
        **zero_counts,
    }


def test_work_queue_limit_is_applied_before_shuffle(spark, data_dir):
    assert "10, Partial" in explain_plan(
        all_queries()["assignee_work_queue"](spark, data_dir)
    )
