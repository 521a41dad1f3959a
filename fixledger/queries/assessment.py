"""Queries that run the assessment pipeline end to end or one step at a time."""

import logging
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from fixledger import schemas
from fixledger.errors import InputRejectedError, PublishRejectedError
from fixledger.functions.expressions import quoted, sql_string_literal
from fixledger.operators import staging, tracking
from fixledger.operators.object_map import get_unknown_and_max_ids, seed_unknown
from fixledger.plans import layers, report, steps
from fixledger.plans.run import STEP_TABLES, STEPS, AssessmentRun, run_assessment
from fixledger.queries.defaults import HOME_DOMAIN, output_store
from fixledger.session import create_small_df, work_folder
from fixledger.settings import SourceSettings
from fixledger.sources.inputs import (
    load_allowlist,
    load_tracking_feed,
    load_workbook_files,
)
from fixledger.sources.tables import read_table, table_path
from fixledger.sources.workbooks import SheetLayout

log = logging.getLogger(__name__)


def _build_settings(
    spark: SparkSession, data_dir: str, domain_suffix: str, out: str | None
) -> SourceSettings:
    return SourceSettings(
        store=out or work_folder(spark, "store"),
        workbooks=table_path(data_dir, "workbooks"),
        allowlist=table_path(data_dir, "allowlist"),
        tracking=table_path(data_dir, "tracking_feed"),
        domain_suffix=domain_suffix,
    )


def _import_tables(store: layers.Layers, data_dir: str, *tables: str) -> None:
    """Populate the given store tables from their source tables in the data directory."""
    source_tables = {
        layers.RAW: "raw_findings",
        layers.STAGING: "staged_findings",
        layers.OBJECT_MAP: "object_map",
        layers.PRODUCTION: "prod_findings",
    }
    for table in tables:
        store.take_over(
            table,
            read_table(
                store.spark, data_dir, source_tables[table], spread=table == layers.RAW
            ),
        )


def findings_report(
    spark: SparkSession, data_dir: str, domain_suffix: str = HOME_DOMAIN
) -> DataFrame:
    """Build the ranked report from raw findings, the allow-list and tracking files, using a new object map."""
    raw = read_table(spark, data_dir, "raw_findings", spread=True)
    allowlist, feed = (
        read_table(spark, data_dir, name) for name in ("allowlist", "tracking_feed")
    )
    return report.findings_report(raw, allowlist, feed, domain_suffix=domain_suffix)


def assessment_full_run(
    spark: SparkSession,
    data_dir: str,
    domain_suffix: str = HOME_DOMAIN,
    out: str | None = None,
) -> DataFrame:
    """Run all seven steps, from the input workbooks and the existing object map to the published report."""
    settings = _build_settings(spark, data_dir, domain_suffix, out)
    _import_tables(output_store(spark, settings.store), data_dir, layers.OBJECT_MAP)
    return run_assessment(spark, settings)


def strict_full_run(
    spark: SparkSession,
    data_dir: str,
    domain_suffix: str = HOME_DOMAIN,
    out: str | None = None,
) -> DataFrame:
    """Run all seven steps in strict mode, withdrawing the rejected inputs and retrying after each rejection.

    Returns one row per attempt and step, with the outcome and the resulting counts for its table and the report view.
    """
    settings = replace(
        _build_settings(spark, data_dir, domain_suffix, out), strict=True
    )
    _import_tables(
        output_store(spark, settings.store),
        data_dir,
        layers.OBJECT_MAP,
        layers.PRODUCTION,
    )
    run = AssessmentRun.start(spark, settings)
    attempt = 1
    history = []
    while pending := run.pending():
        try:
            run.proceed(pending[0])
            outcome = "done", None, 0
        except InputRejectedError as error:
            outcome = "stopped", error.reason, error.count
        history.append(
            (
                attempt,
                STEPS.index(pending[0]) + 1,
                *outcome,
                *_read_step_counts(run.store, pending[0]),
            )
        )
        if outcome[0] == "stopped":
            run.withdraw_offenders()
            attempt += 1
    counts_schema = "offenders long, target_rows long, issues long, fixed_rows long, production_rows long"
    return create_small_df(
        spark,
        history,
        f"attempt int, step_no int, outcome string, reason string, {counts_schema}",
    )


def _read_step_counts(store: layers.Layers, step: str) -> tuple[int | None, ...]:
    """Count the rows in a step's table, its issues and fixed rows (None before ranking), and the report view's rows."""
    table = STEP_TABLES[step]
    is_ranked = STEPS.index(step) >= STEPS.index("rank")
    if not store.exists(table):
        return 0, None, None, store.report().count()
    df = steps.read_clean_csv(store) if table == layers.CLEAN_CSV else store.read(table)
    count_exprs = (
        ["count(DISTINCT finding_object_id)", "count_if(fixed = 'Y')"]
        if is_ranked
        else ["NULL", "NULL"]
    )
    return *df.selectExpr("count(*)", *count_exprs).first(), store.report().count()


def resume_stopped_run(
    spark: SparkSession,
    data_dir: str,
    stop_after: str = "rank",
    domain_suffix: str = HOME_DOMAIN,
    out: str | None = None,
) -> DataFrame:
    """Rebuild production from the raw table, stopping after ``stop_after`` and resuming from persisted state only."""
    settings = _build_settings(spark, data_dir, domain_suffix, out)
    _import_tables(
        output_store(spark, settings.store),
        data_dir,
        layers.RAW,
        layers.OBJECT_MAP,
        layers.PRODUCTION,
    )
    AssessmentRun.start(spark, settings, STEPS[STEPS.index("map") :]).proceed(
        stop_after
    )
    return AssessmentRun.latest(spark, settings).proceed()


def provision_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a migration in a new store: provision, import the data, provision again, then reset.

    Returns the type, column count and row counts before and after the reset for each catalog table and the view.
    """
    store = output_store(spark, None)
    sql_names = {
        name: store.sql_name(name) for name in (*layers.TABLES, layers.REPORT_VIEW)
    }

    def count_rows() -> dict[str, int]:
        tagged_dfs = (
            spark.table(sql_name).select(lit(name).alias("name"))
            for name, sql_name in sql_names.items()
        )
        return dict.fromkeys(sql_names, 0) | dict(
            reduce(DataFrame.union, tagged_dfs).groupBy("name").count().collect()
        )

    store.provision()
    _import_tables(store, data_dir, *layers.TABLES)
    store.provision()
    counts_before_reset = count_rows()
    store.provision(reset=True)
    counts_after_reset = count_rows()

    def describe_object(name: str) -> tuple:
        kind = (
            "view"
            if spark.catalog.getTable(sql_names[name]).tableType == "VIEW"
            else "table"
        )
        return (
            name,
            kind,
            len(spark.table(sql_names[name]).columns),
            counts_before_reset[name],
            counts_after_reset[name],
        )

    schema = "object_name string, object_kind string, column_count int, rows_kept long, rows_after_reset long"
    return create_small_df(spark, map(describe_object, sql_names), schema)


def clean_workbooks(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Step 1: write the trimmed findings of all valid workbooks as CSV, and return them."""
    files = load_workbook_files(spark, table_path(data_dir, "workbooks"))
    return steps.clean_workbooks(output_store(spark, out), files, SheetLayout()).rows


def load_raw_findings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Step 2: overwrite the raw table with the records of the CSV files."""
    files = read_table(spark, data_dir, "csv_files", spread=True)
    return steps.load_csv_files(output_store(spark, out), files).rows.drop(
        "raw_load_time"
    )


def append_raw_findings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Step 2 in append mode: add the CSV records to the existing raw findings, continuing the id sequence."""
    store = output_store(spark, out)
    _import_tables(store, data_dir, layers.RAW)
    files = read_table(spark, data_dir, "csv_files", spread=True)
    return steps.load_csv_files(store, files, append=True).rows.drop("raw_load_time")


def extend_object_map(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Step 3: register newly discovered allow-listed hosts, and return the object map with an ``is_new`` flag."""
    store = output_store(spark, out)
    _import_tables(store, data_dir, layers.OBJECT_MAP)
    last_id = store.read(layers.OBJECT_MAP).agg(F.max("object_map_id")).scalar()
    raw = read_table(spark, data_dir, "raw_findings", spread=True)
    extended_map = steps.extend_map(
        store, raw, load_allowlist(spark, table_path(data_dir, "allowlist"))
    ).rows
    is_new = col("object_map_id") > coalesce(last_id, lit(0))
    return extended_map.select(
        "object_map_id",
        "object_name",
        "object_type",
        "description",
        is_new.alias("is_new"),
    )


def stage_findings(
    spark: SparkSession,
    data_dir: str,
    domain_suffix: str = HOME_DOMAIN,
    out: str | None = None,
) -> DataFrame:
    """Step 4: build one staging row per raw finding, registered host and category."""
    raw = read_table(spark, data_dir, "raw_findings", spread=True)
    result = steps.stage(
        output_store(spark, out),
        raw,
        read_table(spark, data_dir, "object_map"),
        domain_suffix,
    )
    return result.rows.select(
        "stg_finding_id", "raw_finding_id", *staging.STAGED_VALUE_COLUMNS
    )


def stage_with_unknown_host(
    spark: SparkSession, data_dir: str, domain_suffix: str = HOME_DOMAIN
) -> DataFrame:
    """Build staging rows, mapping findings on valid but unregistered hosts to the Unknown host."""
    hosts = seed_unknown(read_table(spark, data_dir, "object_map"))
    unknown_id, _ = get_unknown_and_max_ids(hosts)
    raw = read_table(spark, data_dir, "raw_findings", spread=True)
    return staging.filter_staged_pairs(
        staging.build_target_category_pairs(raw, hosts, domain_suffix, unknown_id)
    ).select(
        "raw_finding_id",
        "object_map_id",
        "finding_category",
        "normalized_object",
        "is_fallback",
        "finding_name",
        "risk_level",
        "impacted_objects",
    )


def rank_issues(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Step 5: return each staged row with the recomputed priority rank of its issue."""
    ranked = steps.rank(
        output_store(spark, out), read_table(spark, data_dir, "staged_findings")
    ).rows
    issue_columns = ["normalized_object", "finding_name", "risk_level"]
    return ranked.select(
        "stg_finding_id", *issue_columns, "fixed", "priority_rank", "finding_object_id"
    )


def apply_tracking(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Step 6: merge the tracking files into staging, and return the result."""
    feed = load_tracking_feed(spark, table_path(data_dir, "tracking_feed"))
    tracked = steps.track(
        output_store(spark, out), read_table(spark, data_dir, "staged_findings"), feed
    ).rows
    return tracked.select(
        "stg_finding_id", "finding_object_id", "fixed", *schemas.TRACKING_COLUMNS
    )


def carry_tracking_forward(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Copy tracking values from the previous production table into staging, joining on host and finding name."""
    staged, production = (
        read_table(spark, data_dir, name)
        for name in ("staged_findings", "prod_findings")
    )
    updated = output_store(spark, out).replace(
        layers.STAGING, tracking.carry_tracking_forward(staged, production)
    )
    return updated.select(
        "stg_finding_id", "source_prod_finding_id", "fixed", *schemas.TRACKING_COLUMNS
    )


def publish_findings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Step 7: publish the valid staging rows, quarantine the rest, and return the production table."""
    store = output_store(spark, out)
    staged, object_map = (
        read_table(spark, data_dir, name) for name in ("staged_findings", "object_map")
    )
    published = steps.publish(store, staged, object_map).rows
    store.register()
    return published.drop(
        "prod_created_date", "prod_created_by", "prod_modified_date", "prod_modified_by"
    )


def publish_all_or_nothing(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Step 7 in strict mode: try to publish all of staging, then retry without the quarantined rows.

    Returns one row per attempt, with whether it succeeded and the resulting report view counts.
    """
    store = output_store(spark, out)
    _import_tables(store, data_dir, layers.PRODUCTION)
    store.register()
    staged, object_map = (
        read_table(spark, data_dir, name) for name in ("staged_findings", "object_map")
    )

    def try_publish(attempt: int, df: DataFrame) -> tuple:
        try:
            input_count, invalid_count = (
                steps.publish(store, df, object_map, strict=True).counts[
                    "published_rows"
                ],
                0,
            )
        except PublishRejectedError as error:
            log.warning(
                "attempt %d was refused: %s at %s",
                attempt,
                error,
                store.location(layers.QUARANTINE),
            )
            input_count, invalid_count = error.offered_rows, error.bad_rows
        report_counts = (
            store.report().agg(count("*"), count_distinct("finding_object_id")).first()
        )
        return attempt, input_count, invalid_count, invalid_count == 0, *report_counts

    first_attempt = try_publish(1, staged)
    second_attempt = try_publish(
        2, staged.join(store.read(layers.QUARANTINE), "stg_finding_id", "left_anti")
    )
    schema = "attempt int, offered_rows long, bad_rows long, published boolean"
    return create_small_df(
        spark,
        [first_attempt, second_attempt],
        f"{schema}, production_rows long, production_issues long",
    )


def report_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the dashboard view over the production table in ``data_dir``, and return its rows."""
    production_path = table_path(data_dir, "prod_findings")
    database = f"{layers.default_prefix(production_path)}reports"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_string_literal(work_folder(spark, 'views'))}"
    )
    layers.create_report_view(
        spark, f"{database}.vw_findings", f"parquet.{quoted(production_path)}"
    )
    return spark.table(f"{database}.vw_findings")
