"""Diffs and trends across dated report snapshots."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from fixledger.operators import trends
from fixledger.operators.columns import select_like
from fixledger.plans.history import ISSUE_KEY, ReportHistory
from fixledger.queries.defaults import output_store
from fixledger.session import materialize
from fixledger.sources.tables import read_table

REPEATED_KEYS = "history.repeated_keys"
AGAINST_BASELINE = "history.against_baseline"
BACKLOG_TRENDS = {
    "polynomial_fit": trends.Curve(order=2),
    "logarithmic_fit": trends.LOGARITHMIC,
    "exponential_fit": trends.EXPONENTIAL,
    "power_fit": trends.POWER,
    "moving_average": trends.MovingAverage(period=2),
}


def _history(spark: SparkSession, data_dir: str) -> ReportHistory:
    return ReportHistory(read_table(spark, data_dir, "report_snapshots"))


def snapshot_merge_diff(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("risk_level", "fixed", "assigned_to", "end_date"),
    out: str | None = None,
) -> DataFrame:
    """Diff consecutive snapshots using the first row per issue, and save duplicate key counts to the store."""
    history = _history(spark, data_dir)
    output_store(spark, out).replace(REPEATED_KEYS, history.repeated_keys())
    value_cols = [f"{side}_{name}" for side in ("old", "new") for name in columns]
    return history.issue_changes(columns).select(
        "new_date", *ISSUE_KEY, "old_date", "diff_status", *value_cols
    )


def snapshot_merge_many(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("risk_level", "fixed", "assigned_to"),
    out: str | None = None,
) -> DataFrame:
    """Diff each later snapshot against the first, and save the wide format (one row per issue) to the store."""
    history = _history(spark, data_dir)
    wide_diff = output_store(spark, out).replace(
        AGAINST_BASELINE, history.against_baseline(columns)
    )
    return history.by_later_export(wide_diff, columns)


def snapshot_cell_diff(
    spark: SparkSession,
    data_dir: str,
    include: Sequence[str] = ("risk*", "fixed", "assigned*", "exception*", "*_date"),
    exclude: Sequence[str] = ("snapshot*",),
) -> DataFrame:
    """Return a cell-level change log between consecutive snapshots, for columns selected by wildcard."""
    history = _history(spark, data_dir)
    columns = (
        select_like(history.rows, include, exclude, key=ISSUE_KEY)
        .drop(*ISSUE_KEY)
        .columns
    )
    changes = history.cell_changes(columns)
    return changes.select(
        "new_date", *ISSUE_KEY, "column_name", "old_date", "old_value", "new_value"
    )


def snapshot_compare_rows(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = (
        "normalized_object",
        "finding_name",
        "finding_category",
        "risk_level",
        "fixed",
    ),
) -> DataFrame:
    """Compare consecutive snapshots as multisets of rows, without a key."""
    changes = _history(spark, data_dir).row_changes(columns)
    return changes.select(
        "new_date", "old_row_id", "new_row_id", "old_date", "side", *columns
    )


def rank_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how renumbering between snapshots would attach tracking data to the wrong issues."""
    return _history(spark, data_dir).rank_drift()


def issue_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each issue first appeared, was fixed, reopened, disappeared and reappeared."""
    return _history(spark, data_dir).issue_lifecycle()


def backlog_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each host's open issue count to identify growing backlogs."""
    return _history(spark, data_dir).backlog_trend()


def backlog_trend_curves(
    spark: SparkSession,
    data_dir: str,
    kinds: Mapping[str, trends.Curve | trends.MovingAverage] = BACKLOG_TRENDS,
) -> DataFrame:
    """Return each host's open issue count per snapshot, with the fitted value of each trend in ``kinds``."""
    series = materialize(_history(spark, data_dir).open_issue_series(), "open-issues")
    return trends.with_trends(
        series, ["object_map_id"], "point_no", "open_issues", kinds
    )
