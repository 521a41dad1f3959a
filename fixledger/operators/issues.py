"""Reporting views of the production table, where one issue can span several rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trim, when

from fixledger.functions.dates import days_between
from fixledger.functions.text import upper, value_or_default
from fixledger.operators.keys import dedup_first
from fixledger.operators.summaries import MISSING_LABEL
from fixledger.schemas import REPORT


def report_columns() -> list[str]:
    """Return the report view's SQL select list, omitting row ids and audit columns and casting timestamps to dates."""
    return [
        (
            f"CAST({column.name} AS DATE) AS {column.name}"
            if column.dataType.typeName() == "date"
            else column.name
        )
        for column in REPORT
    ]


def report_view(production: DataFrame) -> DataFrame:
    """Project the production table to the report schema used by dashboards."""
    return production.selectExpr(*report_columns())


def is_fixed() -> Column:
    """Return whether the ``fixed`` flag is Y, ignoring case. A null flag means open."""
    return upper("fixed").eqNullSafe("Y")


def with_progress_columns(production: DataFrame) -> DataFrame:
    """Add the derived columns shared by reports. Spark prunes those that a report does not use.

    ``span_days`` is the number of days from start to end; ``fix_days`` is the same, but null when negative.
    ``severity``, ``category`` and ``assignee`` are upper-cased grouping keys.
    """
    span_days = days_between("start_date", "end_date")
    return production.withColumns(
        {
            "is_open": ~is_fixed(),
            "span_days": span_days,
            "fix_days": when(span_days >= 0, span_days),
            "severity": upper("risk_level"),
            "category": upper("finding_category"),
            "assignee": value_or_default(upper(trim("assigned_to")), MISSING_LABEL),
        }
    )


def get_issues(production: DataFrame) -> DataFrame:
    """Deduplicate to the first row per non-null ``finding_object_id``, with progress columns added."""
    issue_rows = with_progress_columns(production).filter(
        col("finding_object_id").isNotNull()
    )
    return dedup_first(issue_rows, ["finding_object_id"], ["prod_finding_id"])
