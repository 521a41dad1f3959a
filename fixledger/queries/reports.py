"""Summary reports on production findings for dashboards, team leads and auditors."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    lit,
    try_divide,
    when,
    year,
)

from fixledger.functions.text import is_one_of, matches_wildcard, position_among
from fixledger.operators import summaries
from fixledger.operators.issues import get_issues, report_view, with_progress_columns
from fixledger.operators.keys import lookup_first
from fixledger.plans import dashboard, work_times
from fixledger.queries.defaults import HOME_DOMAIN, PERIOD_END, PERIOD_START
from fixledger.schemas import SEVERITIES
from fixledger.sources.tables import read_table


def _read_production(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prod_findings")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the remediation dashboard's twelve measures from the report view, overall and by seven dimensions."""
    return dashboard.build_dashboard(report_view(_read_production(spark, data_dir)))


def deadline_panels(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Count fixed, waived, started, waiting and overdue issues on ``as_of``, overall and by eight dimensions."""
    return dashboard.deadline_panels(_read_production(spark, data_dir), as_of)


def remediation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total, fixed, open and waived issues and mean days to fix by severity, host, category and assignee."""
    return dashboard.remediation_summary(_read_production(spark, data_dir))


def fix_time_survival(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Compute the survival curve (share of issues unfinished after N days) and median time to fix per severity."""
    return work_times.fix_time_survival(
        get_issues(_read_production(spark, data_dir)), as_of
    ).drop("standard_error")


def map_groups_work_periods(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Find contiguous remediation periods using a Python function called from SQL for each host."""
    return work_times.work_periods(get_issues(_read_production(spark, data_dir)), as_of)


def backlog_burndown(
    spark: SparkSession,
    data_dir: str,
    first_day: date = PERIOD_START,
    last_day: date = PERIOD_END,
) -> DataFrame:
    """Count started, finished and in-progress issues by day and severity."""
    return dashboard.backlog_burndown(
        _read_production(spark, data_dir), first_day, last_day
    )


def assignee_work_queue(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Return each assignee's ten most urgent open issues, excluding waived issues."""
    return dashboard.assignee_work_queue(_read_production(spark, data_dir), as_of)


def exception_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count waived issues by exception type and severity, including how many lack notes or proof."""
    return dashboard.exception_register(_read_production(spark, data_dir))


def top_open_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 findings that are open on the most hosts."""
    return dashboard.top_open_findings(_read_production(spark, data_dir))


def approx_fix_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper percentiles of days to fix, per severity and overall."""
    return dashboard.fix_time_percentiles(_read_production(spark, data_dir))


def host_change_groups(
    spark: SparkSession, data_dir: str, domain_suffix: str = HOME_DOMAIN
) -> DataFrame:
    """Find the connected components of hosts linked by shared Critical findings."""
    raw, object_map = (
        read_table(spark, data_dir, name) for name in ("raw_findings", "object_map")
    )
    return dashboard.host_change_groups(raw, object_map, domain_suffix)


def lookup_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich production findings with impact, urgency and ease from the first raw finding with the same name."""
    matched_id = col("raw_finding_id").alias("matched_raw_finding_id")
    raw = read_table(spark, data_dir, "raw_findings")
    lookup = raw.select(
        "issue_name", matched_id, "impact", "urgency", "ease_of_implementation"
    )
    findings = _read_production(spark, data_dir).select(
        "prod_finding_id", "finding_name"
    )
    return lookup_first(
        findings, "finding_name", lookup, "issue_name", ["matched_raw_finding_id"]
    )


def pivot_host_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot open issue counts to one row per host and one column per severity."""
    levels = [*(severity.lower() for severity in SEVERITIES), "other_level"]
    level_index = coalesce(position_among("risk_level", SEVERITIES), lit(len(levels)))
    issues = get_issues(
        _read_production(spark, data_dir).withColumn("place", level_index)
    ).filter("is_open")
    pivoted = summaries.pivot_table(
        issues, ["object_map_id"], element_at(lit(levels), col("place")), levels
    )
    hosts = read_table(spark, data_dir, "object_map").select(
        "object_map_id", col("object_name").alias("host")
    )
    row_total = sum(map(col, levels)).alias("row_total")
    return pivoted.join(hosts, "object_map_id", "left").select(
        "object_map_id", "host", *levels, row_total
    )


def pivot_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot row counts, issue counts and mean days to fix by category and severity, with row, column and grand totals."""
    measures = {
        "finding_rows": count("*"),
        "issues": count_distinct("finding_object_id"),
        "mean_fix_days": avg("fix_days"),
    }
    return summaries.pivot_totals(
        with_progress_columns(_read_production(spark, data_dir)),
        "category",
        "severity",
        measures,
    )


def fixes_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate finished issues by severity and by the year, quarter and month of their end date."""
    date_parts = {"end_year": "year", "end_quarter": "quarter", "end_month": "month"}
    measures = {
        "issues": count("*"),
        "hosts": count_distinct("object_map_id"),
        "mean_fix_days": avg("fix_days"),
    }
    issues = get_issues(_read_production(spark, data_dir))
    monthly_stats = summaries.group_by_date_parts(
        issues, "end_date", date_parts, ["severity"], measures
    )
    return monthly_stats.select(
        "end_year", "end_month", "severity", "end_quarter", *measures
    )


def fix_time_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of days from start to end per severity, with 30-day bins plus underflow and overflow."""
    measures = {"issues": count("*"), "total_days": F.sum("span_days")}
    issues = get_issues(_read_production(spark, data_dir))
    return summaries.group_by_bins(
        issues,
        "span_days",
        low=0,
        high=180,
        step=30,
        by=["severity"],
        measures=measures,
    )


def sum_by_assignee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the rows, rows with notes and days to fix per assignee, grouping unassigned rows under one label."""
    sum_cols = {
        "finding_rows": "finding_name",
        "noted_rows": "notes",
        "total_fix_days": "fix_days",
    }
    totals = summaries.group_sum(
        with_progress_columns(_read_production(spark, data_dir)),
        "assigned_to",
        sum_cols,
        "prod_finding_id",
    )
    return totals.withColumnRenamed("assigned_to", "assignee")


def host_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finding's days to fix, plus a subtotal row per host with all eleven statistics."""
    fix_days_stats = [name for name in summaries.STATISTICS if name != "count_filled"]
    measures = {
        "prod_finding_id": F.max("prod_finding_id"),
        "notes_count": summaries.statistic("count_filled", "notes"),
        **{
            f"days_{name}": summaries.statistic(name, "fix_days")
            for name in fix_days_stats
        },
    }
    findings = with_progress_columns(_read_production(spark, data_dir)).select(
        "prod_finding_id", "object_map_id", "fix_days", "notes"
    )
    return summaries.add_subtotals(findings, ["object_map_id"], measures).drop("notes")


def host_scorecard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scorecard with one row per host and a grand total row."""
    host_stats = (
        get_issues(_read_production(spark, data_dir))
        .groupBy("object_map_id")
        .agg(
            count("*").alias("issues"),
            count_if("is_open").alias("open_issues"),
            F.min(when(col("is_open"), col("priority_rank"))).alias("best_open_rank"),
            F.max("end_date").cast("date").alias("last_end_date"),
        )
    )
    totals = {name: coalesce(F.sum(name), lit(0)) for name in ("issues", "open_issues")}
    totals |= {
        "best_open_rank": F.min("best_open_rank"),
        "last_end_date": F.max("last_end_date"),
    }
    return summaries.add_totals_row(host_stats, totals, "host").withColumn(
        "open_share", try_divide("open_issues", "issues")
    )


def conditional_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conditional counts and sums per category.

    Covers critical findings, backup findings and fixes that took over 30 days. The ``criteria_*`` columns cover
    findings that are either critical and started in 2025 or later, or high severity and low effort.
    """
    is_critical = col("severity") == "CRITICAL"
    is_quick_win = (col("severity") == "HIGH") & is_one_of("level_of_effort", ["Low"])
    meets_criteria = (is_critical & (year("start_date") >= 2025)) | is_quick_win
    by_category = with_progress_columns(_read_production(spark, data_dir)).groupBy(
        "category"
    )
    return by_category.agg(
        count_if(is_critical).alias("critical_rows"),
        count_if(matches_wildcard("finding_name", "*backup*")).alias("backup_rows"),
        summaries.sum_if("fix_days", col("fix_days") > 30).alias("slow_fix_days"),
        count_if(meets_criteria).alias("criteria_rows"),
        summaries.sum_if("fix_days", meets_criteria).alias("criteria_fix_days"),
    )


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of the open backlog. An issue counts once in each of its categories."""
    backlog = (
        with_progress_columns(_read_production(spark, data_dir))
        .filter("is_open")
        .dropna(subset="finding_object_id")
    )
    category_counts = backlog.groupBy("category").agg(
        count_distinct("finding_object_id").alias("open_issues")
    )
    return summaries.add_share_of_total(category_counts, "open_issues", "backlog_share")
