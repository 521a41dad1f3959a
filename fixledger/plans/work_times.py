"""Time-to-fix and work period analysis at day granularity, including open issues."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, datediff, explode, least, lit

from fixledger.operators.survival import survival_quantile, survival_curves
from fixledger.operators.table_functions import register_table_function

ALL_SEVERITIES = "all"

_PERIOD_SCHEMA = "object_map_id long, period_no int, first_day int, last_day int, issues long, peak_issues long"
# Pre-aggregate starts and ends by day, so even a heavily skewed host sends its task only one row per day.
_WORK_PERIODS_SQL = """
    WITH days AS (
        SELECT object_map_id, unix_date(day) AS day, count_if(side = 0) AS started, count_if(side = 1) AS ended
        FROM {spans} LATERAL VIEW posexplode(array(first_day, last_day)) AS side, day
        GROUP BY ALL
    )
    SELECT object_map_id, period_no, date_from_unix_date(first_day) AS period_start,
           date_from_unix_date(last_day) AS period_end, issues, peak_issues
    FROM unbroken_periods(TABLE(days) PARTITION BY object_map_id ORDER BY day)
"""


def fix_time_survival(issues: DataFrame, as_of: date) -> DataFrame:
    """Compute time-to-fix survival curves and ``median_days``, per severity and overall.

    Includes issues that started by ``as_of`` and do not end before they start. Issues still open at ``as_of`` are
    right-censored at their elapsed duration; excluding them would underestimate the time to fix.
    """
    start = col("start_date").cast("date")
    end = col("end_date").cast("date")
    cutoff = lit(as_of)
    durations = issues.withColumns(
        {
            "duration_days": datediff(least(end, cutoff), start),
            "is_finished": end <= cutoff,
        }
    )
    durations = durations.filter(col("duration_days") >= 0)
    durations = durations.withColumn(
        "severity", explode(array("severity", lit(ALL_SEVERITIES)))
    )
    curves = survival_curves(
        durations, ["severity"], "duration_days", col("is_finished")
    )
    return curves.withColumn(
        "median_days", survival_quantile(0.5, ["severity"], "duration_days")
    )


def work_periods(issues: DataFrame, as_of: date) -> DataFrame:
    """Merge each host's overlapping or adjacent issue intervals into contiguous periods, numbered by date.

    Each period has its total ``issues`` and the maximum active on one day, ``peak_issues``. A missing end date
    defaults to ``as_of``. Issues that have no start date, or would end before they start, are excluded.
    """
    last_day = coalesce(col("end_date").cast("date"), lit(as_of)).alias("last_day")
    intervals = issues.select(
        "object_map_id", col("start_date").cast("date").alias("first_day"), last_day
    )
    register_table_function(
        issues.sparkSession,
        "unbroken_periods",
        _find_contiguous_periods,
        _PERIOD_SCHEMA,
    )
    return issues.sparkSession.sql(
        _WORK_PERIODS_SQL, spans=intervals.filter("first_day <= last_day")
    )


def _find_contiguous_periods(days: Iterator[dict]) -> Iterator[dict]:
    period, active_issues = {"period_no": 0}, 0
    for row in days:
        if (
            not period["period_no"]
            or not active_issues
            and row["day"] > period["last_day"] + 1
        ):
            if period["period_no"]:
                yield period
            initial_fields = {
                "object_map_id": row["object_map_id"],
                "first_day": row["day"],
            }
            period = {
                **initial_fields,
                "period_no": period["period_no"] + 1,
                "issues": 0,
                "peak_issues": 0,
            }
        active_issues += row["started"]
        period["last_day"] = row["day"]
        period["issues"] += row["started"]
        period["peak_issues"] = max(period["peak_issues"], active_issues)
        active_issues -= row["ended"]
    yield period
