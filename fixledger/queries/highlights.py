"""Flags and computed columns for highlighting report rows."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year

from fixledger.functions.dates import days_between
from fixledger.functions.text import is_blank, matches_wildcard
from fixledger.operators import columns, flags
from fixledger.operators.flags import TopBottomRule, FlagRule
from fixledger.operators.issues import is_fixed, get_issues
from fixledger.plans.dashboard import deadline_days
from fixledger.queries.defaults import PERIOD_END
from fixledger.sources.tables import read_table


def _read_production(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prod_findings")


def _read_fix_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        get_issues(_read_production(spark, data_dir))
        .select("finding_object_id", "fix_days")
        .dropna()
    )


def standard_flags() -> list[FlagRule]:
    """Return the default highlighting rules. Fixed and waived rows need no action, so they skip later rules."""
    return [
        FlagRule("bad_dates", days_between("start_date", "end_date") < 0),
        FlagRule("done", is_fixed(), stops=True),
        FlagRule("waived", ~is_blank("exception"), stops=True),
        FlagRule("top_rank", col("priority_rank").between(1, 100)),
        FlagRule("unassigned", is_blank("assigned_to")),
        FlagRule("urgent", matches_wildcard("notes", "*urgent*")),
        FlagRule("login", matches_wildcard("finding_name", "login*")),
        FlagRule("missing", matches_wildcard("finding_name", "*missing")),
        FlagRule("old", year("start_date") < PERIOD_END.year),
    ]


def deadline_formulas(as_of: date) -> dict[str, Column | str]:
    """Return expressions comparing each finding's age, at its end date or else ``as_of``, to its severity deadline."""
    return {
        "as_of": lit(as_of),
        "allowed_days": deadline_days(),
        "due_on": "date_add(date(start_date), allowed_days)",
        "age_days": "datediff(coalesce(date(end_date), as_of), date(start_date))",
        "time_used": "age_days / allowed_days",
        "is_late": "age_days > allowed_days",
    }


def flag_rows(
    spark: SparkSession, data_dir: str, rules: Sequence[FlagRule] | None = None
) -> DataFrame:
    """Flag production rows by applying ``rules`` in order (default: ``standard_flags``)."""
    flagged = flags.flag_rows(
        _read_production(spark, data_dir), rules or standard_flags()
    )
    return flagged.select("prod_finding_id", "flags", "first_flag")


def computed_columns(
    spark: SparkSession,
    data_dir: str,
    formulas: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Compute literal and derived columns for production findings (default: ``deadline_formulas``)."""
    formulas = formulas or deadline_formulas(PERIOD_END)
    return columns.with_computed_columns(
        _read_production(spark, data_dir), formulas
    ).select("prod_finding_id", *formulas)


def flag_date_periods(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 12, 17)
) -> DataFrame:
    """Flag findings by end date period (today, this week, last month, etc.) relative to ``as_of``."""
    end_dates = _read_production(spark, data_dir).select(
        "prod_finding_id", col("end_date").cast("date").alias("end_day")
    )
    return flags.flag_date_periods(end_dates, "end_day", as_of)


def flag_vs_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag issues whose time to fix is above or below the mean, or beyond one or two standard deviations."""
    flagged = flags.flag_vs_average(
        _read_fix_times(spark, data_dir), "fix_days", beyond_one_sd=1, beyond_two_sd=2
    )
    return flagged.withColumnsRenamed({"mean": "mean_days", "sd": "sd_days"})


def flag_top_bottom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the top and bottom 10 and 10% of issues by time to fix, including ties."""
    return flags.flag_top_bottom(
        _read_fix_times(spark, data_dir),
        "fix_days",
        top_ten=TopBottomRule(10),
        bottom_ten=TopBottomRule(10, largest=False),
        top_tenth=TopBottomRule(10, percent=True),
        bottom_tenth=TopBottomRule(10, largest=False, percent=True),
    )


def scale_bands(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Min-max scale each open issue's age for a data bar, and bin it into three, four and five bands."""
    backlog = get_issues(_read_production(spark, data_dir)).filter("is_open")
    ages = backlog.select(
        "finding_object_id", days_between("start_date", lit(as_of)).alias("age_days")
    ).dropna()
    return flags.add_scale_bands(ages, "age_days", (3, 4, 5)).withColumn(
        "band_5_reversed", 6 - col("band_5")
    )
