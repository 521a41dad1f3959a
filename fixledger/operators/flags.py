"""Add flag columns to rows, similar to conditional formatting in a spreadsheet."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    count,
    datediff,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    log1p,
    month,
    posexplode,
    sha2,
    signum,
    stddev_samp,
    unhex,
    when,
    year,
)

from fixledger.functions.expressions import (
    alias_columns,
    first_matching_label,
    global_aggregates,
    non_null_array,
)
from fixledger.functions.text import empty_to_null, upper
from fixledger.operators.keys import join_lookup, with_group_aggregates
from fixledger.operators.sequences import add_prefix_sums
from fixledger.session import checkpoint, materialize


@dataclass(frozen=True, eq=False)
class FlagRule:
    """A rule that labels rows matching a condition. If ``stops`` is set, a match skips all later rules.

    Rules are evaluated in ascending ``priority``, with ties kept in input order.
    """

    name: str
    condition: Column
    stops: bool = False
    priority: int = 0


def flag_rows(df: DataFrame, rules: Iterable[FlagRule]) -> DataFrame:
    """Add ``flags`` (comma-separated names of matching rules) and ``first_flag``; both are null if none match."""
    labels, stopped = [], lit(False)
    for rule in sorted(rules, key=lambda rule: rule.priority):
        is_match = coalesce(rule.condition, lit(False))
        labels.append(when(~stopped & is_match, rule.name))
        if rule.stops:
            stopped |= is_match
    names = non_null_array(labels)
    return df.withColumns(
        {"flags": empty_to_null(array_join(names, ",")), "first_flag": get(names, 0)}
    )


def flag_duplicates(df: DataFrame, row_id: str, **columns: str) -> DataFrame:
    """Return each unique ``row_id`` with ``<prefix>_copies`` and ``<prefix>_flag`` for each ``prefix=column``.

    The count is of rows with the same value, ignoring case, and the flag is 'unique' or 'duplicate'. Both are null
    for null or empty values. Values are read once and hashed with SHA-256 to avoid shuffling text.
    """
    values = (
        upper(empty_to_null(col(column).cast("string"))) for column in columns.values()
    )
    digests = array(*(unhex(sha2(value, 256)) for value in values))
    hashed = materialize(
        df.select(row_id, posexplode(digests).alias("_place", "_digest")), "digests"
    )
    counted = with_group_aggregates(
        hashed, ["_place", "_digest"], [row_id], col("_n") > 1, "left", _n=count("*")
    )
    aggregates = {}
    for index, prefix in enumerate(columns):
        occurrences = F.max(
            when(
                (col("_place") == index) & isnotnull("_digest"), coalesce("_n", lit(1))
            )
        )
        aggregates[f"{prefix}_copies"] = occurrences
        aggregates[f"{prefix}_flag"] = first_matching_label(
            {"unique": occurrences == 1, "duplicate": occurrences > 1}
        )
    return counted.groupBy(row_id).agg(*alias_columns(aggregates))


def flag_vs_average(df: DataFrame, column: str, **thresholds: float) -> DataFrame:
    """Add the column's ``mean``, its sample standard deviation ``sd`` and each row's ``side`` of the mean.

    Each keyword argument adds a flag for values more than that many standard deviations from the mean.
    """
    value = col(column)
    mean = col("_all.mean")
    sd = col("_all.sd")
    side = first_matching_label(
        {"above": value > mean, "below": value < mean, "equal": value == mean}
    )
    outlier_flags = {
        name: coalesce(F.abs(value - mean) > sd * k, lit(False))
        for name, k in thresholds.items()
    }
    with_stats = df.withColumn(
        "_all", global_aggregates(df, mean=avg(column), sd=stddev_samp(column))
    )
    return with_stats.withColumns(
        {"mean": mean, "sd": sd, "side": side, **outlier_flags}
    ).drop("_all")


@dataclass(frozen=True)
class TopBottomRule:
    """A top-N or bottom-N rule. ``size`` is a row count, or a percentage that selects at least one row."""

    size: int
    largest: bool = True
    percent: bool = False


def flag_top_bottom(df: DataFrame, column: str, **rules: TopBottomRule) -> DataFrame:
    """Add a top-N or bottom-N flag for each keyword argument. Cutoffs are exact and ties are included.

    Ranks are computed from the column's histogram, so the input rows are never sorted.
    """
    value = col(column)
    histogram = checkpoint(
        df.filter(value.isNotNull()).groupBy(column).agg(count("*").alias("_equal"))
    )
    # A signed logarithm maps numbers of any magnitude to integer positions while preserving order.
    positioned = histogram.withColumn(
        "_position", (signum(value) * log1p(F.abs(value)) * 2.0**52).cast("long")
    )
    ranked = add_prefix_sums(positioned, {"_smaller": "_equal"}, ["_position", column])
    ranked = ranked.withColumn(
        "_all", global_aggregates(histogram, rows=F.sum("_equal"))["rows"]
    )

    def is_within_cutoff(rule: TopBottomRule) -> Column:
        larger_count = col("_all") - col("_smaller") - col("_equal")
        percent_cutoff = greatest(floor(col("_all") * rule.size / 100), lit(1))
        return (larger_count if rule.largest else col("_smaller")) < (
            percent_cutoff if rule.percent else rule.size
        )

    flags = ranked.select(
        column, *(is_within_cutoff(rule).alias(name) for name, rule in rules.items())
    )
    return join_lookup(df, flags, [column]).fillna(False, list(rules))


def add_scale_bands(
    df: DataFrame, column: str, band_counts: Iterable[int]
) -> DataFrame:
    """Add ``bar_length``, the value min-max scaled to [0, 1], and ``band_<n>``, its equal-width bin from 1 to n.

    A value on a boundary falls in the higher band. If all values are equal, ``bar_length`` is 1.
    """
    offset = col(column) - col("_all.low")
    value_range = col("_all.high") - col("_all.low")

    def scale_to(upper_bound: int) -> Column:
        return when(offset == value_range, float(upper_bound)).otherwise(
            offset * upper_bound / value_range
        )

    bands = {
        f"band_{n}": (floor(scale_to(n)) + (offset != value_range).cast("int")).cast(
            "int"
        )
        for n in band_counts
    }
    bounds = global_aggregates(
        df, low=F.min(column).cast("double"), high=F.max(column).cast("double")
    )
    return (
        df.withColumn("_all", bounds)
        .withColumns({"bar_length": scale_to(1), **bands})
        .drop("_all")
    )


def flag_date_periods(df: DataFrame, column: str, as_of: date) -> DataFrame:
    """Classify dates relative to ``as_of`` by day, week (Sunday to Saturday) and month."""
    day = col(column).cast("date")
    day_offset = datediff(day, lit(as_of))
    week_start = as_of - timedelta(days=as_of.isoweekday() % 7)
    day_ranges = {
        "is_yesterday": (-1, -1),
        "is_today": (0, 0),
        "is_tomorrow": (1, 1),
        "in_last_7_days": (-6, 0),
    }

    def label_period(offset: Column) -> Column:
        return first_matching_label(
            {"last": offset == -1, "this": offset == 0, "next": offset == 1}
        )

    return df.withColumns(
        {
            **{
                name: coalesce(day_offset.between(*bounds), lit(False))
                for name, bounds in day_ranges.items()
            },
            "week_period": label_period(floor(datediff(day, lit(week_start)) / 7)),
            "month_period": label_period(
                (year(day) - as_of.year) * 12 + month(day) - as_of.month
            ),
        }
    )
