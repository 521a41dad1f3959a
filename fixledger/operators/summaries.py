"""Aggregation operators: sums, subtotals, pivots, binning, shares and linear trends.

``measures`` always maps output column names to aggregate expressions.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    day,
    floor,
    grouping_id,
    hour,
    least,
    lit,
    max_by,
    min_by,
    minute,
    month,
    nullifzero,
    quarter,
    regr_intercept,
    regr_r2,
    regr_slope,
    second,
    stddev_pop,
    stddev_samp,
    try_divide,
    var_pop,
    var_samp,
    when,
    year,
)
from pyspark.sql.types import BooleanType, NumericType

from fixledger.errors import InputError
from fixledger.functions.expressions import (
    ColumnOrName,
    alias_columns,
    as_column,
    first_matching_label,
    global_aggregates,
)
from fixledger.functions.text import empty_to_null, upper
from fixledger.operators.sequences import assign_run_ids
from fixledger.session import checkpoint

Measures = Mapping[str, Column]

MISSING_LABEL = "[missing]"
PRODUCT_LIMIT = 1e300


def _product(value: Column) -> Column:
    product = F.product(value)
    return when(bool_or(value == 0), 0.0).when(F.abs(product) <= PRODUCT_LIMIT, product)


# The eleven aggregate functions that spreadsheets offer for subtotals, totals rows and pivots.
STATISTICS: dict[str, Callable[[Column], Column]] = {
    "count_filled": lambda value: count(empty_to_null(value.cast("string"))),
    "count": lambda value: count(value.try_cast("double")),
    "sum": F.sum,
    "mean": avg,
    "min": F.min,
    "max": F.max,
    "product": _product,
    "sd_sample": stddev_samp,
    "sd_population": stddev_pop,
    "var_sample": var_samp,
    "var_population": var_pop,
}

DATE_PARTS = {
    "year": year,
    "quarter": quarter,
    "month": month,
    "day": day,
    "hour": hour,
    "minute": minute,
    "second": second,
}


def statistic(name: str, value: ColumnOrName) -> Column:
    """Return the named aggregate from ``STATISTICS``. A product is 0 if any value is 0, otherwise null on overflow."""
    if name not in STATISTICS:
        raise InputError(
            f"unknown statistic {name!r}; choose from {', '.join(STATISTICS)}"
        )
    return STATISTICS[name](as_column(value))


def sum_if(value: ColumnOrName, condition: Column) -> Column:
    """Sum ``value`` over rows matching ``condition``, or return 0 if none match. Analogous to Spark's ``count_if``."""
    return coalesce(F.sum(when(condition, as_column(value))), lit(0))


def group_sum(
    df: DataFrame, dimension: str, sum_columns: Mapping[str, str], order_by: str
) -> DataFrame:
    """Group by one dimension, summing numeric columns and counting the non-null values of other columns.

    ``sum_columns`` maps output names to input columns. Grouping is case-insensitive, and each group uses the
    casing of its first row by ``order_by``. A null, empty, zero or false key becomes ``[missing]``.
    """
    key = col(dimension)
    if isinstance(df.schema[dimension].dataType, NumericType | BooleanType):
        key = when(key.cast("boolean"), key)
    label = coalesce(empty_to_null(key.cast("string")), lit(MISSING_LABEL))

    def sum_or_count(column: str) -> Column:
        is_numeric = isinstance(df.schema[column].dataType, NumericType)
        return F.sum(column) if is_numeric else nullifzero(count(column))

    totals = alias_columns(
        {name: sum_or_count(column) for name, column in sum_columns.items()}
    )
    case_sensitive_totals = df.groupBy(label.alias(dimension)).agg(
        F.min(order_by).alias("_first"), *totals
    )
    return (
        case_sensitive_totals.groupBy(upper(dimension))
        .agg(
            min_by(dimension, "_first").alias(dimension),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        .select(dimension, *sum_columns)
    )


def add_subtotals(df: DataFrame, by: Sequence[str], measures: Measures) -> DataFrame:
    """Tag input rows with ``row_kind`` 'detail' and append a 'subtotal' row for each group of two or more rows."""
    subtotals = df.groupBy(*by).agg(count("*").alias("_rows"), *alias_columns(measures))
    return _union_with_summaries(
        "detail", df, "subtotal", subtotals.filter(col("_rows") > 1).drop("_rows")
    )


def add_run_subtotals(
    df: DataFrame, key: str, position: str, by: Sequence[str], measures: Measures
) -> DataFrame:
    """Add subtotals for consecutive runs of the same ``key``, without sorting by it. ``run_no`` numbers the runs."""
    return add_subtotals(
        checkpoint(assign_run_ids(df, "run_no", key, position, by)),
        [*by, "run_no", key],
        measures,
    )


def add_totals_row(
    df: DataFrame, measures: Measures, detail_kind: str = "detail"
) -> DataFrame:
    """Append exactly one row with ``row_kind`` 'total' and the given aggregate in each column."""
    return _union_with_summaries(
        detail_kind, df, "total", df.agg(*alias_columns(measures))
    )


def _union_with_summaries(
    detail_kind: str, details: DataFrame, summary_kind: str, summaries: DataFrame
) -> DataFrame:
    return details.select(lit(detail_kind).alias("row_kind"), "*").unionByName(
        summaries.withColumn("row_kind", lit(summary_kind)), allowMissingColumns=True
    )


def pivot_table(
    df: DataFrame,
    row_keys: Sequence[ColumnOrName],
    pivot_column: ColumnOrName,
    values: Sequence[Any],
    measures: Measures | None = None,
) -> DataFrame:
    """Build a pivot table with a column for each of ``values``, including those absent from the data.

    Without ``measures``, cells hold row counts and empty cells are 0.
    """
    conditions = {
        str(value): as_column(pivot_column).eqNullSafe(value) for value in values
    }
    if not measures:
        return df.groupBy(*row_keys).agg(
            *alias_columns({name: count_if(cond) for name, cond in conditions.items()})
        )
    labelled = df.withColumn("_column", first_matching_label(conditions))
    return (
        labelled.groupBy(*row_keys)
        .pivot("_column", list(conditions))
        .agg(*alias_columns(measures))
    )


def pivot_totals(
    df: DataFrame,
    row: str,
    column: str,
    measures: Measures,
    row_totals: bool = True,
    column_totals: bool = True,
) -> DataFrame:
    """Build a long-format pivot table with totals computed from the underlying rows.

    ``total_level`` is 'cell', the name of the single field a total is grouped by, or 'grand'. The grand
    total is included when both row and column totals are enabled, even for empty input.
    """
    grouping_sets = {
        (row, column): True,
        (row,): row_totals,
        (column,): column_totals,
        (): row_totals and column_totals,
    }
    grouping_ids = {"cell": 0, row: 1, column: 2, "grand": 3}
    level = first_matching_label(
        {label: grouping_id() == bitmask for label, bitmask in grouping_ids.items()}
    )
    aggregated = (
        df.groupingSets(
            [fields for fields, is_enabled in grouping_sets.items() if is_enabled],
            row,
            column,
        )
        .agg(level.alias("total_level"), *alias_columns(measures))
        .select("total_level", row, column, *measures)
    )
    if not grouping_sets[()]:
        return aggregated
    empty_grand_total = (
        df.limit(0)
        .agg(*alias_columns(measures))
        .withColumn("total_level", lit("grand"))
    )
    return aggregated.unionByName(
        empty_grand_total.filter(~df.exists()), allowMissingColumns=True
    )


def group_by_date_parts(
    df: DataFrame,
    column: str,
    parts: Mapping[str, str],
    by: Sequence[ColumnOrName],
    measures: Measures,
) -> DataFrame:
    """Group by date parts, excluding null dates. ``parts`` maps output names to ``DATE_PARTS`` keys."""
    keys = alias_columns(
        {name: DATE_PARTS[part](column) for name, part in parts.items()}
    )
    return (
        df.filter(col(column).isNotNull())
        .groupBy(*keys, *by)
        .agg(*alias_columns(measures))
    )


def group_by_bins(
    df: DataFrame,
    column: str,
    low: float,
    high: float,
    step: float,
    by: Sequence[str],
    measures: Measures,
) -> DataFrame:
    """Group a numeric column into bins from ``bin_from`` (inclusive) to ``bin_to`` (exclusive).

    Bin 0 holds values below ``low``, and the last bin holds values at or above ``high``.
    """
    if step <= 0 or high <= low:
        raise InputError("bins need a positive step and a high end above the low end")
    value = col(column)
    bin_col = col("bin_no")
    overflow_bin = math.ceil((high - low) / step) + 1
    bin_expr = (
        when(value < low, 0)
        .when(value >= high, overflow_bin)
        .otherwise(floor((value - low) / step) + 1)
    )
    bounds = {
        "bin_from": when(bin_col > 0, least((bin_col - 1) * step + low, lit(high))),
        "bin_to": when(bin_col < overflow_bin, least(bin_col * step + low, lit(high))),
    }
    return (
        df.filter(value.isNotNull())
        .groupBy(*by, bin_expr.cast("int").alias("bin_no"))
        .agg(*alias_columns(measures))
        .select(*by, "bin_no", *alias_columns(bounds), *measures)
    )


def add_share_of_total(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Add each row's share of the column total, or null if the total is 0."""
    return df.withColumn(
        output_column,
        try_divide(column, global_aggregates(df, total=F.sum(column))["total"]),
    )


def fit_linear_trend(df: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Fit a least-squares line per group, and return it with the point count and the ``latest`` y.

    ``r_squared`` is null for a constant series, which has no variance to explain.
    """
    return (
        df.dropna(subset=[x, y])
        .groupBy(*by)
        .agg(
            count("*").cast("int").alias("points"),
            max_by(y, x).alias("latest"),
            regr_slope(y, x).alias("slope"),
            regr_intercept(y, x).alias("intercept"),
            when(F.min(y) < F.max(y), regr_r2(y, x)).alias("r_squared"),
        )
    )
