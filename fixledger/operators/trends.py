"""Chart trend lines for any number of series of any length.

A curve is a least-squares polynomial, optionally fitted to log-transformed x or y. Each series is aggregated into a
moment matrix, whose entries are sums and so can be merged across tasks. The resulting small system is solved in a column
expression. Values are first centred and x is scaled, which keeps the system well conditioned even if x is a timestamp.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    col,
    count,
    exp,
    explode_outer,
    expr,
    lit,
    ln,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from fixledger.errors import InputError
from fixledger.functions.expressions import alias_columns, let, make_struct
from fixledger.operators.keys import join_lookup

MAX_ORDER = 6
# A power of x is treated as collinear with the lower powers if they leave at most this fraction of it unexplained.
_SINGULARITY_TOLERANCE = 1e-11
_BLOCK_POSITIONS = 1 << 14


@dataclass(frozen=True)
class Curve:
    """A polynomial of degree ``order`` with an intercept. With ``log_y``, predictions are back-transformed by exp."""

    order: int = 1
    log_x: bool = False
    log_y: bool = False

    def __post_init__(self):
        if not 1 <= self.order <= MAX_ORDER:
            raise InputError(f"the order of a curve must be from 1 to {MAX_ORDER}")


@dataclass(frozen=True)
class MovingAverage:
    """The mean of y over ``period`` consecutive integer x values ending at the current row; null if any is missing."""

    period: int = 2

    def __post_init__(self):
        if self.period < 1:
            raise InputError("the period of a moving average must be positive")


LINEAR = Curve()
LOGARITHMIC = Curve(log_x=True)
EXPONENTIAL = Curve(log_y=True)
POWER = Curve(log_x=True, log_y=True)


def with_trends(
    points: DataFrame,
    by: Sequence[str],
    x: str,
    y: str,
    trends: Mapping[str, Curve | MovingAverage],
) -> DataFrame:
    """Add a column for each of ``trends``, computed per series and evaluated at each row's x.

    Rows with a null y are excluded from fitting but still get a prediction, so they can be used for forecasting. A curve
    is null for any series that ``fit_curves`` cannot fit. Moving averages require x to be unique within a series.
    """
    curves = {name: trend for name, trend in trends.items() if isinstance(trend, Curve)}
    df = points
    if curves:
        fits = fit_curves(points, by, x, y, curves).select(
            _series(by).alias("_series"), *curves
        )
        df = join_lookup(points.drop(*curves), fits, {"_series": _series(by)})
        df = df.withColumns(
            {
                name: evaluate_curve(curve, col(name), col(x))
                for name, curve in curves.items()
            }
        )
    for name in trends.keys() - curves.keys():
        df = _with_moving_average(df, by, x, y, name, trends[name].period)
    return df.select(*points.drop(*trends).columns, *trends)


def fit_curves(
    points: DataFrame, by: Sequence[str], x: str, y: str, curves: Mapping[str, Curve]
) -> DataFrame:
    """Fit ``curves``, returning one row per series with finite points and one struct per curve for ``evaluate_curve``.

    Fit results are null if the series has too few distinct x values for the order, or a required logarithm is undefined.
    Each struct includes ``r_squared``, computed on y after any log transform, which is null for a constant series.
    """
    samples = points.select(
        _series(by).alias("series"), *(col(name).cast("double") for name in (x, y))
    )
    samples = samples.toDF("series", "x", "y").filter(
        (F.abs("x") < float("inf")) & (F.abs("y") < float("inf"))
    )
    bounds = {
        f"{axis}_{agg_func.__name__}": agg_func(axis)
        for axis in "xy"
        for agg_func in (F.min, F.max)
    }
    joined = join_lookup(
        samples,
        samples.groupBy("series").agg(*alias_columns(bounds)),
        ["series"],
        "inner",
    )
    moments = joined.groupBy("series", *bounds).agg(
        *(_moments(curve).alias(name) for name, curve in curves.items())
    )
    fits = {
        name: _solve_normal_equations(curve, col(name))
        for name, curve in curves.items()
    }
    return moments.select(
        *(col("series")[name].alias(name) for name in by), *alias_columns(fits)
    )


def evaluate_curve(curve: Curve, fit: Column, x: Column) -> Column:
    """Evaluate a fit from ``fit_curves`` at any ``x``."""
    scaled_x = try_divide(_log_if(x, curve.log_x) - fit["x_centre"], fit["x_radius"])
    polynomial = lit(0.0)
    for power in range(curve.order, -1, -1):
        polynomial = polynomial * scaled_x + fit["coefficients"][power]
    return (
        exp(polynomial + fit["y_centre"])
        if curve.log_y
        else polynomial + fit["y_centre"]
    )


def _series(by: Sequence[str]) -> Column:
    """Build a null-safe series key: a struct that is never null and whose null fields compare equal."""
    return struct(lit(0).alias("_any"), *by)


def _log_if(value: Column, is_logarithmic: bool) -> Column:
    return ln(value) if is_logarithmic else value


def _scaling_aggregates(curve: Curve) -> dict[str, Column]:
    """Return a series' scaling parameters: the midpoints of x and y, and half the range of x."""
    x_min, x_max = (_log_if(col(name), curve.log_x) for name in ("x_min", "x_max"))
    y_min, y_max = (_log_if(col(name), curve.log_y) for name in ("y_min", "y_max"))
    return {
        "x_centre": (x_min + x_max) / 2,
        "x_radius": (x_max - x_min) / 2,
        "y_centre": (y_min + y_max) / 2,
    }


def _moments(curve: Curve) -> Column:
    scaling = _scaling_aggregates(curve)
    x = try_divide(
        _log_if(col("x"), curve.log_x) - scaling["x_centre"], scaling["x_radius"]
    )
    y = _log_if(col("y"), curve.log_y) - scaling["y_centre"]
    return make_struct(
        powers=array(*(F.sum(x**power) for power in range(2 * curve.order + 1))),
        products=array(*(F.sum(x**power * y) for power in range(curve.order + 1))),
        squares=F.sum(y * y),
    )


def _solve_normal_equations(curve: Curve, moments: Column) -> Column:
    """Solve the normal equations by Gauss-Jordan elimination. They are symmetric and need no pivoting."""
    powers = moments["powers"]
    products = moments["products"]
    num_terms = curve.order + 1

    def eliminate_column(matrix: Column, k: Column) -> Column:
        pivot = when(
            matrix[k][k] > _SINGULARITY_TOLERANCE * powers[2 * k], matrix[k][k]
        )

        def reduce_row(row: Column, row_index: Column) -> Column:
            factor = when(row_index == k, row[k] - 1).otherwise(row[k]) / pivot
            return zip_with(
                row,
                matrix[k],
                lambda entry, pivot_row_entry: entry - factor * pivot_row_entry,
            )

        return transform(matrix, reduce_row)

    def build_fit_struct(coefficients: Column) -> Column:
        mean_correction = products[0] * products[0] / powers[0]
        fitted_sum_squares = sum(
            coefficients[power] * products[power] for power in range(num_terms)
        )
        r_squared = try_divide(
            fitted_sum_squares - mean_correction, moments["squares"] - mean_correction
        )
        return make_struct(
            **_scaling_aggregates(curve), coefficients=coefficients, r_squared=r_squared
        )

    augmented = transform(
        products,
        lambda product, i: array_append(F.slice(powers, i + 1, num_terms), product),
    )
    reduced = aggregate(sequence(lit(0), lit(curve.order)), augmented, eliminate_column)
    return let(transform(reduced, lambda row: row[num_terms]), build_fit_struct)


def _with_moving_average(
    rows: DataFrame, by: Sequence[str], x: str, y: str, name: str, period: int
) -> DataFrame:
    """Add a moving average, partitioning series into blocks of x and replicating each block's tail into the next."""
    block_size = max(_BLOCK_POSITIONS, period)
    source_block, last_block = (
        expr(f"(_position + {offset}) div {block_size}") for offset in (0, period - 1)
    )
    window = (
        Window.partitionBy(*by, "_block")
        .orderBy("_position")
        .rangeBetween(1 - period, 0)
    )
    return (
        rows.withColumn("_position", col(x).cast("long"))
        .withColumn("_block", explode_outer(sequence(source_block, last_block)))
        .withColumn(
            name,
            when(count(col(y) + col(x)).over(window) == period, avg(y).over(window)),
        )
        .filter(col("_block").eqNullSafe(source_block))
        .drop("_position", "_block")
    )
