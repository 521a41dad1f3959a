"""Tests comparing trend curves with NumPy and survival curves with hand-calculated values."""

import math
import random

import numpy as np
from numpy.polynomial import Polynomial
from pyspark.sql.functions import col

from fixledger.operators import trends
from fixledger.operators.survival import survival_quantile, survival_curves
from tests.support import assert_same_rows, collect_rows, table


def numpy_fitted_values(
    x: list, y: list, degree: int, log_x: bool = False, log_y: bool = False
) -> list[float | None]:
    """Return NumPy's fitted values at ``x``, or None for every point if the fit is undefined."""
    if len(set(x)) <= degree or log_x and min(x) <= 0 or log_y and min(y) <= 0:
        return [None] * len(x)
    x = np.log(x) if log_x else np.array(x)
    y = np.log(y) if log_y else np.array(y)
    values = Polynomial.fit(x, y, degree)(x)
    return (np.exp(values) if log_y else values).tolist()


def test_all_curve_types_match_numpy_or_are_null_when_undefined(spark):
    rng = random.Random(1)
    series = {
        "plain": [(float(x), rng.uniform(1, 50)) for x in range(1, 40)],
        "timestamps": [
            (1.7e9 + 86_400 * day, rng.uniform(1e6, 2e6)) for day in range(30)
        ],
        "not positive": [(float(x), float(x * x - 4)) for x in range(-3, 8)],
        "flat": [(float(x), 7.0) for x in range(1, 9)],
        "one point": [(3.0, 4.0)],
        "one x": [(3.0, 4.0), (3.0, 6.0)],
        "three x": [(x, rng.uniform(1, 9)) for x in (0.1, 0.3, 7.7) for _ in range(50)],
        None: [(1.0, 2.0), (2.0, 8.0)],
    }
    curves = [trends.LINEAR, trends.Curve(2), trends.Curve(3), trends.Curve(6)]
    curves += [trends.LOGARITHMIC, trends.EXPONENTIAL, trends.POWER]
    points = [
        (name, *point)
        for name, series_points in series.items()
        for point in series_points
    ]
    expected = []
    for name, series_points in series.items():
        x, y = map(list, zip(*series_points))
        expected += zip(
            [name] * len(x),
            x,
            y,
            *(
                numpy_fitted_values(x, y, curve.order, curve.log_x, curve.log_y)
                for curve in curves
            ),
        )
    points_df = table(spark, "name string, x double, y double", points).repartition(3)
    result = trends.with_trends(
        points_df,
        ["name"],
        "x",
        "y",
        {f"fit_{index}": curve for index, curve in enumerate(curves)},
    )
    assert_same_rows(collect_rows(result), expected)


def test_forecasts_rows_with_missing_y(spark):
    points_df = table(
        spark,
        "x int, y double",
        [(1, 3.0), (2, 6.0), (3, 12.0), (4, math.nan), (5, None), (None, 1.0)],
    )
    result = trends.with_trends(points_df, [], "x", "y", {"fit": trends.EXPONENTIAL})
    assert_same_rows(
        collect_rows(result, "x", "fit"),
        [*((x, 1.5 * 2**x) for x in range(1, 6)), (None, None)],
    )


def test_fit_reports_r_squared(spark):
    x, y = [1, 2, 4, 7, 8], [2.0, 1.0, 5.0, 4.0, 9.0]
    points_df = table(
        spark,
        "id int, x int, y double",
        [*zip([1] * 5, x, y), (2, 1, 3.0), (2, 2, 3.0)],
    )
    fits_df = trends.fit_curves(points_df, ["id"], "x", "y", {"line": trends.LINEAR})
    assert_same_rows(
        collect_rows(fits_df, "id", "line.r_squared"),
        [(1, float(np.corrcoef(x, y)[0, 1] ** 2)), (2, None)],
    )


def test_moving_average_spans_block_boundaries_but_not_gaps(spark, monkeypatch):
    monkeypatch.setattr(trends, "_BLOCK_POSITIONS", 5)
    values = {x: float(x * x) for x in range(-12, 30) if x != 17}
    points_df = table(spark, "x int, y double", values.items())
    result = trends.with_trends(
        points_df, [], "x", "y", {"mean": trends.MovingAverage(3)}
    )
    windows = {x: [values.get(x - lag) for lag in range(3)] for x in values}
    assert_same_rows(
        collect_rows(result, "x", "mean"),
        [(x, None if None in y else sum(y) / 3) for x, y in windows.items()],
    )


def test_survival_with_ties_and_censoring(spark):
    tied = [
        (1, True),
        (1, True),
        (1, False),
        (3, True),
        (4, False),
        (4, False),
        (6, True),
        (6, True),
    ]
    observations = [
        *(("tied", *observation) for observation in tied),
        ("half", 2, True),
        ("half", 5, False),
    ]
    observations += [(None, 9, False), (None, 0, None), (None, None, True)]
    observations_df = table(spark, "kind string, days int, done boolean", observations)
    curves_df = survival_curves(observations_df, ["kind"], "days", col("done"))
    relative_se_day1 = math.sqrt(2 / (8 * 6))
    relative_se_day3 = math.sqrt(2 / (8 * 6) + 1 / (5 * 4))
    assert_same_rows(
        collect_rows(
            curves_df.withColumn("median", survival_quantile(0.5, ["kind"], "days"))
        ),
        [
            ("tied", 1, 8, 2, 1, 0.75, 0.75 * relative_se_day1, 6),
            ("tied", 3, 5, 1, 0, 0.6, 0.6 * relative_se_day3, 6),
            ("tied", 4, 4, 0, 2, 0.6, 0.6 * relative_se_day3, 6),
            ("tied", 6, 2, 2, 0, 0.0, None, 6),
            ("half", 2, 2, 1, 0, 0.5, 0.5 * math.sqrt(0.5), 2),
            ("half", 5, 1, 0, 1, 0.5, 0.5 * math.sqrt(0.5), 2),
            (None, 0, 2, 0, 1, 1.0, 0.0, None),
            (None, 9, 1, 0, 1, 1.0, 0.0, None),
        ],
    )
