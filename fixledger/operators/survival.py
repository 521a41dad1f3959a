"""Survival analysis for right-censored durations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    product,
    sqrt,
    try_divide,
    when,
)

# Floating-point error in the cumulative product can push a probability that equals a threshold slightly above it.
_ROUNDING_TOLERANCE = 1e-9


def survival_curves(
    df: DataFrame, by: Sequence[str], duration: str, is_finished: Column
) -> DataFrame:
    """Compute the Kaplan-Meier estimate per group, with one row per distinct ``duration`` (expected in whole units).

    An unfinished observation is *censored*: its duration is only a lower bound. ``finished`` and ``censored`` count
    observations with exactly that duration, and ``at_risk`` counts those with at least that duration. ``open_share``
    is the estimated survival probability. ``standard_error`` uses Greenwood's formula and is null once survival
    reaches 0. Null durations are excluded. Observations are pre-aggregated before the shuffle, so each window
    partition has one row per duration rather than one per observation.
    """
    counts = df.dropna(subset=duration).groupBy(*by, duration)
    counts = counts.agg(
        count("*").alias("spells"), count_if(is_finished).alias("finished")
    )
    asc_window, desc_window = (
        Window.partitionBy(*by).orderBy(order(duration)) for order in (asc, desc)
    )
    at_risk = col("at_risk")
    finished = col("finished")
    survival_prob = product(1 - finished / at_risk).over(asc_window)
    relative_variance = F.sum(try_divide(finished / at_risk, at_risk - finished)).over(
        asc_window
    )
    return counts.withColumn("at_risk", F.sum("spells").over(desc_window)).select(
        *by,
        duration,
        "at_risk",
        "finished",
        (col("spells") - finished).alias("censored"),
        survival_prob.alias("open_share"),
        when(at_risk > finished, survival_prob * sqrt(relative_variance)).alias(
            "standard_error"
        ),
    )


def survival_quantile(threshold: float, by: Sequence[str], duration: str) -> Column:
    """Return each group's shortest duration in ``survival_curves`` output with ``open_share <= threshold``, or null."""
    reached_threshold = col("open_share") <= threshold + _ROUNDING_TOLERANCE
    return F.min(when(reached_threshold, col(duration))).over(Window.partitionBy(*by))
