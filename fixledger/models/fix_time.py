"""Predict the number of days needed to fix an issue.

The baseline is the median fix time for the issue's severity and effort. It is scaled by log-scale effects
(``pace``) for the category, name and assignee. Medians are robust to the long tail of fix times, and are
exact here because Spark computes them from counts per distinct value. The model is stored as two tables.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    expm1,
    inline,
    lit,
    log1p,
    median,
    struct,
    to_json,
    when,
)

from fixledger.functions.expressions import global_aggregates, make_struct
from fixledger.functions.text import upper
from fixledger.operators.keys import join_lookup
from fixledger.sources.store import Store

FEATURES = (
    "risk_level",
    "level_of_effort",
    "finding_category",
    "finding_name",
    "assigned_to",
)
MEDIANS_TABLE = "models.fix_time_medians"
PACES_TABLE = "models.fix_time_paces"

_FALLBACK_GROUP_KEY = "any"
_PACE_FEATURES = ("finding_category", "finding_name", "assigned_to")

# Number of issues at which a pace estimate gets a shrinkage weight of 0.5.
_SHRINKAGE_PRIOR_COUNT = 30


def _severity_effort_key() -> Column:
    return to_json(
        make_struct(severity=upper("risk_level"), effort=upper("level_of_effort"))
    )


@dataclass(frozen=True)
class FixTimeModel:
    """A fix-time model persisted in a store."""

    store: Store

    def train(self, issues: DataFrame) -> "FixTimeModel":
        """Train on issues with non-null ``fix_days`` and overwrite the saved model."""
        fixed_df = issues.filter(col("fix_days").isNotNull())
        keyed_df = fixed_df.select(
            explode(array(_severity_effort_key(), lit(_FALLBACK_GROUP_KEY))).alias(
                "kind"
            ),
            "fix_days",
        )
        self.store.replace(
            MEDIANS_TABLE,
            keyed_df.groupBy("kind").agg(median("fix_days").alias("median")),
        )

        feature_values = array(
            *(
                make_struct(feature=lit(name), value=upper(name))
                for name in _PACE_FEATURES
            )
        )
        log_residual = F.round(log1p("fix_days") - log1p("baseline_days"), 2)
        residuals_df = (
            self._with_baseline(fixed_df)
            .select(inline(feature_values), log_residual.alias("pace"))
            .dropna()
        )
        weight = count("*") / (count("*") + _SHRINKAGE_PRIOR_COUNT)
        self.store.replace(
            PACES_TABLE,
            residuals_df.groupBy("feature", "value").agg(
                median("pace").alias("pace"), weight.alias("trust")
            ),
        )
        return self

    def predict(self, issues: DataFrame) -> DataFrame:
        """Add ``predicted_days`` and the unscaled ``baseline_days``. Both are null if the training set was empty."""
        enriched_df = self._with_baseline(issues)
        paces_df = self.store.read(PACES_TABLE)
        for name in _PACE_FEATURES:
            lookup_df = paces_df.filter(col("feature") == name).select(
                "value", struct("pace", "trust").alias(f"_{name}")
            )
            enriched_df = join_lookup(enriched_df, lookup_df, {"value": upper(name)})

        def shrink_to_prior(prior: Column, name: str) -> Column:
            return coalesce(
                prior + col(f"_{name}.trust") * (col(f"_{name}.pace") - prior), prior
            )

        # A finding name mostly determines its category, so the category's pace is its prior, not an additive term.
        pace = shrink_to_prior(
            shrink_to_prior(lit(0.0), "finding_category"), "finding_name"
        ) + shrink_to_prior(lit(0.0), "assigned_to")
        raw_days = expm1(log1p("baseline_days") + pace)
        predicted_days = when(raw_days < 0, 0.0).otherwise(raw_days)
        return enriched_df.select(
            *issues.columns, "baseline_days", predicted_days.alias("predicted_days")
        )

    def _with_baseline(self, issues: DataFrame) -> DataFrame:
        medians_df = self.store.read(MEDIANS_TABLE)
        global_median = global_aggregates(
            medians_df.filter(col("kind") == _FALLBACK_GROUP_KEY),
            median=F.max("median"),
        )["median"]
        joined_df = join_lookup(
            issues.withColumn("kind", _severity_effort_key()), medians_df, ["kind"]
        )
        return joined_df.withColumn(
            "baseline_days", coalesce("median", global_median)
        ).drop("kind", "median")


def mean_absolute_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the count of non-null ``fix_days`` and the model and baseline mean absolute errors."""
    return predictions.agg(
        count("fix_days").alias("held_out"),
        avg(F.abs(col("predicted_days") - col("fix_days"))).alias("error_days"),
        avg(F.abs(col("baseline_days") - col("fix_days"))).alias("baseline_error_days"),
    )
