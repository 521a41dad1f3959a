"""Predict a severity for findings whose severity is missing or unrecognized.

The model is a naive Bayes classifier stored as a table of counts per feature value and severity.
Training is one aggregation and scoring is a few lookup joins, so neither limits the number of issue names,
and integer counts keep reruns deterministic.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count_if,
    element_at,
    inline,
    lit,
    rint,
    when,
    zip_with,
)

from fixledger.functions.expressions import make_struct
from fixledger.functions.numbers import parse_number
from fixledger.functions.text import position_among, upper
from fixledger.operators.keys import join_lookup
from fixledger.schemas import SEVERITIES
from fixledger.sources.store import Store

LABELS = [severity.upper() for severity in SEVERITIES]
MODEL_TABLE = "models.severity"

_GLOBAL_KEY = "all"
_PRIORITY_STEP = 5


def _feature_columns() -> dict[str, Column]:
    text_features = {
        name: upper(name) for name in ("issue_name", "category", "impact", "urgency")
    }
    return text_features | {
        "issue_priority": rint(parse_number("issue_priority") / _PRIORITY_STEP).cast(
            "string"
        )
    }


def known_severity() -> Column:
    """Return a raw finding's upper-cased severity if it is in ``LABELS``, otherwise null."""
    return when(upper("severity").isin(LABELS), upper("severity"))


@dataclass(frozen=True)
class SeverityModel:
    """Naive Bayes severity classifier persisted in a store."""

    store: Store

    def train(self, raw: DataFrame) -> "SeverityModel":
        """Train on the findings that have a known severity and overwrite the saved model."""
        features = {**_feature_columns(), _GLOBAL_KEY: lit(_GLOBAL_KEY)}
        values = array(
            *(
                make_struct(feature=lit(name), value=value)
                for name, value in features.items()
            )
        )
        counts = array(
            *(count_if(col("level") == level) for level in range(1, len(LABELS) + 1))
        )
        observations = raw.select(
            position_among("severity", LABELS).alias("level"), inline(values)
        ).dropna()
        self.store.replace(
            MODEL_TABLE,
            observations.groupBy("feature", "value").agg(counts.alias("counts")),
        )
        return self

    def predict(self, raw: DataFrame) -> DataFrame:
        """Add ``predicted_severity`` and its ``confidence``; both are null if the training set was empty.

        ``baseline_severity`` is the most frequent severity for the issue name, included for comparison.
        """
        model = self.store.read(MODEL_TABLE)
        global_row = model.filter(col("feature") == _GLOBAL_KEY).first()
        totals = global_row.counts if global_row else [0] * len(LABELS)
        prior = lit([(total + 1) / (sum(totals) + len(LABELS)) for total in totals])

        joined = raw
        for name, value in _feature_columns().items():
            lookup = model.filter(col("feature") == name).select(
                "value", col("counts").alias(f"_{name}")
            )
            joined = join_lookup(
                joined.withColumn("_value", value), lookup, {"value": "_value"}
            )
        # The issue name mostly determines the category, so the category is only a fallback for rare names.
        odds = _posterior_probabilities(
            _posterior_probabilities(prior, "_category"), "_issue_name"
        )
        for name in ("impact", "urgency", "issue_priority"):
            lift = zip_with(
                _posterior_probabilities(prior, f"_{name}"),
                prior,
                lambda p, prior_p: p / prior_p,
            )
            odds = zip_with(odds, lift, lambda acc, factor: acc * factor)
        predictions = {
            "predicted_severity": _most_likely_label(col("_odds")),
            "confidence": array_max("_odds") / _sum_over_labels(col("_odds")),
            "baseline_severity": _most_likely_label(
                coalesce("_issue_name", lit(totals))
            ),
        }
        is_trained = lit(global_row is not None)
        output_columns = {
            name: when(is_trained, prediction)
            for name, prediction in predictions.items()
        }
        return (
            joined.withColumn("_odds", odds)
            .withColumns(output_columns)
            .select(*raw.columns, *output_columns)
        )


def accuracy(predictions: DataFrame, label_column: str) -> DataFrame:
    """Return one row with the non-null count of ``label_column`` and the model and baseline accuracy."""
    return predictions.agg(
        F.count(label_column).alias("held_out"),
        avg((col("predicted_severity") == col(label_column)).cast("int")).alias(
            "accuracy"
        ),
        avg((col("baseline_severity") == col(label_column)).cast("int")).alias(
            "baseline_accuracy"
        ),
    )


def _sum_over_labels(values: Column) -> Column:
    return sum(values[index] for index in range(len(LABELS)))


def _posterior_probabilities(prior: Column, counts: str) -> Column:
    """Update the severity probabilities with ``counts``, weighting the prior as one observation."""
    posterior = zip_with(
        counts,
        prior,
        lambda count, p: (count + p) / (_sum_over_labels(col(counts)) + 1),
    )
    return coalesce(posterior, prior)


def _most_likely_label(weights: Column) -> Column:
    """Return the label with the highest weight. Ties go to the more severe label."""
    return element_at(
        lit(LABELS), array_position(weights, array_max(weights)).cast("int")
    )
