"""Shared training utilities: the holdout split, bounded sampling of labelled text, and an optimiser."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    crc32,
    length,
    pmod,
    substring,
    xxhash64,
)

from fixledger.errors import InputError
from fixledger.functions.expressions import ColumnOrName, as_column, collection_literal
from fixledger.llm.frames import as_bytes

MAX_LABELS = 256


def is_held_out(doc_id: ColumnOrName) -> Column:
    """Return whether a document is in the 25% holdout set excluded from training, or null for a null id."""
    return crc32(as_column(doc_id).cast("string")) % 4 == 2


def sample_texts(
    labelled_df: DataFrame,
    doc_id: str,
    label: str,
    text: str,
    rows_per_label: int,
    bytes_per_label: int,
) -> DataFrame:
    """Take a stratified sample of about ``rows_per_label`` texts per label, capped at ``bytes_per_label`` bytes.

    Returns ``label`` (as a string), ``position`` and ``data`` (the text as bytes). Rows are sampled by a hash of
    their id, so the result is independent of partitioning. Null labels are dropped and rows are deduplicated.
    Texts that would use much of the byte budget are ordered last, and the text that exceeds it is truncated.
    Raises ``InputError`` for more than ``MAX_LABELS`` labels, which bounds the size of the sample and the model.
    """
    candidates_df = labelled_df.filter(col(label).isNotNull()).select(
        col(label).cast("string").alias("label"),
        (pmod(xxhash64(doc_id), 1 << 52) / (1 << 52)).alias("draw"),
        as_bytes(text).alias("data"),
    )
    label_counts = (
        candidates_df.groupBy("label").agg(count_distinct("draw")).take(MAX_LABELS + 1)
    )
    if len(label_counts) > MAX_LABELS:
        raise InputError(
            f"{label} has more than {MAX_LABELS} different values, too many for a model that tasks hold"
        )
    fractions = {name: rows_per_label / count for name, count in label_counts}
    # The first filter does not reference the label, so it can be pushed down to the scan even through a join.
    sampled_df = candidates_df.filter(
        col("draw") < max(fractions.values(), default=0.0)
    )
    sampled_df = sampled_df.filter(
        col("draw") < collection_literal(fractions, "map<string,double>")[col("label")]
    ).distinct()

    size = length("data") + 1
    label_window = Window.partitionBy("label").orderBy(
        size > bytes_per_label // 16, "draw", "data"
    )
    capped_df = sampled_df.withColumn(
        "position", F.sum(size).over(label_window) - size
    ).filter(col("position") < bytes_per_label)
    remaining_bytes = (bytes_per_label - col("position")).cast("int")
    return capped_df.select(
        "label", "position", substring("data", 1, remaining_bytes).alias("data")
    )


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with linear learning rate decay to zero. Updates weights in place."""

    def __init__(self, weights: Sequence[np.ndarray], learning_rate: float, steps: int):
        self.weights = weights
        self.rate = learning_rate
        self.steps = steps
        self.done = 0
        self.means = [np.zeros_like(weight) for weight in weights]
        self.squares = [np.zeros_like(weight) for weight in weights]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one gradient update to the weights."""
        learning_rate = self.rate * (1 - self.done / self.steps)
        self.done += 1
        for weight, exp_avg, exp_avg_sq, gradient in zip(
            self.weights, self.means, self.squares, gradients
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            weight -= (
                learning_rate
                * exp_avg
                / (1 - 0.9**self.done)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**self.done)) + 1e-8)
            )
