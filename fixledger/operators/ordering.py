"""Global sorting and top-k selection. Every ``order`` must end in a column that breaks all ties."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright

from fixledger.functions.expressions import ColumnOrName, collection_literal
from fixledger.session import checkpoint

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


def sort_rows(
    df: DataFrame, order: Sequence[ColumnOrName], position_col: str
) -> DataFrame:
    """Sort a DataFrame of any size and add a 1-based row number as ``position_col``.

    The sorted partitions are checkpointed, so row numbers are stable across jobs and retries, and
    writing the result produces files whose names follow the sort order.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumn(position_col, monotonically_increasing_id())
    )
    partition_id = shiftright(position_col, _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    row_index = col(position_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn(
        position_col,
        collection_literal(list(offsets), "array<long>")[partition_id] + row_index,
    )


def top_k(
    df: DataFrame, order: Sequence[ColumnOrName], k: int, position_col: str
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1 in ``position_col``. Each task emits at most ``k`` rows."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(position_col, F.row_number().over(Window.orderBy(*order)))
    )


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    position_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``position_col``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only ``k`` rows per task.
    This holds for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(position_col, row_number).filter(col(position_col) <= k)
