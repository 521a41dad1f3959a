"""Row numbering, prefix sums and forward fill, without moving a table or a large group into one task.

Rows are ordered by a non-null integer *position*, such as a row id. Large groups are split into blocks
of adjacent positions. Each block is aggregated to one row, those rows are accumulated recursively, and
each block's window then starts from a seed row that holds the aggregate of all preceding blocks.
Results do not depend on input partitioning, so task retries are deterministic.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, when, xxhash64

from fixledger.functions.expressions import ColumnOrName, as_column, make_struct
from fixledger.functions.text import empty_to_null
from fixledger.session import checkpoint

# A block spans 2**14 positions. The two levels above it split the remaining 50 position bits,
# so no task processes more than 2**25 block totals, regardless of how ids are distributed.
BLOCK_BITS = 14
_LEVEL_BITS = (BLOCK_BITS, 25)

# Above this many large groups, it is simpler to split every group than to list the large ones.
_MAX_COLLECTED_GROUPS = 1_000


def in_large_group(df: DataFrame, by: Sequence[str]) -> Column | None:
    """Return a predicate matching all rows of groups larger than one block, or None if there are none.

    This triggers a count by key hash, so that small groups avoid the cost of being split.
    """
    if not by:
        return lit(True)
    group_hash = xxhash64(*by)
    group_sizes = df.groupBy(group_hash.alias("group")).count()
    large_groups = group_sizes.filter(col("count") > 1 << BLOCK_BITS).take(
        _MAX_COLLECTED_GROUPS + 1
    )
    if len(large_groups) > _MAX_COLLECTED_GROUPS:
        return lit(True)
    return (
        group_hash.isin([row.group for row in large_groups]) if large_groups else None
    )


def add_prefix_sums(
    df: DataFrame,
    values: Mapping[str, ColumnOrName],
    order: Sequence[str],
    by: Sequence[str] = (),
    all_groups_large: bool = False,
) -> DataFrame:
    """Add an exclusive prefix sum within the group for each of ``values``; the first row gets 0.

    ``order`` is the position column, followed by any tie-breakers. Set ``all_groups_large`` to skip
    large-group detection when there are only a few groups.
    """
    is_large_group = lit(True) if all_groups_large else in_large_group(df, by)
    rows = df.withColumns({name: as_column(value) for name, value in values.items()})
    return _aggregate_preceding(
        rows, list(values), F.sum, by, order, is_large_group
    ).fillna(0, list(values))


def assign_ids(
    df: DataFrame,
    output_col: str,
    order: Sequence[str],
    by: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Assign consecutive row ids, globally or within each group."""
    return add_prefix_sums(df, {output_col: lit(1)}, order, by).withColumn(
        output_col, col(output_col) + start
    )


def forward_fill(
    df: DataFrame, columns: Sequence[str], position_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fill nulls and empty strings with the last non-empty value that precedes them in the group.

    Columns are filled independently. ``filled_cells`` counts the values filled in each row.
    """
    dtypes = dict(df.dtypes)
    current = {
        name: empty_to_null(name) if dtypes[name] == "string" else col(name)
        for name in columns
    }
    candidates = {
        f"_above_{name}": when(
            value.isNotNull(), make_struct(position=position_col, value=value)
        )
        for name, value in current.items()
    }
    rows = _aggregate_preceding(
        df.withColumns(candidates),
        list(candidates),
        F.max,
        by,
        [position_col],
        in_large_group(df, by),
    )
    previous = {name: col(f"_above_{name}.value") for name in columns}
    filled = {name: coalesce(current[name], previous[name]) for name in columns}
    filled_count = sum(
        (current[name].isNull() & previous[name].isNotNull()).cast("int")
        for name in columns
    )
    return rows.withColumns({**filled, "filled_cells": filled_count}).drop(*candidates)


def add_previous_position(
    df: DataFrame, output_col: str, position_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the position of the previous row in the group, or null for the first row."""
    return _aggregate_preceding(
        df.withColumn(output_col, col(position_col)),
        [output_col],
        F.max,
        by,
        [position_col],
        in_large_group(df, by),
    )


def assign_run_ids(
    df: DataFrame, output_col: str, key: str, position_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Assign 1-based ids to each group's runs of consecutive rows with the same ``key``, using null-safe equality."""
    is_large_group = in_large_group(df, by)
    rows = df.withColumn("_previous", make_struct(position=position_col, key=key))
    rows = _aggregate_preceding(
        rows, ["_previous"], F.max, by, [position_col], is_large_group
    )
    is_run_start = (
        col("_previous").isNull() | ~col("_previous.key").eqNullSafe(col(key))
    ).cast("long")
    rows = rows.withColumns({"_starts": is_run_start, output_col: is_run_start}).drop(
        "_previous"
    )
    rows = _aggregate_preceding(
        rows if is_large_group is None else checkpoint(rows),
        [output_col],
        F.sum,
        by,
        [position_col],
        is_large_group,
    )
    return rows.withColumn(
        output_col, coalesce(output_col, lit(0)) + col("_starts")
    ).drop("_starts")


def _aggregate_preceding(
    df: DataFrame,
    columns: Sequence[str],
    agg_func: Callable[[str], Column],
    by: Sequence[str],
    order: Sequence[str],
    is_large_group: Column | None,
    level_bits: Sequence[int] = _LEVEL_BITS,
) -> DataFrame:
    """Replace each column with ``agg_func`` (sum or max) over the preceding rows of the group.

    Groups matching ``is_large_group`` are processed in blocks; the rest use one window partition each.
    """

    def apply_window(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return rows.withColumns({name: agg_func(name).over(window) for name in columns})

    if is_large_group is None or not level_bits:
        return apply_window(df, by)
    position_col = order[0]
    rows = df.withColumn(
        "_block",
        when(is_large_group, shiftright(col(position_col).cast("long"), level_bits[0])),
    )
    block_totals = (
        rows.filter(is_large_group)
        .groupBy(*by, col("_block").alias(position_col))
        .agg(*(agg_func(name).alias(name) for name in columns))
    )
    seeds = _aggregate_preceding(
        block_totals, columns, agg_func, by, [position_col], lit(True), level_bits[1:]
    )
    # A seed row has a null position, so it sorts first in its block.
    seeds = seeds.withColumnRenamed(position_col, "_block").withColumn(
        "_is_seed", lit(True)
    )
    seeded = apply_window(
        rows.unionByName(seeds, allowMissingColumns=True), [*by, "_block"]
    )
    return seeded.filter(col("_is_seed").isNull()).drop("_block", "_is_seed")
