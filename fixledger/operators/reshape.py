"""Multiline record consolidation and unions of DataFrames with different schemas."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    lit,
    min_by,
    shiftright,
    sort_array,
    when,
)

from fixledger.functions.expressions import alias_columns, make_struct
from fixledger.functions.text import empty_to_null, upper
from fixledger.operators.sequences import BLOCK_BITS, in_large_group


def consolidate_multiline(
    df: DataFrame, keys: Sequence[str], separators: Mapping[str, str], position_col: str
) -> DataFrame:
    """Merge the rows that share ``keys``, ignoring case, and count them in ``merged_rows``.

    The columns in ``separators`` are concatenated in order of the integer ``position_col``, skipping null
    and empty values. All other columns come from the group's first row. Very large groups are
    pre-aggregated by block across tasks, so the final aggregation handles only the text it has to return.
    """
    dtypes = dict(df.dtypes)
    group_keys = {
        f"_key_{name}": upper(name) if dtypes[name] == "string" else col(name)
        for name in keys
    }

    def merge_column(name: str) -> Column:
        if name not in separators:
            return min_by(name, position_col)
        parts = collect_list(
            when(col(name) != "", make_struct(position=position_col, text=name))
        )
        return array_join(sort_array(parts)["text"], separators[name])

    aggregates = alias_columns(
        {name: merge_column(name) for name in df.columns}
        | {"merged_rows": F.sum("merged_rows")}
    )
    rows = df.withColumns(group_keys | {"merged_rows": lit(1)})
    is_large_group = in_large_group(rows, list(group_keys))
    if is_large_group is not None:
        rows = rows.groupBy(
            *group_keys, when(is_large_group, shiftright(position_col, BLOCK_BITS))
        ).agg(*aggregates)
    merged = rows.groupBy(*group_keys).agg(*aggregates).drop(*group_keys)
    return merged.withColumns({name: empty_to_null(name) for name in separators})


def union_by_name(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def stack_tables(
    tables: Mapping[str, DataFrame], source_col: str = "from_table"
) -> DataFrame:
    """Union tables by position under the first table's column names, recording each row's table in ``source_col``."""
    return reduce(
        DataFrame.union,
        (df.withColumn(source_col, lit(name)) for name, df in tables.items()),
    )
