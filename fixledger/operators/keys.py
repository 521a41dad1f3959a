"""Skew-resistant joins, lookups and deduplication."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from fixledger.functions.expressions import (
    ColumnOrName,
    alias_columns,
    as_column,
    collection_literal,
    quoted,
)
from fixledger.functions.text import upper

JoinKeys = Sequence[str] | Mapping[str, ColumnOrName]

# The salts used by each group are tracked in a 64-bit mask.
_SALT_BUCKETS = 64


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: JoinKeys, how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be heavily skewed, to a lookup table with few rows per key.

    ``on`` lists shared column names, or maps the lookup table's key columns to expressions over ``rows``.
    The result has the columns of ``rows``, followed by the non-key columns of ``lookup_df``.

    Spark broadcasts small lookup tables. For larger ones, adaptive query execution splits a hot key across
    tasks, but only if both sides come directly from a shuffle. A table that was just grouped by the key
    does not, so the join condition also includes a hash of the key, which neither side is partitioned by.
    Rows with a null key never match; they are distributed by their first bigint column instead.
    """
    keys = on if isinstance(on, Mapping) else {name: name for name in on}
    left_keys = [as_column(key) for key in keys.values()]
    right_keys = [f"_lookup_{name}" for name in keys]
    cast_keys = [
        key.try_cast(lookup_df.schema[name].dataType)
        for key, name in zip(left_keys, keys)
    ]
    key_conditions = [key == col(name) for key, name in zip(left_keys, right_keys)]
    lookup_df = lookup_df.withColumnsRenamed(dict(zip(keys, right_keys)))
    has_null_key = reduce(or_, (key.isNull() for key in left_keys))
    bigint_columns = [
        quoted(name)
        for name, data_type in rows.dtypes
        if data_type == "bigint" and name not in lookup_df.columns
    ]
    # xxhash64 ignores nulls, so the salt only affects rows with a null key.
    null_key_salt = [
        when(has_null_key, col(name))
        for name in bigint_columns[:1]
        if how in ("left", "left_anti")
    ]
    return rows.join(
        lookup_df,
        [
            xxhash64(*cast_keys, *null_key_salt) == xxhash64(*right_keys),
            *key_conditions,
        ],
        how,
    ).drop(*right_keys)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    having: Column | None = None,
    how: str = "inner",
    **aggregates: Column,
) -> DataFrame:
    """Add group-level aggregates to each row, for the groups that satisfy ``having``.

    This acts as a window over ``keys`` without moving a whole group into one task. Groups are partially
    aggregated before the shuffle and joined back on a salt derived from ``salt_columns``; each group's
    aggregates are replicated only to the salts it uses. Rows with a null key belong to no group. Rows
    without a matching group are retained, with null aggregates, only if ``how`` is 'left'.
    """
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(*salt_columns), _SALT_BUCKETS).cast("int")
    )
    salt_mask = bit_or(expr("shiftleft(1L, _salt)")).alias("_salts")
    groups = (
        salted.groupBy(*keys)
        .agg(salt_mask, *alias_columns(aggregates))
        .filter(lit(True) if having is None else having)
    )
    salts = F.filter(
        collection_literal(list(range(_SALT_BUCKETS)), "array<int>"),
        lambda salt: bit_get("_salts", salt) == 1,
    )
    return salted.join(
        groups.withColumn("_salt", explode(salts)), [*keys, "_salt"], how
    ).drop("_salt", "_salts")


def dedup_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``. Null is treated as a regular key value.

    Any ``aggregates`` are computed over all rows of the key. Because this is an aggregation, each task
    reduces a hot key to one row before the shuffle, and columns unused downstream are pruned.
    """
    sort_key = f"({', '.join(map(quoted, order))})"
    value_columns = [quoted(name) for name in df.columns if name not in keys]
    first_values = [
        expr(f"min_by({name}, {sort_key}) AS {name}") for name in value_columns
    ]
    return (
        df.groupBy(*keys)
        .agg(*first_values, *alias_columns(aggregates))
        .selectExpr(*map(quoted, [*df.columns, *aggregates]))
    )


def lookup_first(
    df: DataFrame,
    key: str,
    lookup_df: DataFrame,
    lookup_key: str,
    order: Sequence[str],
    ignore_case: bool = True,
) -> DataFrame:
    """Add the non-key columns of the first matching ``lookup_df`` row, or nulls if there is no match."""
    normalize_key = upper if ignore_case else col
    normalized_lookup = lookup_df.withColumn(
        lookup_key, normalize_key(lookup_key)
    ).filter(col(lookup_key).isNotNull())
    return join_lookup(
        df,
        dedup_first(normalized_lookup, [lookup_key], order),
        {lookup_key: normalize_key(key)},
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``copies``."""
    return df.groupBy(*keys).agg(count("*").alias("copies")).filter(col("copies") > 1)


def find_orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the child rows whose non-null key is missing from the parent."""
    return join_lookup(
        child.filter(col(key).isNotNull()), parent.select(key), [key], "left_anti"
    )
