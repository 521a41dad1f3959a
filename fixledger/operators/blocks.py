"""Lookup joins and row numbering for large, wide tables, shuffling the wide rows at most once.

Rows with adjacent ids come from the same assessment and share much of their text. Shuffling by a join key destroys
that locality, which hurts compression in the shuffle and in every table written downstream. These operators either
partition rows by blocks of adjacent ids or leave them in place, and move the narrow lookup data instead.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_and,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    get,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    transform,
    when,
)

from fixledger.functions.expressions import ColumnOrName, as_column
from fixledger.operators.keys import join_lookup
from fixledger.operators.sequences import BLOCK_BITS, assign_ids, add_prefix_sums
from fixledger.session import HIGH_COMPRESSION_CODEC, materialize

BLOCK_COLUMN = "_id_block"

_ROWS_PER_TASK = 8 << BLOCK_BITS
_NULL_BLOCK_ID = -(1 << 62)

# A set of ids is stored as a bitset of longs, or *words*, of 2**6 bits each.
_WORD_BITS = 6
_WORDS_PER_BLOCK = 1 << (BLOCK_BITS - _WORD_BITS)

# Broadcast limits: words in a sparse table's key bitset, and blocks (3 KB each) used for renumbering.
_MAX_MARK_WORDS = 1 << 20
_MAX_BROADCAST_BLOCKS = 1 << 14


def get_block_id(position: str) -> Column:
    """Return the block id for an integer id. Null ids get their own block, which sorts first."""
    return coalesce(
        shiftright(col(position).cast("long"), BLOCK_BITS), lit(_NULL_BLOCK_ID)
    )


def estimate_block_partitions(df: DataFrame) -> int:
    """Estimate the partition count needed to limit each task to a few blocks of rows."""
    return max(
        df.count() // _ROWS_PER_TASK + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )


def join_blocks(
    rows: DataFrame, position: str, lookup: DataFrame, on: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Left join a ``lookup`` table that has one row per key and block (``BLOCK_COLUMN``) using that key.

    ``on`` maps the lookup's key columns to expressions over ``rows``. If both are partitioned by block, and the result
    is computed under ``joins_in_place``, neither is shuffled again. A hot key is spread across its blocks.
    """
    keys = {f"_lookup_{name}": as_column(key) for name, key in on.items()}
    lookup = lookup.withColumnsRenamed(dict(zip(on, keys))).hint("shuffle_hash")
    conditions = [
        key == col(name)
        for name, key in {BLOCK_COLUMN: get_block_id(position), **keys}.items()
    ]
    return rows.join(lookup, conditions, "left").drop(BLOCK_COLUMN, *keys)


def join_sparse(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Run a left ``join_lookup`` on an integer key, skipping the shuffle for rows that cannot match.

    Rows are prefiltered with a bounded bitset of the lookup keys. Bit collisions only send extra rows to the join.
    """
    lookup = materialize(lookup, "lookup", HIGH_COMPRESSION_CODEC)
    word_index = _word(key).bitwiseAND(_MAX_MARK_WORDS - 1)
    bitset = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(_bit_mask(key)).alias("_marks")
    )
    joined = rows.join(broadcast(bitset), word_index == col("_word"), "left")
    may_match = coalesce(col("_marks").bitwiseAND(_bit_mask(key)) != 0, lit(False))
    candidates, unmatched = (
        joined.filter(condition).drop(*bitset.columns)
        for condition in (may_match, ~may_match)
    )
    return join_lookup(candidates, lookup, [key]).unionByName(
        unmatched, allowMissingColumns=True
    )


def add_row_numbers_by_block(
    df: DataFrame, name: str, order: Sequence[str]
) -> DataFrame:
    """Add consecutive row numbers from 1. ``df`` is evaluated once, and not shuffled if partitioned by block."""
    block = get_block_id(order[0])
    row_number = F.row_number().over(Window.partitionBy(block).orderBy(*order))
    numbered = materialize(
        df.withColumn(name, row_number), "placed", HIGH_COMPRESSION_CODEC
    )
    block_sizes = numbered.groupBy(block.alias(BLOCK_COLUMN)).agg(
        count("*").alias("_before")
    )
    offsets = materialize(
        add_prefix_sums(block_sizes, {"_before": "_before"}, [BLOCK_COLUMN]), "offsets"
    )
    return (
        join_lookup(numbered, offsets, {BLOCK_COLUMN: block})
        .withColumn(name, col("_before") + col(name))
        .drop("_before")
    )


def renumber(df: DataFrame, name: str, position: str) -> DataFrame:
    """Add consecutive row numbers from 1, ordered by an integer id, regardless of partitioning.

    A row's number is the count of ids up to and including its own, computed from a broadcast bitset of the ids.
    Falls back to a shuffle if ids are duplicated, are null or span too many blocks to broadcast.
    """
    words = df.groupBy(
        get_block_id(position).alias(BLOCK_COLUMN),
        _word_index_in_block(position).alias("slot"),
    ).agg(bit_or(_bit_mask(position)).alias("bits"), count("*").alias("rows"))
    preceding_rows = F.sum("rows").over(
        Window.partitionBy(BLOCK_COLUMN).orderBy("slot")
    ) - col("rows")
    entry = when(isnotnull("slot"), struct("slot", struct("bits", "earlier")))
    words_by_block = (
        words.withColumn("earlier", preceding_rows.try_cast("int"))
        .groupBy(BLOCK_COLUMN)
        .agg(
            map_from_entries(collect_list(entry)).alias("words"),
            F.sum("rows").alias("_before"),
            bool_and(bit_count("bits").eqNullSafe(col("rows"))).alias("is_unique"),
        )
    )
    slots = transform(
        sequence(lit(0), lit(_WORDS_PER_BLOCK - 1)), lambda slot: col("words")[slot]
    )
    blocks = words_by_block.withColumns(
        {"_bits": slots["bits"], "_earlier": slots["earlier"]}
    ).drop("words")
    blocks = materialize(blocks, "ids", HIGH_COMPRESSION_CODEC)
    block_count, is_unique = blocks.agg(count("*"), bool_and("is_unique")).first()
    if not is_unique or block_count > _MAX_BROADCAST_BLOCKS:
        return assign_ids(df, name, [position])

    blocks = add_prefix_sums(
        blocks.drop("is_unique"), {"_before": "_before"}, [BLOCK_COLUMN]
    )
    prefix_bits = call_function(
        "shiftleft",
        get("_bits", _word_index_in_block(position)),
        63 - _bit_offset(position),
    )
    row_number = (
        col("_before")
        + get("_earlier", _word_index_in_block(position))
        + bit_count(prefix_bits)
    )
    joined = df.join(
        broadcast(blocks), get_block_id(position) == col(BLOCK_COLUMN), "left"
    )
    return joined.withColumn(name, row_number).drop(*blocks.columns)


def _word(column: str) -> Column:
    return shiftright(col(column).try_cast("long"), _WORD_BITS)


def _word_index_in_block(column: str) -> Column:
    return _word(column).bitwiseAND(_WORDS_PER_BLOCK - 1).cast("int")


def _bit_offset(column: str) -> Column:
    return col(column).try_cast("long").bitwiseAND(63).cast("int")


def _bit_mask(column: str) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), _bit_offset(column))
