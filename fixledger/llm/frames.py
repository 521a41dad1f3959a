"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode_outer,
    lit,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    unhex,
    xxhash64,
)

from fixledger.functions.expressions import ColumnOrName, as_column
from fixledger.session import materialize, session_settings

# Maximum Bloom filter size in longs (16 MB). More keys raise the false positive rate but never cause false negatives.
MAX_FILTER_WORDS = 1 << 21


def as_bytes(text: ColumnOrName) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return coalesce(as_column(text).cast("string"), lit("")).cast("binary")


def digest(*parts: ColumnOrName) -> Column:
    """Hash the values into a 128-bit join key, treating null as empty. Only the last value may contain a NUL."""
    joined = concat_ws("\0", *(as_bytes(part).cast("string") for part in parts))
    return unhex(substring(sha2(joined, 256), 1, 32))


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared directory and let Spark clean up its shuffle files."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True},
    ):
        return materialize(df, label)


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating the struct only once."""
    temp_col = unused_column_name(df, "_record")
    with_struct = df.withColumn(temp_col, struct_expr)
    return with_struct.withColumns(
        {
            field: col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def bloom_filter(hashes: DataFrame) -> Callable[[Column], Column]:
    """Build a Bloom filter predicate from a materialized single-column DataFrame of 64-bit hashes."""
    n_words = min(1 << (hashes.count() // 4).bit_length(), MAX_FILTER_WORDS)

    def word_index(value: Column) -> Column:
        return value.bitwiseAND(n_words - 1).cast("int")

    def bit_mask(value: Column) -> Column:
        positions = (
            shiftright(value, shift).bitwiseAND(63).cast("int")
            for shift in (40, 46, 52)
        )
        bit1, bit2, bit3 = (
            call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions
        )
        return bit1.bitwiseOR(bit2).bitwiseOR(bit3)

    entries = hashes.select(
        word_index(hashes[0]).alias("word"), bit_mask(hashes[0]).alias("bits")
    )
    entries = entries.union(
        hashes.sparkSession.range(n_words, numPartitions=1).selectExpr("int(id)", "0L")
    )
    words = entries.groupBy("word").agg(bit_or("bits").alias("bits"))
    bitset = stage(
        words.agg(
            sort_array(collect_list(struct("word", "bits")))["bits"].alias("all")
        ),
        "filter",
    )
    return lambda value: bitset.scalar()[word_index(value)].bitwiseAND(
        bit_mask(value)
    ) == bit_mask(value)


def split_by_keys(
    rows: DataFrame, name: str, key: Column, lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add ``key`` as column ``name`` and split ``rows`` into possible matches and definite non-matches.

    Uses a Bloom filter of the materialized ``lookup_keys``, so only possible matches need to be shuffled for a join.
    """
    # Wrapping the key in a generator stops the optimizer from recomputing it for each reference in the filter.
    keyed = rows.withColumn(name, explode_outer(array(key)))
    might_match = bloom_filter(lookup_keys.select(xxhash64(lookup_keys[0])))(
        xxhash64(name)
    )
    return keyed.filter(might_match), keyed.filter(~might_match)


def with_lookup_fields(
    docs: DataFrame,
    key: Column,
    lookup: DataFrame,
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``lookup`` on ``key`` and add the fields of the struct ``build_fields(match)`` as columns.

    ``match`` is the matching lookup row, or null if there is none. Most unmatched documents bypass the join. The lookup
    table grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting the texts, and staging the
    table first lets adaptive query execution split skewed keys.
    """
    key_col = unused_column_name(docs, "_key")
    match_col = unused_column_name(docs, "_found")
    lookup = stage(lookup, "verdicts")
    lookup_structs = lookup.select(
        col("key").alias(key_col), struct(*lookup.drop("key").columns).alias(match_col)
    )
    candidates, unmatched = split_by_keys(docs, key_col, key, lookup.select("key"))
    joined = candidates.join(
        lookup_structs.hint("shuffle_hash"), key_col, "left"
    ).unionByName(unmatched, allowMissingColumns=True)
    return with_struct_fields(joined, build_fields(col(match_col))).drop(
        key_col, match_col
    )
