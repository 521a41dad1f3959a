"""Compare versions of a table. Comparisons are null-safe, and case-insensitive for strings.

Keyed comparisons union their inputs and aggregate once. This needs a single shuffle, and partial
aggregation reduces a duplicate key to its first row by the ordering column before that shuffle.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    count,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
)

from fixledger.functions.expressions import (
    alias_columns,
    first_matching_label,
    non_null_array,
    make_struct,
)
from fixledger.functions.text import upper
from fixledger.operators.sequences import add_prefix_sums


def align_versions(
    old: DataFrame,
    new: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    order: str | None = None,
) -> DataFrame:
    """Return one row per key with ``old_<column>``, ``new_<column>`` and each side's row count.

    Without ``order``, duplicate keys cannot be resolved deterministically, so they fail the job.
    """
    position = col(order) if order else lit(0)

    def tag_side(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            *key, *columns, position.alias("_position"), lit(side).alias("_side")
        )

    unioned = tag_side(old, "old").union(tag_side(new, "new"))
    aligned = _pivot_versions(
        unioned, "_side", {"old": "old", "new": "new"}, key, columns, "_position"
    )
    if order:
        return aligned
    message = concat(
        lit("the key occurs more than once: "), struct(*key).cast("string")
    )
    return aligned.filter(
        assert_true(greatest("old_rows", "new_rows") == 1, message).isNull()
    )


def merge_diff(
    old: DataFrame,
    new: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    order: str | None = None,
) -> DataFrame:
    """Align both versions by key and add ``diff_status``: Same, Changed, Added or Removed."""
    return align_versions(old, new, key, columns, order).withColumn(
        "diff_status", _change_status(old, columns, "old", "new")
    )


def cell_diff(
    old: DataFrame,
    new: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    order: str | None = None,
) -> DataFrame:
    """Return one row per changed cell for keys in both versions, with the old and new values as strings."""

    def diff_column(name: str) -> Column:
        before, after = (
            col(f"{side}_{name}").cast("string") for side in ("old", "new")
        )
        change = make_struct(column_name=lit(name), old_value=before, new_value=after)
        return when(_values_differ(old, [name], "old", "new"), change)

    matched = align_versions(old, new, key, columns, order).filter(
        least("old_rows", "new_rows") > 0
    )
    return matched.select(*key, inline(non_null_array(map(diff_column, columns))))


def compare_versions(
    versions: DataFrame,
    tag: str,
    prefixes: Mapping[str, Any],
    key: Sequence[str],
    columns: Sequence[str],
    order: str,
) -> DataFrame:
    """Compare several versions with a baseline, returning one row per key and one column group per version.

    ``prefixes`` maps each version's column prefix to its value in the ``tag`` column, baseline first.
    The other versions also get ``<prefix>_status``, which is Absent when neither side has the key.
    """
    baseline, *other_prefixes = prefixes
    statuses = {
        f"{prefix}_status": _change_status(versions, columns, baseline, prefix)
        for prefix in other_prefixes
    }
    output_columns = [f"{baseline}_{name}" for name in columns]
    output_columns += [
        f"{prefix}_{name}" for prefix in other_prefixes for name in ("status", *columns)
    ]
    return (
        _pivot_versions(versions, tag, prefixes, key, columns, order)
        .withColumns(statuses)
        .select(*key, *output_columns)
    )


def compare_tables(
    old: DataFrame, new: DataFrame, columns: Sequence[str], row_id: str
) -> DataFrame:
    """Compare two keyless tables as multisets, pairing the nth occurrence of a row on each side.

    ``side`` is '==' for a matched pair, '<=' for an unmatched old row and '=>' for an unmatched new row. The
    integer ``row_id`` orders the occurrences and is returned as ``old_row_id`` and ``new_row_id``.
    """

    def tag_side(df: DataFrame, is_old: bool) -> DataFrame:
        values = alias_columns(
            {name: _normalize_for_comparison(df, name, col(name)) for name in columns}
        )
        return df.select(*values, row_id, lit(is_old).alias("_is_old"))

    # Count both sides in one window so that pairing occurrences needs no second shuffle.
    is_old = col("_is_old")
    counters = {"_old_copy": is_old.cast("int"), "_new_copy": (~is_old).cast("int")}
    numbered = add_prefix_sums(
        tag_side(old, True).union(tag_side(new, False)), counters, [row_id], columns
    )
    occurrence = when(is_old, col("_old_copy")).otherwise(col("_new_copy"))
    pairs = numbered.groupBy(*columns, occurrence.alias("_copy")).agg(
        F.min(when(is_old, col(row_id))).alias("old_row_id"),
        F.min(when(~is_old, col(row_id))).alias("new_row_id"),
    )
    side = first_matching_label(
        {"<=": col("new_row_id").isNull(), "=>": col("old_row_id").isNull()}, "=="
    )
    return pairs.drop("_copy").withColumn("side", side)


def _pivot_versions(
    df: DataFrame,
    tag: str,
    prefixes: Mapping[str, Any],
    key: Sequence[str],
    columns: Sequence[str],
    order: str,
) -> DataFrame:
    aggregates = {}
    for prefix, tag_value in prefixes.items():
        position = when(col(tag) == tag_value, col(order))
        aggregates[f"{prefix}_rows"] = count(position)
        aggregates |= {f"{prefix}_{name}": min_by(name, position) for name in columns}
    return df.groupBy(*key).agg(*alias_columns(aggregates))


def _normalize_for_comparison(source: DataFrame, name: str, value: Column) -> Column:
    return upper(value) if dict(source.dtypes)[name] == "string" else value


def _values_differ(
    source: DataFrame, columns: Sequence[str], old: str, new: str
) -> Column:
    def build_comparison_struct(prefix: str) -> Column:
        return make_struct(
            **{
                name: _normalize_for_comparison(source, name, col(f"{prefix}_{name}"))
                for name in columns
            }
        )

    return ~build_comparison_struct(old).eqNullSafe(build_comparison_struct(new))


def _change_status(
    source: DataFrame, columns: Sequence[str], old: str, new: str
) -> Column:
    not_in_old = col(f"{old}_rows") == 0
    not_in_new = col(f"{new}_rows") == 0
    cases = {
        "Absent": not_in_old & not_in_new,
        "Added": not_in_old,
        "Removed": not_in_new,
        "Changed": _values_differ(source, columns, old, new),
    }
    return first_matching_label(cases, "Same")
