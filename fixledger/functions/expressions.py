"""Helpers for building column expressions."""

import json
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    from_json,
    get,
    lit,
    named_struct,
    size,
    sort_array,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote an identifier with backticks so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each expression in a mapping with its key."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def make_struct(**fields: ColumnOrName) -> Column:
    """Build a struct column from named fields."""
    return named_struct(
        *(arg for name, value in fields.items() for arg in (lit(name), value))
    )


def collection_literal(value: Any, data_type: str) -> Column:
    """Encode a list or dict as a single literal instead of one expression per element."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often the body or its lambdas use it."""
    return transform(F.array(value), lambda x: body(x))[0]


def first_matching_label(
    cases: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the key of the first true condition, or ``default`` if there is none."""
    labels = [when(condition, label) for label, condition in cases.items()]
    return coalesce(*labels, lit(default).cast("string"))


def non_null_array(values: Iterable[Column]) -> Column:
    """Build an array of the non-null values, preserving order."""
    return array_compact(F.array(*values))


def global_aggregates(df: DataFrame, **aggregates: Column) -> Column:
    """Return aggregates over all of ``df`` as a struct, using a scalar subquery instead of a join."""
    return df.agg(make_struct(**aggregates)).scalar()


def duplicate_flags(values: Column) -> Column:
    """Flag each array element that duplicates an earlier one. Return null if the array has no duplicates.

    This works within a row, so it needs no shuffle, and sorts the array to avoid pairwise comparisons.
    """

    def flag_adjacent_duplicates(sorted_items: Column) -> Column:
        def flag_item(item: Column, index: Column) -> Column:
            return make_struct(
                place=item["place"],
                is_repeat=item["value"] == get(sorted_items, index - 1)["value"],
            )

        return sort_array(transform(sorted_items, flag_item))["is_repeat"]

    def compute_flags(array: Column) -> Column:
        sorted_items = sort_array(
            transform(array, lambda value, index: make_struct(value=value, place=index))
        )
        return when(
            size(array_distinct(array)) < size(array),
            let(sorted_items, flag_adjacent_duplicates),
        )

    return let(values, compute_flags)


def is_duplicate_at(flags: ColumnOrName, index: Column) -> Column:
    """Check whether ``duplicate_flags`` flagged the element at a 0-based index. The result is never null."""
    return coalesce(get(flags, index), lit(False))
