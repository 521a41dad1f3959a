"""Validate, select, clean and add columns."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from fnmatch import fnmatchcase
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_user, expr, lit, posexplode, split, trim
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from fixledger.errors import InputError
from fixledger.functions.expressions import quoted
from fixledger.functions.text import strip

ARROW_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class AuditStamp:
    """UTC timestamp and user recorded for a write. Defaults to the current time and session user."""

    time: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    )
    user: str | None = None


def require_columns(
    df: DataFrame, names: Iterable[str], source_name: str = "the input"
) -> None:
    """Raise ``InputError`` listing all missing columns, before any job starts. Matching is case-insensitive."""
    available = {name.upper() for name in df.columns}
    missing = [name for name in names if name.upper() not in available]
    if missing:
        raise InputError(f"missing from {source_name}: {', '.join(missing)}")


def trim_all(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast the given columns (all by default) to string and trim surrounding whitespace. Nulls are preserved."""
    return df.withColumns(
        {
            name: strip(col(quoted(name)).cast("string"))
            for name in columns or df.columns
        }
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, keep_empty: bool = False
) -> DataFrame:
    """Select and cast the columns of ``df`` to fit ``schema``, matching names case-insensitively.

    Extra columns are dropped and missing ones are filled with null. Empty strings become null unless ``keep_empty``.
    """
    source_columns = {name.upper(): (name, data_type) for name, data_type in df.dtypes}
    if not any(target.name.upper() in source_columns for target in schema):
        raise InputError(
            f"none of the columns {df.columns} matches the target's {schema.names}"
        )

    def build_cast_expr(target: StructField) -> str:
        name, data_type = source_columns.get(target.name.upper(), (None, None))
        value = "NULL" if name is None else quoted(name)
        if data_type == "string" and not keep_empty:
            value = f"nullif({value}, '')"
        return f"CAST({value} AS {target.dataType.simpleString()}) AS {quoted(target.name)}"

    return df.selectExpr(*map(build_cast_expr, schema))


def with_audit_columns(
    df: DataFrame,
    time_columns: Sequence[str],
    user_columns: Sequence[str] = (),
    stamp: AuditStamp | None = None,
) -> DataFrame:
    """Set ``time_columns`` and ``user_columns`` to the audit stamp's time and user."""
    stamp = stamp or AuditStamp()
    time = lit(stamp.time.isoformat()).cast("timestamp_ntz")
    user = lit(stamp.user) if stamp.user else current_user()
    return df.withColumns(
        dict.fromkeys(time_columns, time) | dict.fromkeys(user_columns, user)
    )


def filter_names_like(
    names: Iterable[str], include: Sequence[str], exclude: Sequence[str] = ()
) -> list[str]:
    """Return the names that match any ``include`` glob pattern and no ``exclude`` pattern, ignoring case."""

    def matches_any(name: str, patterns: Sequence[str]) -> bool:
        return any(fnmatchcase(name.upper(), pattern.upper()) for pattern in patterns)

    return [
        name
        for name in names
        if matches_any(name, include) and not matches_any(name, exclude)
    ]


def select_like(
    df: DataFrame,
    include: Sequence[str] = ("*",),
    exclude: Sequence[str] = (),
    key: Sequence[str] = (),
) -> DataFrame:
    """Select columns by glob pattern. The ``key`` columns are always included."""
    require_columns(df, key)
    selected = {
        name.upper()
        for name in (*key, *filter_names_like(df.columns, include, exclude))
    }
    return df.select([quoted(name) for name in df.columns if name.upper() in selected])


def map_columns_to_headers(
    headers: DataFrame, taken: Sequence[str] = ()
) -> dict[str, str]:
    """Map a sanitized, unique column name to each distinct header in a single-column DataFrame.

    The headers are collected because Spark needs the full schema in memory; cell-by-cell readers need no schema.
    """
    columns: dict[str, str] = {}
    for (header,) in sorted(headers.distinct().collect()):
        name = re.sub(r"\W", "_", header.lower())
        while name in columns or name in taken:
            name += "_"
        columns[name] = header
    return columns


def with_computed_columns(
    df: DataFrame, formulas: Mapping[str, Column | str]
) -> DataFrame:
    """Add a column per formula, in order, so later ones can reference earlier ones. Strings are parsed as Spark SQL."""
    for name, formula in formulas.items():
        df = df.withColumn(name, expr(formula) if isinstance(formula, str) else formula)
    return df


def explode_delimited(
    df: DataFrame, column: str, output_column: str, separator: str = ";"
) -> DataFrame:
    """Explode a delimited column into one row per trimmed, non-empty token, keeping all input columns.

    ``<output_column>_pos`` is the token's 1-based position, counting empty tokens.
    """
    position_column = f"{output_column}_pos"
    return (
        df.select(
            "*",
            posexplode(split(column, re.escape(separator))).alias(
                position_column, output_column
            ),
        )
        .withColumns(
            {
                position_column: col(position_column) + 1,
                output_column: trim(output_column),
            }
        )
        .where(col(output_column) != "")
    )


def map_rows(
    df: DataFrame,
    function: Callable[[dict[str, Any]], Iterable[Mapping[str, Any]]],
    schema: StructType | str,
) -> DataFrame:
    """Flat-map ``function`` over the rows. It takes a row as a dict and yields dicts that match ``schema``.

    Every column of ``df`` is serialized to Python, so select only the required ones first.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in function(row)
        )
        for chunk in batched(results, ARROW_BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    return df.mapInArrow(map_batches, schema)
