"""Extract one table from each stored HTML page, as records or as one row per cell.

Tables are indexed from 0 in start tag order. Missing end tags are inferred as in ``html_cells``, and a nested table
is included in the text of its parent cell. Only pages with nested tables are shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    bool_or,
    col,
    concat,
    exists,
    forall,
    get,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_replace,
    rtrim,
    size,
    transform,
    when,
)

from fixledger.functions.expressions import ColumnOrName, quoted
from fixledger.functions.numbers import plain_number
from fixledger.session import repartition_across_cores
from fixledger.sources import html_markup
from fixledger.sources.html_markup import cell_text, extract_elements, is_header
from fixledger.sources.nested_tables import isolate_table

# If any page exceeds this size, table rows are repartitioned to parallelize text extraction.
_LARGE_PAGE_BYTES = 2 << 20


def html_records(
    pages_df: DataFrame,
    key: Sequence[str],
    headers: Sequence[str],
    numbers: Mapping[str, str] | None = None,
    html_column: str = "html",
    index: int = 0,
    skip_rows: int = 0,
) -> DataFrame:
    """Parse one table per page into records with a ``row_no`` and one column for each name in ``headers``.

    After ``skip_rows``, any row with a ``td`` and some text is a data row. Cells map to headers by position: extra
    cells are dropped and missing cells are null. ``numbers`` maps the names of additional numeric columns to the
    headers they are parsed from.
    """

    def is_data_row(row: Column, position: Column) -> Column:
        return (
            (position >= skip_rows)
            & ~forall(row, is_header)
            & exists(row, html_markup.has_text)
        )

    tables_df, has_large_page = _extract_table_rows(pages_df, key, html_column, index)
    rows_df = tables_df.select(
        *key, posexplode(F.filter("rows", is_data_row)).alias("row_index", "cells")
    )
    if has_large_page:
        rows_df = repartition_across_cores(rows_df, *key, "row_index")
    text_columns = (
        cell_text(get("cells", position)).alias(header)
        for position, header in enumerate(headers)
    )
    records_df = rows_df.select(
        *key, (col("row_index") + 1).alias("row_no"), *text_columns
    )
    return records_df.withColumns(
        {name: plain_number(quoted(header)) for name, header in (numbers or {}).items()}
    )


def html_tables(
    pages_df: DataFrame,
    key: Sequence[str],
    html_column: str = "html",
    index: int = 0,
    skip_rows: int = 0,
) -> DataFrame:
    """Parse one table per page into one row per cell, with its ``row_no``, ``col_no`` and ``header``.

    Headers come from the ``th`` cells of the first row after ``skip_rows`` and are normalized to identifiers. If
    there are none, they default to P0, P1 and so on. Rows without a ``td`` are skipped. Cells map to headers by
    position: extra cells are dropped and missing cells are null.
    """
    first_row = get("rows", skip_rows)
    has_headers = size("titles") > 0

    def is_data_row(row: Column, position: Column) -> Column:
        return (position >= has_headers.cast("int") + skip_rows) & ~forall(
            row, is_header
        )

    null_headers = array_repeat(lit(None).cast("string"), size(first_row))
    identifier = regexp_replace(
        array_join(html_markup.extract_text_nodes("title"), ""),
        r"[^\p{L}\p{Nd}_]+",
        "_",
    )
    default_header = concat(lit("P"), col("place").cast("string"))
    header = when(col("title").isNotNull(), rtrim(identifier, lit("_"))).otherwise(
        default_header
    )

    tables_df, has_large_page = _extract_table_rows(pages_df, key, html_column, index)
    tables_df = tables_df.withColumn(
        "titles", F.filter(first_row, is_header)
    ).withColumn("rows", F.filter("rows", is_data_row))
    tables_df = tables_df.withColumn(
        "titles", when(has_headers, col("titles")).otherwise(null_headers)
    )
    rows_df = tables_df.select(
        *key, "titles", posexplode_outer("rows").alias("row_index", "cells")
    )
    if has_large_page:
        rows_df = repartition_across_cores(rows_df, *key, "row_index")
    return (
        rows_df.select(
            *key,
            "row_index",
            "cells",
            posexplode_outer("titles").alias("place", "title"),
        )
        .dropna(subset=["row_index", "place"])
        .withColumn("cell", get("cells", "place"))
        .select(
            *key,
            (col("row_index") + 1).alias("row_no"),
            (col("place") + 1).alias("col_no"),
            header.alias("header"),
            cell_text(col("cell")).alias("cell_text"),
        )
    )


def _extract_table_rows(
    pages_df: DataFrame, key: Sequence[str], html_column: str, index: int
) -> tuple[DataFrame, bool]:
    """Return each page's table as ``rows`` of cell markup, and whether any page exceeds ``_LARGE_PAGE_BYTES``."""

    def extract_rows(markup: ColumnOrName, table_index: int) -> Column:
        table = get(
            extract_elements(markup, "table", html_markup.TABLE_END_TAGS), table_index
        )
        row_markups = extract_elements(table, "t[rdh]", html_markup.ROW_END_TAGS)
        return transform(
            row_markups,
            lambda row: extract_elements(row, "t[dh]", html_markup.CELL_END_TAGS),
        ).alias("rows")

    markup = html_markup.strip_non_content(html_column)
    is_nested = html_markup.has_nested_table(markup)
    has_nested_tables, max_page_bytes = pages_df.agg(
        bool_or(is_nested), F.max(octet_length(html_column))
    ).first()
    tables_df = (pages_df.filter(~is_nested) if has_nested_tables else pages_df).select(
        *key, extract_rows(markup, index)
    )
    if has_nested_tables:
        isolated_df = isolate_table(
            pages_df.filter(is_nested), key, html_column, index + 1
        )
        tables_df = tables_df.union(isolated_df.select(*key, extract_rows("markup", 0)))
    return tables_df, (max_page_bytes or 0) > _LARGE_PAGE_BYTES
