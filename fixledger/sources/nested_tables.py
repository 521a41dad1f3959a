"""Parse all tables in stored HTML pages, handling arbitrary nesting and missing end tags.

Each page is exploded into one row per *token*: a table, section, row or cell tag plus the markup up to the next one.
Running sums replace a parser's stack: table depth identifies a token's table, and cell depth identifies a table's
parent cell. Pages are shuffled once, and every window and grouping is scoped to a single page.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    lower,
    octet_length,
    overlay,
    posexplode_outer,
    regexp_extract,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from fixledger.functions.expressions import make_struct
from fixledger.sources.html_markup import (
    CELL_END_TAGS,
    cell_text,
    extract_elements,
    is_header,
    strip_non_content,
)

_CELL_KEY = ("table_no", "row_no", "col_no")

# A task buffers its tokens in several sorts at once, so memory usage is many times the markup size.
_MARKUP_BYTES_PER_TASK = 2 << 20


def html_cells(
    pages_df: DataFrame, key: Sequence[str], html_column: str = "html"
) -> DataFrame:
    """Return one row per ``td`` or ``th`` cell. The ``key`` columns must uniquely identify a page.

    ``table_no`` numbers a page's tables in start tag order, ``row_no`` a table's rows and ``col_no`` a row's cells.
    All are 1-based and ignore rowspan and colspan. The three ``parent_`` columns identify the innermost cell that
    encloses the table, if any. ``cell_text`` includes the text of nested tables. When end tags are missing, a cell
    closes at the next cell or with its row, a row at the next row or section or with its table, and a table at the
    end of the page. A cell outside a row implicitly opens one, and unmatched end tags are ignored.
    """
    tokens_df = _with_enclosing_cell(
        _with_cell_positions(_tokenize(pages_df, key, html_column))
    )
    table_parents = collect_list(
        when(col("tag") == "table", struct("table_no", "holder"))
    )
    aggregated_df = tokens_df.groupBy("page").agg(
        _collect_ordered(col("token")).alias("tokens"),
        sort_array(table_parents)["holder"].alias("holders"),
        collect_list(when(col("is_cell"), struct(*_CELL_KEY, "place", "end"))).alias(
            "cells"
        ),
    )

    def build_cell_struct(cell: Column) -> Column:
        cell_tokens = F.slice(
            "tokens",
            cell["place"] + 1,
            coalesce(cell["end"], size("tokens")) - cell["place"],
        )
        parent = col("holders")[cell["table_no"] - 1]
        return make_struct(
            **{name: cell[name] for name in _CELL_KEY},
            parent=parent,
            markup=array_join(cell_tokens, ""),
        )

    return aggregated_df.select(
        "page", inline(transform("cells", build_cell_struct))
    ).select(
        "page.*",
        *_CELL_KEY,
        is_header(col("markup")).alias("is_header"),
        *(col("parent")[name].alias(f"parent_{name}") for name in _CELL_KEY),
        cell_text(col("markup")).alias("cell_text"),
    )


def isolate_table(
    pages_df: DataFrame, key: Sequence[str], html_column: str, table_no: int
) -> DataFrame:
    """Return ``key`` and ``markup`` for each page with tables, flattening every table except ``table_no`` to text."""
    masked_token = when(col("table_no") == table_no, col("token")).otherwise(
        overlay("token", lit("<x"), 1, 1)
    )
    tokens_by_page = _tokenize(pages_df, key, html_column).groupBy("page")
    return tokens_by_page.agg(
        array_join(_collect_ordered(masked_token), "").alias("markup")
    ).select("page.*", "markup")


def _cumulative_window(*partition_columns: str) -> WindowSpec:
    return Window.partitionBy("page", *partition_columns).orderBy("place")


def _running_sum(value: Column, *partition_columns: str) -> Column:
    return (
        F.sum(value.cast("int"))
        .over(_cumulative_window(*partition_columns))
        .cast("int")
    )


def _collect_ordered(token: Column) -> Column:
    return sort_array(collect_list(make_struct(place="place", token=token)))["token"]


def _repartition_by_size(pages_df: DataFrame) -> DataFrame:
    """Repartition pages based on total markup size, which cannot be inferred from their compressed size on disk."""
    total_bytes = pages_df.agg(F.sum(octet_length("html"))).first()[0] or 0
    n_partitions = max(
        total_bytes // _MARKUP_BYTES_PER_TASK + 1,
        pages_df.sparkSession.sparkContext.defaultParallelism,
    )
    return pages_df.repartition(n_partitions, "page")


def _tokenize(pages_df: DataFrame, key: Sequence[str], html_column: str) -> DataFrame:
    """Return one row per ``token``, with its ``page``, position (``place``), ``tag`` and ``table_no``."""
    pages_df = _repartition_by_size(
        pages_df.select(struct(*key).alias("page"), col(html_column).alias("html"))
    )
    tokens = posexplode_outer(
        extract_elements(strip_non_content("html"), CELL_END_TAGS, CELL_END_TAGS)
    ).alias("place", "token")
    opens_table, closes_table = (
        (col("tag") == tag).cast("int") for tag in ("table", "/table")
    )
    # Each unmatched table end tag lowers the running minimum of the balance by one.
    n_unmatched_end_tags = -least(
        F.min("balance").over(
            _cumulative_window().rowsBetween(Window.unboundedPreceding, -1)
        ),
        lit(0),
    )
    return (
        pages_df.select("page", tokens)
        .withColumn("tag", lower(regexp_extract("token", r"<(/?\w+)", 1)))
        .withColumns(
            {
                "tables": _running_sum(opens_table),
                "balance": _running_sum(opens_table - closes_table),
            }
        )
        .withColumn("depth", col("balance") + n_unmatched_end_tags + closes_table)
        .withColumn(
            "table_no",
            F.max(when(opens_table == 1, col("tables"))).over(
                _cumulative_window("depth")
            ),
        )
    )


def _with_cell_positions(tokens_df: DataFrame) -> DataFrame:
    """Flag tokens that open a cell and add the cell's row number, column number and ``end`` position."""
    tag = col("tag")
    is_cell = col("is_cell")
    table_window = _cumulative_window("table_no")
    leaves_row_open = when(~tag.isin("/td", "/th"), tag.isin("tr", "td", "th"))
    is_in_row = last(leaves_row_open, ignorenulls=True).over(
        table_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cells_before_row = F.max(
        when(col("starts_row"), col("cells") - is_cell.cast("int"))
    ).over(table_window)
    boundary_columns = {
        "starts_row": (tag == "tr") | is_cell & ~is_in_row,
        "cells": _running_sum(is_cell, "table_no"),
        "ends_cell": lag(is_cell, default=False).over(table_window),
        "end": lead("place").over(table_window),
    }
    return (
        tokens_df.withColumn("is_cell", tag.isin("td", "th") & isnotnull("table_no"))
        .withColumns(boundary_columns)
        .withColumns(
            {
                "row_no": _running_sum(col("starts_row"), "table_no"),
                "col_no": col("cells") - cells_before_row,
            }
        )
    )


def _with_enclosing_cell(tokens_df: DataFrame) -> DataFrame:
    """Add the innermost open cell as ``holder``: the most recent cell opened at the token's cell depth."""
    cell_depth = _running_sum(col("is_cell").cast("int") - col("ends_cell").cast("int"))
    enclosing_cell = last(
        when(col("is_cell"), struct(*_CELL_KEY)), ignorenulls=True
    ).over(_cumulative_window("cell_depth"))
    return tokens_df.withColumn("cell_depth", cell_depth).withColumn(
        "holder", enclosing_cell
    )
