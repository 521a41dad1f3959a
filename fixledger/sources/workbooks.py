"""Extract headers, ranges and records from many workbooks at once.

These are native Spark transformations over the output of ``decode_sheet_rows``. No window partition or group spans
more than one workbook, so their size is bounded by the file format.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    lpad,
    map_entries,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    min_by,
    regexp_extract,
    sequence,
    size,
    substring,
    substring_index,
    transform,
    when,
)

from fixledger.errors import InputError
from fixledger.functions.dates import serial_to_timestamp
from fixledger.functions.expressions import (
    alias_columns,
    collection_literal,
    first_matching_label,
)
from fixledger.functions.text import empty_to_null, matches_wildcard, upper
from fixledger.operators.columns import map_columns_to_headers, filter_names_like
from fixledger.operators.keys import join_lookup
from fixledger.sources.sheet_decoding import decode_sheet_rows
from fixledger.sources.xlsx import (
    MAX_COLUMNS,
    MAX_ROWS,
    Sheet,
    column_letters,
    column_number,
)


@dataclass(frozen=True)
class SheetLayout:
    """The location of the findings in a workbook and the required headers. Row and sheet indexes are 1-based."""

    sheet: int | str = 1
    header_row: int = 2
    columns: str = "A:L"
    required: Sequence[str] = ("Category", "Severity", "Issue Name")

    def column_range(self) -> tuple[int, int]:
        """Return the first and last column numbers."""
        match = re.fullmatch(r"([A-Za-z]+):([A-Za-z]+)", self.columns)
        if not match or column_number(match[1]) > column_number(match[2]):
            raise InputError(f"columns must be a range like A:L, not {self.columns!r}")
        return column_number(match[1]), column_number(match[2])


def unreadable_files(rows: DataFrame) -> DataFrame:
    """Return the files that could not be decoded, with their ``problem``: 'wrong_type' or 'unreadable'."""
    return rows.filter(col("problem").isNotNull()).select(
        "file_id", "file_name", "problem"
    )


def workbook_cells(rows: DataFrame) -> DataFrame:
    """Return one row per non-empty cell. The cell type is text, number, date, boolean or error."""
    cells = arrays_zip(map_keys("cells"), map_values("cell_types"), map_values("cells"))
    row_key = ["file_id", "sheet_index", "sheet_row"]
    exploded = rows.select(
        *row_key,
        "sheet_name",
        inline(cells).alias("sheet_col", "cell_type", "cell_text"),
    )
    return exploded.select(
        *row_key, "sheet_col", "sheet_name", "cell_type", "cell_text"
    )


def workbook_catalog(rows: DataFrame) -> DataFrame:
    """Return one row per sheet with its name, visibility, used range and the top row of that range."""
    used_row = when(size("cells") > 0, col("sheet_row"))
    top, bottom = F.min(used_row), F.max(used_row)
    left = F.min(array_min(map_keys("cells")))
    right = F.max(array_max(map_keys("cells")))
    aggregations = {
        "visibility": F.max("visibility"),
        "used_range": concat(
            _cell_address(left, top), lit(":"), _cell_address(right, bottom)
        ),
        "row_count": coalesce(bottom - top + 1, lit(0)),
        "column_count": coalesce(right - left + 1, lit(0)),
        "top_row": array_join(min_by(map_values("cells"), used_row), "|"),
        "title": F.max("title"),
        "author": F.max("author"),
    }
    return (
        rows.dropna(subset="sheet_index")
        .groupBy("file_id", "sheet_index", "sheet_name")
        .agg(*alias_columns(aggregations))
    )


def _cell_address(column: Column, row: Column) -> Column:
    """Build an address like ``AA40`` (column 27, row 40). Two-letter columns start at 27, three-letter at 703."""
    letters = [
        when(column >= offset, char(floor((column - offset) / weight) % 26 + ord("A")))
        for offset, weight in ((703, 26 * 26), (27, 26), (1, 1))
    ]
    return concat(concat_ws("", *letters), row.cast("string"))


def build_intake_report(rows: DataFrame, layout: SheetLayout) -> DataFrame:
    """Validate each file's single decoded sheet against ``layout`` and return a ``verdict`` per file.

    Files marked 'ok' also get a ``data_rows`` count and ``header_columns``, which maps
    upper-cased headers to column numbers.
    """
    first_col, last_col = layout.column_range()
    header_cells = map_filter(
        "cells", lambda column, _: column.between(first_col, last_col)
    )
    files = rows.groupBy("file_id").agg(
        F.max("file_name").alias("file_name"),
        F.max("problem").alias("problem"),
        F.max(
            when(col("sheet_row") == layout.header_row, map_entries(header_cells))
        ).alias("header"),
        F.max("sheet_row").alias("last_row"),
    )
    headers = col("headers")
    missing_headers = col("absent")
    verdict = col("verdict")
    required = collection_literal(list(layout.required), "array<string>")
    files = files.withColumn("headers", transform("header.value", upper))
    files = files.withColumn(
        "absent", F.filter(required, lambda name: ~array_contains(headers, upper(name)))
    )
    error_conditions = {
        "no_headers": coalesce(array_size(headers), lit(0)) == 0,
        "repeated_headers": size(array_distinct(headers)) < size(headers),
        "missing_headers": size(missing_headers) > 0,
    }
    return files.withColumn(
        "verdict", coalesce("problem", first_matching_label(error_conditions, "ok"))
    ).select(
        "file_id",
        "file_name",
        "verdict",
        when(verdict == "missing_headers", array_join(missing_headers, ",")).alias(
            "missing_headers"
        ),
        when(verdict == "ok", col("last_row") - layout.header_row).alias("data_rows"),
        when(verdict == "ok", map_from_arrays(headers, "header.key")).alias(
            "header_columns"
        ),
    )


def read_workbooks(
    rows: DataFrame,
    report: DataFrame,
    layout: SheetLayout,
    headers: Mapping[str, str],
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the rows below the header, including blank rows, for every file the intake report accepts.

    ``headers`` maps each output column to its source header, whose position may vary by file. ``carried`` lists
    the report columns to pass through to each of a file's rows.
    """
    positions = array(
        *(col("header_columns")[header.upper()] for header in headers.values())
    )
    valid_files = report.filter(col("verdict") == "ok").select(
        "file_id", positions.alias("places"), *carried
    )
    output_columns = {
        name: col("cells")[col("places")[index]] for index, name in enumerate(headers)
    }
    data_rows = join_lookup(
        rows.filter(col("sheet_row") > layout.header_row),
        valid_files,
        ["file_id"],
        "inner",
    )
    return data_rows.select(
        "file_id", "sheet_row", *alias_columns(output_columns), *carried
    )


def union_headers(report: DataFrame) -> dict[str, str]:
    """Build a column-to-header mapping for ``read_workbooks`` from all headers in the accepted files."""
    return map_columns_to_headers(
        report.select(explode(map_keys("header_columns"))),
        taken=["file_id", "sheet_row"],
    )


def used_columns(rows: DataFrame) -> list[str]:
    """Return the letters of the columns that are non-empty in any sheet, for use with ``read_sheets``."""
    numbers = rows.select(explode(map_keys("cells"))).distinct().take(MAX_COLUMNS)
    return [column_letters(number) for (number,) in sorted(numbers)]


def read_sheets(
    rows: DataFrame,
    columns: Sequence[str],
    names: Sequence[str] | None = None,
    first_row: int = 1,
    last_row: int | None = None,
    skip_empty: bool = False,
    as_date: Sequence[str] = (),
) -> DataFrame:
    """Select columns by letter, ignoring sheet headers, and alias them as ``names`` (default: P1, P2, ...).

    Cells are returned as strings, except in columns whose name matches a wildcard in ``as_date``. In those, dates
    and numbers (read as date serials) become timestamps, and any other cell's text goes to ``<name>_text``.
    """
    names = names or [f"P{number}" for number in range(1, len(columns) + 1)]
    date_columns = filter_names_like(names, as_date)
    output_columns = {}
    for name, letters in zip(names, columns, strict=True):
        text, cell_type = (
            col(source)[column_number(letters)] for source in ("cells", "cell_types")
        )
        if name in date_columns:
            timestamp = when(cell_type == "date", text.cast("timestamp_ntz"))
            output_columns[name] = timestamp.when(
                cell_type == "number", serial_to_timestamp(text)
            )
            output_columns[f"{name}_text"] = when(
                ~cell_type.isin("date", "number"), text
            )
        else:
            output_columns[name] = text
    row_filter = col("sheet_row") >= max(first_row, 1)
    if last_row is not None:
        row_filter &= col("sheet_row") <= last_row
    if skip_empty:
        row_filter &= size("cells") > 0
    return rows.filter(row_filter).select(
        "file_id",
        "sheet_index",
        "sheet_name",
        "sheet_row",
        *alias_columns(output_columns),
    )


def attach_headers(
    rows: DataFrame,
    include: Sequence[str] = ("*",),
    exclude: Sequence[str] = (),
    as_date: Sequence[str] = (),
) -> DataFrame:
    """Return each row with the headers from row 1 of its sheet as ``titles`` and its matching cells as ``values``.

    Headers are selected by case-insensitive wildcards. Numbers under headers matching ``as_date`` are formatted as
    dates. Every row, including row 0, has its sheet's ``problem``: 'no_headers', 'repeated_headers' or null.
    """

    def matches_any(cell: Column, patterns: Sequence[str]) -> Column:
        return reduce(
            or_,
            (matches_wildcard(cell["value"], pattern) for pattern in patterns),
            lit(False),
        )

    def get_value_for_header(header: Column) -> Column:
        text = col("cells")[header["key"]]
        is_number = col("cell_types")[header["key"]] == "number"
        is_date_serial = (
            is_number & (col("sheet_row") > 1) & matches_any(header, as_date)
        )
        return when(is_date_serial, serial_to_timestamp(text).cast("string")).otherwise(
            text
        )

    sheet_window = Window.partitionBy("file_id", "sheet_index")
    header_names = transform("header.value", upper)
    error_conditions = {
        "repeated_headers": size(array_distinct(header_names)) < size(header_names),
        "no_headers": coalesce(array_size("picked"), lit(0)) == 0,
    }
    return (
        rows.dropna(subset="sheet_index")
        .withColumn(
            "header",
            F.max(when(col("sheet_row") == 1, map_entries("cells"))).over(sheet_window),
        )
        .withColumn(
            "picked",
            F.filter(
                "header",
                lambda cell: matches_any(cell, include) & ~matches_any(cell, exclude),
            ),
        )
        .select(
            "file_id",
            "sheet_index",
            "sheet_name",
            "sheet_row",
            first_matching_label(error_conditions).alias("problem"),
            col("picked.value").alias("titles"),
            transform("picked", get_value_for_header).alias("values"),
        )
    )


def stack_sheets(
    rows: DataFrame, columns: Sequence[str], names: Sequence[str], header_rows: int = 1
) -> DataFrame:
    """Union each workbook's sheets by column position, numbering ``stack_row`` by sheet and then row."""
    row_number = F.row_number().over(
        Window.partitionBy("file_id").orderBy("sheet_index", "sheet_row")
    )
    stacked = read_sheets(rows, columns, names, first_row=header_rows + 1)
    return stacked.select(
        "file_id",
        row_number.alias("stack_row"),
        *names,
        col("sheet_name").alias("from_sheet"),
    )


def transpose_records(rows: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Transpose sheets with labels in column A and a record in each later column into one row per record.

    ``labels`` maps output columns to case-insensitive labels. If a label is duplicated, its last row is used.
    """
    label_window = Window.partitionBy("file_id", "sheet_index", "label")
    is_last = col("sheet_row") == F.max("sheet_row").over(label_window)
    fields = {
        name: F.max(when(col("label") == label.upper(), col("text")))
        for name, label in labels.items()
    }
    return (
        rows.select(
            "file_id",
            "sheet_index",
            "sheet_row",
            "cells",
            upper(col("cells")[1]).alias("label"),
        )
        .repartition("file_id")
        .withColumn("label", when(is_last, col("label")))
        .select("*", explode("cells").alias("sheet_col", "text"))
        .filter(col("sheet_col") > 1)
        .groupBy("file_id", "sheet_index", "sheet_col")
        .agg(*alias_columns(fields))
    )


def read_named_table(
    files: DataFrame,
    text_columns: Mapping[str, str],
    numeric_columns: Mapping[str, str],
    table_name: str | None = None,
) -> DataFrame:
    """Read a named table from whichever sheet contains it, defaulting to each workbook's first table.

    ``text_columns`` and ``numeric_columns`` map output columns to the table's headers. ``row_no`` is 1-based.
    """

    def has_table(sheet: Sheet) -> bool:
        return any(
            table_name is None or name.upper() == table_name.upper()
            for name, _ in sheet.tables
        )

    def find_column(header: str) -> Column:
        return get(
            F.filter("header", lambda cell: upper(cell["value"]) == header.upper()), 0
        )["key"]

    def get_numeric_value(column: Column) -> Column:
        return when(
            col("cell_types")[column] == "number",
            col("cells")[column].try_cast("double"),
        )

    output_columns = {
        name: col("cells")[find_column(header)] for name, header in text_columns.items()
    }
    output_columns |= {
        name: get_numeric_value(find_column(header))
        for name, header in numeric_columns.items()
    }
    rows = _extract_table_rows(
        decode_sheet_rows(files, has_table, first_only=True), table_name
    )
    return rows.select("file_id", "row_no", *alias_columns(output_columns))


def _extract_table_rows(rows: DataFrame, table_name: str | None) -> DataFrame:
    """Return the rows in a table's range with their ``row_no`` and the table ``header``. Expects one sheet per file."""
    sheet_window = Window.partitionBy("file_id")
    row = col("sheet_row")
    tables = (
        F.filter("tables", lambda entry: upper(entry["name"]) == table_name.upper())
        if table_name
        else "tables"
    )
    (left, top), (right, bottom) = (
        _parse_cell_address(substring_index("range", ":", end)) for end in (1, -1)
    )
    cells_in_range = map_filter(
        "cells", lambda column, _: column.between(col("left"), col("right"))
    )
    header = F.max(when(row == col("top"), map_entries(cells_in_range))).over(
        sheet_window
    )
    # The range may extend past the last non-empty row, so explode that row to generate the trailing blank rows.
    sequence_end = when(
        row == F.max(row).over(sheet_window), greatest(row, "bottom")
    ).otherwise(row)
    return (
        rows.withColumn("range", F.max(get(tables, 0)["range"]).over(sheet_window))
        .withColumns(
            {
                "left": left,
                "top": top,
                "right": right,
                "bottom": least(bottom, lit(MAX_ROWS)),
            }
        )
        .withColumns({"header": header, "reach": sequence_end})
        .withColumn("table_row", explode(sequence(row, "reach")))
        .filter(col("table_row").between(col("top") + 1, col("bottom")))
        .withColumn("cells", when(col("table_row") == row, col("cells")))
        .withColumn("row_no", col("table_row") - col("top"))
    )


def _parse_cell_address(address: Column) -> tuple[Column, Column]:
    """Parse an address like ``AA40`` into its column and row numbers."""
    letters = lpad(regexp_extract(upper(address), "[A-Z]+", 0), 3, "@")
    column = sum(
        (F.ascii(substring(letters, 3 - power, 1)) - ord("@")) * 26**power
        for power in range(3)
    )
    return column, empty_to_null(regexp_extract(address, r"\d+", 0)).try_cast("int")
