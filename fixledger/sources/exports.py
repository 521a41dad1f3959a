"""Exports for users and downstream systems: workbooks, per-sheet CSV files and SQL scripts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    datediff,
    floor,
    isnull,
    lit,
    max_by,
    min_by,
    posexplode,
    regexp_extract_all,
    replace,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from fixledger.functions.dates import SERIAL_EPOCH
from fixledger.functions.expressions import ColumnOrName, alias_columns, quoted
from fixledger.functions.text import empty_to_null, quote_text
from fixledger.operators.keys import join_lookup
from fixledger.operators.ordering import sort_rows
from fixledger.operators.summaries import MISSING_LABEL
from fixledger.schemas import TRACKING_DATE_COLUMNS
from fixledger.session import checkpoint
from fixledger.sources.csv_files import write_clean_csv
from fixledger.sources.files import basename, safe_file_name, write_files
from fixledger.sources.workbooks import attach_headers
from fixledger.sources.xlsx import (
    DATE_STYLE,
    MAX_ROWS,
    TIME_STYLE,
    column_letters,
    write_workbook,
)

MANIFEST = "manifest"

_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}


def write_workbooks(
    df: DataFrame,
    group_by: str,
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
    id_column: str,
    folder: str,
    sheet_name: str = "Findings",
    rows_per_file: int = MAX_ROWS - 1,
) -> DataFrame:
    """Write plain workbooks for each value of the string column ``group_by`` and return their manifest.

    Each file has a header row and typed cells; strings are never interpreted as formulas. Groups larger than
    ``rows_per_file`` are split across files, which are written in parallel. The manifest is also saved in
    ``folder`` and lists each file's ``file_no``, ``row_count``, first and last ``id_column`` values, and path.
    Rows with a null group key are grouped under ``[missing]``.
    """
    sorted_df = sort_rows(
        df.fillna(MISSING_LABEL, group_by), [group_by, *order_by], "_place"
    )
    group_offsets_df = sorted_df.groupBy(group_by).agg(
        F.min("_place").alias("_start"), safe_file_name(group_by).alias("_stem")
    )
    index_in_group = col("_place") - col("_start")
    rows_df = (
        join_lookup(sorted_df, group_offsets_df, [group_by], "inner")
        .withColumn("file_no", (floor(index_in_group / rows_per_file) + 1).cast("int"))
        .withColumn("position", index_in_group % rows_per_file + 2)
        .withColumn(
            "file_name", _concat_as_string(col("_stem"), "-", col("file_no"), ".xlsx")
        )
    )
    header = _row_xml(lit(1), [(lit(name), StringType()) for name in columns])
    body = _row_xml(
        col("position"),
        [(col(quoted(name)), df.schema[name].dataType) for name in columns],
    )
    content = concat(when(col("position") == 2, header).otherwise(""), body)
    write_files(
        rows_df, content, folder, partial(write_workbook, sheet_name=sheet_name)
    )

    aggregations = {
        "row_count": count("*"),
        f"first_{id_column}": min_by(id_column, "position"),
        f"last_{id_column}": max_by(id_column, "position"),
    }
    manifest_df = rows_df.groupBy(group_by, "file_no", "file_name").agg(
        *alias_columns(aggregations)
    )
    path = _concat_as_string(f"{folder}/", col("file_name"))
    return _write_manifest(
        manifest_df.withColumn("file_path", path).drop("file_name"), folder
    )


def _write_manifest(manifest_df: DataFrame, folder: str) -> DataFrame:
    manifest_df.write.parquet(f"{folder}/{MANIFEST}")
    return manifest_df.sparkSession.read.schema(manifest_df.schema).parquet(
        f"{folder}/{MANIFEST}"
    )


def _concat_as_string(*parts: Column | str) -> Column:
    return concat(
        *(lit(part) if isinstance(part, str) else part.cast("string") for part in parts)
    )


def _row_xml(row_number: Column, values: Sequence[tuple[Column, DataType]]) -> Column:
    cells = [
        _concat_as_string(
            f'<c r="{column_letters(column)}',
            row_number,
            '"',
            *_cell_xml(value, data_type),
            "</c>",
        )
        for column, (value, data_type) in enumerate(values, 1)
    ]
    return _concat_as_string(
        '<row r="', row_number, '">', concat_ws("", *cells), "</row>"
    )


def _cell_xml(value: Column, data_type: DataType) -> tuple[str, Column, str]:
    """Return the XML fragments for a cell's type and value. Nulls propagate, so null cells are omitted."""
    if isinstance(data_type, NumericType):
        return "><v>", when(F.abs(value.cast("double")) < float("inf"), value), "</v>"
    if isinstance(data_type, BooleanType):
        return ' t="b"><v>', value.cast("int"), "</v>"
    if isinstance(data_type, DateType):
        return f' s="{DATE_STYLE}"><v>', datediff(value, lit(SERIAL_EPOCH)), "</v>"
    if isinstance(data_type, TimestampType | TimestampNTZType):
        elapsed = value.cast("timestamp_ntz") - lit(SERIAL_EPOCH).cast("timestamp_ntz")
        return f' s="{TIME_STYLE}"><v>', elapsed.cast("long") / 86_400, "</v>"
    text = value.cast("string")
    for character, escape in _XML_ESCAPES.items():
        text = replace(text, lit(character), lit(escape))
    return ' t="inlineStr"><is><t xml:space="preserve">', text, "</t></is>"


def sheets_to_csv(
    rows_df: DataFrame,
    folder: str,
    delimiter: str = ",",
    columns: Sequence[str] = ("*",),
    exclude: Sequence[str] = (),
    date_columns: Sequence[str] = (),
) -> DataFrame:
    """Write each decoded sheet to a separate CSV file and return the manifest. See ``attach_headers``."""
    return write_sheets(
        attach_headers(rows_df, columns, exclude, date_columns), folder, delimiter
    )


def write_sheets(
    sheet_rows_df: DataFrame, folder: str, delimiter: str = ","
) -> DataFrame:
    """Write each valid sheet from ``attach_headers`` to a UTF-8 file with a header row and return the manifest.

    Values are quoted, and nulls are written as empty fields.
    """
    fields = transform("values", lambda value: quote_text(value, '"'))
    file_name = _concat_as_string(
        col("file_id"),
        "-",
        col("sheet_index"),
        "-",
        safe_file_name("sheet_name"),
        ".csv",
    )
    lines_df = checkpoint(
        sheet_rows_df.filter(isnull("problem") & (col("sheet_row") > 0)).select(
            "file_id",
            "sheet_name",
            file_name.alias("file_name"),
            col("sheet_row").alias("position"),
            array_join(fields, delimiter, "").alias("line"),
        )
    )
    write_files(lines_df, concat("line", lit("\n")), folder)
    manifest_df = lines_df.filter(col("position") == 1).select(
        "file_id", "sheet_name", "file_name"
    )
    return _write_manifest(manifest_df, folder)


def read_sheet_exports(manifest_df: DataFrame, folder: str) -> DataFrame:
    """Read the records written by ``sheets_to_csv``, including empty ones, numbered from 1 within each file."""
    files_df = manifest_df.sparkSession.read.load(
        folder, format="binaryFile", pathGlobFilter="*.csv"
    )
    records = regexp_extract_all(
        col("content").cast("string"), lit(r'((?:"[^"]*+"|[^"\n]++)*+)\n'), 1
    )
    lines_df = files_df.select(
        basename("path").alias("file_name"),
        posexplode(records).alias("index", "record_text"),
    )
    joined_df = join_lookup(lines_df, manifest_df, ["file_name"], "inner")
    return joined_df.select(
        "file_id", "sheet_name", (col("index") + 1).alias("record_no"), "record_text"
    )


def write_tracking_template(issues_df: DataFrame, folder: str) -> None:
    """Write issues (with dates as strings) to tracking files that are a no-op if re-imported unedited.

    Tracking files do not support fractional seconds. Issues with such a timestamp are written to a subdirectory
    without the affected column, so re-importing them preserves the stored value.
    """
    fractional_columns = concat_ws(
        " ", *(when(col(name).contains("."), name) for name in TRACKING_DATE_COLUMNS)
    )
    write_clean_csv(issues_df.filter(fractional_columns == ""), folder)
    for (names,) in (
        issues_df.filter(fractional_columns != "")
        .select(fractional_columns)
        .distinct()
        .collect()
    ):
        write_clean_csv(
            issues_df.filter(fractional_columns == names).drop(*names.split()),
            f"{folder}/without {names}",
        )


def to_insert_statements(
    table: str,
    columns: Sequence[str],
    empty_as_null: bool = True,
    name_quotes: str = "[]",
) -> Column:
    """Build a SQL ``INSERT`` for each row. Non-null values become string literals with single quotes doubled."""
    open_quote, close_quote = name_quotes
    column_list = ", ".join(
        open_quote + name.replace(close_quote, close_quote * 2) + close_quote
        for name in columns
    )
    string_columns = (col(quoted(name)).cast("string") for name in columns)
    values = (
        coalesce(
            quote_text(empty_to_null(text) if empty_as_null else text, "'"), lit("NULL")
        )
        for text in string_columns
    )
    return _concat_as_string(
        f"INSERT INTO {table} ({column_list}) Values(", concat_ws(", ", *values), ");"
    )
