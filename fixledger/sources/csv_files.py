"""Read and write CSV files whose headers may differ.

Spark's CSV reader applies one schema to all files by position and cannot reject individual files.
Input files have different columns, so this module parses them with Spark expressions that run in the JVM.
The dialect is RFC 4180 in UTF-8, with LF or CRLF and an optional byte-order mark.
Empty lines are skipped, and backslash is not an escape character.

The unit of work is a *block* of complete records. A small file is one block; a large file in a directory is split
into multiple blocks that are read in parallel.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    format_string,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract_all,
    replace,
    sha2,
    size,
    spark_partition_id,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StructType

from fixledger.errors import InputError
from fixledger.functions.expressions import (
    ColumnOrName,
    collection_literal,
    first_matching_label,
    global_aggregates,
    quoted,
)
from fixledger.functions.text import matches, upper
from fixledger.operators.columns import map_columns_to_headers
from fixledger.operators.keys import join_lookup
from fixledger.session import repartition_across_cores, materialize
from fixledger.sources import csv_ranges
from fixledger.sources.files import has_file_contents, read_ranges

# Record count above which a file stored inline in a table should be repartitioned across tasks.
LARGE_FILE_RECORDS = 50_000
_RECORDS_PER_CHUNK = 5_000
_FILES_PER_FOLDER = 10_000
_FILE_SCAN_FIELDS = {"fault": "string", "all_records": "long", "sha256": "string"}

# Matches quoted and unquoted text up to an unquoted line ending.
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'
# Quotes must either enclose a whole field or be doubled inside a quoted field.
_VALID_QUOTING_PATTERN = r'(?:[^"]++|(?<![^,\n])(?:"[^"]*+")++(?=,|\r?\n|\z))*+'
# Matches a field and its trailing comma; the capture group excludes the enclosing quotes.
_FIELD_PATTERN = r'"?((?<=")(?:[^"]++|"")*+|[^,]*+)"?,'

# Options that let field values round-trip unchanged through Spark's CSV writer and reader.
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
_NO_TRIM_OPTIONS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


class ParsedCsv(NamedTuple):
    """File-level metadata and record blocks of parsed CSV files.

    ``files`` has one row per file, with the input columns plus ``written_headers``, uppercased ``headers``, a
    ``sha256`` content hash, ``problem`` (null if valid), ``records`` (data record count) and ``all_records``
    (count including the header).
    ``blocks`` has the same columns for each block of a valid file, plus ``record_texts`` and the ``first_record``
    index (the header is 0). ``is_cut`` indicates whether large files are split into multiple blocks.
    """

    files: DataFrame
    blocks: DataFrame
    is_cut: bool


def split_records(text: ColumnOrName) -> Column:
    """Split correctly quoted delimited text into records, dropping the line endings."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def split_fields(record: ColumnOrName) -> Column:
    """Split a record into fields and strip the enclosing quotes. Inner quotes remain doubled."""
    return regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)


def _unescape_quotes(field: Column) -> Column:
    return replace(field, lit('""'), lit('"'))


def parse_csv_files(
    files_df: DataFrame,
    required: Sequence[str] = (),
    any_of: Iterable[str] = (),
    range_bytes: int | None = None,
) -> ParsedCsv:
    """Validate each file in a files table, regardless of size, and split it into records.

    A file must have all ``required`` headers and at least one of ``any_of`` (case-insensitive). Files of up to
    ``range_bytes`` (4 MB by default) are read once and materialized as records. A larger file in a directory is read
    in ranges of that size. Only its first block is materialized, so it must remain available while the result is used.
    """
    range_bytes = csv_ranges.RANGE_BYTES if range_bytes is None else range_bytes
    if range_bytes < 1:
        raise InputError("range_bytes must be positive")
    null_stats = {
        name: lit(None).cast(data_type) for name, data_type in _FILE_SCAN_FIELDS.items()
    }
    remaining_blocks_df = None
    if has_file_contents(files_df):
        first_blocks_df = files_df.withColumns(null_stats)
    else:
        large_files_df = files_df.filter(col("file_size") > range_bytes)
        if large_files_df.isEmpty():
            first_blocks_df = files_df.withColumns(
                null_stats | {"end": col("file_size")}
            )
        else:
            stats_df, remaining_blocks_df = csv_ranges.split_into_blocks(
                large_files_df, range_bytes
            )
            first_blocks_df = files_df.join(stats_df, "file_path", "left").withColumn(
                "end", coalesce("end", "file_size")
            )
        first_blocks_df = read_ranges(
            first_blocks_df.withColumn("start", lit(0)), may_be_gone=True
        )

    validated_df = materialize(
        _validate_files(first_blocks_df, required, any_of), "csv-records"
    )
    blocks_df = validated_df.filter(col("records") > 0).withColumn(
        "first_record", lit(0).cast("long")
    )
    if remaining_blocks_df is not None:
        remaining_blocks_df = read_ranges(
            join_lookup(
                remaining_blocks_df,
                blocks_df.drop("record_texts", "first_record"),
                ["file_path"],
                "inner",
            )
        )
        remaining_blocks_df = remaining_blocks_df.withColumn(
            "record_texts", split_records(col("file_bytes").cast("string"))
        )
        blocks_df = blocks_df.unionByName(remaining_blocks_df.drop("file_bytes"))
    return ParsedCsv(
        validated_df.drop("record_texts"), blocks_df, not has_file_contents(files_df)
    )


def _validate_files(
    first_blocks_df: DataFrame, required: Sequence[str], any_of: Iterable[str]
) -> DataFrame:
    """Validate each file's first block and split it into records. Full-file profiling results take precedence."""
    raw_text = col("file_bytes").cast("string")
    text_without_bom = when(
        raw_text.startswith("\ufeff"), substr(raw_text, lit(2))
    ).otherwise(raw_text)
    headers = col("headers")
    non_empty_headers = array_remove("headers", "")

    def count_matching_headers(names: Iterable[str]) -> Column:
        return size(
            array_intersect(
                headers,
                collection_literal([name.upper() for name in names], "array<string>"),
            )
        )

    error_conditions = {
        "unreadable": isnull("file_bytes"),
        "broken_encoding": isnull("text"),
        "broken_quoting": isnull("record_texts"),
        "empty": size("record_texts") == 0,
        "no_headers": size(non_empty_headers) == 0,
        "repeated_headers": size(array_distinct(non_empty_headers))
        < size(non_empty_headers),
    }
    if required:
        error_conditions["missing_headers"] = count_matching_headers(required) < len(
            required
        )
    if any_of:
        error_conditions["no_known_column"] = count_matching_headers(any_of) == 0
    return (
        first_blocks_df.withColumn(
            "text", when(is_valid_utf8(raw_text), text_without_bom)
        )
        .withColumn(
            "record_texts",
            when(matches("text", _VALID_QUOTING_PATTERN), split_records("text")),
        )
        .withColumn(
            "written_headers",
            transform(split_fields(get("record_texts", 0)), _unescape_quotes),
        )
        .withColumn("headers", transform("written_headers", upper))
        .withColumn(
            "problem", coalesce("fault", first_matching_label(error_conditions))
        )
        .withColumn("all_records", coalesce("all_records", array_size("record_texts")))
        .withColumn(
            "records", when(isnull("problem"), col("all_records") - 1).otherwise(0)
        )
        .withColumn(
            "sha256",
            when(isnotnull("file_bytes"), coalesce("sha256", sha2("file_bytes", 256))),
        )
        .drop("file_bytes", "text", "fault")
    )


def build_csv_report(parsed: ParsedCsv) -> DataFrame:
    """Return one row per parsed file with its ``problem``, if any, and its ``records`` count."""
    return parsed.files.select("file_id", "file_name", "problem", "records")


def needs_repartition(parsed: ParsedCsv) -> bool:
    """Return whether any block is large enough to cause a straggler task."""
    return (
        not parsed.is_cut
        and not parsed.files.filter(col("records") > LARGE_FILE_RECORDS).isEmpty()
    )


def _extract_data_records(
    parsed: ParsedCsv, key: Sequence[str], file_columns: Sequence[Column], spread: bool
) -> DataFrame:
    records_df = parsed.blocks.select(
        *key, *file_columns, "first_record", "record_texts"
    )
    records_df = records_df.select(
        "*", posexplode_outer("record_texts").alias("record_no", "record")
    )
    records_df = records_df.withColumn(
        "record_no", col("first_record") + col("record_no")
    )
    records_df = records_df.filter(col("record_no") > 0).drop(
        "first_record", "record_texts"
    )
    if spread and not parsed.is_cut:
        records_df = repartition_across_cores(
            records_df, *key, floor(col("record_no") / _RECORDS_PER_CHUNK)
        )
    return records_df.withColumn("fields", split_fields("record"))


def csv_fields(parsed: ParsedCsv, spread: bool = False) -> DataFrame:
    """Return each record of the valid files as a ``fields`` array, keyed by ``file_id`` and ``record_no``."""
    records_df = _extract_data_records(parsed, ["file_id"], [], spread)
    return records_df.select(
        "file_id", "record_no", transform("fields", _unescape_quotes).alias("fields")
    )


def csv_records(
    parsed: ParsedCsv,
    headers: Mapping[str, str],
    spread: bool = False,
    key: Sequence[str] = ("file_id",),
) -> DataFrame:
    """Return the records of valid files, keyed by ``key`` and ``record_no``. ``headers`` maps columns to headers.

    Field values are preserved, including empty strings. Missing columns and fields are null. Set ``spread`` if a
    large file is stored inline in a table: one task splits it into records, which are then parsed in parallel.
    """
    selected_headers = collection_literal(
        [header.upper() for header in headers.values()], "array<string>"
    )
    field_indices = transform(
        selected_headers,
        lambda header: array_position("headers", header).cast("int") - 1,
    )
    value_exprs = (
        f"""replace(get(fields, places[{index}]), '""', '"') AS {quoted(name)}"""
        for index, name in enumerate(headers)
    )
    return _extract_data_records(
        parsed, key, [field_indices.alias("places")], spread
    ).selectExpr(*key, "record_no", *value_exprs)


def csv_cells(
    parsed: ParsedCsv, spread: bool = False, all_columns: bool = False
) -> DataFrame:
    """Unpivot valid files to long format, with one row per record and ``column_name`` in that record's file.

    With ``all_columns``, each record also gets a null cell for every header that appears only in other files.
    """
    names = col("headers")
    if all_columns:
        all_headers = global_aggregates(
            _get_used_headers(parsed), headers=collect_set("header")
        )["headers"]
        names = concat(names, array_except(all_headers, names))
    text = when(col("place") < col("own"), _unescape_quotes(get("fields", "place")))
    return (
        _extract_data_records(
            parsed,
            ["file_id"],
            [names.alias("names"), size("headers").alias("own")],
            spread,
        )
        .select("*", posexplode_outer("names").alias("place", "column_name"))
        .filter(col("column_name") != "")
        .select("file_id", "record_no", "column_name", text.alias("cell_text"))
    )


def union_headers(parsed: ParsedCsv) -> dict[str, str]:
    """Build a column-to-header mapping for ``csv_records`` from all files that contain records."""
    return map_columns_to_headers(
        _get_used_headers(parsed), taken=["file_id", "record_no"]
    )


def _get_used_headers(parsed: ParsedCsv) -> DataFrame:
    return parsed.files.filter(col("records") > 0).select(
        explode(array_remove("headers", "")).alias("header")
    )


def write_clean_csv(
    df: DataFrame, folder: str, partition_columns: Sequence[str] = ()
) -> None:
    """Write fully quoted UTF-8 CSV to a new directory, one file per partition. Empty input writes only the header.

    ``partition_columns`` partition the output into subdirectories and are omitted from the files.
    """
    df.write.options(**_CSV_OPTIONS, **_NO_TRIM_OPTIONS, quoteAll=True).partitionBy(
        *partition_columns
    ).csv(folder)


def write_sorted_csv(sorted_df: DataFrame, folder: str, position: str) -> None:
    """Write the output of ``sort_rows`` so that reading the files in path order preserves the sort order.

    Spark zero-pads part numbers to only five digits, so each subdirectory holds part numbers of equal length.
    """
    subfolder = format_string("%010d", floor(spark_partition_id() / _FILES_PER_FOLDER))
    write_clean_csv(
        sorted_df.withColumn("part", subfolder).sortWithinPartitions("part", position),
        folder,
        ["part"],
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files with a common header, such as ``write_clean_csv`` output. Empty fields are read as null."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False).csv(
        path, schema=schema
    )
