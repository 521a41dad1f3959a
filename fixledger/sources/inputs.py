"""Loaders for job inputs. A path ending in ``.parquet`` is read as a Parquet table, and any other as raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from fixledger.errors import InputError, InputRejectedError
from fixledger.operators.keys import join_lookup
from fixledger.operators.object_map import require_approved_hosts
from fixledger.operators.tracking import TRACKING_KEY
from fixledger.schemas import TRACKING_COLUMNS, TRACKING_FEED
from fixledger.sources.csv_files import (
    ParsedCsv,
    csv_records,
    build_csv_report,
    parse_csv_files,
)
from fixledger.sources.files import read_files
from fixledger.sources.tables import read_parquet

ALLOWLIST_HEADER = "ServerName"


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def load_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Load assessment workbooks as a DataFrame with one row per file."""
    if _is_parquet_path(path):
        return read_parquet(spark, path, "workbooks", spread=True).withColumnRenamed(
            "workbook_id", "file_id"
        )
    return read_files(spark, path)


def load_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Load findings CSV files as a DataFrame with one row per file."""
    return (
        read_parquet(spark, path, "csv_files", spread=True)
        if _is_parquet_path(path)
        else read_files(spark, path)
    )


def load_allowlist(spark: SparkSession, path: str) -> DataFrame:
    """The approved hosts, as ``server_name``. A CSV file must have the single header ServerName."""
    if _is_parquet_path(path):
        allowlist_df = read_parquet(spark, path, "allowlist")
    else:
        raw_df = spark.read.csv(path, header=True, escape='"', enforceSchema=False)
        if [name.upper() for name in raw_df.columns] != [ALLOWLIST_HEADER.upper()]:
            raise InputError(
                f"the allow-list must have the single header {ALLOWLIST_HEADER}, not {raw_df.columns}"
            )
        allowlist_df = raw_df.toDF("server_name")
    require_approved_hosts(allowlist_df)
    return allowlist_df


def load_tracking_feed(
    spark: SparkSession, path: str, key: str = TRACKING_KEY
) -> DataFrame:
    """Load tracking rows as strings. CSV files apply in file name order and may have a subset of the tracking columns.

    ``key`` is the source column that holds the issue number. The job fails if any file is malformed, lacks the key
    or has none of the tracking columns. The error lists all invalid files.
    """
    feed_df, rejected_df = read_tracking(spark, path, key)
    if rejected_df is not None:
        InputRejectedError.raise_if_any("bad_tracking_file", rejected_df)
    return feed_df


def read_tracking(
    spark: SparkSession, path: str, key: str = TRACKING_KEY
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of valid tracking files, and the rejected files with their ``problem`` (None for Parquet)."""
    if _is_parquet_path(path):
        fields = [
            StructField(key, field.dataType) if field.name == TRACKING_KEY else field
            for field in TRACKING_FEED
        ]
        return (
            spark.read.schema(StructType(fields))
            .parquet(path)
            .withColumnRenamed(key, TRACKING_KEY),
            None,
        )
    parsed = parse_tracking_files(read_files(spark, path), key)
    return tracking_rows(parsed, key), build_csv_report(parsed).dropna(subset="problem")


def parse_tracking_files(files_df: DataFrame, key: str = TRACKING_KEY) -> ParsedCsv:
    """Parse files with ``parse_csv_files``, requiring the key and at least one tracking column."""
    return parse_csv_files(files_df, required=[key], any_of=TRACKING_COLUMNS)


def tracking_rows(
    parsed: ParsedCsv, key: str = TRACKING_KEY, file_filter_df: DataFrame | None = None
) -> DataFrame:
    """Build a feed from the valid tracking files, optionally restricted to those listed in ``file_filter_df``."""
    key_columns = [
        "file_id",
        *(file_filter_df.columns if file_filter_df is not None else ()),
    ]
    records_df = csv_records(
        parsed,
        {TRACKING_KEY: key} | {name: name for name in TRACKING_COLUMNS},
        key=key_columns,
    )
    if file_filter_df is not None:
        records_df = join_lookup(
            records_df, file_filter_df, file_filter_df.columns, "left_semi"
        ).drop(*file_filter_df.columns)
    return records_df.withColumnRenamed("file_id", "feed_id").drop("record_no")
