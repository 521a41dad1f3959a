"""Backfill a streaming job by replaying historical data.

The data is hash-partitioned into a few deliveries, which are moved into a watched folder one at a time.
The job is resumed after each delivery to simulate scheduled runs.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from fixledger.session import limit_listing_parallelism, work_folder
from fixledger.sources.files import safe_file_name, write_files
from fixledger.sources.filesystem import FileSystem
from fixledger.streaming.folders import WatchedFolder, watch_csv_folder

Source = DataFrame | WatchedFolder
StartJob = Callable[[Source], StreamingQuery]

DEFAULT_DELIVERIES = 3
# By default, the file source skips files a week older than the newest one, and moving a file preserves its mtime.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "365000d"}


def replay_rows(
    df: DataFrame,
    key: str,
    start_job: StartJob,
    num_deliveries: int = DEFAULT_DELIVERIES,
) -> None:
    """Replay ``df`` through a streaming job. Rows with the same ``key`` go into the same delivery."""
    spark = df.sparkSession
    staging_dir = work_folder(spark, "deliveries")
    df.withColumn("delivery", _delivery_bucket(key, num_deliveries)).write.partitionBy(
        "delivery"
    ).parquet(staging_dir)
    _replay_deliveries(
        spark,
        staging_dir,
        spark.readStream.schema(df.schema).options(**_FILE_SOURCE_OPTIONS).parquet,
        start_job,
    )


def replay_csv_files(
    csv_files: DataFrame, start_job: StartJob, num_deliveries: int = DEFAULT_DELIVERIES
) -> None:
    """Write each row of a files table as a CSV file and replay the files through a streaming job."""
    spark = csv_files.sparkSession
    staging_dir = work_folder(spark, "deliveries")
    path = format_string(
        "%d/%d_%s.csv",
        _delivery_bucket("file_id", num_deliveries),
        "file_id",
        safe_file_name("file_name"),
    )
    write_files(
        csv_files.withColumns({"file_name": path, "position": lit(0)}),
        col("file_bytes"),
        staging_dir,
    )
    _replay_deliveries(
        spark, staging_dir, partial(watch_csv_folder, spark, numbered=True), start_job
    )


def _delivery_bucket(key: str, num_deliveries: int) -> Column:
    return pmod(xxhash64(key), lit(num_deliveries))


def _replay_deliveries(
    spark: SparkSession,
    staging_dir: str,
    make_source: Callable[[str], Source],
    start_job: StartJob,
) -> None:
    fs = FileSystem(spark, staging_dir)
    watched_dir = work_folder(spark, "watched")
    with limit_listing_parallelism(spark):
        for delivery in fs.names(staging_dir):
            fs.rename(f"{staging_dir}/{delivery}", f"{watched_dir}/{delivery}")
            start_job(make_source(watched_dir)).awaitTermination()
