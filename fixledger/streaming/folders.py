"""Watch a folder so that every delivered file is either ingested or logged with a rejection reason."""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    regexp_extract,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from fixledger.functions.expressions import first_matching_label, make_struct
from fixledger.operators.keys import join_lookup
from fixledger.session import materialize
from fixledger.sources.csv_files import ParsedCsv
from fixledger.sources.files import basename
from fixledger.sources.filesystem import FileSystem
from fixledger.sources.listing import LISTING_SCHEMA, stream_folder_listing
from fixledger.sources.store import Store
from fixledger.streaming.batches import UpsertTable, append_idempotent, start_stream

_FILE_LOG_SCHEMA = "file_id long, file_name string, file_path string, sha256 string, problem string, records long"


@dataclass(frozen=True)
class WatchedFolder:
    """A streaming source of the CSV files that arrive under a folder; see ``watch_csv_folder``."""

    spark: SparkSession
    folder: str
    numbered: bool
    max_files: int | None
    sweep_options: Mapping[str, float]

    def start(
        self,
        store: Store,
        name: str,
        process_batch: Callable[[DataFrame, str], object],
        every: str | None,
    ) -> StreamingQuery:
        """Start or resume a stream whose batches are DataFrames of file metadata; see ``start_stream``.

        Every trigger lists the folder. A listing retried after a failure may find more files, so each batch's
        manifest is stored before any file is read, and the latest manifest is always processed first.
        """
        arrivals_table = f"arrivals.{name}"
        store.create(arrivals_table)

        def process_latest_manifest() -> None:
            for label, manifest_path in store.writes(arrivals_table)[-1:]:
                process_batch(
                    self._files(
                        self.spark.read.schema(LISTING_SCHEMA).parquet(manifest_path)
                    ),
                    label,
                )

        def process_listing(listing: DataFrame, _: str) -> None:
            def find_new_files() -> DataFrame:
                return listing.join(
                    store.read(arrivals_table, LISTING_SCHEMA),
                    LISTING_SCHEMA.names,
                    "left_anti",
                )

            process_latest_manifest()
            listing.persist()
            try:
                pending_count = find_new_files().count()
                for remaining in range(
                    pending_count, 0, -(self.max_files or pending_count or 1)
                ):
                    batch = find_new_files()
                    if self.max_files and remaining > self.max_files:
                        batch = batch.orderBy("modified_ns", "file_path").limit(
                            self.max_files
                        )
                    append_idempotent(
                        store,
                        arrivals_table,
                        batch.hint("rebalance"),
                        f"{name}_{uuid.uuid4().hex}",
                    )
                    process_latest_manifest()
            finally:
                listing.unpersist()

        folder = FileSystem(self.spark, self.folder).qualified(self.folder)
        listings = stream_folder_listing(self.spark, folder, **self.sweep_options)
        return start_stream(
            listings.filter(col("file_path").rlike(r"(?i)\.csv\z")),
            store,
            name,
            process_listing,
            every,
        )

    def _files(self, listing: DataFrame) -> DataFrame:
        name = basename("file_path")
        file_number = (
            regexp_extract(name, r"^(-?\d+)_", 1).try_cast("long")
            if self.numbered
            else lit(None)
        )
        file_id = coalesce(file_number, xxhash64("file_path"))
        return listing.select(
            file_id.alias("file_id"), name.alias("file_name"), "file_path", "file_size"
        )


def watch_csv_folder(
    spark: SparkSession,
    folder: str,
    numbered: bool = False,
    max_files: int | None = None,
    **sweep_options: float,
) -> WatchedFolder:
    """Watch a folder for CSV files of any name, age and size, processing the oldest ``max_files`` per batch.

    A file's ID is a hash of its path. If ``numbered`` is set, the prefix of a name like ``1042_findings.csv`` is used
    instead, which orders the files and detects duplicates under different names; see ``FileLog``. Modified files are
    revalidated, so a rejected file can be fixed in place. A file must be fully written when it gets its final name,
    unless ``sweep_options`` sets ``quiet_seconds``; see ``stream_folder_listing``.
    """
    return WatchedFolder(spark, folder, numbered, max_files, sweep_options)


class FileLog:
    """Audit log of every file a stream has seen, with its ``records`` count or rejection reason (``problem``).

    The first valid file for each ID is accepted. Later files with that ID are rejected as 'repeated_file' if the
    content is identical, and as 'number_taken' otherwise.
    """

    def __init__(self, store: Store, name: str):
        self.table = UpsertTable(store, name, _FILE_LOG_SCHEMA)

    def judge(self, parsed: ParsedCsv) -> DataFrame:
        """Build log entries for a batch's unlogged files, flagging duplicates. File contents are not shuffled."""
        logged = self.table.read()
        incoming = parsed.files.select(logged.columns).fillna("", "sha256")
        existing = logged.join(incoming.select("file_id"), "file_id", "left_semi")
        new_files = incoming.join(existing, ["file_path", "sha256"], "left_anti")
        candidates = existing.withColumn("is_new", lit(False)).unionByName(
            new_files.withColumn("is_new", lit(True))
        )
        first_file = F.min(
            make_struct(is_new="is_new", file_path="file_path", sha256="sha256")
        ).alias("first")
        first_valid_files = (
            candidates.filter(isnull("problem")).groupBy("file_id").agg(first_file)
        )

        duplicate_conditions = {
            "number_taken": col("first.sha256") != col("sha256"),
            "repeated_file": col("first.file_path") != col("file_path"),
        }
        problem = coalesce("problem", first_matching_label(duplicate_conditions))
        log_entries = join_lookup(new_files, first_valid_files, ["file_id"]).withColumn(
            "problem", problem
        )
        record_count = when(isnull("problem"), col("records")).otherwise(0)
        return materialize(
            log_entries.withColumn("records", record_count).select(logged.columns),
            "file-verdicts",
        )
