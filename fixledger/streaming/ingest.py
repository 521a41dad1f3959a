"""Append newly delivered CSV files to the raw table and register their hosts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, explode
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fixledger import schemas
from fixledger.functions.hosts import IGNORE_WORDS, extract_hosts
from fixledger.operators.keys import join_lookup
from fixledger.operators.object_map import normalize_host_list, require_approved_hosts
from fixledger.plans import layers, steps
from fixledger.settings import SourceColumns
from fixledger.sources.csv_files import parse_csv_files
from fixledger.sources.store import Store
from fixledger.streaming.batches import MAX_LOADS
from fixledger.streaming.folders import FileLog, WatchedFolder, watch_csv_folder

__all__ = ["INGESTED_FILES", "FileIngest", "watch_csv_folder"]

INGESTED_FILES = "raw.ingested_files"

_RAW_WITH_LINEAGE_SCHEMA = (
    StructType([*schemas.RAW]).add("file_id", "long").add("record_no", "long")
)


class FileIngest:
    """Loads each ``file_id`` exactly once across batches and restarts. Raw rows include file and record lineage."""

    def __init__(
        self,
        store: Store,
        allowlist: DataFrame,
        ignore_words: Sequence[str] = IGNORE_WORDS,
        columns: SourceColumns = SourceColumns(),
    ):
        self.store = store
        self.allowlist = allowlist
        self.ignore_words = ignore_words
        self.columns = columns
        self._log = FileLog(store, INGESTED_FILES)

    def start(self, folder: WatchedFolder, every: str | None = None) -> StreamingQuery:
        """Start or resume ingestion from a watched folder; see ``start_stream``."""
        require_approved_hosts(self.allowlist)
        return folder.start(self.store, "finding_files", self.store_batch, every)

    def store_batch(self, files: DataFrame, label: str) -> None:
        """Load one batch. The file log is written last, so a retry sees the same new files."""
        store = self.store
        headers = self.columns.finding_headers()
        if self._log.table.holds(label):
            return
        parsed = parse_csv_files(files, any_of=headers.values())
        report = self._log.judge(parsed)
        _, count, largest_file = report.agg(*steps.delivery_counts().values()).first()
        if count and not store.holds(layers.RAW, label):
            store.compact(layers.RAW, _RAW_WITH_LINEAGE_SCHEMA, MAX_LOADS)
            records = steps.number_accepted_records(
                parsed, report, headers, largest_file, key="file_path"
            )
            steps.load_raw_table(
                store,
                records,
                append=True,
                label=label,
                extra_columns=["file_id", "record_no"],
            )
        if count and not store.holds(layers.OBJECT_MAP, label):
            store.compact(layers.OBJECT_MAP, schemas.OBJECT_MAP, MAX_LOADS)
            latest_load = store.spark.read.schema(schemas.RAW).parquet(
                store.loads(layers.RAW)[-1]
            )
            steps.extend_map(
                store,
                self.columns.host_cells(latest_load),
                self.allowlist,
                self.ignore_words,
                label,
            )
        self._log.table.upsert(report, label)

    def files(self) -> DataFrame:
        """Return every file seen so far. Rejected files have a non-null ``problem``."""
        return self._log.table.read()

    def findings(self) -> DataFrame:
        """Return the raw table with each row's ``file_id``, ``record_no`` and count of registered hosts."""
        self.store.create(layers.RAW)
        self.store.create(layers.OBJECT_MAP)
        raw_findings = self.store.read(layers.RAW, _RAW_WITH_LINEAGE_SCHEMA)
        hosts = array_distinct(extract_hosts("affected_targets", self.ignore_words))
        finding_hosts = raw_findings.select(
            "raw_finding_id", explode(hosts).alias("host")
        )
        registered_hosts = normalize_host_list(
            self.store.read(layers.OBJECT_MAP, schemas.OBJECT_MAP), "object_name"
        )
        mapped_hosts = join_lookup(
            finding_hosts, registered_hosts, ["host"], "left_semi"
        )
        host_counts = mapped_hosts.groupBy("raw_finding_id").agg(
            F.count("*").cast("int").alias("mapped_hosts")
        )
        return raw_findings.join(host_counts, "raw_finding_id", "left").fillna(
            0, "mapped_hosts"
        )
