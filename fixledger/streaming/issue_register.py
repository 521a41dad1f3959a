"""A streaming register of the issues on each host, which emits every new issue exactly once.

Each issue's entry is keyed state in RocksDB. A batch looks up only its own keys, so its cost does not grow with
the register, and partial aggregation reduces a hot key to one row per task before the shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    current_timestamp,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from fixledger.errors import InputError
from fixledger.functions.expressions import alias_columns
from fixledger.functions.text import upper
from fixledger.operators import staging
from fixledger.session import materialize, session_settings
from fixledger.sources.store import Store
from fixledger.streaming.batches import append_idempotent, checkpoint_path, start_stream

REGISTER_TABLE = "issues.register"
NEW_ISSUES_TABLE = "issues.new"
SOURCE_COLUMNS = (*staging.SOURCE_COLUMNS, "raw_load_time")

# Larger host lookups use a salted join, since AQE skew handling is unavailable in stateful streams.
MAX_BROADCAST_HOSTS = 1_000_000
_SALT_BUCKETS = 64

_STREAM_NAME = "issue_state"
_ISSUE_KEY = ["object_map_id", "finding_key"]
_ENTRY_SCHEMA = (
    "object_map_id long, finding_key string, reports long, first_raw_finding_id long, first_severity string, "
    "first_loaded timestamp_ntz, last_loaded timestamp_ntz"
)
# RocksDB keeps state on executor disks, and changelog checkpointing uploads only each batch's changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}


def merge_entries(
    entries: DataFrame, reports: Callable[[str], Column] = F.max, **others: Column
) -> DataFrame:
    """Merge state snapshots into one entry per issue. Use ``reports=F.sum`` to aggregate findings, in any order."""
    return entries.groupBy(_ISSUE_KEY).agg(
        reports("reports").alias("reports"),
        F.min("first_raw_finding_id").alias("first_raw_finding_id"),
        min_by("first_severity", "first_raw_finding_id").alias("first_severity"),
        F.min("first_loaded").alias("first_loaded"),
        F.max("last_loaded").alias("last_loaded"),
        *alias_columns(others),
    )


class IssueRegister:
    """Tracks issues in state that never expires, and writes each batch's changed entries to a queryable table."""

    def __init__(self, store: Store, object_map: DataFrame, domain_suffix: str | None):
        self.store = store
        self.domain_suffix = domain_suffix
        self._hosts = materialize(staging.build_host_lookup(object_map), "hosts")
        self._are_hosts_few = self._hosts.count() <= MAX_BROADCAST_HOSTS

    def start(self, raw: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query over a stream of raw findings, which must have no duplicates; see ``start_stream``.

        The session's shuffle partition count at the first start permanently fixes the number of state partitions.
        """
        checkpoint_dir = checkpoint_path(self.store, _STREAM_NAME)
        if self.store.writes(NEW_ISSUES_TABLE) and not self.store.files.exists(
            checkpoint_dir
        ):
            raise InputError(
                f"without its state in {checkpoint_dir}, the register would announce its issues again"
            )
        with session_settings(raw.sparkSession, _STATE_STORE_CONF):
            return start_stream(
                self._changes(raw),
                self.store,
                _STREAM_NAME,
                self._store_changes,
                every,
                "update",
            )

    def current(self) -> DataFrame:
        """Return each issue's finding count, first finding, and first and last load times."""
        self.store.create(REGISTER_TABLE)
        return merge_entries(self.store.read(REGISTER_TABLE, _ENTRY_SCHEMA))

    def announced(self) -> DataFrame:
        """Return one row per issue, as of the batch in which it first appeared. This table is append-only."""
        self.store.create(NEW_ISSUES_TABLE)
        return self.store.read(NEW_ISSUES_TABLE, _ENTRY_SCHEMA)

    def _changes(self, raw: DataFrame) -> DataFrame:
        """Return each batch's changed entries. A replay reuses the batch timestamp, so it emits the same new issues."""
        entry_columns = {
            "finding_key": upper("issue_name"),
            "reports": lit(1),
            "first_raw_finding_id": "raw_finding_id",
            "first_severity": "severity",
            "first_loaded": "raw_load_time",
            "last_loaded": "raw_load_time",
            "batch_time": current_timestamp(),
        }
        reports = self._linked(
            staging.explode_hosts(raw.dropna(subset="issue_name"), self.domain_suffix)
        )
        is_new = F.min("batch_time") == F.max("batch_time")
        return merge_entries(
            reports.select("object_map_id", *alias_columns(entry_columns)),
            F.sum,
            is_new=is_new,
        )

    def _linked(self, reports: DataFrame) -> DataFrame:
        if self._are_hosts_few:
            return reports.join(broadcast(self._hosts), "normalized_object")
        salted_hosts = self._hosts.withColumn(
            "salt", explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
        )
        salted_reports = reports.withColumn(
            "salt", pmod(F.hash("raw_finding_id"), lit(_SALT_BUCKETS))
        )
        return salted_reports.join(salted_hosts, ["normalized_object", "salt"])

    def _store_changes(self, changes: DataFrame, label: str) -> None:
        # State advances only when a batch is evaluated, so materialize it even if its output is already committed.
        changes = materialize(changes, "issue-changes")
        append_idempotent(
            self.store,
            NEW_ISSUES_TABLE,
            changes.filter("is_new").drop("is_new"),
            label,
            order=_ISSUE_KEY,
        )
        append_idempotent(
            self.store,
            REGISTER_TABLE,
            changes.drop("is_new"),
            label,
            order=_ISSUE_KEY,
            merge=merge_entries,
        )
