"""Incrementally maintain each issue's current tracking values as tracking files arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import StreamingQuery

from fixledger.functions.dates import NULL_DATES
from fixledger.functions.expressions import first_matching_label
from fixledger.operators import tracking
from fixledger.operators.keys import join_lookup
from fixledger.schemas import STAGING, TRACKING_COLUMNS
from fixledger.session import checkpoint
from fixledger.sources.inputs import parse_tracking_files, tracking_rows
from fixledger.sources.store import Store
from fixledger.streaming.batches import UpsertTable, append_idempotent, start_stream
from fixledger.streaming.folders import FileLog, WatchedFolder

STATE_TABLE = "tracking.state"
QUARANTINE_TABLE = "tracking.quarantine"
SEEN_FILES_TABLE = "tracking.seen_files"
DELIVERED_FILES_TABLE = "tracking.delivered_files"

_STATE_SCHEMA = ", ".join(
    [
        f"{tracking.TRACKING_KEY} long, updates long, last_feed_id long",
        *(
            f"{name} {STAGING[name].dataType.simpleString()}"
            for name in TRACKING_COLUMNS
        ),
        *(f"{tracking.source_of(name)} long" for name in TRACKING_COLUMNS),
    ]
)


class TrackingState:
    """Applies each ``feed_id`` exactly once. A file may arrive late, but must not be split across batches.

    The state records the source file of each column, so a late file fills gaps without overwriting values from a
    higher ``feed_id``. Rows with an invalid key, and all rows of files with duplicate keys, are quarantined.
    """

    def __init__(self, store: Store, null_dates: Sequence[str] = NULL_DATES):
        self.store = store
        self.null_dates = null_dates
        self._state = UpsertTable(
            store, STATE_TABLE, _STATE_SCHEMA, tracking.merge_states
        )
        self._seen = UpsertTable(store, SEEN_FILES_TABLE, "feed_id long")
        self._log = FileLog(store, DELIVERED_FILES_TABLE)

    def start(self, feed_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of tracking rows; see ``start_stream``."""
        return start_stream(feed_df, self.store, "tracking", self.store_batch, every)

    def start_on_files(
        self,
        folder: WatchedFolder,
        every: str | None = None,
        key_column: str = tracking.TRACKING_KEY,
    ) -> StreamingQuery:
        """Like ``start``, but read a watched folder of numbered tracking files with the issue ID in ``key_column``."""

        def process_file_batch(batch_df: DataFrame, batch_label: str) -> None:
            if not self._log.table.holds(batch_label):
                parsed_df = parse_tracking_files(batch_df, key_column)
                audit_df = self._log.judge(parsed_df)
                valid_files_df = audit_df.filter(isnull("problem")).select("file_path")
                self.store_batch(
                    tracking_rows(parsed_df, key_column, valid_files_df), batch_label
                )
                self._log.table.upsert(audit_df, batch_label)

        return folder.start(self.store, "tracking_folder", process_file_batch, every)

    def files(self) -> DataFrame:
        """Return the log of files processed by ``start_on_files``. Rejected files have a non-null ``problem``."""
        return self._log.table.read()

    def store_batch(self, feed_df: DataFrame, batch_label: str) -> None:
        """Apply one micro-batch. Its files are marked as seen last, so a retry processes the same new files."""
        if self._seen.holds(batch_label):
            return
        feed_df = checkpoint(
            join_lookup(feed_df, self._seen.read(), ["feed_id"], "left_anti")
        )
        rejected_df = checkpoint(tracking.find_rejected_feeds(feed_df))
        self._state.upsert(
            tracking.build_tracking_state(feed_df, rejected_df, self.null_dates),
            batch_label,
        )
        reject_rules = {
            "repeated_key": col("repeated_keys") > 0,
            "bad_key": tracking.parse_issue_number().isNull(),
        }
        flagged_df = join_lookup(feed_df, rejected_df, ["feed_id"]).select(
            *feed_df.columns, first_matching_label(reject_rules).alias("reason")
        )
        append_idempotent(
            self.store,
            QUARANTINE_TABLE,
            flagged_df.dropna(subset="reason"),
            batch_label,
        )
        self._seen.upsert(feed_df.select("feed_id").distinct(), batch_label)

    def current(self) -> DataFrame:
        """Return each issue's tracking values, fixed flag, source file count and highest ``feed_id``."""
        state_df = tracking.sync_fixed_flag(self._state.read())
        return state_df.select(
            tracking.TRACKING_KEY, *TRACKING_COLUMNS, "fixed", "updates", "last_feed_id"
        )
