"""Daily counts of incoming findings and their targets, per severity."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from fixledger.functions.text import count_delimited_values, is_one_of, upper
from fixledger.schemas import SEVERITIES
from fixledger.sources.store import Store
from fixledger.streaming.batches import start_stream

COUNTS_TABLE = "raw.daily_intake"
SOURCE_COLUMNS = ("raw_finding_id", "raw_load_time", "severity", "affected_targets")

# The state is six rows per day regardless of input volume, so a few partitions are enough.
STATE_PARTITIONS = 2


def daily_intake(raw_findings: DataFrame) -> DataFrame:
    """Count findings and targets by load day and severity (batch or streaming). Unknown severities map to OTHER."""
    severity = when(is_one_of("severity", SEVERITIES), upper("severity")).otherwise(
        "OTHER"
    )
    return (
        raw_findings.filter(col("raw_load_time").isNotNull())
        .groupBy(
            col("raw_load_time").cast("date").alias("load_day"),
            severity.alias("severity"),
        )
        .agg(
            count("*").alias("findings"),
            F.sum(count_delimited_values("affected_targets")).alias("targets"),
        )
    )


@dataclass(frozen=True)
class DailyIntake:
    """Maintains the counts in Spark's state store. There is no watermark, so late rows are always counted."""

    store: Store

    def start(
        self, raw_findings: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query over a stream of raw findings; see ``start_stream``."""
        return start_stream(
            daily_intake(raw_findings),
            self.store,
            "intake",
            self._store_counts,
            every,
            "complete",
        )

    def current(self) -> DataFrame:
        """Return the counts as of the latest batch."""
        self.store.create(COUNTS_TABLE)
        return self.store.read(
            COUNTS_TABLE, "load_day date, severity string, findings long, targets long"
        )

    def _store_counts(self, counts: DataFrame, label: str) -> None:
        self.store.replace(COUNTS_TABLE, counts, label)
