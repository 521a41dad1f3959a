"""Backfills for the streaming jobs. Each replays a full table in micro-batches and returns the final state."""

from pyspark.sql import DataFrame, SparkSession

from fixledger.plans.layers import OBJECT_MAP
from fixledger.queries.defaults import HOME_DOMAIN, output_store
from fixledger.schemas import FINDING_COLUMNS
from fixledger.sources.tables import read_table
from fixledger.streaming import daily_intake, issue_register
from fixledger.streaming.ingest import FileIngest
from fixledger.streaming.replay import replay_csv_files, replay_rows
from fixledger.streaming.tracking_state import TrackingState


def stream_ingest_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay all CSV files and return the raw table with each record's count of registered hosts."""
    store = output_store(spark, out)
    store.take_over(OBJECT_MAP, read_table(spark, data_dir, "object_map"))
    job = FileIngest(store, read_table(spark, data_dir, "allowlist"))
    replay_csv_files(read_table(spark, data_dir, "csv_files"), job.start)
    lineage_cols = ["file_id", "CAST(record_no AS INT) AS record_no"]
    return job.findings().selectExpr(
        *lineage_cols, "raw_finding_id", *FINDING_COLUMNS, "mapped_hosts"
    )


def stream_tracking_upserts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay the tracking feed in arbitrary order and return each issue's final tracking state."""
    job = TrackingState(output_store(spark, out))
    replay_rows(read_table(spark, data_dir, "tracking_feed"), "feed_id", job.start)
    return job.current()


def stream_daily_intake(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay all raw findings and return finding and target counts by load date and severity."""
    job = daily_intake.DailyIntake(output_store(spark, out))
    isolated_session = spark.newSession()
    isolated_session.conf.set(
        "spark.sql.shuffle.partitions", daily_intake.STATE_PARTITIONS
    )
    raw = read_table(isolated_session, data_dir, "raw_findings").select(
        *daily_intake.SOURCE_COLUMNS
    )
    replay_rows(raw, "raw_finding_id", job.start)
    return job.current()


def stream_issue_register(
    spark: SparkSession,
    data_dir: str,
    domain_suffix: str = HOME_DOMAIN,
    out: str | None = None,
) -> DataFrame:
    """Replay all raw findings and return the per-host issue register."""
    object_map = read_table(spark, data_dir, "object_map")
    job = issue_register.IssueRegister(
        output_store(spark, out), object_map, domain_suffix
    )
    raw = read_table(spark, data_dir, "raw_findings", spread=True).select(
        *issue_register.SOURCE_COLUMNS
    )
    replay_rows(raw, "raw_finding_id", job.start)
    return job.current()
