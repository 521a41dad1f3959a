"""Tests for exactly-once streaming ingestion across micro-batches, duplicate inputs and restarts."""

import os
import time
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from fixledger import schemas
from fixledger.errors import InputError
from fixledger.plans import layers
from fixledger.sources import csv_ranges
from fixledger.sources.store import Store
from fixledger.streaming import batches, ingest, issue_register, tracking_state
from fixledger.streaming.batches import UpsertTable, append_idempotent, start_stream
from fixledger.streaming.daily_intake import DailyIntake
from tests.support import collect_rows, table


class Inbox:
    """A Parquet input directory used as a streaming source."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema

    def deliver(self, *rows) -> None:
        table(self.spark, self.schema, rows).coalesce(1).write.mode("append").parquet(
            self.folder
        )

    def stream(self):
        return self.spark.readStream.schema(self.schema).parquet(self.folder)


def crash_then_resume(monkeypatch, failing_table: str, start_query) -> None:
    """Simulate a crash just before the job appends to ``failing_table``, then rerun it to completion."""
    original_append = Store.append

    def failing_append(store, name, *args):
        if name == failing_table:
            raise OSError("simulated crash")
        original_append(store, name, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(Store, "append", failing_append)
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_files_are_ingested_exactly_once(spark, store, tmp_path, monkeypatch):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = ingest.FileIngest(
        store, table(spark, "server_name string", [("SQL01",), ("SQL02",)])
    )
    source = ingest.watch_csv_folder(spark, str(inbox), numbered=True)
    (inbox / "7_first.csv").write_text("Affected Targets\nSQL02\nROGUE01\n")
    (inbox / "8_other.csv").write_text("ServerName\nSQL01\n")
    crash_then_resume(monkeypatch, ingest.INGESTED_FILES, lambda: job.start(source))
    (inbox / "7_sent again.CSV").write_text("Affected Targets\nSQL02\nROGUE01\n")
    (inbox / "3_late.csv").write_text("Affected Targets\nSQL01;sql02;SQL01\n")
    crash_then_resume(monkeypatch, layers.OBJECT_MAP, lambda: job.start(source))

    findings = collect_rows(
        job.findings(), "raw_finding_id", "file_id", "record_no", "mapped_hosts"
    )
    assert findings == [(1, 7, 1, 1), (2, 7, 2, 0), (3, 3, 1, 2)]
    hosts = collect_rows(store.read(layers.OBJECT_MAP), "object_map_id", "object_name")
    assert hosts == [(1, "Unknown"), (2, "SQL02"), (3, "SQL01")]
    expected_statuses = [
        (3, None),
        (7, "repeated_file"),
        (7, None),
        (8, "no_known_column"),
    ]
    assert collect_rows(job.files(), "file_id", "problem") == expected_statuses


@pytest.mark.parametrize("kind", ["findings", "tracking"])
def test_every_input_file_is_loaded_or_logged_as_rejected(
    spark, store, tmp_path, monkeypatch, kind
):
    def write_csv(name: str, *keys: int) -> None:
        (inbox / name).write_text(
            "".join(f"finding_object_id,notes\n{key},{key}\n" for key in keys)
        )

    (inbox := tmp_path / "in box").mkdir()
    source = ingest.watch_csv_folder(spark, str(inbox), numbered=True)
    if kind == "findings":
        job = ingest.FileIngest(store, table(spark, "server_name string", [("SQL01",)]))
        start_query, read_output = job.start, job.findings
    else:
        job = tracking_state.TrackingState(store)
        start_query = job.start_on_files
        read_output = job.current

    for name, *keys in [
        ("2025_q1.csv", 1),
        ("2025_q2.csv", 2),
        ("3_empty.csv",),
        ("_100% hidden.csv", 4),
    ]:
        write_csv(name, *keys)
    start_query(source).awaitTermination()
    write_csv("3_old.csv", 3)
    os.utime(inbox / "3_old.csv", (time.time() - 30 * 86_400,) * 2)
    start_query(source).awaitTermination()
    write_csv("5_new checkpoint.csv", 5)
    with monkeypatch.context() as patch:
        patch.setattr(batches, "PROGRESS_FOLDER", "other-streams")
        start_query(source).awaitTermination()

    assert collect_rows(read_output(), "notes") == [("1",), ("3",), ("4",), ("5",)]
    assert collect_rows(job.files(), "file_name", "problem", "records") == [
        ("2025_q1.csv", None, 1),
        ("2025_q2.csv", "number_taken", 0),
        ("3_empty.csv", "empty", 0),
        ("3_old.csv", None, 1),
        ("5_new checkpoint.csv", None, 1),
        ("_100% hidden.csv", None, 1),
    ]


def test_running_stream_ingests_single_hidden_corrected_and_large_files(
    spark, store, tmp_path, monkeypatch
):
    def write_and_await_batch(name: str, text: str) -> None:
        (tmp_path / "draft").write_text(text)
        (tmp_path / "draft").rename(inbox / name)
        initial_writes = len(store.writes(tracking_state.DELIVERED_FILES_TABLE))
        deadline = time.monotonic() + 120
        while len(store.writes(tracking_state.DELIVERED_FILES_TABLE)) == initial_writes:
            assert time.monotonic() < deadline and not query.awaitTermination(0.2)

    monkeypatch.setattr(csv_ranges, "RANGE_BYTES", 100)
    (inbox := tmp_path / "inbox").mkdir()
    job = tracking_state.TrackingState(store)
    query = job.start_on_files(
        ingest.watch_csv_folder(spark, str(inbox)), every="200 milliseconds"
    )
    try:
        write_and_await_batch("_late.csv", 'finding_object_id,notes\n0,"unclosed')
        write_and_await_batch(
            "_late.csv",
            "finding_object_id,notes\n"
            + "".join(f'{key},"a\n{key}"\n' for key in range(50)),
        )
    finally:
        query.stop()
    assert collect_rows(job.files(), "problem", "records") == [
        ("broken_quoting", 0),
        (None, 50),
    ]
    assert collect_rows(job.current(), "finding_object_id", "notes") == [
        (key, f"a\n{key}") for key in range(50)
    ]


def test_retried_batch_keeps_same_files_despite_new_arrivals(spark, store, tmp_path):
    def record_batch(files_df, batch_label):
        seen_batches.append(
            (batch_label, [name for (name,) in collect_rows(files_df, "file_name")])
        )
        if len(seen_batches) == 1:
            raise OSError("simulated crash")

    def create_files(*names: str) -> None:
        for name in names:
            (tmp_path / "inbox" / name).touch()
            os.utime(tmp_path / "inbox" / name, (ord(name[0]),) * 2)

    (tmp_path / "inbox").mkdir()
    source = ingest.watch_csv_folder(spark, str(tmp_path / "inbox"), max_files=2)
    seen_batches = []
    create_files("c.csv", "d.csv", "e.csv", "f.txt")
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        source.start(store, "probe", record_batch, None).awaitTermination()
    create_files("a.csv", "b.csv")
    source.start(store, "probe", record_batch, None).awaitTermination()
    assert seen_batches[0] == seen_batches[1]
    assert [names for _, names in seen_batches[1:]] == [
        ["c.csv", "d.csv"],
        ["a.csv", "b.csv"],
        ["e.csv"],
    ]


def test_late_tracking_file_fills_missing_fields_without_overwriting(
    spark, store, tmp_path, monkeypatch
):
    inbox = Inbox(spark, tmp_path / "inbox", schemas.TRACKING_FEED)
    job = tracking_state.TrackingState(store)
    inbox.deliver(
        (5, "1", "", None, "new"), (5, "x", "Low"), (6, "1", "High"), (6, "01", "High")
    )
    crash_then_resume(
        monkeypatch, tracking_state.SEEN_FILES_TABLE, lambda: job.start(inbox.stream())
    )
    inbox.deliver((2, "1", "Low", " ann ", "old"), (5, "1", "", None, "new"))
    job.start(inbox.stream()).awaitTermination()

    columns = (
        "finding_object_id",
        "level_of_effort",
        "assigned_to",
        "notes",
        "updates",
        "last_feed_id",
    )
    assert collect_rows(job.current(), *columns) == [(1, None, "ann", "new", 2, 5)]
    quarantine = collect_rows(
        store.read(tracking_state.QUARANTINE_TABLE), "feed_id", "reason"
    )
    assert quarantine == [(5, "bad_key"), (6, "repeated_key"), (6, "repeated_key")]


def test_tracking_state_ingests_csv_files(spark, store, tmp_path):
    inbox = tmp_path / "inbox"
    job = tracking_state.TrackingState(store)
    inbox.mkdir()
    (inbox / "10_newer.csv").write_text("finding_object_id,notes\n1,\n")
    (inbox / "9_older.csv").write_text(
        "Notes,END_DATE,finding_object_id\nold,3/5/2025,1\n"
    )
    (inbox / "11_keyless.csv").write_text("notes\nx\n")
    job.start_on_files(
        ingest.watch_csv_folder(spark, str(inbox), numbered=True)
    ).awaitTermination()
    assert collect_rows(
        job.current(), "finding_object_id", "notes", "fixed", "updates"
    ) == [(1, None, "Y", 2)]
    assert collect_rows(job.files(), "file_id", "problem") == [
        (9, None),
        (10, None),
        (11, "missing_headers"),
    ]


@pytest.mark.parametrize(
    ("crash_before", "broadcast_hosts"),
    [(issue_register.REGISTER_TABLE, 1_000_000), (issue_register.NEW_ISSUES_TABLE, 0)],
)
def test_new_issue_is_emitted_exactly_once(
    spark, store, tmp_path, monkeypatch, crash_before, broadcast_hosts
):
    monkeypatch.setattr(issue_register, "MAX_BROADCAST_HOSTS", broadcast_hosts)
    inbox = Inbox(spark, tmp_path / "inbox", schemas.RAW)
    job = issue_register.IssueRegister(
        store, table(spark, schemas.OBJECT_MAP, [(2, "SQL01")]), None
    )
    inbox.deliver((9, "a;b", "High", "Weak", "SQL01;sql01"))
    crash_then_resume(monkeypatch, crash_before, lambda: job.start(inbox.stream()))
    inbox.deliver((4, "a", None, "WEAK", "SQL01"), (5, "a", "Low", "Old", "SQL01"))
    with monkeypatch.context() as patch:
        # A micro-batch must not read any stored table, regardless of history size.
        patch.delattr(Store, "read")
        job.start(inbox.stream()).awaitTermination()

    columns = ("finding_key", "reports", "first_raw_finding_id", "first_severity")
    assert collect_rows(job.current(), *columns) == [
        ("OLD", 1, 5, "Low"),
        ("WEAK", 2, 4, None),
    ]
    assert collect_rows(job.announced(), *columns) == [
        ("OLD", 1, 5, "Low"),
        ("WEAK", 1, 9, "High"),
    ]
    monkeypatch.setattr(batches, "PROGRESS_FOLDER", "other-streams")
    with pytest.raises(InputError, match="announce its issues again"):
        job.start(inbox.stream())


def test_late_row_is_counted_on_its_load_date(spark, store, tmp_path):
    inbox = Inbox(spark, tmp_path / "inbox", schemas.RAW)
    job = DailyIntake(store)
    for years in ([2020, 2025], [2020]):
        inbox.deliver(
            *(
                {"raw_load_time": datetime(year, 1, 1, 23), "affected_targets": "a;b"}
                for year in years
            )
        )
        job.start(inbox.stream()).awaitTermination()
    assert collect_rows(job.current()) == [
        (date(2020, 1, 1), "OTHER", 2, 4),
        (date(2025, 1, 1), "OTHER", 1, 2),
    ]


def test_upsert_compaction_preserves_table_contents(spark, store):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    counts = UpsertTable(
        store, "test.counts", "id long, n long", sum_by_id, max_loads=2
    )
    for batch_id in (1, 2, 3, 3):
        counts.upsert(
            spark.range(batch_id).selectExpr("id", "1L AS n"), f"batch_{batch_id}"
        )
    assert len(store.loads("test.counts")) == 1
    assert collect_rows(counts.read()) == [(0, 3), (1, 2), (2, 1)]


def test_compaction_bounds_load_count_across_many_batches(spark, store):
    for batch_id in (*range(100), 7):
        append_idempotent(
            store,
            "test.log",
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            f"batch_{batch_id}",
            order=["id"],
        )
        assert len(store.loads("test.log")) <= batches.MAX_LOADS
    assert collect_rows(store.read("test.log")) == [
        (batch_id,) for batch_id in range(100)
    ]


def test_merged_loads_keep_one_row_per_key(spark, store, monkeypatch):
    def get_latest_per_key(df):
        return df.groupBy("id").agg(F.max("batch").alias("batch"))

    monkeypatch.setattr(batches, "MAX_LOADS", 2)
    for batch_id in range(4):
        append_idempotent(
            store,
            "test.latest",
            spark.range(2).withColumn("batch", lit(batch_id)),
            f"b{batch_id}",
            merge=get_latest_per_key,
        )
    assert collect_rows(store.read("test.latest")) == [(0, 2), (0, 3), (1, 2), (1, 3)]


def test_micro_batches_enable_aqe_for_skew_handling(spark, store, tmp_path):
    inbox = Inbox(spark, tmp_path / "inbox", "id long")
    aqe_settings = []
    inbox.deliver((1,))

    def record_aqe_setting(batch_df, _):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    start_stream(inbox.stream(), store, "probe", record_aqe_setting).awaitTermination()
    assert aqe_settings == ["true"]
