"""Test the auxiliary tables that jobs write to the store alongside their main output."""

from datetime import date, datetime
from pathlib import Path

import pytest

from fixledger.plans import layers, tracking_sheets
from fixledger.queries import (
    assessment,
    audits,
    documents,
    forecasts,
    snapshots,
    streams,
)
from fixledger.sources import workbooks
from fixledger.sources.html_tables import html_records
from fixledger.streaming.ingest import INGESTED_FILES
from tests import brute_force
from tests.awkward_data import write_data_folder
from tests.support import collect_rows, table
from tests.workbook_builder import SheetSpec, build_workbook, cells_from_rows


def test_unreadable_workbooks_are_recorded(spark, store, data_dir):
    documents.read_workbook_cells(spark, data_dir, store.root)
    audit_rows = brute_force.workbook_intake_audit(data_dir)
    expected = [row[:3] for row in audit_rows if row[2] in ("unreadable", "wrong_type")]
    assert collect_rows(store.read(documents.UNREADABLE_WORKBOOKS)) == expected != []


def test_every_streamed_file_is_recorded(spark, store, data_root):
    data_dir = str(data_root / "sf0.1")
    streams.stream_ingest_files(spark, data_dir, store.root)
    expected = [(row[0], row[3]) for row in brute_force.csv_intake_audit(data_dir)]
    assert collect_rows(store.read(INGESTED_FILES), "file_id", "records") == expected


def test_tracking_parse_failures_and_rejected_files_are_recorded(
    spark, store, tmp_path
):
    rows = [(1, "7", "soon"), (1, "x", None), (2, "5", None), (2, "05", None)]
    feed = [
        {"feed_id": feed_id, "finding_object_id": key, "end_date": end_date}
        for feed_id, key, end_date in rows
    ]
    folder = write_data_folder(tmp_path, {"tracking_feed": feed})
    audits.clean_tracking(spark, folder, store.root)
    assessment.apply_tracking(spark, folder, store.root)
    assert collect_rows(
        store.read(audits.TRACKING_LOSSES), "skipped_rows", "unreadable_dates"
    ) == [(1, 1)]
    assert collect_rows(store.read(layers.REJECTED_TRACKING)) == [(2, 1, 5)]


def test_duplicate_snapshot_keys_are_counted(spark, store, tmp_path):
    shared_fields = {"snapshot_date": date(2025, 7, 31), "object_map_id": 1}
    rows = [
        {"snapshot_row_id": row_id, "finding_name": name, **shared_fields}
        for row_id, name in enumerate("aAab")
    ]
    snapshots.snapshot_merge_diff(
        spark, write_data_folder(tmp_path, {"report_snapshots": rows}), out=store.root
    )
    assert collect_rows(store.read(snapshots.REPEATED_KEYS)) == [(date(2025, 7, 31), 1)]


def test_model_scores_are_computed_on_holdout_set(spark, store, data_dir):
    severity_df = forecasts.predict_severity(spark, data_dir, store.root)
    fix_days_df = forecasts.predict_fix_days(spark, data_dir, store.root)
    scores = {
        "severity": severity_df.selectExpr(
            "avg(int(actual_severity = predicted_severity))"
        ).first()[0],
        "fix_time": fix_days_df.selectExpr(
            "avg(abs(fix_days - predicted_days))"
        ).first()[0],
    }
    for model, score in scores.items():
        assert pytest.approx(score) in list(
            store.read(f"models.{model}_scores").first()
        )


def test_tracking_sheets_are_exported_or_recorded_as_rejected(spark, store, tmp_path):
    sheets = [
        SheetSpec(
            "Tracking 1",
            cells_from_rows(
                [
                    ["Issue", "End_Date", "notes", "assigned_to"],
                    [7, 45_000, "private"],
                    ["x", 1],
                ]
            ),
        ),
        SheetSpec(
            "Tracking 2",
            cells_from_rows([["Issue", "assigned_to"], [7, "ann"], [7, "bob"]]),
        ),
        SheetSpec("Tracking 3", cells_from_rows([["Issue", "notes"], [7, "private"]])),
        SheetSpec("Tracking 4", cells_from_rows([["assigned_to"], ["cy"]])),
    ]
    workbook_rows = [
        {"workbook_id": 1, "file_bytes": build_workbook(*sheets)},
        {"workbook_id": 2, "file_bytes": b""},
    ]
    staged_rows = [
        {
            "stg_finding_id": 1,
            "finding_object_id": 7,
            "notes": "kept",
            "assigned_to": "old",
        }
    ]
    tables = {
        "workbooks": [{**row, "file_name": "a.xlsx"} for row in workbook_rows],
        "staged_findings": staged_rows,
    }
    options = {"key": "issue", "exclude": ["note*"]}
    result_df = documents.collect_tracking_sheets(
        spark, write_data_folder(tmp_path, tables), store.root, **options
    )

    columns = ("end_date", "notes", "assigned_to", "source_sheet")
    assert collect_rows(result_df, *columns) == [
        (datetime(2023, 3, 15), "kept", None, "Tracking 1")
    ]
    [csv_path] = Path(
        store.loads(documents.TRACKING_CSV)[0].removeprefix("file:")
    ).glob("1-1-*.csv")
    assert csv_path.read_text().splitlines()[:2] == [
        '"Issue","End_Date","assigned_to"',
        '"7","2023-03-15 00:00:00",',
    ]
    rejection_reasons = [
        reason
        for *_, reason in collect_rows(store.read(tracking_sheets.REJECTED_SHEETS))
    ]
    assert rejection_reasons == [
        "repeated_key",
        "no_known_column",
        "missing_headers",
        "unreadable",
    ]
    assert collect_rows(
        store.read(documents.TRACKING_SHEET_COUNTS), "skipped_rows"
    ) == [(1,)]


def test_read_named_table_defaults_to_first_table(spark, data_dir):
    files_df = spark.read.parquet(f"{data_dir}/workbooks.parquet").withColumnRenamed(
        "workbook_id", "file_id"
    )
    expected = [
        (*row[:3], row[4]) for row in brute_force.read_named_table(data_dir, name=None)
    ]
    assert (
        collect_rows(
            workbooks.read_named_table(
                files_df, {"category": "Category"}, {"failed": "Failed"}
            )
        )
        == expected
        != []
    )


def test_html_table_cells_are_parsed_as_numbers(spark):
    expected_values = {
        "1,2,00.5": 1200.5,
        "&minus;2E-3": -0.002,
        "+.5": 0.5,
        "7.": 7.0,
        **dict.fromkeys([",1", "1e999", "$1"]),
    }
    rows = "".join(
        f"<tr><td>{text}</td></tr><tr><td><b></b></td></tr>"
        for text in ["skipped", *expected_values]
    )
    pages_df = table(
        spark, "id int, html string", [(1, f"<table></table><table>{rows}</table>")]
    )
    records_df = html_records(
        pages_df, ["id"], ["text"], {"value": "text"}, index=1, skip_rows=1
    )
    assert collect_rows(records_df, "row_no", "value") == list(
        enumerate(expected_values.values(), 1)
    )
