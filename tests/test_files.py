"""Round-trip tests for the file writers and readers."""

import csv
import os
from datetime import date, datetime

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from fixledger.errors import InputError
from fixledger.operators.tracking import (
    apply_tracking,
    clean_tracking,
    find_rejected_feeds,
    build_tracking_state,
)
from fixledger.queries import documents
from fixledger.schemas import TRACKING_COLUMNS
from fixledger.session import session_settings
from fixledger.sources import csv_files, exports, workbooks
from fixledger.sources.files import read_files, write_files
from fixledger.sources.html_tables import html_tables
from fixledger.sources.inputs import load_tracking_feed
from fixledger.sources.tables import read_table
from fixledger.sources.xlsx import column_letters, column_number
from tests.awkward_data import write_data_folder
from tests.support import collect_rows, table
from tests.workbook_builder import SheetSpec, build_workbook, cells_from_rows

# Synthetic strings covering quoting and escaping edge cases.
TEXTS = [
    *(
        "=1+1",
        " padded\t",
        'say "hi", ""twice""',
        '"',
        "\\",
        '\\"',
        "it's",
        "a\r\nb\rc\nd\n\n",
        "\r",
        "#first",
    ),
    *(
        "<b>&amp;</b>",
        "\x00\x01\x1f",
        "_x0041_",
        "台帳🔒",
        "\ufeffmarked",
        "null",
        "long " * 20_000,
    ),
]


def test_clean_csv_preserves_all_characters(spark, tmp_path):
    rows = list(enumerate([*TEXTS, None]))
    folder = str(tmp_path / "csv")
    csv_files.write_clean_csv(
        table(spark, "id int, text string", rows).coalesce(2), folder
    )
    assert (
        collect_rows(csv_files.read_csv(spark, folder, "id int, text string")) == rows
    )

    parsed_df = csv_files.parse_csv_files(read_files(spark, folder))
    expected = [(text,) for text in sorted([*TEXTS, ""])]
    assert (
        collect_rows(csv_files.csv_records(parsed_df, {"value": "Text"}), "value")
        == expected
    )
    assert (
        collect_rows(
            csv_files.csv_cells(parsed_df).filter("column_name = 'TEXT'"), "cell_text"
        )
        == expected
    )


def test_clean_csv_writes_only_header_for_empty_input(spark, tmp_path):
    csv_files.write_clean_csv(
        table(spark, "a string, b string", []), str(tmp_path / "csv")
    )
    assert [file.read_text() for file in (tmp_path / "csv").glob("*.csv")] == [
        '"a","b"\n'
    ]


def test_sorted_export_preserves_order_across_files(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "_FILES_PER_FOLDER", 3)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        row_count = documents.sorted_report_export(
            spark, data_dir, str(tmp_path / "report")
        ).count()
    files = sorted((tmp_path / "report").glob("*/*.csv"))
    positions = []
    for file in files:
        with file.open(newline="", encoding="utf-8") as handle:
            positions += [int(row["sort_position"]) for row in csv.DictReader(handle)]
    assert len(files) > len({file.parent for file in files}) > 1 and positions == list(
        range(1, row_count + 1)
    )


def test_workbooks_preserve_all_characters_and_split_at_row_limit(spark, tmp_path):
    rows = [("../team", id, text) for id, text in enumerate(TEXTS)] + [
        ("../TEAM", 99, None)
    ]
    df = table(spark, "owner string, id int, text string", rows)
    folder = tmp_path / "new books"
    manifest_df = exports.write_workbooks(
        df, "owner", ["id"], ["id", "text"], "id", str(folder), rows_per_file=10
    )
    assert collect_rows(manifest_df.drop("file_path")) == [
        ("../TEAM", 1, 1, 99, 99),
        ("../team", 1, 10, 0, 9),
        ("../team", 2, len(TEXTS) - 10, 10, len(TEXTS) - 1),
    ]
    assert collect_rows(manifest_df, "file_path") == [
        (str(path),) for path in sorted(folder.glob("*.xlsx"))
    ]
    sheets_df = workbooks.read_sheets(
        workbooks.decode_sheet_rows(read_files(spark, f"{folder}/*.xlsx")), ["A", "B"]
    )
    data_rows = [(id % 10 + 2, str(id), text) for id, text in enumerate(TEXTS)] + [
        (2, "99", None)
    ]
    assert collect_rows(sheets_df, "sheet_row", "P1", "P2") == [
        (1, "id", "text")
    ] * 3 + sorted(data_rows)


def test_workbooks_preserve_cell_types(spark, tmp_path):
    schema = "owner string, id long, share double, done boolean, day date, moment timestamp_ntz"
    df = table(
        spark,
        schema,
        [(None, -7, 0.25, True, date(1900, 1, 1), datetime(2025, 3, 9, 2, 30, 59))],
    )
    exports.write_workbooks(
        df,
        "owner",
        ["id"],
        df.columns[1:],
        "id",
        str(tmp_path / "books"),
        sheet_name="R&D",
    )
    cells_df = workbooks.workbook_cells(
        workbooks.decode_sheet_rows(read_files(spark, f"{tmp_path}/books/*.xlsx"))
    )
    assert collect_rows(
        cells_df.filter("sheet_row = 2 AND sheet_name = 'R&D'"),
        "sheet_col",
        "cell_type",
        "cell_text",
    ) == [
        (1, "number", "-7"),
        (2, "number", "0.25"),
        (3, "boolean", "True"),
        (4, "date", "1900-01-01 00:00:00"),
        (5, "date", "2025-03-09 02:30:59"),
    ]


def test_reads_workbooks_with_inferred_columns(spark):
    sheet_cells = [
        cells_from_rows([["Host Name", None, "Site"], ["a", None, "x"]]),
        cells_from_rows([["site", None, None, "File Id"], ["y"], [1]]),
    ]
    rows = [
        (id, "book.xlsx", build_workbook(SheetSpec("One", cells)))
        for id, cells in enumerate(sheet_cells)
    ]
    sheets_df = workbooks.decode_sheet_rows(
        table(spark, "file_id long, file_name string, file_bytes binary", rows)
    )
    layout = workbooks.SheetLayout(header_row=1, required=())
    report_df = workbooks.build_intake_report(sheets_df, layout)
    by_header_df = workbooks.read_workbooks(
        sheets_df, report_df, layout, workbooks.union_headers(report_df)
    )
    assert by_header_df.columns == [
        "file_id",
        "sheet_row",
        "file_id_",
        "host_name",
        "site",
    ]
    assert collect_rows(by_header_df) == [
        (0, 2, None, "a", "x"),
        (1, 2, None, None, "y"),
        (1, 3, None, None, "1"),
    ]
    by_position_df = workbooks.read_sheets(
        sheets_df, workbooks.used_columns(sheets_df), first_row=2, last_row=2
    )
    assert collect_rows(by_position_df, "P1", "P2", "P3") == [
        ("a", "x", None),
        ("y", None, None),
    ]


def test_column_letters():
    for letters, number in {
        "A": 1,
        "Z": 26,
        "AA": 27,
        "ZZ": 702,
        "AAA": 703,
        "XFD": 16_384,
    }.items():
        assert (column_letters(number), column_number(letters.lower())) == (
            letters,
            number,
        )


def test_sheet_export_selects_columns_by_wildcard(spark, tmp_path):
    workbook = build_workbook(
        SheetSpec(
            "Q1",
            cells_from_rows(
                [["id", "Start", "who", "STOP"], [1, 2, "x"], [], [3, None, "y", 4]]
            ),
        )
    )
    files_df = table(
        spark,
        "file_id long, file_name string, file_bytes binary",
        [(1, "a.xlsx", workbook)],
    )
    exports.sheets_to_csv(
        workbooks.decode_sheet_rows(files_df), str(tmp_path / "sheets"), "\t", ["st*"]
    )
    [file] = (tmp_path / "sheets").glob("*.csv")
    assert file.read_text() == '"Start"\t"STOP"\n"2"\t\n\t\n\t"4"\n'


def test_failed_task_attempt_leaves_no_partial_file(spark, tmp_path):
    def fail_on_first_attempt(file, chunks):
        for chunk in chunks:
            file.write(chunk)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("simulated loss of an executor")

    chunks_df = spark.range(6).selectExpr(
        "concat(id % 2, '.txt') AS file_name", "id AS position"
    )
    folder = tmp_path / "files"
    write_files(
        chunks_df, col("position").cast("string"), str(folder), fail_on_first_attempt
    )
    visible_files = {
        name: (folder / name).read_text()
        for name in os.listdir(folder)
        if not name.startswith("_")
    }
    assert visible_files == {"0.txt": "024", "1.txt": "135"}
    with pytest.raises(InputError, match="already exists"):
        write_files(chunks_df, lit("x"), str(folder))


def test_applying_unedited_tracking_template_is_noop(spark, tmp_path):
    values = (
        "Low",
        "ann",
        'say "hi",\nbye',
        "STIG",
        "why",
        None,
        datetime(2025, 3, 9, 2, 30),
        datetime(1900, 1, 1),
    )
    issue = {"finding_object_id": 7, **dict(zip(TRACKING_COLUMNS, values))}
    subsecond_issue = {
        **issue,
        "finding_object_id": 8,
        "end_date": datetime(2025, 4, 1, 12, 0, 0, 250_000),
    }
    rows = [
        {"prod_finding_id": id, **row}
        for id, row in enumerate([issue, issue, subsecond_issue])
    ]
    folder = write_data_folder(tmp_path, {"prod_findings": rows})
    documents.tracking_template(spark, folder, str(tmp_path / "template"))
    feed_df = load_tracking_feed(spark, str(tmp_path / "template"))
    assert collect_rows(clean_tracking(feed_df).drop("feed_id")) == [
        (7, *values),
        (8, *values[:-1], None),
    ]
    production_df = read_table(spark, folder, "prod_findings")
    tracked_df = apply_tracking(
        production_df, build_tracking_state(feed_df, find_rejected_feeds(feed_df))
    )
    assert collect_rows(tracked_df, *TRACKING_COLUMNS) == collect_rows(
        production_df, *TRACKING_COLUMNS
    )


def test_union_by_name_supports_very_wide_csv(spark, store, tmp_path):
    wide_header = ",".join(f"h{i}" for i in range(10_000))
    files = [
        {"file_id": 1, "file_bytes": f"{wide_header}\n{wide_header}".encode()},
        {"file_id": 2, "file_bytes": b"h7,x\na,b"},
    ]
    cells_df = documents.union_csv_by_name(
        spark, write_data_folder(tmp_path, {"csv_files": files}), store.root
    )
    assert cells_df.count() == 2 * 10_001
    assert collect_rows(
        cells_df.filter("file_id = 2").dropna(), "column_name", "cell_text"
    ) == [("H7", "a"), ("X", "b")]
    stored_table = pq.read_table(
        store.loads(documents.CSV_UNION)[0].removeprefix("file:")
    ).sort_by("file_id")
    assert (stored_table.num_columns, stored_table["h7"].to_pylist()) == (
        10_003,
        ["h7", "a"],
    )


def test_insert_statements_round_trip(spark):
    rows = [(str(id), text.replace("\x00", "")) for id, text in enumerate([*TEXTS, ""])]
    insert_expr = exports.to_insert_statements(
        "copied", ["id", "a b"], empty_as_null=False, name_quotes='""'
    )
    connection = duckdb.connect().execute('CREATE TABLE copied (id TEXT, "a b" TEXT)')
    for (insert_sql,) in (
        table(spark, "id string, `a b` string", rows).select(insert_expr).collect()
    ):
        connection.execute(insert_sql)
    assert sorted(connection.sql("FROM copied").fetchall()) == sorted(rows)


def test_html_tables_respects_index_and_skip_rows(spark):
    page = "<table></table><table><tr><td>caption</td></tr><tr><th>Host</th></tr><tr><td>a</td></tr></table>"
    cells_df = html_tables(
        table(spark, "id int, page string", [(1, page)]),
        ["id"],
        "page",
        index=1,
        skip_rows=1,
    )
    assert collect_rows(cells_df) == [(1, 1, 1, "Host", "a")]
