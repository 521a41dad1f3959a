"""Test that splitting large files across tasks preserves results. Thresholds are lowered so small files are split."""

import csv
import io
import re
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, length, spark_partition_id

from fixledger.errors import InputError
from fixledger.plans import deliveries, steps
from fixledger.sources import csv_files, csv_ranges, sheet_decoding, storage, workbooks
from fixledger.sources.files import read_files
from fixledger.sources.xlsx import Workbook
from tests.awkward_data import CSV_FILES
from tests.awkward_data import workbooks as awkward_workbooks
from tests.support import collect_rows, table
from tests.workbook_builder import RawCell, SheetSpec, build_workbook, cells_from_rows

FILES_SCHEMA = "file_id long, file_name string, file_bytes binary"
# Synthetic files, some deliberately corrupted near the end.
EDGE_CASE_CSV = (
    '\N{BYTE ORDER MARK}\r\n"Notes",Owner\r\n\r\n"a\r\n""b"",\n\n",台帳🔒é\r\n"",""""\n"'
    + "long\n" * 9
    + '",x'
)
CSV_PARTS = [
    *(text.encode() for text in [*'a,"\r\né台🔒', '"a\n"', '""', "\r\n"]),
    b"\x80",
]
CSV_CASES = [
    EDGE_CASE_CSV.encode() + suffix
    for suffix in (b"", b"", b"y", b'\n"open', b'\na"b"', b'\n"a"b', b'"\n\xf0\x9f')
]


def make_file_sources(spark, folder, contents: list[tuple[str, bytes]]):
    """Write the files to ``folder`` and return two DataFrames: one backed by the folder, one with inline bytes."""
    rows = [
        (file_id, f"{file_id:03d}{name[-5:]}", content)
        for file_id, (name, content) in enumerate(contents, 1)
    ]
    for _, name, content in rows:
        (folder / name).write_bytes(content)
    return read_files(spark, f"{folder}/0*"), table(spark, FILES_SCHEMA, rows)


@settings(deadline=None, max_examples=1500)
@given(
    st.lists(st.sampled_from(CSV_PARTS), max_size=12), st.booleans(), st.integers(1, 6)
)
def test_combined_range_profiles_match_whole_file_for_any_range_size(
    parts, has_bom, range_bytes
):
    data, in_quotes, record_count, starts = (
        b"\xef\xbb\xbf" * has_bom + b"".join(parts),
        0,
        0,
        [],
    )
    is_utf8, is_misquoted = True, False
    for start in range(0, len(data), range_bytes):
        offset = max(start - 4, 0)
        end = min(start + range_bytes, len(data))
        profile = csv_ranges.profile_range(data[offset : end + 4], offset, start, end)
        stats = profile["readings"][in_quotes]
        in_quotes = (in_quotes + profile["quotes"]) % 2
        is_utf8 = is_utf8 and profile["is_utf8"]
        is_misquoted = is_misquoted or stats["is_misquoted"]
        starts += [(record_count, stats["first_start"])] if stats["records"] else []
        record_count += stats["records"]

    body = data[3 * has_bom :]
    field = rb'(?:"(?:[^"]|"")*"|[^",\n]*)'
    assert is_utf8 == (data.decode(errors="ignore").encode() == data)
    assert (is_misquoted or in_quotes == 1) == (
        not re.fullmatch(rb"%b(?:(?:,|\r?\n)%b)*" % (field, field), body)
    )
    if not is_misquoted and not in_quotes:
        expected_starts = [
            3 * has_bom + match.start()
            for match in re.finditer(rb'(?:"[^"]*"|(?!\r\n)[^"\n])+', body)
        ]
        assert record_count == len(expected_starts) and all(
            expected_starts[index] == start for index, start in starts
        )


def test_range_boundaries_can_split_quotes_line_endings_and_multibyte_characters(
    spark, store, tmp_path, monkeypatch
):
    def audit_and_load(files_df) -> tuple:
        audit_df = deliveries.audit_csv_files(files_df, steps.FINDING_HEADERS)
        return collect_rows(audit_df), collect_rows(
            steps.load_csv_files(store, files_df).rows.drop("raw_load_time")
        )

    contents = [
        (".csv", content) for content in [*CSV_CASES, *CSV_FILES] if len(content) < 999
    ]
    folder_df, inline_df = make_file_sources(spark, tmp_path, contents)
    audit_rows, loaded_rows = audit_and_load(inline_df)
    assert [row[2] for row in audit_rows[:7]] == [
        *["ok"] * 3,
        *["bad_quoting"] * 3,
        "bad_encoding",
    ]
    assert [row[-1] for row in audit_rows[:3]] == [None, 1, None]
    for range_bytes in (1, 23):
        monkeypatch.setattr(csv_ranges, "RANGE_BYTES", range_bytes)
        assert audit_and_load(folder_df) == (audit_rows, loaded_rows)


def test_single_csv_file_is_read_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_ranges, "RANGE_BYTES", 4096)
    rows = [
        (record_no, f'note "{record_no}"\r\n' * (record_no % 4))
        for record_no in range(1, 5001)
    ]
    with (tmp_path / "large.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("id", "notes"), *rows])
    parsed = csv_files.parse_csv_files(read_files(spark, str(tmp_path)))
    records_df = csv_files.csv_records(parsed, {"notes": "notes"}).withColumn(
        "task", spark_partition_id()
    )
    actual = collect_rows(records_df, "record_no", "notes", "task")
    assert [row[:2] for row in actual] == rows and len({row[2] for row in actual}) > 2
    assert (
        parsed.blocks.agg(F.max(length(array_join("record_texts", "")))).first()[0]
        < 4200
    )


def test_parse_csv_files_rejects_zero_range_bytes(spark):
    with pytest.raises(InputError):
        csv_files.parse_csv_files(table(spark, FILES_SCHEMA, []), range_bytes=0)


def sheet_contents(files_df) -> tuple:
    rows_df = workbooks.decode_sheet_rows(files_df)
    metadata = collect_rows(
        rows_df,
        "file_id",
        "file_name",
        "problem",
        "sheet_index",
        "sheet_name",
        "sheet_row",
        "visibility",
    )
    return metadata, collect_rows(workbooks.workbook_cells(rows_df))


def test_splitting_by_sheet_and_joining_shared_strings_preserves_results(
    spark, tmp_path, monkeypatch
):
    trailing_blank = build_workbook(
        SheetSpec("A", cells_from_rows([["x", 1, "", "y"], [2], [""]])),
        SheetSpec("B", cells_from_rows([["z"]])),
    )
    folder_df, inline_df = make_file_sources(
        spark, tmp_path, [*awkward_workbooks(), (".xlsx", trailing_blank)]
    )
    expected = sheet_contents(inline_df)
    assert (
        "file_bytes" not in folder_df.columns and sheet_contents(folder_df) == expected
    )
    monkeypatch.setattr(sheet_decoding, "LARGE_FILE_BYTES", 10)
    monkeypatch.setattr(sheet_decoding, "HELD_STRING_BYTES", 10)
    assert sheet_contents(folder_df) == expected
    partition_counts_df = (
        sheet_decoding._plan_splits(folder_df)
        .dropna()
        .groupBy(spark_partition_id())
        .count()
    )
    assert {count for _, count in partition_counts_df.collect()} == {1}


@pytest.mark.parametrize("large_file_bytes", [10, 1 << 20])
def test_corruption_detected_late_rejects_entire_workbook(
    spark, tmp_path, monkeypatch, large_file_bytes
):
    monkeypatch.setattr(sheet_decoding, "LARGE_FILE_BYTES", large_file_bytes)
    monkeypatch.setattr(sheet_decoding, "ARROW_BATCH_ROWS", 7)
    # Workbook 2 ends with an invalid shared string index; workbook 3 has a corrupt sheet that is not selected.
    cells = cells_from_rows([[number] for number in range(30)])
    corrupt_parts = {"xl/worksheets/sheet1.xml": "<worksheet>"}
    books = [
        build_workbook(SheetSpec("A", cells), SheetSpec("B")),
        build_workbook(
            SheetSpec("A", {**cells, "A31": RawCell('t="s"', "<v>99</v>")}),
            SheetSpec("B"),
        ),
        build_workbook(SheetSpec("A", cells), SheetSpec("B"), parts=corrupt_parts),
    ]
    rows_df = workbooks.decode_sheet_rows(
        make_file_sources(spark, tmp_path, [(".xlsx", book) for book in books])[0], "A"
    )
    counts_df = rows_df.groupBy("file_id").agg(F.max("problem"), F.count("*"))
    assert collect_rows(counts_df) == [
        (1, None, 32),
        (2, "unreadable", 1),
        (3, "unreadable", 1),
    ]


def test_decoding_does_not_hold_sheet_or_shared_strings_in_memory():
    content = build_workbook(
        SheetSpec(
            "A", cells_from_rows([[f"note {number} " * 40] for number in range(20_000)])
        )
    )
    workbook = Workbook(io.BytesIO(content))
    tracemalloc.start()
    try:
        assert not workbook.load_strings(max_bytes=1 << 20)
        assert sum(1 for _ in workbook.rows(workbook.sheets[0])) == 20_000
        assert tracemalloc.get_traced_memory()[1] < len(content) // 3
    finally:
        tracemalloc.stop()


def test_storage_error_is_not_treated_as_file_corruption():
    class FailingStream(io.BytesIO):
        def readinto(self, buffer):
            raise OSError("simulated loss of the connection")

    class FailingStorage(storage.Storage):
        def open(self, path):
            return io.BufferedReader(storage._StoredFile(FailingStream(bytes(99))))

    with pytest.raises(storage.StorageError):
        list(
            sheet_decoding._decode_split(
                FailingStorage(),
                {"file_name": "a.xlsx", "file_path": "", "tab": None},
                list,
            )
        )
