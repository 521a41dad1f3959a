"""Tests that folder listing is distributed across tasks and includes every file."""

import os
import time

import pytest
from pyspark.sql.functions import spark_partition_id

from fixledger.errors import InputError
from fixledger.sources import listing, workbooks
from fixledger.sources.csv_files import build_csv_report, parse_csv_files
from fixledger.sources.files import basename, read_files
from fixledger.sources.filesystem import FileSystem
from fixledger.sources.storage import Storage
from tests.support import collect_rows
from tests.workbook_builder import SheetSpec, build_workbook, cells_from_rows

IGNORED_PATHS = [
    "_SUCCESS",
    f"_draft-{'0f' * 16}",
    "_temporary/0/part.csv",
    ".c.xlsx.crc",
]


def populate_folder(folder, contents: dict[str, bytes]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


@pytest.mark.parametrize("hidden_verdict", ["ok", "unreadable"])
def test_listing_includes_hidden_and_unreadable_files(
    spark, tmp_path, monkeypatch, hidden_verdict
):
    if hidden_verdict == "ok":
        monkeypatch.delattr(FileSystem, "walk")
    else:
        monkeypatch.setattr(Storage, "reaches", lambda storage, path: False)
    workbook = build_workbook(
        SheetSpec(
            "Findings", cells_from_rows([["Category", "Severity", "Issue Name"]], 2)
        )
    )
    hidden_files = dict.fromkeys(
        [".a.xlsx", "_draft-q1.xlsx", "_old/b é%20.xlsx", "_x.xlsx"], workbook
    )
    visible_files = {"d é%20.xlsx": workbook, "e.xlsx": bytes(50_001), "f.xlsx": b""}
    files_df = read_files(
        spark,
        populate_folder(
            tmp_path, hidden_files | visible_files | dict.fromkeys(IGNORED_PATHS, b"")
        ),
    )
    report_df = workbooks.build_intake_report(
        workbooks.decode_sheet_rows(files_df), workbooks.SheetLayout()
    )
    verdicts = [*[hidden_verdict] * 4, "ok", "unreadable", "unreadable"]
    assert collect_rows(report_df, "file_id", "verdict") == list(enumerate(verdicts, 1))


def test_listing_skips_named_pipes_and_dangling_symlinks(spark, tmp_path):
    os.mkfifo(tmp_path / "pipe")
    (tmp_path / "link").symlink_to(tmp_path / "nowhere")
    assert collect_rows(
        read_files(spark, populate_folder(tmp_path, {"a.csv": b"x"})), "file_name"
    ) == [("a.csv",)]


def test_unknown_filesystem_falls_back_to_spark():
    assert Storage().reaches("file:/data") and not Storage().reaches(
        "unheard-of://store/data"
    )


def test_large_tree_listing_is_split_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "_FOLDERS_PER_TASK", 3)
    names = sorted(
        f"{year}/{month}/{day}/f.csv"
        for year in "ab"
        for month in "cde"
        for day in "fghi"
    )
    files_df = read_files(
        spark, populate_folder(tmp_path, {name: name.encode() for name in names})
    )
    expected = [
        (file_id, "f.csv", f"file:{tmp_path}/{name}", len(name))
        for file_id, name in enumerate(names, 1)
    ]
    assert collect_rows(files_df) == expected


def test_reads_glob_patterns_and_single_files(spark, tmp_path):
    populate_folder(
        tmp_path,
        dict.fromkeys(
            ["q1/a.csv", "q1/_b.txt", "q1/c.md", "q2/d.csv/e", "q3/f.csv", "q4"], b""
        ),
    )
    matched_df = read_files(spark, f"{tmp_path}/q[^3]/*.{{csv,txt}}")
    assert collect_rows(matched_df, "file_name") == [("_b.txt",), ("a.csv",), ("e",)]
    assert collect_rows(read_files(spark, f"{tmp_path}/q1/_b.txt"), "file_name") == [
        ("_b.txt",)
    ]
    with pytest.raises(InputError, match="nothing at"):
        read_files(spark, f"{tmp_path}/missing")


def test_file_deleted_after_listing_is_reported_as_unreadable(spark, tmp_path):
    files_df = read_files(
        spark, populate_folder(tmp_path, {"a.csv": b"x\n1", "b.csv": b"x\n1"})
    )
    (tmp_path / "a.csv").unlink()
    assert collect_rows(build_csv_report(parse_csv_files(files_df))) == [
        (1, "a.csv", "unreadable", 0),
        (2, "b.csv", None, 1),
    ]


def test_streaming_listing_emits_each_stable_file_once_across_partitions(
    spark, tmp_path
):
    names = sorted(
        f"{folder}{i}.csv"
        for i, folder in enumerate(["", "a/", "a/_b/", "c/", "c/d/e/"] * 8)
    )
    populate_folder(
        tmp_path / "inbox", dict.fromkeys([*names, "still growing.csv"], b"")
    )
    for name in names:
        os.utime(tmp_path / "inbox" / name, (time.time() - 7200,) * 2)
    stream_df = listing.stream_folder_listing(
        spark, f"file:{tmp_path}/inbox", 3, split_depth=1, quiet_seconds=3600
    )
    listed_files = []

    def collect_batch(batch_df, _):
        listed_files.extend(
            batch_df.select(basename("file_path"), spark_partition_id()).collect()
        )

    writer = stream_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "progress")
    ).trigger(availableNow=True)
    writer.foreachBatch(collect_batch).start().awaitTermination()
    assert sorted(name for name, _ in listed_files) == sorted(
        os.path.basename(name) for name in names
    )
    assert len({partition_id for _, partition_id in listed_files}) > 1
