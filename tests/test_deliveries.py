"""Tests for review workbooks and incrementally appended wide tables."""

import random

import pytest

from fixledger.errors import InputError
from fixledger.plans import reviews, wide_tables
from fixledger.sources.store import Store
from tests import brute_force
from tests.support import collect_rows, table

CHANGES_SCHEMA = "new_workbook_id long, old_sheet_row int, new_sheet_row int"
FILES_SCHEMA = "file_id long, file_name string, file_bytes binary"


def test_added_rows_sort_after_anchor_and_its_removed_rows(spark):
    known_order = [
        (None, 3),
        (3, None),
        (4, 7),
        (5, None),
        (None, 8),
        (6, 4),
        (None, 5),
        (None, 6),
    ]
    assert brute_force.merged_order(known_order[::-1]) == known_order

    rng, deliveries = random.Random(2), [known_order]
    for _ in range(200):
        old_rows, new_rows = (
            rng.sample([*range(3, 3 + size), *[None] * (8 - size)], 8)
            for size in rng.choices(range(9), k=2)
        )
        deliveries.append(
            brute_force.merged_order(
                [pair for pair in zip(old_rows, new_rows) if any(pair)]
            )
        )
    expected = [
        (workbook_id, *row, position)
        for workbook_id, rows in enumerate(deliveries)
        for position, row in enumerate(rows, 1)
    ]
    changes_df = table(spark, CHANGES_SCHEMA, rng.sample(expected, len(expected)))
    assert set(collect_rows(reviews.assign_merged_order(changes_df))) == set(expected)


def test_long_review_is_split_across_files(spark, tmp_path):
    rows = [(-7, None, row, "Added", "=1+1", None, "") for row in range(3, 8)]
    changes_df = table(
        spark,
        f"{CHANGES_SCHEMA}, diff_status string, new_notes string, old_workbook_id long, site string",
        rows,
    )
    manifest_df = reviews.write_reviews(
        changes_df, ["new_notes"], str(tmp_path / "reviews"), rows_per_file=2
    )
    [sheet] = brute_force.read_workbook(
        0, min((tmp_path / "reviews").glob("*.xlsx")).read_bytes()
    )
    assert [sheet.text(1, column) for column in (1, 2, 3, 4)] == [
        "diff_status",
        *changes_df.columns[1:3],
        "new_notes",
    ]
    actual = collect_rows(
        reviews.read_reviews(manifest_df, ["new_notes"], str(tmp_path / "reviews"))
    )
    assert manifest_df.count() == 3
    assert actual == [
        (-7, row - 2, None, None, row, "Added", "=1+1") for row in range(3, 8)
    ]


def test_append_is_idempotent_and_conforms_to_stored_schema(spark, store, monkeypatch):
    def fail_on_files_table(store, name, *args):
        if name == wide_tables.FILES_TABLE:
            raise OSError("simulated crash")
        original_append(store, name, *args)

    tables = wide_tables.WideTables(store)
    original_append = Store.append
    tables.append(
        table(
            spark,
            FILES_SCHEMA,
            [
                (1, "east_0.csv", b"Lost"),
                (2, "East 1.csv", b'Host,,a.b\nx,y,"say ""hi"""'),
            ],
        )
    )
    second_batch = [
        (1, "EAST.csv", b"A.B,New,host\n,n,z,surplus\n1"),
        (2, "west.csv", b"New\nw"),
        (3, "east_", b"\xff"),
    ]
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated crash"
    ):
        patch.setattr(Store, "append", fail_on_files_table)
        tables.append(table(spark, FILES_SCHEMA, second_batch), "second")
    for _ in range(2):
        tables.append(table(spark, FILES_SCHEMA, second_batch), "second")

    east_df = tables.table("east")
    assert (east_df.columns, east_df.collect()) == (
        ["Host", "a.b"],
        [("x", 'say "hi"'), ("z", ""), (None, "1")],
    )
    row_keys = collect_rows(tables.cells().filter("col_no = 1"), "site", "row_no")
    assert row_keys == [("EAST", 1), ("EAST", 2), ("EAST", 3), ("WEST", 1)]
    assert collect_rows(tables.files(), "file_name", "problem", "dropped_columns") == [
        ("EAST.csv", None, ["New"]),
        ("East 1.csv", None, []),
        ("east_", "broken_encoding", None),
        ("east_0.csv", "no_records", None),
        ("west.csv", None, []),
    ]
    with pytest.raises(InputError):
        tables.table("north")
