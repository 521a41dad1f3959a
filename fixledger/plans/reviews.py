"""Write and read review workbooks, which merge a delivery with the previous one in sheet order.

Each window partition covers one pair of sheets, so its size is bounded by the file format's row limit.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    last,
    lit,
    row_number,
    split,
    when,
)

from fixledger.operators.keys import join_lookup
from fixledger.sources import exports, workbooks
from fixledger.sources.files import basename, read_files
from fixledger.sources.sheet_decoding import decode_sheet_rows
from fixledger.sources.xlsx import MAX_ROWS, column_letters

_SHEET = "Review"
_SHEET_ROWS = ("old_sheet_row", "new_sheet_row")


def assign_merged_order(changes_df: DataFrame) -> DataFrame:
    """Add a 1-based ``merged_row`` number within each delivery of the ``diff_workbooks`` output.

    Matched and removed rows keep the old sheet's order. An added row goes after the nearest matched row above it in the
    new sheet and any removed rows directly following that match. With no matched row above it, it sorts first.
    """
    delivery_window, old_row, new_row = Window.partitionBy("new_workbook_id"), *map(
        col, _SHEET_ROWS
    )
    matched_row = when(new_row.isNotNull(), old_row)
    # Each matched row anchors a group: itself, the removed rows that follow it, and then the added rows.
    previous_anchor = last(matched_row, ignorenulls=True).over(
        delivery_window.orderBy(new_row)
    )
    anchor = when(old_row.isNull(), coalesce(previous_anchor, lit(-1))).otherwise(
        coalesce(F.max(matched_row).over(delivery_window.orderBy(old_row)), lit(0))
    )
    merged_window = delivery_window.orderBy(
        "_leader", old_row.asc_nulls_last(), new_row
    )
    return (
        changes_df.withColumn("_leader", anchor)
        .withColumn("merged_row", row_number().over(merged_window))
        .drop("_leader")
    )


def value_columns(changes_df: DataFrame) -> list[str]:
    """Return the key, old value and new value column names of the ``diff_workbooks`` output, in that order."""
    metadata_columns = (
        "new_workbook_id",
        "old_workbook_id",
        *_SHEET_ROWS,
        "site",
        "diff_status",
        "changed_columns",
    )
    return changes_df.drop(*metadata_columns).columns


def write_reviews(
    changes_df: DataFrame,
    columns: Sequence[str],
    folder: str,
    rows_per_file: int = MAX_ROWS - 1,
) -> DataFrame:
    """Write each delivery's changes as a workbook, and return the manifest from ``write_workbooks``.

    Each row holds its status, its row numbers in both sheets, and ``columns``. The manifest identifies a ``delivery``
    by its site and its new and old workbook IDs. A merged sheet longer than ``rows_per_file`` is split across files.
    """
    delivery_key = concat_ws("_", "site", "new_workbook_id", "old_workbook_id")
    review_df = assign_merged_order(changes_df).withColumn("delivery", delivery_key)
    sheet_columns = ["diff_status", *_SHEET_ROWS, *columns]
    return exports.write_workbooks(
        review_df,
        "delivery",
        ["merged_row"],
        sheet_columns,
        "merged_row",
        folder,
        _SHEET,
        rows_per_file,
    )


def read_reviews(
    manifest_df: DataFrame, columns: Sequence[str], folder: str
) -> DataFrame:
    """Read the data rows of the workbooks written by ``write_reviews``. Empty cells are read as null."""
    sheet_columns = ["diff_status", *_SHEET_ROWS, *columns]
    file_metadata_df = manifest_df.select(
        basename("file_path").alias("file_name"), "delivery", "first_merged_row"
    )
    files_df = read_files(manifest_df.sparkSession, folder)
    letters = [column_letters(number) for number in range(1, len(sheet_columns) + 1)]
    review_df = workbooks.read_sheets(
        decode_sheet_rows(files_df, _SHEET), letters, sheet_columns, first_row=2
    )
    new_id, old_id = (
        get(split("delivery", "_"), index).cast("long") for index in (1, 2)
    )
    return join_lookup(
        review_df, files_df.join(file_metadata_df, "file_name"), ["file_id"], "inner"
    ).select(
        new_id.alias("new_workbook_id"),
        (col("first_merged_row") + col("sheet_row") - 2).alias("merged_row"),
        old_id.alias("old_workbook_id"),
        *(col(name).cast("int") for name in _SHEET_ROWS),
        "diff_status",
        *columns,
    )
