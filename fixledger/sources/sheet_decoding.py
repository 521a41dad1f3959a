"""Decode workbooks into rows with bounded memory usage.

Tasks open each source workbook by path and fetch only the parts they need. Large workbooks are split into one task
per sheet. Rows are emitted as they are decoded, followed by a status record that says whether they are valid. If
corruption is detected after rows have been emitted, an anti-join removes all of that workbook's rows. A shared string
table that is too large for memory is also emitted as rows and joined to the cells that reference it.
"""

import io
from collections.abc import Callable, Iterator
from fnmatch import fnmatchcase
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode_outer,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fixledger.operators.columns import ARROW_BATCH_ROWS
from fixledger.operators.keys import join_lookup
from fixledger.operators.ordering import sort_rows
from fixledger.session import materialize
from fixledger.sources.files import has_file_contents, repartition_reads
from fixledger.sources.storage import UNAVAILABLE_FILE_ERRORS, Storage, StorageError
from fixledger.sources.xlsx import SHARED_STRING_INDEX, Sheet, Workbook

EXTENSIONS = (".xlsx", ".xlsm")
# Files above this size are split into one task per sheet.
LARGE_FILE_BYTES = 4 << 20
# Shared string tables above this size are resolved with a join instead of being loaded into memory.
HELD_STRING_BYTES = 32 << 20

# A 1-based sheet index, a case-insensitive glob for the sheet name, or a predicate.
SheetSelector = int | str | Callable[[Sheet], bool]

_BATCH_CHARACTERS = 4 << 20
_POSITION_COLUMNS = ["file_id", "sheet_index", "sheet_name", "sheet_row"]
_DECODED_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "sheet_index": pa.int32(),
        "sheet_name": pa.string(),
        "sheet_row": pa.int32(),
        "columns": pa.list_(pa.int32()),
        "types": pa.list_(pa.string()),
        "texts": pa.list_(pa.string()),
        "tables": pa.list_(pa.struct({"name": pa.string(), "range": pa.string()})),
        **dict.fromkeys(
            ("file_name", "problem", "visibility", "title", "author"), pa.string()
        ),
        "string_no": pa.int64(),
        # True on a status record that covers only part of a file, or that rejects rows already emitted.
        "is_provisional": pa.bool_(),
    }
)


def decode_sheet_rows(
    files_df: DataFrame, sheets: SheetSelector = "*", first_only: bool = False
) -> DataFrame:
    """Decode and materialize each file's matching sheets, or only its first match. Invalid files never fail the job.

    The result has three row types. Each file has a status row with a null ``sheet_index``, its ``file_name`` and
    its ``problem``. Each sheet has a metadata row with ``sheet_row`` 0, its ``visibility`` and named ``tables``, and
    the document's ``title`` and ``author``. Data rows run from row 1 to the sheet's last non-empty row. Their
    ``cells`` and ``cell_types`` maps are keyed by column number and omit empty cells.
    A file with a problem in any sheet produces only its status row.
    """
    decode = partial(
        _decode_batches,
        choose=partial(_select_sheets, choice=sheets, first_only=first_only),
    )
    observation = Observation()
    metrics = count_if("is_provisional").alias("provisional"), count("string_no").alias(
        "strings"
    )
    decoded_df = materialize(
        _plan_splits(files_df)
        .mapInArrow(decode, from_arrow_schema(_DECODED_SCHEMA))
        .observe(observation, *metrics),
        "sheets",
    )
    if observation.get["provisional"]:
        decoded_df = _resolve_file_status(decoded_df)
    if observation.get["strings"]:
        decoded_df = materialize(_with_shared_strings(decoded_df), "sheets")
    map_columns = {
        "cells": map_from_arrays("columns", "texts"),
        "cell_types": map_from_arrays("columns", "types"),
    }
    return decoded_df.withColumns(map_columns).drop(
        "columns", "types", "texts", "string_no", "is_provisional"
    )


def _plan_splits(files_df: DataFrame) -> DataFrame:
    """Plan the input splits: one row per small file, and one partition per sheet (``tab``) of a large file."""
    null_tab = lit(None).cast("int").alias("tab")
    if has_file_contents(files_df):
        return files_df.select("file_id", "file_name", "file_bytes", null_tab)
    paths_df = files_df.select("file_id", "file_name", "file_path", "file_size")
    is_large = col("file_size") > LARGE_FILE_BYTES
    small_files_df = repartition_reads(paths_df.where(~is_large), "file_size").select(
        "*", null_tab
    )
    if paths_df.where(is_large).isEmpty():
        return small_files_df

    def read_sheet_indexes(paths: pa.Array) -> pa.Array:
        storage = Storage()
        return pa.array(
            [_list_sheet_indexes(storage, path) for path in paths.to_pylist()],
            pa.list_(pa.int32()),
        )

    tab = explode_outer(arrow_udf(read_sheet_indexes, "array<int>")("file_path")).alias(
        "tab"
    )
    sheet_splits_df = materialize(
        repartition_reads(paths_df.where(is_large), "file_size").select("*", tab),
        "tabs",
    )
    indexed_df = sort_rows(sheet_splits_df, ["file_id", "tab"], "task")
    return (
        indexed_df.repartitionById(sheet_splits_df.count(), col("task").cast("int"))
        .drop("task")
        .union(small_files_df)
    )


def _list_sheet_indexes(storage: Storage, path: str) -> list[int]:
    """Return a workbook's sheet indexes, or an empty list if it is corrupt. The whole-file decode then reports it."""
    with _open(storage, path) as file:
        try:
            return [sheet.index for sheet in Workbook(file).sheets]
        except (MemoryError, StorageError):
            raise
        except Exception:
            return []


def _open(storage: Storage, path: str) -> BinaryIO:
    try:
        return storage.open(path)
    except UNAVAILABLE_FILE_ERRORS:
        return io.BytesIO()


def _select_sheets(
    sheets: list[Sheet], choice: SheetSelector, first_only: bool
) -> list[Sheet]:
    def matches_selector(sheet: Sheet) -> bool:
        if isinstance(choice, str):
            return fnmatchcase(sheet.name.upper(), choice.upper())
        return choice(sheet) if callable(choice) else sheet.index == choice

    return [sheet for sheet in sheets if matches_selector(sheet)][
        : 1 if first_only else None
    ]


def _decode_batches(
    batches: Iterator[pa.RecordBatch], choose: Callable
) -> Iterator[pa.RecordBatch]:
    storage, buffer, buffered_chars = Storage(), [], 0
    for split in (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    ):
        split_start = len(buffer)
        is_provisional = split["tab"] is not None
        for record in _decode_split(storage, split, choose):
            if "problem" in record:
                record["is_provisional"] = is_provisional and (
                    split["tab"] is not None or bool(record["problem"])
                )
                if record["problem"]:
                    del buffer[split_start:]
            buffer.append({"file_id": split["file_id"], **record})
            buffered_chars += sum(map(len, record.get("texts", ())))
            if len(buffer) >= ARROW_BATCH_ROWS or buffered_chars >= _BATCH_CHARACTERS:
                yield pa.RecordBatch.from_pylist(buffer, _DECODED_SCHEMA)
                buffer = []
                buffered_chars = 0
                split_start = 0
                is_provisional = True
    yield pa.RecordBatch.from_pylist(buffer, _DECODED_SCHEMA)


def _decode_split(storage: Storage, share: dict, choose: Callable) -> Iterator[dict]:
    """Yield the records of a split (a whole file or one ``tab``) up to any decoding error, then a status record."""
    problem = None if share["file_name"].lower().endswith(EXTENSIONS) else "wrong_type"
    if not problem:
        with (
            io.BytesIO(share["file_bytes"])
            if "file_bytes" in share
            else _open(storage, share["file_path"])
        ) as file:
            try:
                yield from _iter_records(Workbook(file), share["tab"], choose)
            except (MemoryError, StorageError):
                raise
            except Exception:
                # A corrupt file can raise almost any exception from the zip, compression or XML layers.
                problem = "unreadable"
    yield {"file_name": share["file_name"], "problem": problem}


def _iter_records(book: Workbook, tab: int | None, choose: Callable) -> Iterator[dict]:
    assigned_sheets = [sheet for sheet in book.sheets if tab in (None, sheet.index)]
    selected_sheets = choose(book.sheets)
    # The split that contains the first sheet is also responsible for the shared string table.
    has_first_sheet = tab in (None, 1)
    if has_first_sheet or assigned_sheets[0] in selected_sheets:
        strings_in_memory = book.load_strings(HELD_STRING_BYTES)
        if has_first_sheet and selected_sheets and not strings_in_memory:
            yield from (
                {"string_no": string_index, "texts": (text,)}
                for string_index, text in enumerate(book.strings())
            )
    for sheet in assigned_sheets:
        if sheet not in selected_sheets:
            book.verify(sheet)
            continue
        sheet_key = {"sheet_index": sheet.index, "sheet_name": sheet.name}
        metadata = {
            "visibility": sheet.visibility,
            "title": book.title,
            "author": book.author,
        }
        yield {**sheet_key, **metadata, "sheet_row": 0, "tables": sheet.tables}
        for row_no, cells in book.rows(sheet):
            columns, types, texts = zip(*cells) if cells else ((), (), ())
            yield {
                **sheet_key,
                "sheet_row": row_no,
                "columns": columns,
                "types": types,
                "texts": texts,
            }


def _resolve_file_status(rows: DataFrame) -> DataFrame:
    """Aggregate status records to one per file, and drop all other rows of files that any split rejected."""
    is_status = isnotnull("is_provisional")
    status_df = (
        rows.where(is_status)
        .groupBy("file_id", "file_name")
        .agg(F.max("problem").alias("problem"))
    )
    rejected_df = rows.where(col("is_provisional") & isnotnull("problem")).select(
        "file_id"
    )
    valid_df = join_lookup(
        rows.where(~is_status),
        materialize(rejected_df, "rejected-files"),
        ["file_id"],
        "left_anti",
    )
    return valid_df.unionByName(status_df, allowMissingColumns=True)


def _with_shared_strings(rows: DataFrame) -> DataFrame:
    """Resolve shared string references to their text, and drop the shared string rows."""
    is_shared_string = isnotnull("string_no")
    strings_df = rows.where(is_shared_string).select(
        "file_id", "string_no", col("texts")[0].alias("string")
    )
    has_string_refs = coalesce(array_contains("types", SHARED_STRING_INDEX), lit(False))

    cells_df = rows.where(has_string_refs).select(
        *_POSITION_COLUMNS, inline(arrays_zip("columns", "types", "texts"))
    )
    string_index = when(col("types") == SHARED_STRING_INDEX, col("texts").cast("long"))
    cells_df = join_lookup(
        cells_df, strings_df, {"file_id": "file_id", "string_no": string_index}
    )
    cell_type = when(isnotnull("string"), "text").otherwise(col("types"))
    cell = struct(
        "columns", cell_type.alias("types"), coalesce("string", "texts").alias("texts")
    )
    resolved_df = cells_df.groupBy(_POSITION_COLUMNS).agg(
        sort_array(collect_list(cell)).alias("cells")
    )
    resolved_df = resolved_df.select(
        *_POSITION_COLUMNS, "cells.columns", "cells.types", "cells.texts"
    )
    return rows.where(~is_shared_string & ~has_string_refs).unionByName(
        resolved_df, allowMissingColumns=True
    )
