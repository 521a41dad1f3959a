"""Load input files as DataFrame rows and write rows to files.

A *files* table has one row per file, with its ``file_id`` (processing order) and ``file_name``. Files in a directory
have a ``file_path`` and ``file_size``, and are opened by the tasks that process them. Files stored inline in a table
have ``file_bytes``, which is null if the file was unreadable. The workbook and CSV readers accept both forms.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    concat_ws,
    lit,
    regexp_replace,
    sha2,
    substring,
    substring_index,
    when,
)

from fixledger.errors import InputError
from fixledger.functions.expressions import ColumnOrName
from fixledger.operators.ordering import sort_rows
from fixledger.session import repartition_across_cores, work_folder
from fixledger.sources.filesystem import FileSystem
from fixledger.sources.listing import IGNORED_NAME_PATTERN, list_files
from fixledger.sources.storage import UNAVAILABLE_FILE_ERRORS, Storage

Encoder = Callable[[BinaryIO, Iterable[bytes]], None]

_MAX_BATCH_BYTES = 8 << 20
_BYTES_PER_TASK = 32 << 20
# Estimated cost of opening a file, expressed as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 64 << 10


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """List the files in a directory or glob, regardless of name, age or size, numbered from 1 in path order."""
    hadoop_fs = FileSystem(spark, path)
    path = hadoop_fs.qualified(path)
    if not Storage().reaches(path):
        return _read_through_hadoop(spark, path)
    listing_df = list_files(spark, path)
    if not hadoop_fs.exists(path) and listing_df.isEmpty():
        raise InputError(f"there is nothing at {path}")
    return _assign_file_ids(listing_df)


def has_file_contents(files_df: DataFrame) -> bool:
    """Return whether a files table holds file contents rather than paths."""
    return "file_bytes" in files_df.columns


def repartition_reads(reads_df: DataFrame, size_expr: str = "end - start") -> DataFrame:
    """Repartition by estimated total I/O cost, where each row represents a read of ``size_expr`` bytes."""
    total_bytes = (
        reads_df.selectExpr(f"sum({size_expr} + {_OPEN_COST_BYTES})").first()[0] or 0
    )
    return reads_df.repartition(
        max(
            total_bytes // _BYTES_PER_TASK,
            reads_df.sparkSession.sparkContext.defaultParallelism,
        )
    )


def read_ranges(ranges_df: DataFrame, may_be_gone: bool = False) -> DataFrame:
    """Read the byte range [``start``, ``end``) of each ``file_path`` into ``file_bytes``.

    With ``may_be_gone``, an unavailable file yields null instead of raising an error.
    """

    def read_range(storage: Storage, *file_range: str | int) -> bytes | None:
        try:
            return storage.read(*file_range)
        except UNAVAILABLE_FILE_ERRORS:
            if may_be_gone:
                return None
            raise

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage = Storage()
        for batch in batches:
            file_ranges = zip(
                *(batch[name].to_pylist() for name in ("file_path", "start", "end"))
            )
            contents = []
            buffered_bytes = 0
            for rows_read, file_range in enumerate(file_ranges, 1):
                contents.append(read_range(storage, *file_range))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= _MAX_BATCH_BYTES or rows_read == len(batch):
                    rows = batch[rows_read - len(contents) : rows_read]
                    yield rows.append_column(
                        "file_bytes", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return (
        repartition_reads(ranges_df)
        .mapInArrow(read_partition, f"{ranges_df.schema.toDDL()}, file_bytes binary")
        .drop("start", "end")
    )


def _assign_file_ids(listing_df: DataFrame) -> DataFrame:
    files_df = sort_rows(listing_df, ["file_path"], "file_id")
    return files_df.select(
        "file_id", basename("file_path").alias("file_name"), "file_path", "file_size"
    )


def _read_through_hadoop(spark: SparkSession, path: str) -> DataFrame:
    """Read whole files from storage that only Spark can access. Non-empty files that Spark skips are unreadable."""
    listing_path = f"{work_folder(spark, 'listing')}/files.json"
    entries = FileSystem(spark, path).walk(path, IGNORED_NAME_PATTERN.fullmatch)
    lines = (
        json.dumps({"file_path": file_path, "file_size": size}) + "\n"
        for file_path, size in entries
    )
    FileSystem(spark, listing_path).write_text(listing_path, lines)
    files_df = _assign_file_ids(
        spark.read.schema("file_path string, file_size long").json(listing_path)
    )
    contents_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    content = (
        when(col("file_size") == 0, lit(b""))
        .otherwise(col("content"))
        .alias("file_bytes")
    )
    return files_df.join(contents_df, col("file_path") == col("path"), "left").select(
        "file_id", "file_name", content
    )


def basename(path: ColumnOrName) -> Column:
    """Return the last component of a path."""
    return substring_index(path, "/", -1)


def safe_file_name(label: ColumnOrName) -> Column:
    """Slugify text into a file name. A hash suffix avoids collisions, even for labels that differ only by case."""
    slug = substring(regexp_replace(label, "[^A-Za-z0-9]+", "-"), 1, 60)
    return btrim(
        concat_ws("-", btrim(slug, lit("-")), substring(sha2(label, 256), 1, 24)),
        lit("-"),
    )


def concatenate(file: BinaryIO, parts: Iterable[bytes]) -> None:
    """Write ``parts`` to ``file`` in order."""
    file.writelines(parts)


def write_files(
    parts: DataFrame, content: Column, folder: str, encode: Encoder = concatenate
) -> None:
    """Write one file per ``file_name`` to a new directory, using each row's ``content`` ordered by ``position``.

    Rows are streamed, so files do not need to fit in memory. Each file is written to a temporary path and
    renamed when complete, and task retries are idempotent.
    """
    hadoop_fs = FileSystem(parts.sparkSession, folder)
    if hadoop_fs.exists(folder):
        raise InputError(f"{folder} already exists")
    hadoop_fs.make_folder(folder)
    qualified_path = hadoop_fs.qualified(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = Storage().locate(qualified_path)
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for name, group in groupby(rows, key=itemgetter(0)):
            temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
            target_path = f"{root}/{name}"
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as file:
                encode(file, map(itemgetter(1), group))
            filesystem.create_dir(target_path.rpartition("/")[0])
            filesystem.move(temp_path, target_path)
        yield from ()

    sorted_df = repartition_across_cores(parts, "file_name").sortWithinPartitions(
        "file_name", "position"
    )
    contents_df = sorted_df.select("file_name", content.cast("binary").alias("content"))
    contents_df.mapInArrow(write_partition, "file_name string").write.format(
        "noop"
    ).mode("append").save()
