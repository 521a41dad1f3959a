"""Distributed recursive file listing, in batch or streaming mode. The driver makes no per-file calls."""

import re
import time
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import reduce
from itertools import batched, count, takewhile

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from fixledger.operators.columns import ARROW_BATCH_ROWS
from fixledger.session import materialize, create_small_df
from fixledger.sources.storage import Storage

# Metadata files and in-progress output created by writers and file systems.
IGNORED_NAME_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_draft-[0-9a-f]{32}|\.DS_Store|\..*\.crc|.*\._COPYING_"
)

# A task lists up to this many folders beyond its input count, then returns the remaining ones for redistribution.
_FOLDERS_PER_TASK = 64
_FILE_SCHEMA = pa.schema(
    {"file_path": pa.string(), "file_size": pa.int64(), "modified_ns": pa.int64()}
)
_FILE_OR_FOLDER_SCHEMA = _FILE_SCHEMA.append(pa.field("depth", pa.int32()))
LISTING_SCHEMA = from_arrow_schema(_FILE_SCHEMA)

# Predicate that decides whether to include an entry, given the depth of its parent folder below the root.
FileFilter = Callable[[FileInfo, int], bool]


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List all files at or under a fully qualified path as ``LISTING_SCHEMA`` rows. Supports ``*?[]{,}`` globs."""
    segments = pattern.split("/")
    root_segments = list(
        takewhile(lambda segment: not re.search(r"[*?\[{]", segment), segments)
    )
    if root_segments == segments and Storage().is_file(pattern):
        root_segments.pop()
    globs_by_depth = [
        _expand_braces(segment) for segment in segments[len(root_segments) :]
    ]

    def matches_glob(entry: FileInfo, depth: int) -> bool:
        if depth >= len(globs_by_depth):
            return True
        is_valid_depth = not entry.is_file or depth == len(globs_by_depth) - 1
        return is_valid_depth and any(
            fnmatchcase(entry.base_name, glob) for glob in globs_by_depth[depth]
        )

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pending_folders = batch.to_pylist()
            for file_batch in _walk(
                pending_folders, matches_glob, len(pending_folders) + _FOLDERS_PER_TASK
            ):
                yield file_batch.append_column(
                    "depth", pa.nulls(len(file_batch), pa.int32())
                )
            yield pa.RecordBatch.from_pylist(pending_folders, _FILE_OR_FOLDER_SCHEMA)

    listing_dfs, n_folders = [], 1
    folders_df = create_small_df(
        spark, [("/".join(root_segments), 0)], "file_path string, depth int"
    )
    while n_folders:
        listing_dfs.append(
            materialize(
                folders_df.mapInArrow(
                    list_partition, from_arrow_schema(_FILE_OR_FOLDER_SCHEMA)
                ),
                "listing",
            )
        )
        folders_df = listing_dfs[-1].select("file_path", "depth").dropna()
        n_folders = folders_df.count()
        folders_df = folders_df.repartition(
            max(n_folders // _FOLDERS_PER_TASK, spark.sparkContext.defaultParallelism)
        )
    return reduce(DataFrame.union, listing_dfs).where(isnull("depth")).drop("depth")


def stream_folder_listing(
    spark: SparkSession,
    folder: str,
    walkers: int = 8,
    split_depth: int = 0,
    quiet_seconds: float = 0,
) -> DataFrame:
    """Stream ``LISTING_SCHEMA`` rows, listing all files under a fully qualified folder in every micro-batch.

    ``walkers`` is the number of listing tasks. Each lists the folders down to ``split_depth`` (0 is ``folder`` itself)
    and processes its own hash partition of their entries. Files modified within the last ``quiet_seconds`` are
    deferred to a later micro-batch.
    """
    spark.dataSource.register(_FolderListingDataSource)
    options = {
        "folder": folder,
        "walkers": walkers,
        "split_depth": split_depth,
        "quiet_ns": int(quiet_seconds * 1e9),
    }
    return (
        spark.readStream.format(_FolderListingDataSource.name())
        .options(**options)
        .load()
    )


class _FolderListingDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "fixledger_folder_sweeps"

    def schema(self) -> StructType:
        return LISTING_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        int_options = (
            int(self.options[name]) for name in ("walkers", "split_depth", "quiet_ns")
        )
        return _FolderListingStreamReader(self.options["folder"], *int_options)


@dataclass
class _FolderListingStreamReader(DataSourceStreamReader):
    """Stream reader with scan timestamps as offsets. Moves preserve a file's mtime, so it is not an arrival time."""

    folder: str
    walkers: int
    split_depth: int
    quiet_ns: int

    def initialOffset(self) -> dict:
        return {"swept_ns": 0}

    def latestOffset(self) -> dict:
        return {"swept_ns": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        return [
            InputPartition((partition_id, end["swept_ns"]))
            for partition_id in range(self.walkers)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        partition_id, scan_time_ns = partition.value

        def belongs_to_partition(entry: FileInfo, depth: int) -> bool:
            is_partitioned = (
                depth == self.split_depth or depth < self.split_depth and entry.is_file
            )
            return (
                not is_partitioned
                or zlib.crc32(entry.path.encode()) % self.walkers == partition_id
            )

        for file_batch in _walk(
            [{"file_path": self.folder, "depth": 0}], belongs_to_partition
        ):
            yield (
                file_batch.filter(
                    pc.field("modified_ns") <= scan_time_ns - self.quiet_ns
                )
                if self.quiet_ns
                else file_batch
            )


def _walk(
    pending_folders: list[dict],
    entry_filter: FileFilter,
    max_folders: int | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield batches of matching files. Folders still unvisited after ``max_folders`` remain in ``pending_folders``."""
    storage = Storage()

    def iter_files() -> Iterator[tuple]:
        for _ in takewhile(
            lambda n_listed: pending_folders and n_listed != max_folders, count()
        ):
            folder = pending_folders.pop()
            for entry in storage.entries(folder["file_path"]):
                if IGNORED_NAME_PATTERN.fullmatch(entry.base_name) or not entry_filter(
                    entry, folder["depth"]
                ):
                    continue
                path = f"{folder['file_path']}/{entry.base_name}"
                if entry.is_file:
                    yield path, entry.size, entry.mtime_ns or 0
                elif entry.type == FileType.Directory:
                    pending_folders.append(
                        {"file_path": path, "depth": folder["depth"] + 1}
                    )

    for rows in batched(iter_files(), ARROW_BATCH_ROWS):
        yield pa.record_batch(list(zip(*rows)), _FILE_SCHEMA)


def _expand_braces(glob: str) -> list[str]:
    """Expand ``a{1,2}`` to ``a1`` and ``a2``, and convert ``[^x]`` to ``fnmatch`` syntax."""
    if not (brace_match := re.search(r"\{([^{}]*)\}", glob)):
        return [glob.replace("[^", "[!")]
    prefix = glob[: brace_match.start()]
    suffix = glob[brace_match.end() :]
    return [
        expanded
        for option in brace_match[1].split(",")
        for expanded in _expand_braces(prefix + option + suffix)
    ]
