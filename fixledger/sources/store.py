"""Versioned Parquet tables with atomic writes.

Every write goes to a hidden staging folder and is committed with a rename once Spark has finished::

    <root>/raw/findings/v000002/000001-first/part-*.parquet
                               /000002-second/part-*.parquet

Replacing a table adds a version, and appending adds a load to the latest version. Files are never
overwritten or deleted, so a job can replace the table it reads, and running queries keep a consistent
snapshot. This requires a single writer per table and a file system with atomic folder renames.

Each load has a *label*. For idempotent retries, a job gives its writes a deterministic label and calls
``holds`` to check whether they have already been committed.

Small loads can be compacted. The output goes into the version's hidden ``_merged`` folder, is named after
the first and last load numbers it covers, and is then read instead of those loads.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fixledger.errors import InputError
from fixledger.session import HIGH_COMPRESSION_CODEC
from fixledger.sources.filesystem import FileSystem

MergeFn = Callable[[DataFrame], DataFrame]

_DEFAULT_LABEL = "load"
_MERGED = "_merged"


class Store:
    """Manages tables under ``root``, named like ``raw.findings``. Tables in ``schemas`` skip schema inference."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, StructType] | None = None,
    ):
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.qualified(root)
        self._schemas = dict(schemas or {})

    def versions(self, table: str) -> list[str]:
        """List the table's version folders, oldest first. All but the last are retained only as history."""
        folder = self._folder(table)
        return [f"{folder}/{name}" for name in self.files.names(folder)]

    def exists(self, table: str) -> bool:
        """Return whether the table has at least one version."""
        return bool(self.versions(table))

    def location(self, table: str) -> str:
        """Return the path of the table's current version."""
        versions = self.versions(table)
        if not versions:
            raise InputError(f"there is no table {table} under {self.root}")
        return versions[-1]

    def loads(self, table: str) -> list[str]:
        """List the data folders in the table's current snapshot, oldest first."""
        return [folder for _, folder in self._spans(table)]

    def writes(self, table: str) -> list[tuple[str, str]]:
        """List the label and original folder of each write in the current version, oldest first."""
        if not (versions := self.versions(table)):
            return []
        return [
            (name.partition("-")[2], f"{versions[-1]}/{name}")
            for name in self.files.names(versions[-1])
        ]

    def holds(self, table: str, label: str) -> bool:
        """Return whether the current version contains a write with this label."""
        return label in dict(self.writes(table))

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the table's current snapshot. Later writes are not visible in the result."""
        schema = schema or self._schemas.get(table)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        load_paths = self.loads(table)
        return (
            reader.parquet(*load_paths)
            if load_paths
            else reader.parquet(self.location(table)).limit(0)
        )

    def replace(
        self, table: str, rows: DataFrame, label: str = _DEFAULT_LABEL
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the data read back from storage."""
        with self.replacing(table, label) as staging_path:
            rows.write.parquet(staging_path, compression=HIGH_COMPRESSION_CODEC)
        self._schemas.setdefault(table, rows.schema)
        return self.read(table, rows.schema)

    @contextmanager
    def replacing(self, table: str, label: str = _DEFAULT_LABEL) -> Iterator[str]:
        """Yield a staging path for data in any format, and commit it as a new version if the block succeeds."""
        staging_path = self._draft(table)
        yield f"{staging_path}/{1:06d}-{label}"
        self._add_version(table, staging_path)

    def append(self, table: str, rows: DataFrame, label: str = _DEFAULT_LABEL) -> None:
        """Atomically append ``rows`` to the table, creating it if it does not exist."""
        if not self.exists(table):
            self.replace(table, rows, label)
            return
        staging_path = self._draft(table)
        rows.write.parquet(staging_path, compression=HIGH_COMPRESSION_CODEC)
        location = self.location(table)
        self.files.rename(
            staging_path,
            f"{location}/{len(self.files.names(location)) + 1:06d}-{label}",
        )
        self._changed(table)

    def compact(
        self,
        table: str,
        schema: StructType | str,
        max_loads: int,
        sort_columns: Sequence[str] = (),
        merge_fn: MergeFn | None = None,
    ) -> None:
        """Compact the newest folders into one, sorted by ``sort_columns``, once the table has ``max_loads`` or more.

        To limit write amplification, an older folder is included only if it has no more loads than those already
        selected combined. If readers merge rows by key, pass that logic as ``merge_fn`` to apply it here too.
        """
        segments = self._spans(table) if self.exists(table) else []
        if len(segments) < max(max_loads, 2):
            return
        to_compact = [segments.pop(), segments.pop()]
        while segments and len(segments[-1][0]) <= sum(
            len(load_range) for load_range, _ in to_compact
        ):
            to_compact.append(segments.pop())
        df = self.spark.read.schema(schema).parquet(
            *(folder for _, folder in to_compact)
        )
        staging_path = self._draft(table)
        df = merge_fn(df) if merge_fn else df
        (
            df.orderBy(*sort_columns) if sort_columns else df.hint("rebalance")
        ).write.parquet(staging_path, compression=HIGH_COMPRESSION_CODEC)
        self.files.rename(
            staging_path,
            f"{self.location(table)}/{_MERGED}/{to_compact[-1][0][0]}-{to_compact[0][0][-1]}",
        )

    def create(self, table: str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            self.truncate(table)

    def truncate(self, table: str) -> None:
        """Commit a new, empty version of the table."""
        staging_path = self._draft(table)
        self.files.make_folder(staging_path)
        self._add_version(table, staging_path)

    def _changed(self, table: str) -> None:
        """Hook called after each committed write."""

    def _spans(self, table: str) -> list[tuple[range, str]]:
        """Return the fewest ``(load range, folder)`` segments that cover all loads, oldest first."""
        location = self.location(table)
        segments_by_last_load = {}
        for name in self.files.names(location):
            load_no = int(name.partition("-")[0])
            segments_by_last_load[load_no] = (
                range(load_no, load_no + 1),
                f"{location}/{name}",
            )
        for name in self.files.names(f"{location}/{_MERGED}"):
            first_load, last_load = map(int, name.split("-"))
            if first_load < segments_by_last_load[last_load][0].start:
                segments_by_last_load[last_load] = (
                    range(first_load, last_load + 1),
                    f"{location}/{_MERGED}/{name}",
                )
        segments = []
        last_load = len(segments_by_last_load)
        while last_load:
            segments.append(segments_by_last_load[last_load])
            last_load = segments[-1][0].start - 1
        return segments[::-1]

    def _folder(self, table: str) -> str:
        return f"{self.root}/{table.replace('.', '/')}"

    def _draft(self, table: str) -> str:
        return f"{self._folder(table)}/_draft-{uuid.uuid4().hex}"

    def _add_version(self, table: str, staging_path: str) -> None:
        latest_version = max(
            (int(version.rpartition("/v")[2]) for version in self.versions(table)),
            default=0,
        )
        self.files.rename(
            staging_path, f"{self._folder(table)}/v{latest_version + 1:06d}"
        )
        self._changed(table)
