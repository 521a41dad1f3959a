"""Directory listing, renaming and small text file I/O on any file system configured for Spark."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``. It exposes no delete operations."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._paths_of = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths
        self._as_sequence = spark._jvm.scala.runtime.ScalaRunTime.genericWrapArray
        self._hadoop = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._hadoop.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        # Fetch all paths from the JVM in a single Py4J call.
        paths = self._as_sequence(
            self._paths_of(self._hadoop.listStatus(self._path(folder)))
        ).mkString("\0")
        names = (path.rpartition("/")[2] for path in paths.split("\0") if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def walk(
        self, pattern: str, should_skip: Callable[[str], object]
    ) -> Iterator[tuple[str, int]]:
        """Recursively yield the path and size of each file at or under a glob, including hidden files.

        ``should_skip`` excludes descendants by name; it is not applied to the glob matches themselves.
        """

        def walk_entry(status, path: str) -> Iterator[tuple[str, int]]:
            if not status.isDirectory():
                yield path, status.getLen()
                return
            children = self._hadoop.listStatusIterator(status.getPath())
            while children.hasNext():
                child = children.next()
                if not should_skip(
                    (path := child.getPath().toString()).rpartition("/")[2]
                ):
                    yield from walk_entry(child, path)

        for match in self._hadoop.globStatus(self._path(pattern)) or ():
            yield from walk_entry(match, match.getPath().toString())

    def make_folder(self, folder: str) -> None:
        """Create a directory and any missing parents."""
        self._hadoop.mkdirs(self._path(folder))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, raising ``OSError`` if the target exists or the rename fails."""
        source_path = self._path(source)
        target_path = self._path(target)
        self._hadoop.mkdirs(target_path.getParent())
        # If a concurrent writer creates the target directory first, Hadoop moves the source into it instead of failing.
        if (
            self.exists(target)
            or not self._hadoop.rename(source_path, target_path)
            or self.exists(f"{target}/{source_path.getName()}")
        ):
            raise OSError(
                f"could not rename {source} to {target}; is another job writing here?"
            )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, parts: Iterable[str]) -> None:
        """Atomically write ``parts`` to a new UTF-8 file."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            for chunk in batched(parts, 10_000):
                stream.write(bytearray("".join(chunk).encode()))
        finally:
            stream.close()
        self.rename(temp_path, path)
