"""File system access for opening and listing paths on executors.

Spark's file sources skip empty files and names that start with '_' or '.', and can only read a binary file in
full. Tasks therefore access source files through pyarrow, which supports local disks, HDFS, S3, GCS and Azure.
"""

import io
import re
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs

# These errors mark a file as unreadable. Any other storage error may be transient, so it fails the task.
UNAVAILABLE_FILE_ERRORS = (FileNotFoundError, PermissionError)
_BUFFER_BYTES = 1 << 20


class StorageError(Exception):
    """Raised when a storage read fails. Not an ``OSError``, so decoders do not mistake it for file corruption."""


class Storage:
    """Per-task client that caches connections. Paths must be absolute, include a scheme and not be percent-encoded."""

    def __init__(self):
        self._roots: dict[str, tuple[fs.FileSystem, str]] = {}

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        """Resolve a path to its file system and the path within that file system."""
        root, subpath = re.fullmatch(
            r"([^:]+:(?://[^/]*)?)(.*)", path, re.DOTALL
        ).groups()
        if root not in self._roots:
            self._roots[root] = fs.FileSystem.from_uri(
                re.sub("^s3a:", "s3:", root) + "/"
            )
        filesystem, base_path = self._roots[root]
        return filesystem, base_path.rstrip("/") + subpath

    def reaches(self, path: str) -> bool:
        """Return whether pyarrow can open the path's file system in this environment."""
        try:
            self.locate(path)
        except (OSError, ValueError, ImportError):
            return False
        return True

    def is_file(self, path: str) -> bool:
        """Return whether the path exists and is a file."""
        filesystem, fs_path = self.locate(path)
        return filesystem.get_file_info(fs_path).is_file

    def entries(self, folder: str) -> list[fs.FileInfo]:
        """List a folder's entries with sizes and mtimes in one call. Return an empty list if it does not exist."""
        filesystem, fs_path = self.locate(folder)
        return filesystem.get_file_info(
            fs.FileSelector(fs_path or "/", allow_not_found=True)
        )

    def read(self, path: str, start: int, end: int) -> bytes:
        """Read the byte range ``[start, end)`` from a file."""
        filesystem, fs_path = self.locate(path)
        with filesystem.open_input_file(fs_path) as file:
            return file.read_at(end - start, start)

    def open(self, path: str) -> BinaryIO:
        """Open a buffered, seekable file that fetches bytes on demand."""
        filesystem, fs_path = self.locate(path)
        return io.BufferedReader(
            _StoredFile(filesystem.open_input_file(fs_path)), _BUFFER_BYTES
        )


class _StoredFile(io.RawIOBase):
    def __init__(self, file: pa.NativeFile):
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(str(error)) from error

    def close(self) -> None:
        self._file.close()
        super().close()
