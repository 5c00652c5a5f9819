"""Basic file operations for any file system that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop ``FileSystem`` for ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List a directory's non-hidden entry names in sorted order; empty if the directory does not exist."""
        if not self.exists(directory):
            return []
        entries = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def modified_at(self, path: str) -> int:
        """Return the modification time of a file or directory, in milliseconds since the epoch."""
        return self._system.getFileStatus(self._path(path)).getModificationTime()

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
        temp_dir = f"{parent}/{prefix}{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(temp_dir))
        self._system.deleteOnExit(self._path(temp_dir))
        return temp_dir

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a uniquely named directory under ``parent`` and delete it when the context exits."""
        temp_dir = self.make_temporary_folder(parent, prefix)
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)
            self._system.cancelDeleteOnExit(self._path(temp_dir))

    def read_text(self, path: str) -> str:
        """Read a small text file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str, replace: bool = False) -> None:
        """Write a small text file."""
        self.write_bytes(path, text.encode(), replace)

    def write_bytes(self, path: str, content: bytes, replace: bool = False) -> None:
        """Write a small file, failing if the path exists unless ``replace`` is set."""
        stream = self._system.create(self._path(path), replace)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file, raising ``FileExistsError`` if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")
