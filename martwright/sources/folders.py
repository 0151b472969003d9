"""Directory operations on the Spark session's configured Hadoop file system."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

_HIDDEN_NAME = re.compile(r"(/_[^/=]*|/\.[^/]*|\._COPYING_)$")


class File(NamedTuple):
    """A listed file. ``is_hidden`` is true if Spark skips it due to its file or directory name."""

    path: str
    size: int
    is_hidden: bool


class Folder:
    """Lists a directory and reads and writes small files in it, using relative paths."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._hadoop_path(location)
        self._file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._file_system.makeQualified(path).toString()

    def path(self, name: str) -> str:
        """Return the full path of an entry in this directory."""
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._file_system.exists(self._resolve(name))

    def names(self, name: str) -> list[str]:
        """Return the entry names in a subdirectory, or an empty list if it does not exist."""
        return [entry.getPath().getName() for entry in self._entries(name)]

    def files(self) -> Iterator[File]:
        """Recursively yield every file at this location, which may be a glob pattern."""
        for entry in self._matches():
            root_entries = (
                self._file_system.listStatus(entry.getPath())
                if entry.isDirectory()
                else [entry]
            )
            yield from self._files_among(root_entries, False)

    def file_count(self) -> int:
        """Count the files that ``files`` would yield, using file system content summaries."""
        summaries = (
            self._file_system.getContentSummary(e.getPath()) for e in self._matches()
        )
        return sum(summary.getFileCount() for summary in summaries)

    def describe(self, file: File) -> tuple[str, int]:
        """Return a file's URI and modification time in epoch milliseconds."""
        path = self._hadoop_path(file.path)
        return (
            path.toUri().toString(),
            self._file_system.getFileStatus(path).getModificationTime(),
        )

    def size(self, name: str) -> int:
        """Return the total size of a subdirectory in bytes."""
        return self._file_system.getContentSummary(self._resolve(name)).getLength()

    def subfolders(self, name: str) -> list[str]:
        """Return the sorted relative paths of the directories directly under ``name``."""
        folders = [entry for entry in self._entries(name) if entry.isDirectory()]
        return sorted(f"{name}/{entry.getPath().getName()}" for entry in folders)

    def read(self, name: str) -> bytes:
        """Return the contents of a file."""
        stream = self._file_system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Write a new file; an existing one is never overwritten."""
        stream = self._file_system.create(self._resolve(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._file_system.mkdirs(self._resolve(name))

    def publish(self, name: str, new_name: str) -> bool:
        """Publish a file or directory with a single rename. Return False if the target exists."""
        target = self._resolve(new_name)
        self._file_system.mkdirs(target.getParent())
        return not self.exists(new_name) and self._file_system.rename(
            self._resolve(name), target
        )

    def _matches(self):
        return self._file_system.globStatus(self._hadoop_path(self.location)) or ()

    def _files_among(self, entries, in_hidden_folder: bool) -> Iterator[File]:
        for entry in entries:
            path = entry.getPath().toString()
            is_hidden = in_hidden_folder or bool(_HIDDEN_NAME.search(path))
            if entry.isDirectory():
                children = self._file_system.listStatus(entry.getPath())
                yield from self._files_among(children, is_hidden)
            else:
                yield File(path, entry.getLen(), is_hidden)

    def _entries(self, name: str):
        return (
            self._file_system.listStatus(self._resolve(name))
            if self.exists(name)
            else []
        )

    def _resolve(self, name: str):
        return self._hadoop_path(self.path(name))
