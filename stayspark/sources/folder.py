"""File listing, small-file I/O and renames on any Hadoop-compatible file system."""

import re
import time
from collections.abc import Iterator, Sequence
from hashlib import sha256

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API. Names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(self._settings)

    def is_directory(self) -> bool:
        """Return whether the path is a directory, since a table may also be a single file."""
        return self._files.getFileStatus(self._root).isDirectory()

    def size(self) -> int:
        """Return the total size of all files in bytes."""
        return self._files.getContentSummary(self._root).getLength()

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file or directory matching a glob pattern."""
        paths = (status.getPath() for status in self._matches(pattern))
        return {
            path.getName(): self._files.getContentSummary(path).getLength()
            for path in paths
        }

    def fingerprint(self) -> str:
        """Return a hash that changes whenever a data file is added, replaced or removed."""
        file_metadata = (
            f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}"
            for status in self._data_files(self._root)
        )
        return sha256("\n".join(sorted(file_metadata)).encode()).hexdigest()

    def parquet_columns(self) -> list[str]:
        """Return the column names from one data file's footer, or ``[]`` if there are no files."""
        status = next(self._data_files(self._root), None)
        if status is None:
            return []
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        schema = reader.readFooter(self._settings, status).getFileMetaData().getSchema()
        return re.findall(r"^  \w+ \S+ (\w+)", schema.toString(), re.MULTILINE)

    def date_in_order(self, pattern: str) -> None:
        """Set increasing modification times, in name order, on files matching a glob pattern."""
        statuses = self._matches(pattern)
        for mtime_ms, status in enumerate(
            statuses, time.time_ns() // 1_000_000 - len(statuses)
        ):
            self._files.setTimes(status.getPath(), mtime_ms, -1)

    def exists(self, name: str) -> bool:
        """Return whether a file or directory exists."""
        return self._files.exists(self._at(name))

    def last_match(self, pattern: str) -> str | None:
        """Return the last name, in sort order, that matches a glob pattern, or ``None``."""
        statuses = self._matches(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> bool:
        """Rename a file or directory unless the target exists. Return whether it was renamed."""
        target = self._at(new_name)
        if self._files.exists(target):
            return False
        if not self._files.exists(target.getParent()):
            self._files.mkdirs(target.getParent())
        if not self._files.rename(self._at(name), target):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")
        return True

    def _matches(self, pattern: str) -> Sequence:
        return self._files.globStatus(self._at(pattern)) or []

    def _data_files(self, path) -> Iterator:
        """Recursively yield file statuses for a path, skipping names Spark treats as hidden."""
        listing = self._files.listStatusIterator(path)
        while listing.hasNext():
            status = listing.next()
            if not status.getPath().getName().startswith(("_", ".")):
                yield from (
                    self._data_files(status.getPath())
                    if status.isDirectory()
                    else [status]
                )

    def _at(self, name: str):
        return self._hadoop_path(self.path, name)
