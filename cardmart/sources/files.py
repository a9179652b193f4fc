"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import contextlib
import functools
import uuid
from collections.abc import Iterator

from pyspark import SparkContext
from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def absolute(self) -> Location:
        """Return this location as an absolute path, independent of the working directory."""
        file_system, path = self._resolve()
        if path.isAbsolute():
            return self
        return Location(self.spark, file_system.makeQualified(path).toString())

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries in this directory that match a glob pattern."""
        file_system, path = (self / pattern)._resolve()
        return sorted(
            status.getPath().getName() for status in file_system.globStatus(path) or ()
        )

    def file_stamps(self) -> list[tuple[str, int, int]]:
        """Return the path, size and modification time of each file at or under this location."""
        file_system, path = self._resolve()
        file_stats = []
        statuses = file_system.listStatusIterator(path)
        while statuses.hasNext():
            status = statuses.next()
            entry_path = status.getPath().toString()
            if status.isDirectory():
                file_stats += Location(self.spark, entry_path).file_stamps()
            else:
                file_stats.append(
                    (entry_path, status.getLen(), status.getModificationTime())
                )
        return sorted(file_stats)

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file with ``text``. The file must not already exist."""
        file_system, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(self.path)

    def child_until_exit(self, prefix: str) -> Location:
        """Create a subdirectory that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        file_system, path = child._resolve()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        return child

    @contextlib.contextmanager
    def temporary_child(self) -> Iterator[Location]:
        """Create a temporary subdirectory that is deleted when the context exits."""
        child = self / uuid.uuid4().hex
        file_system, path = child._resolve()
        file_system.mkdirs(path)
        try:
            yield child
        finally:
            file_system.delete(path, True)

    def _resolve(self):
        path_class, hadoop_conf = _get_hadoop_handles(self.spark.sparkContext)
        path = path_class(self.path)
        return path.getFileSystem(hadoop_conf), path


@functools.lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple:
    """Return Hadoop's ``Path`` class and live configuration, cached to avoid repeated JVM calls."""
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )
