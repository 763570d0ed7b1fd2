"""Directory and file operations on any storage Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def resolve(self, path: str) -> str:
        """Return the fully qualified URI of an existing path, resolving mount points."""
        return self._hadoop.resolvePath(self._path(path)).toString()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
        if not self.exists(directory):
            return []
        statuses = self._hadoop.listStatus(self._path(directory))
        return sorted(status.getPath().getName() for status in statuses)

    def walk(self, pattern: str) -> Iterator[tuple[str, str, int]]:
        """Yield every file matching a path or glob, recursing into matched directories.

        Each item is the file's URI, its path relative to the matched directory, and its size.
        """

        def visit(status, parent_prefix: str | None) -> Iterator[tuple[str, str, int]]:
            path = status.getPath()
            uri = path.toString()
            relative_path = (parent_prefix or "") + uri.rpartition("/")[2]
            if not status.isDirectory():
                yield uri, relative_path, status.getLen()
                return
            for child in self._hadoop.listStatus(path):
                yield from visit(
                    child, "" if parent_prefix is None else f"{relative_path}/"
                )

        for match in self._hadoop.globStatus(self._path(pattern)) or ():
            yield from visit(match, None)

    def any_data_file(self, directory: str) -> str | None:
        """Return the path of one data file in the directory, if any, without a full listing."""
        if self.exists(directory):
            statuses = self._hadoop.listStatusIterator(self._path(directory))
            while statuses.hasNext():
                name = statuses.next().getPath().getName()
                if not name.startswith(("_", ".")):
                    return f"{directory}/{name}"
        return None

    def make_folder(self, directory: str) -> None:
        self._hadoop.mkdirs(self._path(directory))

    def make_temporary_folder(self, directory: str) -> None:
        """Create a directory that is deleted on application exit. It must not already exist."""
        if self.exists(directory):
            raise FileExistsError(directory)
        self.make_folder(directory)
        self._hadoop.deleteOnExit(self._path(directory))

    def remove_folder(self, directory: str) -> None:
        self._hadoop.delete(self._path(directory), True)

    def rename(self, source: str, target: str) -> None:
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small new file via a temp file and rename, so readers never see a partial write."""
        directory = path.rpartition("/")[0]
        temp_path = f"{directory}/_draft-{uuid.uuid4().hex}"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_path, path)
