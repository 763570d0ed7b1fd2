"""File writes and byte-range reads on shared storage from within Spark tasks.

Spark's readers only expose whole files or whole lines. To read arbitrary byte ranges, tasks access
the storage through Arrow, which takes its credentials from the executor's environment.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

# Maps Hadoop URI schemes to their Arrow equivalents, for the filesystems that Arrow supports.
_FILESYSTEM_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfss": "abfss",
}


def is_task_accessible(address: str) -> bool:
    return address.partition(":")[0] in _FILESYSTEM_SCHEMES


class TaskFileSystem:
    """Task-side access to a directory, identified by its fully qualified Hadoop URI."""

    def __init__(self, address: str):
        scheme, _, location = address.partition(":")
        uri = f"{_FILESYSTEM_SCHEMES.get(scheme, scheme)}:{quote(location, safe=':/@')}"
        self._files, self._path = fs.FileSystem.from_uri(uri)
        self._open_name, self._open_file = None, None

    def __enter__(self) -> TaskFileSystem:
        return self

    def __exit__(self, *_) -> None:
        self._close()

    def create(self, name: str) -> pa.NativeFile:
        return self._files.open_output_stream(
            f"{self._path}/{name}", None, buffer_size=1 << 20
        )

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        """Read a byte range or a whole file. The most recently read file stays open for reuse."""
        if name != self._open_name:
            self._close()
            self._open_file = self._files.open_input_file(f"{self._path}/{name}")
            self._open_name = name
        return self._open_file.read_at(
            self._open_file.size() if length is None else length, offset
        )

    def _close(self) -> None:
        if self._open_file is not None:
            self._open_file.close()
        self._open_name, self._open_file = None, None


def generate_attempt_filename() -> str:
    """Generate a file name that is unique across tasks and task attempts.

    A file is committed only once a successful task's output references it, so orphaned files from
    failed attempts are never read, and a retry never overwrites a file that is in use.
    """
    return f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:16]}"
