"""Folder and small-file operations on any file system that Spark can access."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system, such as HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._as_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def has(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern."""
        return bool(self._files.globStatus(self._entry(pattern)))

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob pattern."""
        return [
            entry.getPath().getName()
            for entry in self._files.globStatus(self._entry(pattern)) or []
        ]

    def read_bytes(self, name: str) -> bytes:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._entry(f"_draft-{uuid.uuid4().hex}")
        target_path = self._entry(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def delete(self) -> None:
        """Delete this folder recursively. Use only on a uniquely named folder that the caller created."""
        self._files.delete(self._path, True)

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a randomly named subfolder and delete only that subfolder on exit."""
        temp_path = self._entry(f"temporary-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_path)
        try:
            yield temp_path.toString()
        finally:
            self._files.delete(temp_path, True)

    def _entry(self, name: str):
        return self._as_path(self._path, name)


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI (``file:``, ``hdfs:``, ``s3a:``, ``gs:``) to an Arrow file system and a path on it."""
    scheme = urlsplit(location).scheme
    if not scheme:
        return fs.LocalFileSystem(), os.path.abspath(location)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").strip("/")
    return fs.FileSystem.from_uri(
        "s3" + location.removeprefix(scheme) if scheme in ("s3a", "s3n") else location
    )
