"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class TempDir(NamedTuple):
    path: str
    remove: Callable[[], object]


class HadoopFileSystem:
    """Wrapper around a path's Hadoop file system, for metadata operations too small to warrant a Spark job."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(base_path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return (
            self.exists(path) and self._system.getFileStatus(self._path(path)).isFile()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, including scheme and authority."""
        return self._system.makeQualified(self._path(path)).toUri().toString()

    def mounted(self, path: str) -> str | None:
        """Return the local file system path, or None if ``path`` is on remote storage such as HDFS or S3."""
        uri = self._system.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def scratch(self, parent: str) -> TempDir:
        """Create a temporary directory under ``parent`` that is deleted on application exit or by ``remove()``."""
        hadoop_path = self._path(path := f"{parent}/scratch-{uuid.uuid4().hex}")
        self._system.mkdirs(hadoop_path)
        self._system.deleteOnExit(hadoop_path)
        return TempDir(path, lambda: self._system.delete(hadoop_path, True))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )

    def listing(self, path: str) -> list[tuple[str, int, int]]:
        """Return (path, size, modification time) for a file, or recursively for every file in a directory."""
        files = []
        for status in (
            self._system.listStatus(self._path(path)) if self.exists(path) else ()
        ):
            uri = status.getPath().toString()
            files += (
                [(uri, status.getLen(), status.getModificationTime())]
                if status.isFile()
                else self.listing(uri)
            )
        return sorted(files)

    def read(self, path: str) -> bytes:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(path)):
            raise OSError(f"Could not publish {path}")
