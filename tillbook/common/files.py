"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for the file system containing ``root``, accessed with the Spark session's credentials."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names_in(self, directory: str, missing_ok: bool = True) -> list[str]:
        """Return the sorted names of a directory's entries."""
        if not self.exists(directory):
            if missing_ok:
                return []
            raise FileNotFoundError(directory)
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        directory, _, name = path.rpartition("/")
        temp_path = self._path(f"{directory}/_{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory, creating parent directories as needed. The target must not exist."""
        self._fs.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot move {source} to {target}")

    def temporary_folder(self, parent: str) -> tuple[str, Callable[[], object]]:
        """Create a unique directory that is deleted on exit. Return its path and a callback to delete it early."""
        directory = f"{parent.rstrip('/')}/tillbook-{uuid.uuid4().hex}"
        hadoop_path = self._path(directory)
        self._fs.mkdirs(hadoop_path)
        self._fs.deleteOnExit(hadoop_path)
        return directory, lambda: self._fs.delete(
            hadoop_path, True
        ) and self._fs.cancelDeleteOnExit(hadoop_path)
