"""A commit log for atomically publishing numbered output folders.

A job writes to a new folder and then adds a small JSON record to the log. Readers only see folders referenced by a
record, so a crash never exposes partial output. Each path is assumed to have a single writer at a time.

The log is a directory tree with 100 records per folder, so the cost of finding the latest commit does not depend on
the number of commits.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from tillbook.common.files import HadoopFileSystem

_FOLDER_NAME_PATTERN = re.compile(r"(\d{10})-([a-z]+)-[0-9a-f]{8}")


class Commit(NamedTuple):
    number: int
    kind: str
    path: str
    record: dict[str, Any]


class CommitLog:
    """The commit log for one output path. Commits are numbered from 1."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self.files = HadoopFileSystem(spark, self.path)

    def draft(self, kind: str) -> str:
        """Return a staging path for the next commit. It is unique per attempt, so retries never see stale files."""
        latest = self.newest()
        return f"{self.path}/{latest.number + 1 if latest else 1:010d}-{kind}-{uuid.uuid4().hex[:8]}"

    def seal(self, staging_path: str, record: dict[str, Any]) -> None:
        """Commit a fully written staging folder by adding its record to the log."""
        self.files.create(self.record_path(staging_path), json.dumps(record).encode())

    def record_path(self, folder: str) -> str:
        """Return the path of a folder's commit record, whether or not it exists."""
        name = folder.rpartition("/")[2]
        return f"{self.path}/_log/{name[:6]}/{name[6:8]}/{name}.json"

    def newest(self) -> Commit | None:
        return next(self.newest_first(), None)

    def newest_first(self) -> Iterator[Commit]:
        """Iterate over completed commits, newest first. The log is listed and read lazily."""
        return self._below(f"{self.path}/_log")

    def folders(self) -> list[str]:
        """List all committed and staging folders. This covers the full history, so use it only in retention jobs."""
        return [
            f"{self.path}/{name}"
            for name in self.files.names_in(self.path)
            if _FOLDER_NAME_PATTERN.fullmatch(name)
        ]

    def _below(self, folder: str) -> Iterator[Commit]:
        for name in reversed(self.files.names_in(folder)):
            if name.isdigit():
                yield from self._below(f"{folder}/{name}")
            elif match := _FOLDER_NAME_PATTERN.fullmatch(name.removesuffix(".json")):
                record = json.loads(self.files.read(f"{folder}/{name}"))
                yield Commit(int(match[1]), match[2], f"{self.path}/{match[0]}", record)
