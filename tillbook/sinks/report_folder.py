"""Output directory where the five reports are published per store.

    <path>/reports/<label>/weekly_summary/part-*      current reports, for downstream consumers
    <path>/exports/<commit>/replaced/<label>/...      archived reports replaced by a commit
    <path>/exports/_log/...                           log of what each run published, rejected and skipped

A store's label is its output name, falling back to the store name. An export writes to its own staging directory and
records the commit. It then archives each store's previous reports and moves the new ones into place, all five at
once, so readers never see mixed versions. No files are deleted, and other stores' files are untouched. If the moves
are interrupted, the next export completes them; this class reads the committed reports either way.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillbook.common.actions import run_concurrently
from tillbook.common.files import HadoopFileSystem
from tillbook.common.frames import create_local_df
from tillbook.common.scratch import create_scratch_dir
from tillbook.operators.reports import REPORT_SORT_KEYS, sort_report
from tillbook.schemas import REPORTS, to_ddl
from tillbook.sinks.commits import Commit, CommitLog
from tillbook.sinks.store_tables import STORE_PARTITION_COLUMN

FORMAT_OPTIONS = {
    "parquet": {"compression": "zstd"},
    # Spreadsheet-compatible CSV: doubled quotes and no trimming. Null is an empty field; an empty string is "".
    "csv": {
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Leave room for the header within the spreadsheet limit of 2^20 rows.
        "maxRecordsPerFile": str(2**20 - 1),
    },
}

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_READY, _REPLACED = "ready", "replaced"


class ReportFolder:
    """Publishes and reads the reports under ``path``. The first export fixes the directory's file format."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._commits = CommitLog(spark, f"{path}/exports")
        self._files = self._commits.files
        latest_commit = self.newest_commit()
        self.file_format = (
            latest_commit.record["format"]
            if latest_commit
            else file_format or "parquet"
        )
        if file_format not in (None, self.file_format):
            raise ValueError(
                f"{path} holds {self.file_format} reports, not {file_format}"
            )
        if self.file_format not in FORMAT_OPTIONS:
            raise ValueError(f"unknown report format {file_format!r}")

    def newest_commit(self) -> Commit | None:
        return self._commits.newest()

    def published(self) -> dict[str, dict[str, Any]]:
        """Return each published store's directory name (``place``), ``run`` number and source ``export``."""
        latest_commit = self.newest_commit()
        return latest_commit.record["published"] if latest_commit else {}

    def next_run(self) -> int:
        """Return the next run number. One run may publish several commits."""
        latest_commit = self.newest_commit()
        return latest_commit.record["run"] + 1 if latest_commit else 1

    def begin_run(self) -> int:
        """Record the start of a run, so it counts even if no store completes, and return its number."""
        run = self.next_run()
        self.publish({}, [], run)
        return run

    def publish(
        self,
        reports: Mapping[str, DataFrame],
        stores: Sequence[str],
        run: int,
        labels: Mapping[str, str] | None = None,
        export: Any = None,
        **metadata: Any,
    ) -> None:
        """Replace all output for ``stores`` with ``reports``, recording ``export`` and ``metadata`` in the commit."""
        self.finish_moves()
        dir_names = {
            store: _encode_folder_name((labels or {}).get(store, store))
            for store in stores
        }
        previous = self.published()
        published = previous | {
            store: {"place": name, "run": run, "export": export}
            for store, name in dir_names.items()
        }
        if len({entry["place"] for entry in published.values()}) < len(published):
            raise ValueError(f"two stores would share one place in {self.path}")
        staging_dir = self._commits.draft("export")
        if stores:
            run_concurrently(
                self.spark,
                [
                    partial(
                        self.write_dataset, name, reports[name], dir_names, staging_dir
                    )
                    for name in REPORTS
                ],
            )
        previous_dirs = [
            previous[store]["place"] for store in stores if store in previous
        ]
        record = {
            "export": export,
            **metadata,
            "run": run,
            "format": self.file_format,
            "written": list(stores),
        }
        self._commits.seal(
            staging_dir, {**record, "vacated": previous_dirs, "published": published}
        )
        self.finish_moves()

    def finish_moves(self) -> None:
        """Move any reports still staged in the latest commit to their final directories."""
        latest_commit = self.newest_commit()
        if pending := self._waiting(latest_commit):
            # Archive directories with no replacement first, so that an empty pending set means all moves are done.
            moved = {
                latest_commit.record["published"][store]["place"]
                for store in latest_commit.record["written"]
            } - pending
            for dir_name in sorted(
                {*latest_commit.record["vacated"], *pending} - moved,
                key=lambda name: name in pending,
            ):
                if self._files.exists(f"{self.path}/reports/{dir_name}"):
                    self._files.move(
                        f"{self.path}/reports/{dir_name}",
                        f"{latest_commit.path}/{_REPLACED}/{dir_name}",
                    )
                if dir_name in pending:
                    self._files.move(
                        f"{latest_commit.path}/{_READY}/{dir_name}",
                        f"{self.path}/reports/{dir_name}",
                    )

    def write_dataset(
        self, report: str, df: DataFrame, dir_names: Mapping[str, str], staging_dir: str
    ) -> None:
        """Stage one report for an unpublished commit. A store with no rows gets a schema-only file."""
        keyed_df = df.selectExpr(*REPORTS[report], f"store AS {STORE_PARTITION_COLUMN}")
        dataset_path = f"{staging_dir}/{report}"
        output_df = (
            sort_report(keyed_df, report, STORE_PARTITION_COLUMN)
            if report in REPORT_SORT_KEYS
            else keyed_df
        )
        self._writer(output_df).partitionBy(STORE_PARTITION_COLUMN).save(dataset_path)
        partition_dirs = self._store_folders(dataset_path)
        empty_file = (
            self._empty_file(report)
            if dir_names.keys() - partition_dirs.keys()
            else None
        )
        for store, dir_name in dir_names.items():
            ready_dir = f"{staging_dir}/{_READY}/{dir_name}/{report}"
            if store in partition_dirs:
                self._files.move(partition_dirs[store], ready_dir)
            else:
                file_name, content = empty_file
                self._files.create(f"{ready_dir}/{file_name}", content)

    def locations(self, report: str) -> dict[str, str]:
        """Return the directory holding the current ``report`` files for each published store."""
        latest_commit = self.newest_commit()
        staged_roots = (
            dict.fromkeys(
                self._waiting(latest_commit), f"{latest_commit.path}/{_READY}"
            )
            if latest_commit
            else {}
        )
        dir_names = {
            store: entry["place"] for store, entry in sorted(self.published().items())
        }
        return {
            store: f"{staged_roots.get(name, f'{self.path}/reports')}/{name}/{report}"
            for store, name in dir_names.items()
        }

    def read(self, report: str, stores: Collection[str] | None = None) -> DataFrame:
        """Read the current version of a report, optionally limited to ``stores``."""
        schema = to_ddl(REPORTS[report])
        paths = [
            path
            for store, path in self.locations(report).items()
            if stores is None or store in stores
        ]
        if not paths:
            return create_local_df(self.spark, [], schema)
        # The CSV reader maps unquoted empty fields to the null marker. Use a marker that matches
        # no real value so that quoted empty strings are not read as null.
        options = {**FORMAT_OPTIONS[self.file_format], "nullValue": uuid.uuid4().hex}
        return (
            self.spark.read.schema(schema)
            .options(**options)
            .format(self.file_format)
            .load(paths)
        )

    def read_all(self, stores: Collection[str] | None = None) -> dict[str, DataFrame]:
        """Read all five reports, keyed by name."""
        return dict(
            zip(
                REPORTS,
                run_concurrently(
                    self.spark, [partial(self.read, name, stores) for name in REPORTS]
                ),
            )
        )

    def status(self) -> DataFrame:
        """Return one row per published store with the run that published it and its report path."""
        rows = [
            (store, entry["run"], f"{self.path}/reports/{entry['place']}")
            for store, entry in self.published().items()
        ]
        return create_local_df(self.spark, rows, "store STRING, run INT, path STRING")

    def superseded(self) -> list[str]:
        """List archived reports and directories orphaned by aborted exports. Retention is up to their owner."""
        committed = {commit.path for commit in self._commits.newest_first()}
        stale_paths = []
        for path in self._commits.folders():
            archive = f"{path}/{_REPLACED}"
            stale_paths += (
                [f"{archive}/{name}" for name in self._files.names_in(archive)]
                if path in committed
                else [path]
            )
        return stale_paths

    def _waiting(self, commit: Commit | None) -> set[str]:
        """Return the names of store directories that are committed but not yet moved into place."""
        return set(self._files.names_in(f"{commit.path}/{_READY}")) if commit else set()

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.file_format).options(
            **FORMAT_OPTIONS[self.file_format]
        )

    def _store_folders(self, dataset_path: str) -> dict[str, str]:
        names = [
            name
            for name in self._files.names_in(dataset_path)
            if name.startswith(f"{STORE_PARTITION_COLUMN}=")
        ]
        return {_parse_store_name(name): f"{dataset_path}/{name}" for name in names}

    def _empty_file(self, report: str) -> tuple[str, bytes]:
        columns = [
            f"CAST(NULL AS {sql_type}) AS {column}"
            for column, sql_type in REPORTS[report].items()
        ]
        temp_dir = f"{create_scratch_dir(self.spark)}/empty"
        self._writer(self.spark.range(0).selectExpr(*columns)).save(temp_dir)
        fs = HadoopFileSystem(self.spark, temp_dir)
        file_name = next(
            name for name in fs.names_in(temp_dir) if name.startswith("part-")
        )
        return file_name, fs.read(f"{temp_dir}/{file_name}")


def _encode_folder_name(label: str) -> str:
    """Percent-encode a label as a unique, non-hidden directory name that cannot be read as a glob or a path."""
    return (
        re.sub(
            r"^[._]|[^\w.\-\x80-\U0010ffff]",
            lambda match: f"%{ord(match[0]):02X}",
            label,
        )
        or "%"
    )


def _parse_store_name(partition_name: str) -> str:
    value = partition_name.partition("=")[2]
    return "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
