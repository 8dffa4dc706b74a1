"""Base class for streaming jobs, covering query startup and replay of stored tables.

The jobs set no watermark, because a refund or a download may arrive months late and must still be counted.
State uses fine-grained keys and is stored in RocksDB. Micro-batch writes are idempotent: tables skip batches
they have already committed, so restarting from the checkpoint neither loses nor duplicates rows.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.common.files import HadoopFileSystem
from tillbook.common.scratch import scratch_scope
from tillbook.session import apply_defaults
from tillbook.sinks.batch_tables import AppendTable
from tillbook.sinks.commits import CommitLog
from tillbook.sources.batches import with_arrival_batch


class StreamJob(ABC):
    """A streaming job whose checkpoint and tables are stored under ``path`` on shared storage."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = apply_defaults(spark)
        self.path = path
        self._journal = CommitLog(spark, f"{path}/journal")

    def changes(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformation. New and updated rows are passed to ``store``."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results written so far."""

    def journaled(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch to the journal once and read it back, so multiple consumers do not recompute it."""
        latest_commit = self._journal.newest()
        if not latest_commit or latest_commit.record["batch"] != batch_id:
            staging_dir = self._journal.draft("batch")
            batch_df.write.parquet(staging_dir)
            self._journal.seal(staging_dir, {"batch": batch_id})
        return self.spark.read.schema(batch_df.schema).parquet(
            self._journal.newest().path
        )

    def tables(self) -> list[AppendTable]:
        """Return the tables that the job maintains."""
        return [
            member for member in vars(self).values() if isinstance(member, AppendTable)
        ]

    def superseded(self) -> list[str]:
        """List obsolete journal and table directories. A retention job may delete them while no batch is running."""
        latest_commit = self._journal.newest()
        stale_journals = [
            path
            for path in self._journal.folders()
            if not latest_commit or path != latest_commit.path
        ]
        return stale_journals + [
            path for table in self.tables() for path in table.superseded()
        ]

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the job. Without a trigger, it processes all available data and stops."""
        return (
            self.changes(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self._run_batch)
            .start()
        )

    def replay(self, df: DataFrame, arrival_col: str, batches: int = 3) -> DataFrame:
        """Replay a stored table through a new job as batches of files in arrival order, and return the result.

        The query stops after each batch and resumes from its checkpoint, like a scheduled job.
        Afterwards it can continue with any new files that land in ``<path>/inbox``.
        """
        fs = HadoopFileSystem(self.spark, self.path)
        input_dir = f"{self.path}/inbox"
        staging_dir = f"{self.path}/outbox"
        if fs.names_in(self.path):
            raise FileExistsError(
                f"a replay needs a new folder, and {self.path} is in use"
            )
        with_arrival_batch(df, arrival_col, batches, "landing").write.partitionBy(
            "landing"
        ).parquet(staging_dir)
        if not fs.exists(f"{staging_dir}/landing=0"):
            # Write an empty file; otherwise the query would run no batch and create no table to read.
            df.limit(0).write.parquet(input_dir)
        for batch_index in range(batches):
            for name in fs.names_in(f"{staging_dir}/landing={batch_index}"):
                fs.move(
                    f"{staging_dir}/landing={batch_index}/{name}",
                    f"{input_dir}/{batch_index}-{name}",
                )
            self.start(
                self.spark.readStream.schema(df.schema).parquet(input_dir)
            ).awaitTermination()
        return self.read()

    @scratch_scope()
    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        fs = HadoopFileSystem(self.spark, self.path)
        attempt_marker = f"{self.path}/attempted/{batch_id}"
        if fs.exists(f"{self.path}/attempted/{batch_id + 1}"):
            raise RuntimeError(
                f"the checkpoint in {self.path} is behind its tables, which would skip new rows"
            )
        if fs.exists(attempt_marker):
            # Force evaluation: tables may skip a retried batch, but Spark only commits state for consumed rows.
            batch_df.write.format("noop").mode("append").save()
        else:
            fs.create(attempt_marker, b"")
        self.store(batch_df, batch_id)
