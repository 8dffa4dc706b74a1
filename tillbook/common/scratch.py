"""Scratch directories on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillbook.common.files import HadoopFileSystem

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def create_application_dir(spark: SparkSession) -> str:
    """A new, empty folder below ``spark.checkpoint.dir`` that stays until the application ends, whatever the scope."""
    root = _get_checkpoint_dir(spark)
    return HadoopFileSystem(spark, root).temporary_folder(root)[0]


def create_scratch_dir(spark: SparkSession) -> str:
    """A new, empty folder below ``spark.checkpoint.dir``. It goes away with its scope, or else with the application."""
    root = _get_checkpoint_dir(spark)
    scratch_dir, cleanup = HadoopFileSystem(spark, root).temporary_folder(root)
    if scope := _scope.get():
        scope.callback(cleanup)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so that they do not accumulate in a long-running application.

    DataFrames built in the block must not be used after it exits.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table to compute them once and truncate their lineage.

    Unlike a cache, the table survives executor loss, lets each reader prune columns,
    and gives the planner an actual size for choosing join strategies.

    Spark splits a skewed join only if both sides come directly from a shuffle. Aggregates that are
    joined back on their grouping key must therefore be materialized, or a hot key stays in one task.
    """
    return write_table(rows, f"{create_scratch_dir(rows.sparkSession)}/rows")


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it materialized."""
    path = f"{create_scratch_dir(spark)}/rows"
    with scratch_scope():
        return write_table(build(), path)
