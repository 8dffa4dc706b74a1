"""Helpers for running NumPy code on the executors over size-bounded Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path, PurePosixPath

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from tillbook.common.files import HadoopFileSystem
from tillbook.common.scratch import create_application_dir

# Vectorized code needs tens of bytes of memory per byte of input text, so keep slices small.
SLICE_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Fields = dict[str, np.ndarray | pa.Array | list]

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the workers and limit Arrow batches to a few slices, unless a limit is already set."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(4 * SLICE_BYTES))
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers once per application, so executors don't need it installed."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in sorted(_PACKAGE.rglob("*.py")):
            zip_file.writestr(
                str(source.relative_to(_PACKAGE.parent)), source.read_bytes()
            )
    app_dir = create_application_dir(spark)
    path = f"{app_dir}/{PurePosixPath(app_dir).name}.zip"
    HadoopFileSystem(spark, app_dir).create(path, archive.getvalue())
    sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices of about ``SLICE_BYTES``."""
    for batch in batches:
        for start, stop in _slice_bounds(batch.columns):
            yield batch[start:stop]
    # The worker is reused across tasks and would otherwise retain its peak memory, which the JVM needs.
    pa.default_memory_pool().release_unused()


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Fields], schema: str
) -> DataFrame:
    """Apply ``func`` to each slice of ``df``, producing any number of rows with the given ``schema``."""
    prepare_workers(df.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.RecordBatch.from_pydict(func(batch), arrow_schema)

    return df.mapInArrow(run, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Fields],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group, producing any number of ``schema`` rows. The caller must bound group sizes."""
    prepare_workers(df.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def run(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(
            func(group.combine_chunks().to_batches()[0]), arrow_schema
        )

    return df.groupBy(*keys).applyInArrow(run, schema)


def apply_arrow_udf(
    spark: SparkSession, func: Callable[..., Fields], schema: str, *inputs: Column | str
) -> Column:
    """Return a ``schema`` struct column computed by ``func``, which gets one Arrow array per input for each slice."""
    prepare_workers(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = pa.schema(to_arrow_type(return_type))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(map(pa.RecordBatch.from_struct_array, batches)):
            yield pa.RecordBatch.from_pydict(
                func(*batch.columns), arrow_schema
            ).to_struct_array()

    # Mark the UDF nondeterministic, or Catalyst duplicates the call in every filter on its result.
    return arrow_udf(run, return_type).asNondeterministic()(struct(*inputs))


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _slice_bounds(columns: Sequence[pa.Array]) -> Iterator[tuple[int, int]]:
    """Return (start, stop) row ranges with about ``SLICE_BYTES`` of text or list entries. Rows are never split."""
    row_sizes = np.ones(len(columns[0]), np.int64)
    for column in columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            row_sizes += pc.list_value_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(np.cumsum(row_sizes) // SLICE_BYTES, prepend=-1)
    ).tolist()
    return zip(starts, [*starts[1:], len(row_sizes)])
