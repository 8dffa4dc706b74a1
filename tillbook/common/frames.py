"""General-purpose DataFrame utilities."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import DecimalType, StructType

from tillbook.functions.columns import named_exprs


def keep_where(rows: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive derived columns without recomputing them.

    Catalyst pushes a plain filter below the projection that derives its columns, and inlines their
    expressions at every reference. A generator that emits zero or one row avoids this predicate pushdown.
    """
    return rows.selectExpr(
        "*", f"explode(if({condition}, array(true), NULL)) AS _kept"
    ).drop("_kept")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For a stored table, this is its file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the plan and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def most_selective_first(keys: Sequence[str]) -> list[str]:
    """Reverse coarse-to-fine keys, such as store and order ID, for use in a join or window.

    Spark sorts by a prefix of the first key and compares whole rows only on ties, so the sort is
    much faster when the first key has the highest cardinality.
    """
    return list(reversed(keys))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on ``keys``. Each join key appears once in the result."""
    right_aliases = {key: f"_right_{key}" for key in most_selective_first(keys)}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(join_condition), how
    ).drop(*right_aliases.values())


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark plans this as a window group limit on both sides of the shuffle, so every map task emits at
    most ``limit`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*most_selective_first(keys)).orderBy(*order_by)
    )
    return rows.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit}")


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, applying the limit both before and after the shuffle."""
    return top_n_per_group(rows, keys, order_by, 1, "_rank").drop("_rank")


def densify_groups(
    rows: DataFrame, keys: Sequence[str], bucket_col: str, buckets_expr: str
) -> DataFrame:
    """Return one row per group and bucket in the array ``buckets_expr``, filling missing metrics with 0.

    ``rows`` must have at most one row per group and bucket, so group size is bounded by the array's length.
    """
    metric_cols = [
        column for column in rows.columns if column not in (*keys, bucket_col)
    ]
    metrics_map_expr = f"map_from_entries(collect_list(struct({bucket_col}, struct({', '.join(metric_cols)}))))"
    return (
        rows.groupBy(*keys)
        .agg(*named_exprs(_by_slot=metrics_map_expr, _slots=buckets_expr))
        .selectExpr("*", f"explode(_slots) AS {bucket_col}")
        .selectExpr(
            *keys, bucket_col, f"try_element_at(_by_slot, {bucket_col}) AS _found"
        )
        .select(
            *keys,
            bucket_col,
            *named_exprs(
                **{metric: f"coalesce(_found.{metric}, 0)" for metric in metric_cols}
            ),
        )
    )


def cast_decimals_to_double(rows: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply this as the last step of a query, after all arithmetic."""
    return rows.selectExpr(
        *(
            (
                f"CAST({field.name} AS DOUBLE) AS {field.name}"
                if isinstance(field.dataType, DecimalType)
                else field.name
            )
            for field in rows.schema
        )
    )
