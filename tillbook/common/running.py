"""Skew-tolerant running aggregates over ordered groups.

A window function processes each group in a single task. That works for groups bounded by the calendar,
but not for a store's SKUs or an order's versions. Oversized groups are range-partitioned instead: the
window runs within each partition, and one summary row per partition carries the aggregate forward.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillbook.common.frames import most_selective_first, join_null_safe
from tillbook.common.scratch import materialize
from tillbook.functions.columns import named_exprs

# Session config: groups with up to this many rows never trigger range partitioning. Set to 0 to force it.
MAX_GROUP_ROWS_CONF = "spark.tillbook.wholeGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 100_000
_BUCKETS_PER_TASK = 16


class RunningAggregate(NamedTuple):
    """An aggregate whose window frame runs from the start of the group to offset ``reach`` from the current row."""

    value: str
    fold: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    reach: int


def running_sum(value: str) -> RunningAggregate:
    """Define a cumulative sum of a non-null value, including the current row. ``running_sum("1")`` numbers the rows."""
    return RunningAggregate(
        value, F.sum, lambda local, carryover: coalesce(local + carryover, local), 0
    )


def running_max(value: str) -> RunningAggregate:
    """Define a cumulative maximum of non-null values, including the current row."""
    return RunningAggregate(value, F.max, greatest, 0)


def preceding_max(value: str) -> RunningAggregate:
    """Define a maximum over preceding rows. For a struct that starts with the sort key, this is the previous row."""
    return RunningAggregate(value, F.max, greatest, -1)


def preceding_min(value: str) -> RunningAggregate:
    """Define a minimum over preceding rows."""
    return RunningAggregate(value, F.min, least, -1)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each of ``aggregates``, grouped by ``keys``. ``order`` must be unique within a group.

    ``df`` is read more than once, so materialize it first if it is expensive to compute.
    """
    if _has_skewed_group(df, keys):
        return _aggregate_over_range_partitions(df, keys, order, aggregates)
    return _aggregate_over_groups(df, keys, order, aggregates)


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add 1-based row numbers within a few large groups, such as stores, using a single range sort.

    Ids are consecutive within a sorted partition, so one offset per group and partition converts them to
    row numbers. The offsets are broadcast, as there are no more of them than groups plus partitions.
    """
    position_cols = named_exprs(
        _slice="spark_partition_id()", _id="monotonically_increasing_id()"
    )
    sorted_df = materialize(df.orderBy(*keys, *order).select("*", *position_cols))
    offset = f"sum(count(*)) OVER (PARTITION BY {', '.join(keys)} ORDER BY _slice) - max(_id)"
    offsets = broadcast(
        sorted_df.groupBy(*keys, "_slice").agg(*named_exprs(_offset=offset))
    )
    return join_null_safe(sorted_df, offsets, [*keys, "_slice"]).select(
        *df.columns, *named_exprs(**{name: "_id + _offset"})
    )


def _has_skewed_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether a group may exceed both the configured row limit and the average shuffle partition size.

    Counting rows per hash bucket gives an upper bound on each group's size with minimal shuffle.
    """
    conf = df.sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    max_group_rows = int(conf.get(MAX_GROUP_ROWS_CONF, str(_DEFAULT_MAX_GROUP_ROWS)))
    bucket_counts = df.groupBy(
        pmod(xxhash64(*keys), lit(num_partitions * _BUCKETS_PER_TASK))
    ).count()
    max_count, total = bucket_counts.agg(F.max("count"), F.sum("count")).first()
    return total is not None and max_count > max(
        max_group_rows, total / num_partitions if max_group_rows else 0
    )


def _aggregate_over_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*most_selective_first(keys)).orderBy(*order)
    return df.withColumns(
        {
            name: agg.fold(expr(agg.value)).over(
                window.rowsBetween(Window.unboundedPreceding, agg.reach)
            )
            for name, agg in aggregates.items()
        }
    )


def _aggregate_over_range_partitions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Range boundaries are sampled, so materialize to keep the partition ids stable across reads.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_slice", spark_partition_id())
    )
    group_key = struct(*keys)
    carryover_df = _partition_carryover(
        partitioned_df.withColumn("_group", group_key), aggregates
    )
    partial_df = _aggregate_over_groups(
        partitioned_df, ["_slice", *keys], order, aggregates
    ).withColumn("_group", group_key)
    return partial_df.join(
        broadcast(carryover_df), ["_slice", "_group"], "left"
    ).select(
        *df.columns,
        *(
            agg.combine(col(name), col(f"_carried_{name}")).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def _partition_carryover(
    partitioned_df: DataFrame, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Compute the aggregate values that each group carries over from preceding partitions.

    Only a partition's first and last groups can cross its boundaries, so there are at most two rows per
    shuffle partition, which makes both broadcasts safe.
    """
    boundary_groups = partitioned_df.groupBy("_slice").agg(
        explode(array(F.min("_group"), F.max("_group"))).alias("_group")
    )
    summaries = (
        partitioned_df.join(
            broadcast(boundary_groups), ["_slice", "_group"], "left_semi"
        )
        .groupBy("_slice", "_group")
        .agg(
            *(agg.fold(expr(agg.value)).alias(name) for name, agg in aggregates.items())
        )
    )
    carryover_aggs = {
        f"_carried_{name}": agg._replace(value=name, reach=-1)
        for name, agg in aggregates.items()
    }
    return _aggregate_over_groups(
        summaries, ["_group"], ["_slice"], carryover_aggs
    ).drop(*aggregates)
