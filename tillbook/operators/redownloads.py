"""Creation time windows to backfill for orders missing from both the downloads and the change feed.

Order numbers increase over time, so a missing order was created between the nearest known orders on either side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.common.frames import union_all
from tillbook.common.running import (
    preceding_max,
    running_max,
    running_sum,
    with_running_aggregates,
)
from tillbook.common.scratch import materialize
from tillbook.functions.columns import named_exprs, sum_columns
from tillbook.functions.values import parse_timestamp, parse_order_number


def get_known_order_numbers(*sources: DataFrame) -> DataFrame:
    """Return each store's order numbers with their earliest valid creation timestamp across all sources."""
    return (
        union_all(df.select("store", "name", "created_at") for df in sources)
        .groupBy("store", *named_exprs(number=parse_order_number("name")))
        .agg(*named_exprs(created_ts=f"min({parse_timestamp('created_at')})"))
        .filter("number IS NOT NULL AND created_ts IS NOT NULL")
    )


def find_gap_intervals(order_numbers: DataFrame) -> DataFrame:
    """Return each range of missing order numbers, bounded by the creation timestamps of the adjacent known numbers."""
    return (
        with_running_aggregates(
            order_numbers,
            ["store"],
            ["number"],
            below=preceding_max("struct(number, created_ts)"),
        )
        .filter("number > below.number + 1")
        .selectExpr(
            "store",
            "below.number + 1 AS first_missing",
            "number - below.number - 1 AS missing_orders",
            "below.created_ts AS created_at_min",
            "created_ts AS created_at_max",
        )
    )


def merge_gaps_into_windows(gaps: DataFrame, order_numbers: DataFrame) -> DataFrame:
    """Merge overlapping or touching gaps into windows and count the known orders that each would download again.

    Gaps must not end before they start. A single sweep-line pass per store counts the open gaps, which
    avoids a range join between orders and windows.
    """
    count_columns = ("opens", "closes", "missing_orders", "known_orders")
    gap_boundaries = gaps.selectExpr(
        "store",
        "stack(2, created_at_min, 1, 0, missing_orders, 0, created_at_max, 0, 1, 0L, 0)",
    )
    events = gap_boundaries.union(
        order_numbers.selectExpr("store", "created_ts", "0", "0", "0L", "1")
    ).toDF("store", "at", *count_columns)
    event_counts = materialize(
        events.groupBy("store", "at").agg(*sum_columns(*count_columns))
    )
    events_in_gaps = materialize(
        with_running_aggregates(
            event_counts, ["store"], ["at"], still_open=running_sum("opens - closes")
        )
        .filter("still_open + closes > 0")
        .select("*", *named_exprs(is_first="still_open + closes = opens"))
    )
    return (
        with_running_aggregates(
            events_in_gaps,
            ["store"],
            ["at"],
            created_at_min=running_max("if(is_first, at, NULL)"),
        )
        .groupBy("store", "created_at_min")
        .agg(
            *named_exprs(created_at_max="max(at)"),
            *sum_columns("missing_orders", "known_orders"),
        )
    )
