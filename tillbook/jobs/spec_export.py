"""Build weekly summaries for multiple export specs in one pass, each with its own store, time zone and date range."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tillbook.common.frames import keep_where
from tillbook.common.scratch import write_table
from tillbook.functions import dates
from tillbook.functions.columns import named_exprs
from tillbook.operators.orders import get_valid_orders
from tillbook.operators.reports import WEEK_KEY, weekly_summary

logger = logging.getLogger(__name__)


def validate_specs(specs: DataFrame) -> DataFrame:
    """Add a ``problem`` column with each spec's validation error, or null if it is valid."""
    error_expr = f"""CASE
        WHEN NOT {dates.is_valid_timezone("time_zone")} THEN 'unknown_zone'
        WHEN end_local < start_local THEN 'reversed_range'
    END"""
    return specs.select("*", *named_exprs(problem=error_expr))


def summaries_by_spec(documents: DataFrame, specs: DataFrame) -> DataFrame:
    """Build the weekly summary for each valid spec. A document counts toward every spec it matches."""
    matched_orders = (
        get_valid_orders(documents)
        .drop("local_ts", "week")
        .join(validate_specs(specs).filter("problem IS NULL"), "store")
        .select(
            "*", *named_exprs(local_ts=dates.to_local_time("created_ts", "time_zone"))
        )
        .transform(keep_where, "local_ts BETWEEN start_local AND end_local")
        .select("*", *named_exprs(week=dates.truncate_to_date("week", "local_ts")))
    )
    return weekly_summary(matched_orders, ["export_id", *WEEK_KEY])


def export_by_spec(documents: DataFrame, specs: DataFrame, path: str) -> DataFrame:
    """Write ``summaries/export_id=<id>/`` and ``rejected_specs`` under a new path, and read the summaries back."""
    rejected_count = write_table(
        validate_specs(specs).filter("problem IS NOT NULL"), f"{path}/rejected_specs"
    ).count()
    if rejected_count:
        logger.warning(
            "%d export specs have an unknown zone or a reversed range: %s/rejected_specs",
            rejected_count,
            path,
        )
    summaries = summaries_by_spec(documents, specs)
    summaries.orderBy("export_id", "week", "currency").write.partitionBy(
        "export_id"
    ).parquet(f"{path}/summaries")
    return (
        documents.sparkSession.read.schema(summaries.schema)
        .parquet(f"{path}/summaries")
        .select(summaries.columns)
    )
