"""Backfills for the streaming jobs. Each replays a stored table as a stream, restarting the query between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.common.frames import cast_decimals_to_double
from tillbook.common.scratch import create_scratch_dir
from tillbook.plans import inputs
from tillbook.streaming.activity import FeedSessions, SlidingSales
from tillbook.streaming.alerts import QuickCancellations, UnpaidOrders
from tillbook.streaming.job import StreamJob
from tillbook.streaming.orders import LiveOrders, RefundLedger
from tillbook.streaming.reports import LiveReconciliation, LiveSkuDetail, PageIngest


def _replay(
    job_cls: type[StreamJob],
    df: DataFrame,
    arrival_col: str,
    output: str | None,
    *job_args: object,
) -> DataFrame:
    spark = df.sparkSession
    return cast_decimals_to_double(
        job_cls(spark, output or create_scratch_dir(spark), *job_args).replay(
            df, arrival_col
        )
    )


def stream_page_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest pages into the two audit tables as they land, and return the tables' weekly control totals."""
    return _replay(
        PageIngest,
        inputs.responses(spark, data_dir),
        "fetched_at",
        output,
        inputs.period(spark),
    )


def stream_weekly_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the weekly summary and its reconciliation as documents arrive."""
    return _replay(
        LiveReconciliation,
        inputs.documents(spark, data_dir),
        "fetched_at",
        output,
        inputs.period(spark),
    )


def stream_current_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table with the latest state of each order."""
    return _replay(LiveOrders, inputs.updates(spark, data_dir), "received_at", output)


def stream_sku_weekly_detail(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the weekly SKU metrics, retracting the contributions of superseded order versions."""
    return _replay(
        LiveSkuDetail,
        inputs.updates(spark, data_dir),
        "received_at",
        output,
        inputs.period(spark),
    )


def stream_refund_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Record each refund payment exactly once, deduplicating it across later versions of its order."""
    return _replay(RefundLedger, inputs.updates(spark, data_dir), "received_at", output)


def stream_sliding_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate sales over 24-hour windows that slide every six hours, excluding messages that arrive too late."""
    return _replay(SlidingSales, inputs.updates(spark, data_dir), "received_at", output)


def stream_quick_cancellations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match new orders with cancellations that follow within a day, so that fulfilment can be stopped."""
    return _replay(
        QuickCancellations, inputs.updates(spark, data_dir), "received_at", output
    )


def stream_unpaid_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for each order that is still unpaid after 72 hours."""
    return _replay(UnpaidOrders, inputs.updates(spark, data_dir), "received_at", output)


def stream_feed_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each store's feed activity to help detect gaps and outages."""
    return _replay(FeedSessions, inputs.updates(spark, data_dir), "received_at", output)
