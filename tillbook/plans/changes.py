"""Change feed queries: incremental batch updates of tables and analysis of order changes."""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from tillbook.common.frames import cast_decimals_to_double
from tillbook.common.scratch import create_scratch_dir
from tillbook.functions.columns import named_exprs
from tillbook.jobs import retention
from tillbook.jobs.upkeep import (
    CurrentLines,
    CurrentOrders,
    CurrentSummary,
    OrderHistory,
)
from tillbook.operators import feed, versions
from tillbook.operators.orders import ORDER_KEY, build_order_facts
from tillbook.plans import inputs
from tillbook.sources.batches import split_into_arrival_batches


def _get_feed_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        versions.get_feed_versions(batch)
        for batch in split_into_arrival_batches(
            inputs.updates(spark, data_dir), "received_at"
        )
    ]


def _backfill(
    table: CurrentLines | CurrentSummary, spark: SparkSession, data_dir: str
) -> DataFrame:
    snapshot = versions.get_download_versions(inputs.documents(spark, data_dir))
    for batch_id, batch in enumerate([snapshot, *_get_feed_batches(spark, data_dir)]):
        table.apply(batch_id, batch)
    return cast_decimals_to_double(table.read())


def upsert_current_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into downloaded orders, applying refunds, edits and deletes without re-downloading.

    The first batch is replayed at the end to simulate at-least-once delivery; the replay is a no-op.
    """
    table = CurrentOrders(spark, output or create_scratch_dir(spark))
    table.load(0, inputs.documents(spark, data_dir))
    batches = _get_feed_batches(spark, data_dir)
    for batch_id, batch in enumerate([*batches, batches[0]], start=1):
        table.apply(batch_id, batch)
    return cast_decimals_to_double(
        build_order_facts(table.read()).select(
            *ORDER_KEY,
            *named_exprs(
                origin="if(version.from_feed, 'feed', 'download')",
                version_at="version.at",
            ),
            *("financial_status", "currency", "is_cancelled"),
            *("gross_total", "current_total", "refund_amount", "line_count"),
        )
    )


def upsert_current_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the change feed into the order line table, replacing all lines of each changed order together."""
    table = CurrentLines(
        spark, output or create_scratch_dir(spark), inputs.period(spark)
    )
    return _backfill(table, spark, data_dir).select(
        *ORDER_KEY,
        *("line_number", "week", "currency", "line_item_id", "sku"),
        *(
            "gross_quantity",
            "refunded_quantity",
            "net_quantity",
            "estimated_net_line_sales",
        ),
    )


def incremental_weekly_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored weekly summary, updating only the store-weeks affected by each batch."""
    return _backfill(
        CurrentSummary(
            spark, output or create_scratch_dir(spark), inputs.period(spark)
        ),
        spark,
        data_dir,
    )


def order_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a history table for point-in-time lookups of each order's financial state."""
    history = OrderHistory(spark, output or create_scratch_dir(spark))
    for batch_id, batch in enumerate(
        split_into_arrival_batches(inputs.updates(spark, data_dir), "received_at", 2)
    ):
        history.apply(batch_id, batch)
    return cast_decimals_to_double(history.read())


def expire_order_versions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    horizon: datetime = datetime(2026, 3, 1),
) -> DataFrame:
    """Archive only the versions needed from ``horizon`` (local time) onward and return a retention summary."""
    zone = inputs.period(spark).zone
    archive = retention.build_archive(
        inputs.documents(spark, data_dir), inputs.updates(spark, data_dir)
    )
    path = f"{output or create_scratch_dir(spark)}/archive"
    retained = retention.expire_versions(
        archive, horizon.replace(tzinfo=horizon.tzinfo or ZoneInfo(zone)), path
    )
    return retention.summarize_retention(archive, retained, zone)


def weekly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published weeks that need restating after deduplication and later updates."""
    documents = inputs.documents(spark, data_dir)
    updates = inputs.updates(spark, data_dir)
    return cast_decimals_to_double(
        versions.compute_weekly_restatements(documents, updates, inputs.period(spark))
    )


def month_end_sales_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales as of each month end, to reproduce the figures at month-end close."""
    return cast_decimals_to_double(
        feed.compute_month_end_sales(
            inputs.updates(spark, data_dir), inputs.period(spark)
        )
    )


def snapshot_feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare snapshots with the change feed as of download time to detect lost messages and missing orders."""
    return feed.compare_snapshots_to_feed(
        inputs.documents(spark, data_dir), inputs.updates(spark, data_dir)
    )


def financial_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise financial status transitions and the time orders spend in the previous status."""
    return feed.summarise_status_transitions(inputs.updates(spark, data_dir))


def order_edit_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a line-level change log from the full order versions in the change feed."""
    return feed.detect_line_changes(inputs.updates(spark, data_dir))


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late and out-of-order messages per store, to decide how long a week must stay open."""
    return feed.profile_lateness(inputs.updates(spark, data_dir))
