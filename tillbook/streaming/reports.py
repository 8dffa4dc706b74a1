"""Streaming jobs that incrementally maintain the standard reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.common.actions import run_concurrently
from tillbook.functions.columns import named_exprs, sum_columns
from tillbook.jobs.upkeep import CurrentSkuDetail
from tillbook.operators import reports
from tillbook.operators.lines import explode_order_lines
from tillbook.operators.orders import reported_orders
from tillbook.operators.quality import invalid_documents
from tillbook.operators.versions import get_feed_versions
from tillbook.period import DEFAULT_PERIOD, Period
from tillbook.sinks.batch_tables import AppendTable, KeyedTable
from tillbook.sources.pages import (
    split_page_content,
    filter_page_responses,
    explode_pages,
)
from tillbook.streaming.job import StreamJob


class PageIngest(StreamJob):
    """Ingests incoming responses into the order and line audit tables, processing each exactly once."""

    def __init__(
        self, spark: SparkSession, path: str, period: Period = DEFAULT_PERIOD
    ) -> None:
        super().__init__(spark, path)
        self.period = period
        self.orders = AppendTable(spark, f"{path}/order_audit")
        self.lines = AppendTable(spark, f"{path}/line_audit")
        self.corrupt_pages = AppendTable(spark, f"{path}/corrupt_pages")
        self.invalid_documents = AppendTable(spark, f"{path}/invalid_documents")

    def changes(self, stream: DataFrame) -> DataFrame:
        return (
            filter_page_responses(stream)
            .select("store", "response_id", "fetched_at", "body")
            .dropDuplicates(["response_id"])
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        content = split_page_content(self.journaled(explode_pages(batch_df), batch_id))
        orders = reported_orders(content.documents, self.period)
        rows_by_table = {
            self.corrupt_pages: content.corrupt_pages,
            self.invalid_documents: invalid_documents(content.documents),
            self.orders: reports.order_audit(orders),
            self.lines: reports.line_audit(explode_order_lines(orders)),
        }
        run_concurrently(
            self.spark,
            [
                partial(table.append, batch_id, df)
                for table, df in rows_by_table.items()
            ],
        )

    def read(self) -> DataFrame:
        """Return control totals for both audit tables by store, week and currency."""
        order_totals = named_exprs(
            order_rows="count(*)",
            current_net_sales="sum(current_total)",
            refunds="sum(refund_amount)",
        )
        line_totals = [
            *named_exprs(line_rows="count(*)"),
            *sum_columns("estimated_net_line_sales"),
        ]
        return reports.join_line_totals(
            self.orders.read().groupBy(*reports.WEEK_KEY).agg(*order_totals),
            self.lines.read().groupBy(*reports.WEEK_KEY).agg(*line_totals),
        )


class LiveReconciliation(StreamJob):
    """Maintains the weekly summary and its reconciliation from incoming documents. State is one row per store week."""

    def __init__(
        self, spark: SparkSession, path: str, period: Period = DEFAULT_PERIOD
    ) -> None:
        super().__init__(spark, path)
        self.period = period
        self.table = KeyedTable(spark, f"{path}/reconciliation", reports.WEEK_KEY)

    def changes(self, stream: DataFrame) -> DataFrame:
        return reports.compute_reconciliation_metrics(
            reported_orders(stream, self.period)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.replace(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.table.read()


class LiveSkuDetail(StreamJob):
    """Maintains the weekly SKU detail from the change feed. A new version retracts the previous one's contribution."""

    def __init__(
        self, spark: SparkSession, path: str, period: Period = DEFAULT_PERIOD
    ) -> None:
        super().__init__(spark, path)
        self.detail = CurrentSkuDetail(spark, path, period)

    def changes(self, stream: DataFrame) -> DataFrame:
        return get_feed_versions(stream)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.detail.apply(batch_id, batch_df)

    def tables(self) -> list[AppendTable]:
        return [self.detail.lines.table, self.detail.table]

    def read(self) -> DataFrame:
        return self.detail.read()
