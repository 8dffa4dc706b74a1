"""Tables maintained incrementally from the change feed, without a full reload.

Each class exposes ``read()`` and ``apply(batch_id, df)``, which a scheduler or stream must call with
increasing batch IDs. Results do not depend on how versions are batched, ordered or duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillbook.common.scratch import scratch_scope
from tillbook.operators import feed, reports
from tillbook.operators.lines import explode_order_lines
from tillbook.operators.orders import ORDER_KEY
from tillbook.operators.versions import get_download_versions, build_version_facts
from tillbook.period import DEFAULT_PERIOD, Period
from tillbook.schemas import REPORTS
from tillbook.sinks.batch_tables import AppendTable, KeyedTable


def _needs_batch(batch_id: int, source: AppendTable, derived: AppendTable) -> bool:
    """Return whether the batch is still unapplied. A batch written only to ``source`` must be retried first."""
    last_completed = derived.last_batch()
    if last_completed < (last_started := source.last_batch()) < batch_id:
        raise RuntimeError(
            f"batch {last_started} was left unfinished; apply it again before batch {batch_id}"
        )
    return last_completed < batch_id


class CurrentOrders:
    """The latest full document for each order. Deleted orders are kept as tombstones and filtered out on read."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark, f"{path}/documents", ["store", "id"], sorted_by="id"
        )
        self.without_id = AppendTable(spark, f"{path}/without_id")

    def load(self, batch_id: int, documents: DataFrame) -> None:
        """Upsert downloaded documents. Those with a null ID can never be updated and are stored separately."""
        self.without_id.append(batch_id, documents.filter("id IS NULL"))
        self.apply(batch_id, get_download_versions(documents))

    @scratch_scope()
    def apply(self, batch_id: int, versions: DataFrame) -> None:
        """Upsert and delete orders using rows from ``get_download_versions`` or ``get_feed_versions``."""
        self.table.replace(batch_id, self.table.newer(batch_id, versions))

    def read(self) -> DataFrame:
        return self.table.read().filter("NOT is_deleted").drop("is_deleted")


class CurrentLines:
    """The line audit for the latest version of each order. An order's lines are always replaced together.

    An order with no reportable lines keeps one hidden placeholder row to track its version.
    """

    def __init__(
        self, spark: SparkSession, path: str, period: Period = DEFAULT_PERIOD
    ) -> None:
        self.table = KeyedTable(spark, f"{path}/lines", ORDER_KEY, sorted_by="order_id")
        self.period = period

    @scratch_scope()
    def apply(self, batch_id: int, versions: DataFrame) -> None:
        """Replace the lines of each order that has a newer version in ``versions``."""
        newer_versions = self.table.newer(
            batch_id, versions.withColumnRenamed("id", "order_id")
        )
        orders = build_version_facts(
            newer_versions.withColumnRenamed("order_id", "id"), self.period
        )
        masked_orders = orders.withColumn(
            "line_quantities", expr("if(counts, line_quantities, NULL)")
        )
        lines = explode_order_lines(masked_orders, keep_empty=True).selectExpr(
            "version", "line_number", *REPORTS["line_audit"]
        )
        self.table.replace(batch_id, lines)

    def changes(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Return the lines added and the lines removed by a batch."""
        written_df = self.table.written(batch_id)
        return self._shown(written_df), self._shown(
            self.table.lookup(batch_id, written_df)
        )

    def read(self) -> DataFrame:
        return self._shown(self.table.read())

    @staticmethod
    def _shown(df: DataFrame) -> DataFrame:
        return df.filter("line_number IS NOT NULL").drop("version")


class CurrentSkuDetail:
    """The weekly SKU detail, aggregated from the current order lines.

    An order is counted at most once per row, so even the distinct order count can be maintained
    incrementally by adding a batch's inserts and subtracting its removals.
    """

    def __init__(
        self, spark: SparkSession, path: str, period: Period = DEFAULT_PERIOD
    ) -> None:
        self.lines = CurrentLines(spark, path, period)
        self.table = KeyedTable(
            spark, f"{path}/sku_weekly_detail", reports.SKU_WEEK_KEY, sorted_by="week"
        )

    def apply(self, batch_id: int, versions: DataFrame) -> None:
        """Update the order lines, then the affected SKU detail rows."""
        if not _needs_batch(batch_id, self.lines.table, self.table):
            return
        self.lines.apply(batch_id, versions)
        additions, retractions = map(
            reports.sku_weekly_detail, self.lines.changes(batch_id)
        )
        self.table.adjust(
            batch_id, additions, retractions, support="order_count_containing_sku"
        )

    def read(self) -> DataFrame:
        return self.table.read()


class CurrentSummary:
    """The weekly summary of the current orders. A batch rewrites only the weeks that its orders leave or enter."""

    _FIGURES = (
        *("week", "currency", "gross_total", "current_total", "refund_amount"),
        *("is_net_order", "is_cancelled", "is_fully_refunded", "is_zero_current_total"),
        *("gross_items", "refunded_items", "net_items"),
    )

    def __init__(
        self, spark: SparkSession, path: str, period: Period = DEFAULT_PERIOD
    ) -> None:
        self.orders = KeyedTable(
            spark, f"{path}/order_figures", ORDER_KEY, sorted_by="order_id"
        )
        self.table = KeyedTable(
            spark, f"{path}/weekly_summary", reports.WEEK_KEY, sorted_by="week"
        )
        self.period = period

    @scratch_scope()
    def apply(self, batch_id: int, versions: DataFrame) -> None:
        """Add the metrics of newer order versions and retract those of the versions they supersede."""
        if not _needs_batch(batch_id, self.orders, self.table):
            return
        metrics = build_version_facts(versions, self.period).selectExpr(
            *ORDER_KEY, "version", "counts", *self._FIGURES
        )
        self.orders.replace(batch_id, self.orders.newer(batch_id, metrics))
        written_df = self.orders.written(batch_id)
        additions, retractions = (
            reports.weekly_summary(orders.filter("counts"))
            for orders in (written_df, self.orders.lookup(batch_id, written_df))
        )
        self.table.adjust(batch_id, additions, retractions, support="gross_orders")

    def read(self) -> DataFrame:
        return self.table.read()


class OrderHistory:
    """The financial state history of each order, stored as validity periods (SCD Type 2).

    A late-arriving message can split any period, so the state of every version is logged, and the
    orders affected by a batch are rebuilt from their log entries.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.states = AppendTable(spark, f"{path}/states", sorted_by="order_id")
        self.table = KeyedTable(
            spark, f"{path}/periods", ORDER_KEY, sorted_by="order_id"
        )

    @scratch_scope()
    def apply(self, batch_id: int, updates: DataFrame) -> None:
        """Apply a batch of change feed messages."""
        if not _needs_batch(batch_id, self.states, self.table):
            return
        self.states.append(batch_id, feed.extract_version_states(updates))
        affected_states = self.states.matching(self.states.written(batch_id), ORDER_KEY)
        self.table.replace(batch_id, feed.build_state_periods(affected_states))

    def read(self) -> DataFrame:
        return self.table.read()
