"""Streaming metrics for current sales and the liveness of each store's feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from tillbook.functions import dates
from tillbook.functions.columns import named_exprs, sum_columns
from tillbook.operators.orders import ORDER_KEY, build_order_facts
from tillbook.sinks.batch_tables import KeyedTable
from tillbook.streaming.job import StreamJob


class SlidingSales(StreamJob):
    """Aggregates new order counts and gross sales over 24-hour windows that slide every six hours (UTC).

    Lateness is measured from a message's ``updated_at`` to its ``received_at``, not by a watermark, so batching
    cannot change the result. If an older message for an order arrives, the order moves to that message's windows.
    """

    def __init__(
        self, spark: SparkSession, path: str, late_after_hours: int = 48
    ) -> None:
        super().__init__(spark, path)
        self.late_after_hours = late_after_hours
        self.late = KeyedTable(
            spark, f"{path}/late_messages", ["update_id"], sorted_by="update_id"
        )
        self.orders = KeyedTable(
            spark, f"{path}/orders", ORDER_KEY, sorted_by="order_id"
        )
        self.table = KeyedTable(
            spark,
            f"{path}/windows",
            ["store", "currency", "window_start"],
            "window_start",
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        is_late = f"{dates.micros_between('updated_at', 'received_at')} > {self.late_after_hours * dates.MICROS_PER_HOUR}"
        return (
            build_order_facts(stream.filter("topic = 'created'"))
            .groupBy(
                *ORDER_KEY, *named_exprs(late_message=f"if({is_late}, update_id, NULL)")
            )
            .agg(
                *named_exprs(
                    oldest="min(struct(updated_at, update_id, received_at, currency, gross_total))"
                )
            )
            .selectExpr(*ORDER_KEY, "oldest.*", "late_message IS NOT NULL AS is_late")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        messages = self.journaled(batch_df, batch_id)
        self.late.replace(batch_id, messages.filter("is_late").drop("is_late"))
        self.orders.replace(batch_id, messages.filter("NOT is_late").drop("is_late"))
        upserted_orders = self.orders.written(batch_id)
        additions, retractions = map(
            self._by_window,
            (upserted_orders, self.orders.lookup(batch_id, upserted_orders)),
        )
        self.table.adjust(batch_id, additions, retractions, support="order_count")

    @staticmethod
    def _by_window(orders: DataFrame) -> DataFrame:
        window_start = window("updated_at", "24 hours", "6 hours")["start"].alias(
            "window_start"
        )
        windowed_df = orders.select("store", "currency", window_start, "gross_total")
        return windowed_df.groupBy("store", "currency", "window_start").agg(
            *named_exprs(order_count="count(*)", gross_sales="sum(gross_total)")
        )

    def read(self) -> DataFrame:
        return self.table.read()


class FeedSessions(StreamJob):
    """Sessionizes each store's messages, starting a new session after a gap longer than ``gap_hours``.

    The stream counts messages per time bucket of ``gap_hours``, so a bucket never spans two sessions. Buckets
    are merged into sessions on read; their number per store depends on elapsed time, not message volume.
    """

    def __init__(self, spark: SparkSession, path: str, gap_hours: int = 2) -> None:
        super().__init__(spark, path)
        self.gap_micros = gap_hours * dates.MICROS_PER_HOUR
        self.slots = KeyedTable(spark, f"{path}/slots", ["store", "slot"])

    def changes(self, stream: DataFrame) -> DataFrame:
        bucket_start = f"unix_micros(received_at) - pmod(unix_micros(received_at), {self.gap_micros})"
        return (
            stream.select("update_id", "store", "received_at")
            .dropDuplicates(["update_id"])
            .groupBy("store", *named_exprs(slot=bucket_start))
            .agg(
                *named_exprs(
                    first_at="min(received_at)",
                    last_at="max(received_at)",
                    messages="count(*)",
                )
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.slots.replace(batch_id, batch_df)

    def read(self) -> DataFrame:
        over_clause = "OVER (PARTITION BY store ORDER BY slot)"
        return (
            self.slots.read()
            .select(
                "*",
                *named_exprs(
                    silence=dates.micros_between(
                        f"lag(last_at) {over_clause}", "first_at"
                    )
                ),
            )
            .select(
                "*",
                *named_exprs(
                    session=f"count_if(silence > {self.gap_micros}) {over_clause}"
                ),
            )
            .groupBy("store", "session")
            .agg(
                *named_exprs(session_start="min(first_at)", session_end="max(last_at)"),
                *sum_columns("messages"),
                *named_exprs(
                    silence_before_seconds="min_by(silence, slot) DIV 1000000"
                ),
            )
            .drop("session")
        )
