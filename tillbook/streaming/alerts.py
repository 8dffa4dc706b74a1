"""Order alerts derived from the change feed. A late message can retract an alert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.common.frames import first_per_group, union_all
from tillbook.common.scratch import materialize
from tillbook.functions import dates
from tillbook.functions.columns import named_exprs
from tillbook.operators.feed import VERSION_ORDER, newest_first
from tillbook.operators.orders import ORDER_KEY, build_order_facts
from tillbook.sinks.batch_tables import AppendTable, KeyedTable
from tillbook.streaming.job import StreamJob

AWAITING_PAYMENT_STATUSES = ("pending", "authorized", "partially_paid")
_MIN_TIMESTAMP_MICROS = -(2**55)


class QuickCancellations(StreamJob):
    """Detects orders cancelled within ``within_hours`` of being placed, regardless of message arrival order."""

    def __init__(self, spark: SparkSession, path: str, within_hours: int = 24) -> None:
        super().__init__(spark, path)
        self.within_hours = within_hours
        self.table = KeyedTable(
            spark, f"{path}/matches", ORDER_KEY, sorted_by="order_id"
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        earliest_event_aggs = named_exprs(
            placed="min(if(topic = 'created', struct(updated_at, update_id, currency, gross_total), NULL))",
            withdrawn_at="min(if(topic = 'cancelled', updated_at, NULL))",
        )
        return (
            build_order_facts(stream.filter("topic IN ('created', 'cancelled')"))
            .groupBy(*ORDER_KEY)
            .agg(*earliest_event_aggs)
            .filter("placed IS NOT NULL AND withdrawn_at IS NOT NULL")
            .selectExpr(
                *ORDER_KEY,
                "placed.updated_at AS placed_at",
                "withdrawn_at",
                f"{dates.seconds_between('placed.updated_at', 'withdrawn_at')} AS seconds_to_cancel",
                "placed.currency",
                "placed.gross_total",
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        elapsed = dates.micros_between("placed_at", "withdrawn_at")
        self.table.replace(
            batch_id,
            batch_df,
            f"{elapsed} NOT BETWEEN 0 AND {self.within_hours * dates.MICROS_PER_HOUR}",
        )

    def read(self) -> DataFrame:
        return self.table.read()


class UnpaidOrders(StreamJob):
    """Detects orders still awaiting payment ``after_hours`` after their earliest version.

    Deadlines are checked against event time: the maximum ``updated_at`` seen so far. ``watch`` lists, by
    deadline, the orders that will be overdue unless an update arrives. Each batch re-evaluates orders whose
    deadline has just passed and orders with new messages. A late first message moves a deadline earlier, so
    the few columns that determine an alert are logged for every version.
    """

    def __init__(self, spark: SparkSession, path: str, after_hours: int = 72) -> None:
        super().__init__(spark, path)
        self.after_hours = after_hours
        self.versions = AppendTable(spark, f"{path}/versions", sorted_by="order_id")
        self.watch = AppendTable(spark, f"{path}/watch", sorted_by="deadline")
        self.alerts = KeyedTable(
            spark, f"{path}/alerts", ORDER_KEY, sorted_by="order_id"
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        is_unpaid = f"(topic <> 'deleted' AND NOT is_cancelled AND financial_status IN {AWAITING_PAYMENT_STATUSES}) IS TRUE"
        return build_order_facts(stream).select(
            *ORDER_KEY,
            *VERSION_ORDER,
            "financial_status",
            "currency",
            "gross_total",
            *named_exprs(is_unpaid=is_unpaid),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.versions.append(batch_id, batch_df)
        new_versions = self.versions.written(batch_id)
        previous_feed_time = self.alerts.notes(batch_id).get(
            "feed_time", _MIN_TIMESTAMP_MICROS
        )
        feed_time = new_versions.selectExpr(
            f"greatest(unix_micros(max(updated_at)), {previous_feed_time}L)"
        ).first()[0]
        affected_keys = new_versions.select(*ORDER_KEY)
        if self.watch.has(0):
            due_orders = self.watch.between(
                f"timestamp_micros({previous_feed_time + 1}L)",
                f"timestamp_micros({feed_time}L)",
            )
            affected_keys = union_all([affected_keys, due_orders.select(*ORDER_KEY)])
        states = materialize(
            self._at_deadline(
                materialize(self.versions.matching(affected_keys, ORDER_KEY))
            )
        )
        is_not_yet_due = f"deadline > timestamp_micros({feed_time}L)"
        self.watch.append(
            batch_id,
            states.filter(f"is_unpaid AND {is_not_yet_due}").select(
                *ORDER_KEY, "deadline"
            ),
        )
        self.alerts.replace(
            batch_id, states, f"NOT is_unpaid OR {is_not_yet_due}", feed_time=feed_time
        )

    def _at_deadline(self, versions: DataFrame) -> DataFrame:
        deadline = f"timestamp_micros(unix_micros(min(updated_at)) + {self.after_hours * dates.MICROS_PER_HOUR})"
        deadlines = versions.groupBy(*ORDER_KEY).agg(*named_exprs(deadline=deadline))
        eligible_versions = versions.join(
            materialize(deadlines), list(ORDER_KEY)
        ).filter("updated_at <= deadline")
        return first_per_group(eligible_versions, ORDER_KEY, newest_first())

    def read(self) -> DataFrame:
        return self.alerts.read().select(
            *ORDER_KEY, "deadline", "financial_status", "currency", "gross_total"
        )
