"""Live order and refund payment tables built from the change feed.

Each job takes the min or max of a struct whose leading fields are the version. This is unaffected by arrival
order or duplicates, and allows partial aggregation before the shuffle however many messages an order has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.columns import named_exprs
from tillbook.operators.orders import ORDER_KEY, build_order_facts
from tillbook.operators.refunds import explode_refund_payments
from tillbook.sinks.batch_tables import KeyedTable
from tillbook.streaming.job import StreamJob


class LiveOrders(StreamJob):
    """Maintains each order's latest state. Tombstones stay in the stream state, so older messages cannot undo deletes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.table = KeyedTable(
            spark, f"{path}/orders", ORDER_KEY, sorted_by="order_id"
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        state_cols = (
            "topic",
            "financial_status",
            "currency",
            "is_net_order",
            "current_total",
            "refund_amount",
        )
        return (
            build_order_facts(stream)
            .groupBy(*ORDER_KEY)
            .agg(
                *named_exprs(
                    newest=f"max(struct(updated_at, update_id, {', '.join(state_cols)}))"
                )
            )
            .selectExpr(
                *ORDER_KEY,
                *(
                    f"newest.{column}"
                    for column in ("update_id", "updated_at", *state_cols)
                ),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.replace(batch_id, batch_df, delete_where="topic = 'deleted'")

    def read(self) -> DataFrame:
        return self.table.read()


class RefundLedger(StreamJob):
    """Records each successful refund payment once, from the earliest version that shows it as successful.

    A payment without an ID cannot be deduplicated across versions, so each occurrence in a message
    is written to ``without_id`` instead.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.table = KeyedTable(
            spark,
            f"{path}/ledger",
            [*ORDER_KEY, "transaction_id"],
            sorted_by="order_id",
        )
        self.without_id = KeyedTable(
            spark,
            f"{path}/without_id",
            ["update_id", "refund_index", "transaction_index"],
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        fallback_key = "update_id, refund_index, transaction_index"
        return (
            explode_refund_payments(build_order_facts(stream))
            .select(
                "*",
                *named_exprs(
                    mention=f"if(transaction_id IS NULL, struct({fallback_key}), NULL)"
                ),
            )
            .groupBy(*ORDER_KEY, "transaction_id", "mention")
            .agg(
                *named_exprs(
                    oldest=f"min(struct(updated_at AS booked_at, {fallback_key}, refund_id, currency, amount))"
                )
            )
            .select(*ORDER_KEY, "transaction_id", "oldest.*")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        ledger_cols = (*self.table.keys, "refund_id", "booked_at", "currency", "amount")
        payments = self.journaled(batch_df, batch_id)
        self.table.replace(
            batch_id, payments.filter("transaction_id IS NOT NULL").select(*ledger_cols)
        )
        self.without_id.replace(
            batch_id, payments.filter("transaction_id IS NULL").drop("transaction_id")
        )

    def read(self) -> DataFrame:
        return self.table.read()
