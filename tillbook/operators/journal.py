"""Double-entry journal for orders and refunds. Debits are positive and credits are negative."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.common.frames import union_all
from tillbook.functions import dates
from tillbook.functions.columns import named_exprs, sum_columns
from tillbook.operators.orders import ORDER_KEY
from tillbook.operators.refunds import explode_refund_payments
from tillbook.period import DEFAULT_PERIOD

# A journal entry is either a sale (both indexes are null) or a single refund payment.
ENTRY_KEY = (*ORDER_KEY, "refund_index", "transaction_index")

_SALE_POSTINGS = {
    "customers": "current_total + refund_amount",
    "goods": "-subtotal_price",
    "shipping": "-shipping_amount",
    "tax": "-total_tax",
    "adjustments": "subtotal_price + shipping_amount + total_tax - current_total - refund_amount",
}
_REFUND_POSTINGS = {"refunds": "amount", "customers": "-amount"}
_PAYMENT_COLUMNS = ("refund_index", "transaction_index", "refund_id", "transaction_id")


def build_postings(orders: DataFrame, zone: str = DEFAULT_PERIOD.zone) -> DataFrame:
    """Build the non-zero postings for each order on its creation date and each refund payment on its refund date.

    A refund with an unparseable timestamp falls back to the order date. ``orders`` is scanned twice.
    """

    def unpivot_postings(
        entries: DataFrame, local_time_expr: str, amounts: dict[str, str]
    ) -> DataFrame:
        stack_args = ", ".join(
            f"'{account}', CAST({amount} AS DECIMAL(32,4))"
            for account, amount in amounts.items()
        )
        return entries.selectExpr(
            *(*ORDER_KEY, *_PAYMENT_COLUMNS, "currency"),
            f"CAST({local_time_expr} AS DATE) AS posted_on",
            f"stack({len(amounts)}, {stack_args}) AS (account, posted)",
        )

    sales = orders.selectExpr(
        "*", *(f"NULL AS {column}" for column in _PAYMENT_COLUMNS)
    )
    refund_time_expr = f"coalesce({dates.to_local_time('refunded_at', dates.timezone_literal(zone))}, local_ts)"
    postings = [
        unpivot_postings(
            explode_refund_payments(orders), refund_time_expr, _REFUND_POSTINGS
        ),
        unpivot_postings(sales, "local_ts", _SALE_POSTINGS),
    ]
    return (
        union_all(postings).filter("posted <> 0").withColumnRenamed("posted", "amount")
    )


def find_unbalanced_entries(journal: DataFrame) -> DataFrame:
    """Return the journal entries whose postings do not sum to 0."""
    return journal.groupBy(*ENTRY_KEY).agg(*sum_columns("amount")).filter("amount <> 0")


def compute_trial_balance(journal: DataFrame) -> DataFrame:
    """Compute debits, credits and closing balance per store, currency and account for each month with postings."""
    balance_window = "OVER (PARTITION BY store, currency, account ORDER BY month_start)"
    return (
        journal.groupBy(
            "store",
            "currency",
            "account",
            *named_exprs(month_start="trunc(posted_on, 'month')"),
        )
        .agg(
            *named_exprs(
                debits="sum(greatest(amount, 0))",
                credits="sum(greatest(-amount, 0))",
                change="sum(amount)",
            )
        )
        .selectExpr(
            "* EXCEPT (change)", f"sum(change) {balance_window} AS closing_balance"
        )
    )
