"""Consolidate group sales in one currency, converting each order at the exchange rate on its creation date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.common.scratch import materialize
from tillbook.functions import dates
from tillbook.functions.columns import named_exprs, sum_columns
from tillbook.functions.values import parse_exchange_rate
from tillbook.period import DEFAULT_PERIOD, Period

GROUP_CURRENCY = "EUR"

_EUR_AMOUNT_COLUMNS = {
    "gross_sales_eur": "gross_total",
    "current_net_sales_eur": "current_total",
    "refunds_eur": "refund_amount",
}
# The widest decimal type that Spark can multiply by a rate without rounding.
_CONVERSION_DECIMAL_TYPE = "DECIMAL(23,4)"


def forward_fill_daily_rates(
    quotes: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Forward-fill the ``rate`` for each ``day`` of the period from the latest valid quote, regardless of its age.

    If a date has several quotes, the last published is used. The period bounds the result size, so the as-of lookup
    of an order's rate becomes an equi-join with a small table.
    """
    next_rate_date = "lead(rate_date) OVER (PARTITION BY currency ORDER BY rate_date)"
    first_day = dates.date_literal(period.start.date())
    last_day = dates.date_literal(period.end.date())
    return (
        quotes.select("*", *named_exprs(rate=parse_exchange_rate("eur_per_unit")))
        .filter("rate > 0")
        .groupBy("currency", "rate_date")
        .agg(*named_exprs(rate="max_by(rate, rate_id)"))
        .select(
            "*",
            *named_exprs(
                since=f"greatest(rate_date, {first_day})",
                until=f"least({next_rate_date} - 1, {last_day})",
            ),
        )
        .filter("since <= until")
        .selectExpr(
            "currency",
            "rate",
            "since",
            "explode(sequence(0, datediff(until, since))) AS days",
        )
        .selectExpr("currency", "date_add(since, days) AS day", "rate")
    )


def consolidate_sales(
    orders: DataFrame, quotes: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Aggregate weekly sales and refunds in euros per store, plus an all-store total with a null ``store``.

    Each order is rounded to four decimal places before aggregation, so store totals add up exactly. Orders without
    a rate are counted as unconverted and excluded from the amounts.
    """
    converted_amounts = {
        name: f"coalesce(sum(round(CAST({amount} AS {_CONVERSION_DECIMAL_TYPE}) * rate, 4)), 0)"
        for name, amount in _EUR_AMOUNT_COLUMNS.items()
    }
    measures = {
        "converted_orders": "count(rate)",
        "unconverted_orders": "count_if(rate IS NULL)",
        "converted_net_orders": "count_if(is_net_order AND rate IS NOT NULL)",
        **converted_amounts,
    }
    return (
        orders.selectExpr("*", "CAST(local_ts AS DATE) AS day")
        .join(
            materialize(forward_fill_daily_rates(quotes, period)),
            ["day", "currency"],
            "left",
        )
        .selectExpr(
            "* EXCEPT (rate)", f"if(currency = '{GROUP_CURRENCY}', 1.0, rate) AS rate"
        )
        .groupBy("store", "week")
        .agg(*named_exprs(**measures))
        .selectExpr("* EXCEPT (store)", "explode(array(store, NULL)) AS store")
        .groupBy("store", "week")
        .agg(*sum_columns(*measures))
    )
