"""Sales trends over time and across stores.

Orders are first aggregated by time bucket. Window functions run only over those aggregates, whose row
count depends on the number of time buckets, stores and currencies rather than on order volume.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from tillbook.common.frames import densify_groups
from tillbook.functions import dates, sales
from tillbook.functions.columns import named_exprs, sum_columns
from tillbook.operators.reports import SUMMARY_MEASURES, WEEK_KEY, weekly_summary
from tillbook.period import DEFAULT_PERIOD, Period


def roll_up_sales_by_period(orders: DataFrame) -> DataFrame:
    """Roll up sales per store and currency by month, quarter, year and overall. All-store totals have a null store."""
    additive_measures = (
        "gross_orders",
        "net_orders",
        "gross_sales",
        "current_net_sales",
        "refunds",
        "net_items",
    )
    monthly_totals = orders.groupBy(
        "store",
        "currency",
        *named_exprs(month=dates.truncate_to_date("month", "local_ts")),
    ).agg(
        *named_exprs(
            **{name: SUMMARY_MEASURES[name] for name in additive_measures},
            net_order_sales="sum(if(is_net_order, current_total, 0))",
        )
    )
    periods = ", ".join(
        f"'{grain}', trunc(month, '{grain}')" for grain in ("month", "quarter", "year")
    )
    return (
        monthly_totals.selectExpr(
            "* EXCEPT (store)", "explode(array(store, NULL)) AS store"
        )
        .selectExpr(
            "*", f"stack(4, {periods}, 'all', NULL) AS (period_kind, period_start)"
        )
        .groupBy("store", "currency", "period_kind", "period_start")
        .agg(*sum_columns(*additive_measures, "net_order_sales"))
        .select(
            "*",
            *named_exprs(
                average_net_order=sales.safe_ratio("net_order_sales", "net_orders")
            ),
        )
        .drop("net_order_sales")
    )


def compute_sales_trend(
    orders: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return gap-filled weekly sales with week-over-week change, year-ago sales, four-week average and running total."""
    series_window = "PARTITION BY store, currency ORDER BY week"
    weekly_sales = weekly_summary(orders).select(*WEEK_KEY, "current_net_sales")
    return (
        densify_groups(
            weekly_sales,
            ["store", "currency"],
            "week",
            dates.period_week_starts(period),
        )
        .select(
            "*",
            *named_exprs(
                week_before=f"lag(current_net_sales) OVER ({series_window})",
                year_before=f"lag(current_net_sales, 52) OVER ({series_window})",
                four_weeks=f"sum(current_net_sales) OVER ({series_window} ROWS 3 PRECEDING)",
                to_date=f"sum(current_net_sales) OVER ({series_window})",
            ),
        )
        .select(
            *WEEK_KEY,
            "current_net_sales",
            *named_exprs(
                weekly_change="current_net_sales - week_before",
                weekly_growth=sales.safe_ratio(
                    "current_net_sales - week_before", "week_before"
                ),
                year_ago_sales="year_before",
                moving_average=f"if(week >= {dates.date_literal(period.first_week + timedelta(weeks=3))}, four_weeks / 4, NULL)",
                running_sales="to_date",
            ),
        )
    )


def rank_stores(orders: DataFrame) -> DataFrame:
    """Return each store's sales rank and share per week and currency, and its rank exactly one week earlier."""
    week_window = "PARTITION BY week, currency"
    previous_week_window = "PARTITION BY store, currency ORDER BY unix_date(week) RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"
    return (
        weekly_summary(orders)
        .select(
            *WEEK_KEY,
            "current_net_sales",
            *named_exprs(
                sales_rank=f"rank() OVER ({week_window} ORDER BY current_net_sales DESC)",
                sales_share=sales.safe_ratio(
                    "current_net_sales", f"sum(current_net_sales) OVER ({week_window})"
                ),
            ),
        )
        .select(
            "*",
            *named_exprs(
                previous_rank=f"max(sales_rank) OVER ({previous_week_window})"
            ),
        )
    )


def with_store_local_time(
    orders: DataFrame, stores: DataFrame, fallback_zone: str
) -> DataFrame:
    """Add ``store_ts``: the creation time in the store's time zone, or in ``fallback_zone`` if that is unknown."""
    store_zones = stores.filter(dates.is_valid_timezone("time_zone")).select(
        "store", "time_zone"
    )
    store_ts = dates.to_local_time(
        "created_ts", f"coalesce(time_zone, {dates.timezone_literal(fallback_zone)})"
    )
    return orders.join(store_zones, "store", "left").select(
        "*", *named_exprs(store_ts=store_ts)
    )


def compute_timezone_week_shift(
    orders: DataFrame, stores: DataFrame, zone: str = DEFAULT_PERIOD.zone
) -> DataFrame:
    """Aggregate documents and sales by reporting week and store-local week, and count documents that change week."""
    return (
        with_store_local_time(orders, stores, zone)
        .groupBy(
            "store",
            "currency",
            *named_exprs(
                report_week="week", own_week=dates.truncate_to_date("week", "store_ts")
            ),
        )
        .agg(*named_exprs(documents="count(*)", sales="sum(current_total)"))
        .selectExpr(
            "*", "stack(2, report_week, false, own_week, true) AS (week, is_own)"
        )
        .groupBy(*WEEK_KEY)
        .agg(
            *named_exprs(
                paris_documents="sum(if(is_own, 0, documents))",
                local_documents="sum(if(is_own, documents, 0))",
                moved_out="sum(if(week = own_week, 0, documents))",
                moved_in="sum(if(week = report_week, 0, documents))",
                paris_sales="sum(if(is_own, 0, sales))",
                local_sales="sum(if(is_own, sales, 0))",
            )
        )
    )


def build_hourly_profile(
    orders: DataFrame, stores: DataFrame, zone: str = DEFAULT_PERIOD.zone
) -> DataFrame:
    """Aggregate each store's orders for all 168 hours of the week, in store-local time."""
    hourly_totals = (
        with_store_local_time(orders, stores, zone)
        .groupBy(
            "store",
            *named_exprs(hour_of_week="weekday(store_ts) * 24 + hour(store_ts)"),
        )
        .agg(
            *named_exprs(
                documents="count(*)",
                net_orders="count_if(is_net_order)",
                gross_items="sum(gross_items)",
            )
        )
    )
    return densify_groups(
        hourly_totals, ["store"], "hour_of_week", "sequence(0, 7 * 24 - 1)"
    ).selectExpr(
        "store",
        "int(hour_of_week DIV 24 + 1) AS iso_weekday",
        "hour_of_week % 24 AS local_hour",
        *("documents", "net_orders", "gross_items"),
        "documents / sum(documents) OVER (PARTITION BY store) AS document_share",
    )


def count_weekly_net_orders(orders: DataFrame) -> DataFrame:
    """Count net orders across all currencies for each store and week with at least one document."""
    return weekly_summary(orders, ["store", "week"]).select(
        "store", "week", "net_orders"
    )


def detect_order_anomalies(
    orders: DataFrame,
    period: Period = DEFAULT_PERIOD,
    lookback_weeks: int = 8,
    threshold: float = 5,
) -> DataFrame:
    """Score each week's net orders against the trailing median, in median absolute deviations, and flag anomalies."""

    def median_expr(values: str) -> str:
        return f"(sort_array({values})[{(lookback_weeks - 1) // 2}] + sort_array({values})[{lookback_weeks // 2}]) / 2"

    lookback_window = f"PARTITION BY store ORDER BY week ROWS BETWEEN {lookback_weeks} PRECEDING AND 1 PRECEDING"
    return (
        densify_groups(
            count_weekly_net_orders(orders),
            ["store"],
            "week",
            dates.period_week_starts(period),
        )
        .select(
            "*",
            *named_exprs(history=f"collect_list(net_orders) OVER ({lookback_window})"),
        )
        .filter(f"size(history) = {lookback_weeks}")
        .select("*", *named_exprs(baseline=median_expr("history")))
        .select(
            "*",
            *named_exprs(
                spread=median_expr("transform(history, value -> abs(value - baseline))")
            ),
        )
        .select(
            "*", *named_exprs(score="(net_orders - baseline) / greatest(spread, 1)")
        )
        .select("*", *named_exprs(is_anomaly=f"abs(score) > {threshold}"))
        .drop("history")
    )
