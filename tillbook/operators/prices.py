"""Analysis of order line prices and discounts, and their effect on sales."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.common.frames import join_null_safe
from tillbook.common.scratch import materialize
from tillbook.functions import dates, sales
from tillbook.functions.columns import named_exprs, sum_columns
from tillbook.operators.reports import WEEK_KEY
from tillbook.period import DEFAULT_PERIOD, Period

SERIES_KEY = ("store", "currency", "sku")
DISCOUNT_BAND_PERCENTS = (10, 25, 50, 100)


def summarise_discount_bands(lines: DataFrame) -> DataFrame:
    """Aggregate line counts, units and sales by store, currency and discount band."""
    when_clauses = " ".join(
        f"WHEN 100 * line_discount <= {percent} * gross_line_sales THEN 'up_to_{percent}'"
        for percent in DISCOUNT_BAND_PERCENTS
    )
    band_expr = f"""CASE
        WHEN gross_line_sales <= 0 THEN 'no_value'
        WHEN line_discount <= 0 THEN 'none'
        {when_clauses}
        ELSE 'over_{DISCOUNT_BAND_PERCENTS[-1]}'
    END"""
    return lines.groupBy("store", "currency", *named_exprs(band=band_expr)).agg(
        *named_exprs(line_count="count(*)"),
        *sum_columns(
            "gross_quantity",
            "refunded_quantity",
            "gross_line_sales",
            "line_discount",
            "estimated_net_line_sales",
        ),
    )


def build_price_volume_bridge(
    lines: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Decompose the month-over-month change in line sales exactly into volume, price, new SKU and lost SKU effects."""
    month_over_month = (
        lines.filter("gross_quantity > 0")
        .groupBy(
            *SERIES_KEY, *named_exprs(month=dates.truncate_to_date("month", "local_ts"))
        )
        .agg(*sum_columns("gross_quantity", "discounted_line_sales"))
        .selectExpr(
            "*",
            "stack(2, month, false, add_months(month, 1), true) AS (month_start, is_before)",
        )
        .filter(
            f"month_start > {dates.date_literal(period.first_month)} AND month_start <= {dates.date_literal(period.last_month)}"
        )
        .groupBy(*SERIES_KEY, "month_start")
        .agg(
            *named_exprs(
                units="sum(if(is_before, 0, gross_quantity))",
                sales="sum(if(is_before, 0, discounted_line_sales))",
                units_before="sum(if(is_before, gross_quantity, 0))",
                sales_before="sum(if(is_before, discounted_line_sales, 0))",
            )
        )
    )
    sales_at_previous_price = sales.prorate("sales_before", "units", "units_before")
    return (
        month_over_month.select(
            "*",
            *named_exprs(
                at_old_price=sales_at_previous_price,
                in_both="units > 0 AND units_before > 0",
            ),
        )
        .groupBy("store", "currency", "month_start")
        .agg(
            *named_exprs(
                previous_sales="sum(sales_before)",
                month_sales="sum(sales)",
                volume_effect="sum(if(in_both, at_old_price - sales_before, 0))",
                price_effect="sum(if(in_both, sales - at_old_price, 0))",
                new_effect="sum(if(units_before = 0, sales, 0))",
                lost_effect="sum(if(units = 0, -sales_before, 0))",
            )
        )
    )


def compute_weekly_prices(lines: DataFrame) -> DataFrame:
    """Compute the most frequent line price and the units sold per SKU series and week.

    Only lines with a positive price are included. Ties resolve to the lowest price.
    """
    return (
        lines.filter("sku <> ''")
        .groupBy(*SERIES_KEY, "week", "unit_price")
        .agg(*named_exprs(line_count="count(*)"), *sum_columns("gross_quantity"))
        .filter("unit_price > 0")
        .groupBy(*SERIES_KEY, "week")
        .agg(
            *named_exprs(unit_price="min(struct(-line_count, unit_price)).unit_price"),
            *sum_columns("gross_quantity"),
        )
    )


def build_price_periods(lines: DataFrame) -> DataFrame:
    """Group each SKU's consecutive selling weeks at the same price into periods. Weeks without sales do not end a period."""
    series_window = "OVER (PARTITION BY store, currency, sku ORDER BY week)"
    return (
        compute_weekly_prices(lines)
        .select("*", *named_exprs(price_before=f"lag(unit_price) {series_window}"))
        .select(
            "*",
            *named_exprs(run=f"count_if(unit_price <> price_before) {series_window}"),
        )
        .groupBy(*SERIES_KEY, "run")
        .agg(
            *named_exprs(
                first_week="min(week)",
                last_week="max(week)",
                unit_price="min(unit_price)",
                previous_price="min_by(price_before, week)",
                gross_quantity="sum(gross_quantity)",
            )
        )
        .drop("run")
    )


def estimate_price_elasticity(
    lines: DataFrame, min_weeks: int = 4, min_spread_percent: int = 5
) -> DataFrame:
    """Fit a least-squares regression of log weekly unit share on log price for each SKU series with price variation."""
    weekly_prices = materialize(
        compute_weekly_prices(lines.filter("gross_quantity > 0"))
    )
    market_totals = weekly_prices.groupBy(*WEEK_KEY).agg(
        *named_exprs(market_quantity="sum(gross_quantity)")
    )
    regression_args = "(ln(gross_quantity / market_quantity), ln(unit_price))"
    return (
        join_null_safe(weekly_prices, materialize(market_totals), WEEK_KEY)
        .groupBy(*SERIES_KEY)
        .agg(
            *named_exprs(
                week_count="int(count(*))",
                min_price="min(unit_price)",
                max_price="max(unit_price)",
                elasticity=f"round(regr_slope{regression_args}, 6)",
                intercept=f"round(regr_intercept{regression_args}, 6)",
            )
        )
        .filter(
            f"week_count >= {min_weeks} AND 100 * max_price >= {100 + min_spread_percent} * min_price"
        )
    )
