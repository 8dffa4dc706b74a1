"""Product sales rankings, refund rates and stock-out detection.

Lines are aggregated per SKU first. Window partitions cover at most one SKU's weeks; calculations
across a store's SKUs use an aggregation, a group limit or a running sum computed in slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillbook.common.frames import join_null_safe, top_n_per_group
from tillbook.common.running import running_sum, with_running_aggregates
from tillbook.common.scratch import materialize
from tillbook.functions import dates, sales
from tillbook.functions.columns import named_exprs, sum_columns
from tillbook.operators.reports import WEEK_KEY
from tillbook.period import DEFAULT_PERIOD, Period


def get_top_skus(lines: DataFrame, count: int = 10) -> DataFrame:
    """Return the best-selling SKUs per store, week and currency, with their share of the group's SKU sales."""
    sku_sales = materialize(
        lines.filter("sku <> ''")
        .groupBy(*WEEK_KEY, "sku")
        .agg(*sum_columns("estimated_net_line_sales", "net_quantity"))
    )
    top_skus = top_n_per_group(
        sku_sales,
        WEEK_KEY,
        [desc("estimated_net_line_sales"), "sku"],
        count,
        "sales_rank",
    )
    totals = sku_sales.groupBy(*WEEK_KEY).agg(
        *named_exprs(total="sum(estimated_net_line_sales)")
    )
    return join_null_safe(top_skus, totals, WEEK_KEY).select(
        *WEEK_KEY,
        *("sales_rank", "sku", "estimated_net_line_sales", "net_quantity"),
        *named_exprs(sales_share=sales.safe_ratio("estimated_net_line_sales", "total")),
    )


def assign_abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank SKUs by net sales per store and currency, and classify each by the cumulative share of higher-ranked SKUs."""
    market_key = ["store", "currency"]
    sku_sales = materialize(
        lines.filter("sku <> ''")
        .groupBy(*market_key, "sku")
        .agg(*named_exprs(net_sales="sum(estimated_net_line_sales)"))
        .filter("net_sales > 0")
    )
    ranked_skus = with_running_aggregates(
        sku_sales,
        market_key,
        [desc("net_sales"), "sku"],
        sales_rank=running_sum("1"),
        so_far=running_sum("net_sales"),
    )
    abc_class_expr = f"""CASE
        WHEN 100 * (so_far - net_sales) < {a_percent} * total THEN 'A'
        WHEN 100 * (so_far - net_sales) < {b_percent} * total THEN 'B'
        ELSE 'C'
    END"""
    totals = materialize(
        sku_sales.groupBy(*market_key).agg(*named_exprs(total="sum(net_sales)"))
    )
    return join_null_safe(ranked_skus, totals, market_key).select(
        *sku_sales.columns,
        "sales_rank",
        *named_exprs(
            cumulative_share=sales.safe_ratio("so_far", "total"),
            abc_class=abc_class_expr,
        ),
    )


def compute_variant_refund_rates(lines: DataFrame) -> DataFrame:
    """Compute variant and product refund rates and each variant's share of product units, excluding cancelled orders."""
    product_key = ["store", "product_title"]
    variant_totals = materialize(
        lines.filter("gross_quantity > 0 AND NOT is_cancelled")
        .groupBy(*product_key, "variant_title")
        .agg(
            *named_exprs(
                gross_quantity="sum(gross_quantity)",
                returned_quantity="sum(gross_quantity - net_quantity)",
            )
        )
    )
    product_totals = variant_totals.groupBy(*product_key).agg(
        *named_exprs(sold="sum(gross_quantity)", returned="sum(returned_quantity)")
    )
    return variant_totals.join(materialize(product_totals), product_key).select(
        *variant_totals.columns,
        *named_exprs(
            refund_rate="returned_quantity / gross_quantity",
            product_refund_rate="returned / sold",
            unit_share="gross_quantity / sold",
        ),
    )


def find_sales_gaps(
    lines: DataFrame, min_weeks: int = 3, lookback_weeks: int = 8, min_units: int = 8
) -> DataFrame:
    """Find likely stock-outs: consecutive weeks in which a previously selling SKU had no sales, after which sales resumed."""
    series_window = "PARTITION BY store, sku ORDER BY unix_date(week)"
    return (
        lines.filter("sku <> '' AND gross_quantity > 0")
        .groupBy("store", "sku", "week")
        .agg(*sum_columns("gross_quantity"))
        .select("*", *named_exprs(back_in=f"lead(week) OVER ({series_window})"))
        .select(
            "store",
            "sku",
            *named_exprs(
                first_week="date_add(week, 7)",
                last_week="date_sub(back_in, 7)",
                gap_weeks=f"{dates.weeks_between('week', 'back_in')} - 1",
                prior_units=f"sum(gross_quantity) OVER ({series_window} RANGE {7 * (lookback_weeks - 1)} PRECEDING)",
            ),
        )
        .filter(f"gap_weeks >= {min_weeks} AND prior_units >= {min_units}")
        .select(
            "*",
            *named_exprs(missed_units=f"prior_units * gap_weeks / {lookback_weeks}"),
        )
    )


def pivot_units_by_quarter(
    lines: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Pivot net units per store and SKU into one column per quarter, null where the SKU has no lines."""
    quarter_exprs = {
        f"q{quarter}_{year}": f"sum(net_quantity) FILTER (WHERE quarter = make_date({year}, {3 * quarter - 2}, 1))"
        for year, quarter in period.quarters
    }
    return (
        lines.select(
            "*", *named_exprs(quarter=dates.truncate_to_date("quarter", "local_ts"))
        )
        .groupBy("store", "sku")
        .agg(*named_exprs(**quarter_exprs, total_net_quantity="sum(net_quantity)"))
    )
