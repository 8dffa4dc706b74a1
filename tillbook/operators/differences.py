"""Explain and reconcile differences between order-level and line-level figures.

Orders never have to be joined to their lines, so each report is one pass with at most one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.common.frames import keep_where
from tillbook.functions import sales
from tillbook.functions.columns import named_exprs
from tillbook.functions.lists import list_sum, coalesce_to_empty
from tillbook.functions.values import MONEY, normalize_label
from tillbook.operators.lines import (
    aggregate_once_per_order,
    explode_order_lines,
    with_line_totals,
    with_priced_lines,
)
from tillbook.operators.reports import SUMMARY_MEASURES, WEEK_KEY

_INTEGER_DECIMAL_TYPE = "DECIMAL(38,0)"


def find_order_differences(orders: DataFrame) -> DataFrame:
    """Find order documents whose current total differs from the net sales of their lines."""
    return (
        with_line_totals(orders)
        .select("*", *named_exprs(difference="current_total - line_net_sales"))
        .transform(keep_where, "difference <> 0")
        .selectExpr(
            *WEEK_KEY,
            *("order_id", "current_total", "line_net_sales", "difference"),
            "difference - shipping_amount - current_total_tax AS beyond_shipping_and_tax",
        )
    )


def break_down_differences(orders: DataFrame) -> DataFrame:
    """Split each week's reconciliation difference into four causes and a residual."""

    def sum_order_amount(amount: str) -> str:
        return aggregate_once_per_order(f"sum({amount})")

    causes = {
        "from_shipping": sum_order_amount("shipping_amount"),
        "from_tax": sum_order_amount("current_total_tax"),
        "from_order_discounts": f"sum(line_discount) - {sum_order_amount('total_discounts')}",
        "from_unallocated_refunds": "coalesce(sum(discounted_line_sales - estimated_net_line_sales), 0)"
        f" - {sum_order_amount('subtotal_price - current_subtotal_price')}",
    }
    difference = f"{sum_order_amount('current_total')} - coalesce(sum(estimated_net_line_sales), 0)"
    return (
        explode_order_lines(orders, keep_empty=True)
        .groupBy(*WEEK_KEY)
        .agg(*named_exprs(difference=difference, **causes))
        .select("*", *named_exprs(from_other=" - ".join(["difference", *causes])))
    )


def compute_unit_differences(orders: DataFrame) -> DataFrame:
    """Compare weekly order-level and line-level net units, with the unmatched and excess refunds that explain the gap."""
    matched_units = list_sum(
        sales.units_by_line("refund_lines", "array_distinct(line_ids)")
    )
    return (
        orders.select(
            "*",
            *named_exprs(
                left_over="zip_with(line_quantities, line_refunds, (sold, back) -> sold - back)"
            ),
        )
        .select(
            *WEEK_KEY,
            "net_items",
            *named_exprs(
                line_units=list_sum("left_over", sales.net_units("item", "0")),
                excess_units=list_sum("left_over", sales.net_units("0", "item")),
                unmatched_units=f"refunded_items - {matched_units}",
            ),
        )
        .groupBy(*WEEK_KEY)
        .agg(
            *named_exprs(
                order_net_units="sum(net_items)",
                line_net_units="sum(line_units)",
                unit_difference="sum(net_items - line_units)",
                differing_documents="count_if(net_items <> line_units)",
                unmatched_refund_units="sum(unmatched_units)",
                excess_refund_units="sum(excess_units)",
            )
        )
    )


def find_inconsistent_totals(orders: DataFrame) -> DataFrame:
    """Return one row per order document and failed amount consistency check, with the signed ``gap``."""
    checks = {
        "total_adds_up": "gross_total - subtotal_price - shipping_amount - total_tax",
        "lines_add_up": "subtotal_price + total_discounts - line_gross_sales",
        "current_within_gross": "greatest(current_total - gross_total, 0)",
        "refund_within_gross": "greatest(refund_amount - gross_total, 0)",
    }
    return (
        with_line_totals(orders)
        .select(*WEEK_KEY, "order_id", *named_exprs(**checks))
        .unpivot([*WEEK_KEY, "order_id"], list(checks), "check_name", "gap")
        .filter("gap <> 0")
    )


def summarise_flag_overlap(orders: DataFrame) -> DataFrame:
    """Aggregate document counts and amounts by payment status and combination of exclusion flags."""
    amounts = {
        name: SUMMARY_MEASURES[name]
        for name in ("gross_sales", "current_net_sales", "refunds")
    }
    return orders.groupBy(
        "store",
        "currency",
        "financial_status",
        "is_cancelled",
        "is_fully_refunded",
        "is_zero_current_total",
    ).agg(*named_exprs(documents="count(*)", **amounts))


def allocate_totals(orders: DataFrame) -> DataFrame:
    """Allocate each order's current total to its SKUs in proportion to net sales, then sum by week and SKU.

    Uses the largest remainder method in units of 0.0001, so allocations add up exactly. The total
    of an order with no positive sales is allocated to a null SKU.
    """
    floored_shares = (
        f"sort_array(transform(weights, entry -> {_floored_share_expr('entry')}))"
    )
    allocated_amount = "if(entry IS NULL, ticks, entry.ticks + int(place < spare)) * if(current_total < 0, -0.0001, 0.0001)"
    return (
        _with_sku_weights(orders)
        .select("*", *named_exprs(ticks="bigint(abs(current_total) * 10000)"))
        .select(
            "*",
            *named_exprs(
                total_weight=list_sum("weights", "item.weight", _INTEGER_DECIMAL_TYPE)
            ),
        )
        .select("*", *named_exprs(floored=floored_shares))
        .select("*", *named_exprs(spare=f"ticks - {list_sum('floored', 'item.ticks')}"))
        .selectExpr("*", "posexplode_outer(floored) AS (place, entry)")
        .groupBy(*WEEK_KEY, *named_exprs(sku="entry.sku"))
        .agg(*named_exprs(allocated_sales=f"sum(CAST({allocated_amount} AS {MONEY}))"))
    )


def _floored_share_expr(entry: str) -> str:
    """Build SQL for ``floor(ticks * weight / total_weight)``, as a struct that sorts by largest remainder, then SKU.

    If the product would overflow 38 digits, use long division on six digits of ``ticks`` at a time.
    """
    base = 10**6
    digits = f"""if(try_multiply(ticks, total_weight) IS NOT NULL,
        array(ticks), array(ticks DIV {base**2}, ticks DIV {base} % {base}, ticks % {base}))"""
    dividend = f"(digit * {entry}.weight - so_far.minus_remainder * {base})"
    return f"""aggregate({digits},
        named_struct('minus_remainder', CAST(0 AS {_INTEGER_DECIMAL_TYPE}), 'sku', {entry}.sku, 'ticks', 0L),
        (so_far, digit) -> named_struct(
            'minus_remainder', -({dividend} % total_weight),
            'sku', so_far.sku,
            'ticks', so_far.ticks * {base} + {dividend} DIV total_weight))"""


def _with_sku_weights(orders: DataFrame) -> DataFrame:
    """Add ``weights``: the order's SKUs that have positive net sales, with those sales in millionths."""
    line_weights = f"""zip_with(line_skus, line_net_amounts, (sku, amount) -> named_struct(
        'sku', {normalize_label("sku")}, 'weight', CAST(amount * 1000000 AS {_INTEGER_DECIMAL_TYPE})))"""
    sku_offsets = "array_compact(transform(by_sku, (entry, i) -> if(entry.sku <=> get(by_sku, i - 1).sku, NULL, i)))"
    sku_lines = (
        "slice(by_sku, start + 1, coalesce(get(starts, i + 1), size(by_sku)) - start)"
    )
    sku_weights = f"""transform(starts, (start, i) -> named_struct(
        'sku', by_sku[start].sku, 'weight', {list_sum(sku_lines, "item.weight", _INTEGER_DECIMAL_TYPE)}))"""
    return (
        with_priced_lines(orders)
        .select(
            "*", *named_exprs(by_sku=f"sort_array({coalesce_to_empty(line_weights)})")
        )
        .select("*", *named_exprs(starts=sku_offsets))
        .select(
            "*",
            *named_exprs(weights=f"filter({sku_weights}, entry -> entry.weight > 0)"),
        )
    )
