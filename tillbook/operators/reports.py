"""The five reports: weekly summary, weekly SKU detail, their reconciliation, and two audit tables.

Sums are not filtered by status flags, so they include cancelled orders. Refunds are attributed to the
order's creation week. Currencies are never converted or added together, and a null currency forms its own group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, lit, row_number

from tillbook.common.frames import join_null_safe, union_all
from tillbook.common.running import with_row_numbers
from tillbook.functions.columns import named_exprs, sum_columns
from tillbook.operators.lines import (
    LABEL_COLUMNS,
    aggregate_once_per_order,
    explode_order_lines,
)
from tillbook.operators.orders import reported_orders
from tillbook.period import DEFAULT_PERIOD, Period
from tillbook.schemas import REPORTS

WEEK_KEY = ("store", "week", "currency")
SKU_WEEK_KEY = (*WEEK_KEY, *LABEL_COLUMNS)

SUMMARY_MEASURES = {
    "gross_orders": "count(order_id)",
    "net_orders": "count_if(is_net_order)",
    "cancelled_orders": "count_if(is_cancelled)",
    "fully_refunded_orders": "count_if(is_fully_refunded)",
    "zero_current_total_orders": "count_if(is_zero_current_total)",
    "gross_sales": "sum(gross_total)",
    "current_net_sales": "sum(current_total)",
    "refunds": "sum(refund_amount)",
    "gross_items": "sum(gross_items)",
    "refunded_items": "sum(refunded_items)",
    "net_items": "sum(net_items)",
}
LINE_TOTALS = {
    "sku_estimated_net_line_sales": "sum(estimated_net_line_sales)",
    "sku_discounted_line_sales": "sum(discounted_line_sales)",
}
SKU_SUM_COLUMNS = (
    "gross_quantity",
    "refunded_quantity",
    "net_quantity",
    "gross_line_sales",
    "discounted_line_sales",
    "estimated_net_line_sales",
)

# Sort keys within each store. The audit tables are unsorted.
REPORT_SORT_KEYS = {
    "weekly_summary": ("week", "currency"),
    "sku_weekly_detail": ("week", "sku", "currency", "product_title", "variant_title"),
    "reconciliation": ("week", "currency"),
}

# The net units and net sales columns of each report, in sheet order.
CONTROL_COLUMNS = {
    "weekly_summary": ("net_items", "current_net_sales"),
    "sku_weekly_detail": ("net_quantity", "estimated_net_line_sales"),
    "reconciliation": ("net_items", "current_net_sales"),
    "order_audit": ("net_items", "current_total"),
    "line_audit": ("net_quantity", "estimated_net_line_sales"),
}

RECONCILIATION_NOTE = (
    "Order totals are the authority for finance; line figures serve product analysis. The two part ways "
    "over shipping, tax, order-level discounts, adjustments, rounding and unallocated refunds."
)


def order_audit(orders: DataFrame) -> DataFrame:
    """Select the order audit columns from the order fact table."""
    return orders.selectExpr(*REPORTS["order_audit"])


def line_audit(lines: DataFrame) -> DataFrame:
    """Select the line audit columns from the line fact table."""
    return lines.selectExpr(*REPORTS["line_audit"])


def weekly_summary(orders: DataFrame, keys: Sequence[str] = WEEK_KEY) -> DataFrame:
    """Aggregate orders, sales, refunds and units by store, week and currency."""
    return orders.groupBy(*keys).agg(*named_exprs(**SUMMARY_MEASURES))


def sku_weekly_detail(lines: DataFrame) -> DataFrame:
    """Aggregate distinct orders, units and sales by store, week, currency, SKU and product labels.

    Spark also groups by order id before the distinct count, so best-selling SKUs do not cause skew.
    """
    return lines.groupBy(*SKU_WEEK_KEY).agg(
        *named_exprs(order_count_containing_sku="count(DISTINCT order_id)"),
        *sum_columns(*SKU_SUM_COLUMNS),
    )


def compute_weekly_line_totals(lines: DataFrame) -> DataFrame:
    """Sum line-level sales by store, week and currency, from either order lines or the SKU detail."""
    return lines.groupBy(*WEEK_KEY).agg(*named_exprs(**LINE_TOTALS))


def join_line_totals(order_totals: DataFrame, line_totals: DataFrame) -> DataFrame:
    """Left join weekly line totals onto weekly order totals, filling in 0 for weeks with no lines."""
    measure_columns = [
        column for column in line_totals.columns if column not in WEEK_KEY
    ]
    return join_null_safe(order_totals, line_totals, WEEK_KEY, "left").fillna(
        0, measure_columns
    )


def with_difference(weekly_totals: DataFrame) -> DataFrame:
    """Add order-level sales minus line-level sales as an exact, signed difference with no tolerance applied."""
    return weekly_totals.select(
        "*",
        *named_exprs(
            difference_current_total_vs_sku_net="current_net_sales - sku_estimated_net_line_sales"
        ),
    )


def compute_reconciliation_metrics(orders: DataFrame, **extra_aggs: str) -> DataFrame:
    """Compute the weekly summary with line-level sales, the difference, and any line-level ``extra_aggs``.

    Both levels are aggregated from the same rows, so this needs one scan, one small shuffle and no
    join, and it runs unchanged on a streaming DataFrame.
    """
    measures = named_exprs(
        **{
            name: aggregate_once_per_order(measure)
            for name, measure in SUMMARY_MEASURES.items()
        },
        **{name: f"coalesce({total}, 0)" for name, total in LINE_TOTALS.items()},
        **extra_aggs,
    )
    return with_difference(
        explode_order_lines(orders, keep_empty=True).groupBy(*WEEK_KEY).agg(*measures)
    )


def build_reconciliation(
    orders: DataFrame, note: str = RECONCILIATION_NOTE
) -> DataFrame:
    """Return the reconciliation metrics with an explanatory note on every row."""
    return compute_reconciliation_metrics(orders).withColumn("explanation", lit(note))


def reconcile(
    summary: DataFrame, lines: DataFrame, note: str = RECONCILIATION_NOTE
) -> DataFrame:
    """Build the reconciliation report from an existing summary and either order lines or the SKU detail."""
    return with_difference(
        join_line_totals(summary, compute_weekly_line_totals(lines))
    ).withColumn("explanation", lit(note))


def build_reports(
    documents: DataFrame, period: Period = DEFAULT_PERIOD
) -> dict[str, DataFrame]:
    """Build the five reports from ``documents`` as lazy DataFrames, keyed by name in sheet order."""
    # Build separate expressions for each plan so that they can be written safely with ``run_concurrently``.
    build_orders = partial(reported_orders, documents, period)
    return {
        "weekly_summary": weekly_summary(build_orders()),
        "sku_weekly_detail": sku_weekly_detail(explode_order_lines(build_orders())),
        "reconciliation": build_reconciliation(build_orders()),
        "order_audit": order_audit(build_orders()),
        "line_audit": line_audit(explode_order_lines(build_orders())),
    }


def compute_control_totals(
    reports: Mapping[str, DataFrame], stores: DataFrame
) -> DataFrame:
    """Compute each report's row count, net units and net sales for each of ``stores``, with zeros for empty reports.

    These totals sum across currencies, so they are only meaningful for validating a delivery.
    """
    sheets = []
    for sheet_number, (name, (units_column, sales_column)) in enumerate(
        CONTROL_COLUMNS.items(), start=1
    ):
        key_exprs = ("store", f"'{name}' AS report", f"{sheet_number} AS sheet_number")
        sheets.append(
            reports[name].selectExpr(
                *key_exprs,
                f"{units_column} AS net_units",
                f"{sales_column} AS net_sales",
            )
        )
    keys = ["store", "report", "sheet_number"]
    totals = (
        union_all(sheets)
        .groupBy(*keys)
        .agg(*named_exprs(row_count="count(*)"), *sum_columns("net_units", "net_sales"))
    )
    return _list_store_sheets(stores).select(*keys).join(totals, keys, "left").fillna(0)


def find_empty_reports(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the reports that are empty for each of ``stores`` because it has no orders or no lines."""
    line_reports = tuple(name for name, columns in REPORTS.items() if "sku" in columns)
    active_stores = orders.groupBy("store").agg(
        *named_exprs(has_lines="max(line_count) > 0")
    )
    return (
        _list_store_sheets(stores.select("store").join(active_stores, "store", "left"))
        .filter(f"has_lines IS NULL OR (NOT has_lines AND report IN {line_reports})")
        .select("store", "report", "sheet_number")
    )


def _list_store_sheets(stores: DataFrame) -> DataFrame:
    store_reports = stores.selectExpr(
        "*", f"posexplode(array{tuple(CONTROL_COLUMNS)}) AS (place, report)"
    )
    return store_reports.selectExpr("*", "place + 1 AS sheet_number")


def _get_sort_columns(report: str) -> list[Column]:
    return [asc_nulls_last(column) for column in REPORT_SORT_KEYS[report]]


def sort_report(df: DataFrame, report: str, store_column: str = "store") -> DataFrame:
    """Sort a report by store and then by its ``REPORT_SORT_KEYS``, using a distributed global sort."""
    return df.orderBy(store_column, *_get_sort_columns(report))


def build_range_partitioned_sku_detail(lines: DataFrame) -> DataFrame:
    """Build the SKU detail in one shuffle, range partitioning on the sort keys so that ``sort_report`` can reuse it.

    The trade-off is possible skew: a single task aggregates all lines for one output row (a store, week and SKU).
    """
    return sku_weekly_detail(
        lines.repartitionByRange("store", *_get_sort_columns("sku_weekly_detail"))
    )


def with_week_sort_position(weekly_totals: DataFrame) -> DataFrame:
    """Add ``sort_position`` to a summary or reconciliation, where the number of weeks bounds the rows per store."""
    position = row_number().over(
        Window.partitionBy("store").orderBy(*_get_sort_columns("weekly_summary"))
    )
    return weekly_totals.withColumn("sort_position", position.cast("bigint"))


def with_sku_week_sort_position(sku_detail: DataFrame) -> DataFrame:
    """Add ``sort_position`` to the SKU detail, where the rows per store grow with catalogue size."""
    return with_row_numbers(
        sku_detail, ["store"], _get_sort_columns("sku_weekly_detail"), "sort_position"
    )
