"""Line item facts, either exploded into rows or aggregated within the order row. Neither requires a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.functions import sales
from tillbook.functions.columns import named_exprs
from tillbook.functions.lists import list_sum, coalesce_to_empty
from tillbook.functions.values import PRORATED_MONEY, WIDE_MONEY, normalize_label, money
from tillbook.operators.orders import ORDER_ARRAY_COLUMNS

LABEL_COLUMNS = ("sku", "product_title", "variant_title")


def explode_order_lines(orders: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode orders into one row per line item, retaining the order facts.

    Orders without lines are dropped, unless ``keep_empty`` keeps each as one row with a null ``line_number``.
    """
    generator = "posexplode_outer" if keep_empty else "posexplode"
    explode_expr = f"{generator}({coalesce_to_empty('line_quantities')}) AS (line_index, gross_quantity)"
    return (
        orders.selectExpr("*", explode_expr)
        .select(
            "*",
            *named_exprs(
                line_number="line_index + 1",
                line_item_id="line_ids[line_index]",
                sku=normalize_label("line_skus[line_index]"),
                product_title=normalize_label("line_titles[line_index]"),
                variant_title=normalize_label("line_variants[line_index]"),
                refunded_quantity="line_refunds[line_index]",
                net_quantity=sales.net_units(
                    "gross_quantity", "line_refunds[line_index]"
                ),
                unit_price=money("line_prices[line_index]"),
                line_discount=money("line_discounts[line_index]"),
            ),
        )
        .drop("line_index", *ORDER_ARRAY_COLUMNS)
        .select(
            "*",
            *named_exprs(
                gross_line_sales=sales.gross_sales("gross_quantity", "unit_price")
            ),
        )
        .select(
            "*",
            *named_exprs(
                discounted_line_sales=sales.discounted_sales(
                    "gross_line_sales", "line_discount"
                )
            ),
        )
        .select(
            "*",
            *named_exprs(
                estimated_net_line_sales=sales.prorate(
                    "discounted_line_sales", "net_quantity", "gross_quantity"
                )
            ),
        )
    )


def aggregate_once_per_order(agg_expr: str) -> str:
    """Filter an order-level aggregate over ``explode_order_lines(..., keep_empty=True)`` to count each document once."""
    return f"{agg_expr} FILTER (WHERE coalesce(line_number, 1) = 1)"


def with_priced_lines(orders: DataFrame) -> DataFrame:
    """Add arrays of gross and net line amounts to each order.

    The values match ``gross_line_sales`` and ``estimated_net_line_sales`` from ``explode_order_lines``.
    """
    gross_expr = sales.gross_sales("units", money("price"))
    discounted_expr = sales.discounted_sales("gross", money("discount"))
    net_units_expr = sales.net_units("sold", "back")
    net_amounts_expr = f"""zip_with(
        zip_with(line_gross_amounts, line_discounts, (gross, discount) -> {discounted_expr}),
        zip_with(line_quantities, line_refunds, (sold, back) -> struct(sold, {net_units_expr} AS kept)),
        (amount, units) -> {sales.prorate("amount", "units.kept", "units.sold")})"""
    return orders.select(
        "*",
        *named_exprs(
            line_gross_amounts=f"zip_with(line_quantities, line_prices, (units, price) -> {gross_expr})"
        ),
    ).select("*", *named_exprs(line_net_amounts=net_amounts_expr))


def with_line_totals(orders: DataFrame) -> DataFrame:
    """Add each order's total gross and net line sales, which are 0 for orders without lines."""
    return with_priced_lines(orders).select(
        "*",
        *named_exprs(
            line_gross_sales=list_sum("line_gross_amounts", sql_type=WIDE_MONEY),
            line_net_sales=list_sum("line_net_amounts", sql_type=PRORATED_MONEY),
        ),
    )
