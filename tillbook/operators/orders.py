"""Transform nested order documents into order facts, one row per document, without a shuffle.

All facts are computed within the order's row. Order ids may be duplicated or null, so using them as
a join key would mix documents. Each step only adds columns, and Catalyst prunes those that a query
does not use, including individual fields of the nested arrays.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tillbook.common.frames import first_per_group, keep_where
from tillbook.functions import dates, sales
from tillbook.functions.columns import named_exprs
from tillbook.functions.lists import flatten_null_safe, list_size, list_sum
from tillbook.functions.values import (
    parse_timestamp,
    money,
    quantity,
    extract_shop_money,
)
from tillbook.period import DEFAULT_PERIOD, Period

ORDER_KEY = ("store", "order_id")

# Maps each order amount column to its source field in the document.
AMOUNT_FIELDS = {
    "gross_total": "total_price",
    "current_total": "current_total_price",
    "subtotal_price": "subtotal_price",
    "current_subtotal_price": "current_subtotal_price",
    "total_discounts": "total_discounts",
    "current_total_discounts": "current_total_discounts",
    "total_tax": "total_tax",
    "current_total_tax": "current_total_tax",
}

# Split the nested arrays into one array per field so Spark reads only the Parquet columns in use.
# A lambda or generator over an array of structs prevents schema pruning and reads every field.
LINE_ARRAY_FIELDS = {
    "line_ids": "line_items.id",
    "line_skus": "line_items.sku",
    "line_titles": "line_items.title",
    "line_variants": "line_items.variant_title",
    "line_prices": "line_items.price",
    "line_discounts": "line_items.total_discount",
    "line_quantities": f"transform(line_items.quantity, units -> {quantity('units')})",
}
REFUND_ARRAY_FIELDS = {
    "refund_ids": "refunds.id",
    "refund_times": "refunds.created_at",
    "refund_notes": "refunds.note",
    "refund_transactions": "refunds.transactions",
    "refund_line_lists": "refunds.refund_line_items",
}
ORDER_ARRAY_COLUMNS = (
    *LINE_ARRAY_FIELDS,
    *REFUND_ARRAY_FIELDS,
    "line_refunds",
    "refund_lines",
    "line_items",
    "refunds",
)


def with_creation_time(documents: DataFrame, zone: str) -> DataFrame:
    """Add the creation timestamp, its local time in ``zone`` and its week start date (Monday)."""
    return (
        documents.select("*", *named_exprs(created_ts=parse_timestamp("created_at")))
        .select(
            "*",
            *named_exprs(
                local_ts=dates.to_local_time("created_ts", dates.timezone_literal(zone))
            ),
        )
        .select(
            "*",
            *named_exprs(
                week=dates.truncate_to_date("week", "local_ts"),
                created_at_paris=dates.format_timestamp("local_ts"),
            ),
        )
    )


def with_units_and_refunds(documents: DataFrame) -> DataFrame:
    """Add the per-field arrays, the ordered and refunded quantities, and the refund amount.

    Refunded quantities and amounts are independent: units are counted regardless of the payment's status,
    even if they match no line item in the order.
    """
    refund_lines_expr = f"""transform(
        {flatten_null_safe("refunds.refund_line_items")},
        entry -> named_struct('line_item_id', entry.line_item_id, 'quantity', {quantity("entry.quantity")}))"""
    totals = documents.select(
        "*",
        *named_exprs(
            **LINE_ARRAY_FIELDS, **REFUND_ARRAY_FIELDS, refund_lines=refund_lines_expr
        ),
    ).select(
        "*",
        *named_exprs(
            line_count=list_size("line_quantities"),
            line_refunds=sales.units_by_line("refund_lines", "line_ids"),
            gross_items=list_sum("line_quantities"),
            refunded_items=list_sum("refund_lines", "item.quantity"),
            refund_amount=sales.total_refunded(
                flatten_null_safe("refund_transactions")
            ),
            bad_line_quantities=list_sum("line_quantities", "int(item IS NULL)"),
            bad_refund_quantities=list_sum(
                "refund_lines", "int(item.quantity IS NULL)"
            ),
        ),
    )
    return totals.select(
        "*", *named_exprs(net_items=sales.net_units("gross_items", "refunded_items"))
    )


def parse_documents(documents: DataFrame, zone: str = DEFAULT_PERIOD.zone) -> DataFrame:
    """Parse each document's creation time and quantities. ``invalid_reason`` is null if all of them are valid."""
    reason_expr = """CASE
        WHEN coalesce(created_at, '') = '' THEN 'missing_created_at'
        WHEN created_ts IS NULL THEN 'bad_created_at'
        WHEN bad_line_quantities > 0 THEN 'bad_line_quantity'
        WHEN bad_refund_quantities > 0 THEN 'bad_refund_quantity'
    END"""
    parsed = with_creation_time(with_units_and_refunds(documents), zone)
    return parsed.select(
        "*", *named_exprs(order_id="id", order_name="name", invalid_reason=reason_expr)
    )


def with_amounts(documents: DataFrame) -> DataFrame:
    """Parse the order totals and shipping amount as decimals, replacing any string columns of the same name."""
    fields = {**AMOUNT_FIELDS, "shipping_amount": "shipping_amount"}
    return documents.select(
        "*",
        *named_exprs(shipping_amount=extract_shop_money("total_shipping_price_set")),
    ).withColumns({column: expr(money(field)) for column, field in fields.items()})


def with_flags(orders: DataFrame) -> DataFrame:
    """Add three exclusion flags, which may overlap, and ``is_net_order``, which is true when none is set."""
    exclusion_flags = {
        "is_cancelled": "coalesce(cancelled_at, '') <> ''",
        "is_fully_refunded": "gross_total > 0 AND refund_amount >= gross_total",
        "is_zero_current_total": "current_total <= 0",
    }
    return orders.select("*", *named_exprs(**exclusion_flags)).select(
        "*", *named_exprs(is_net_order=f"NOT ({' OR '.join(exclusion_flags)})")
    )


def build_order_facts(
    documents: DataFrame, zone: str = DEFAULT_PERIOD.zone
) -> DataFrame:
    """Build order facts for every document, regardless of date or validity."""
    return with_flags(with_amounts(parse_documents(documents, zone)))


def get_valid_orders(documents: DataFrame) -> DataFrame:
    """Return order facts for valid documents, regardless of date."""
    return with_flags(
        with_amounts(keep_where(parse_documents(documents), "invalid_reason IS NULL"))
    )


def is_reported(period: Period) -> str:
    """Return a SQL predicate for valid documents created in ``period``. They must be parsed in the period's time zone."""
    bounds = f"{dates.timestamp_ntz_literal(period.start)} AND {dates.timestamp_ntz_literal(period.end)}"
    return f"(invalid_reason IS NULL AND local_ts BETWEEN {bounds})"


def filter_reported_documents(
    documents: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the parsed documents included in reports, keeping duplicates and null ids. Source fields are unchanged."""
    return keep_where(
        parse_documents(_prefilter_by_date(documents, period), period.zone),
        is_reported(period),
    )


def reported_orders(documents: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Return order facts for the documents included in reports."""
    return with_flags(with_amounts(filter_reported_documents(documents, period)))


def _prefilter_by_date(documents: DataFrame, period: Period) -> DataFrame:
    """Apply a coarse filter on the raw ``created_at`` string that can be pushed down to the Parquet reader.

    ISO dates sort lexicographically, and UTC offsets differ by less than two days. Values with leading
    spaces pass through to the exact filter.
    """
    margin = timedelta(days=2)
    start_date = period.start.date() - margin
    end_date = period.end.date() + margin
    return documents.filter(
        f"(created_at >= '{start_date}' AND created_at < '{end_date}~') OR startswith(created_at, ' ')"
    )


def get_latest_downloads(orders: DataFrame) -> DataFrame:
    """Deduplicate by store and order id, keeping the most recently fetched row. Rows with null ids are dropped."""
    return first_per_group(
        orders.filter("order_id IS NOT NULL"), ORDER_KEY, [desc("fetched_at")]
    )
