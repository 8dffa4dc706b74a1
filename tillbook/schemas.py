"""Explicit schemas for the inputs and the five reports. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Mapping

from tillbook.functions.values import MONEY, PRORATED_MONEY, WIDE_MONEY


def to_ddl(fields: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in fields.items())


def array_of_structs(fields: Mapping[str, str]) -> str:
    """Return the DDL type for an array of structs with the given fields."""
    return f"ARRAY<STRUCT<{to_ddl(fields)}>>"


# Amounts, quantities and timestamps are declared as strings: stores send them as JSON strings or numbers,
# and one malformed value must not cause the whole page to fail parsing.
LINE_ITEM = {
    "id": "BIGINT",
    "sku": "STRING",
    "title": "STRING",
    "variant_title": "STRING",
    "quantity": "STRING",
    "price": "STRING",
    "total_discount": "STRING",
}
TRANSACTION = {"id": "BIGINT", "kind": "STRING", "status": "STRING", "amount": "STRING"}
REFUND_LINE_ITEM = {"line_item_id": "BIGINT", "quantity": "STRING"}
REFUND = {
    "id": "BIGINT",
    "created_at": "STRING",
    "note": "STRING",
    "transactions": array_of_structs(TRANSACTION),
    "refund_line_items": array_of_structs(REFUND_LINE_ITEM),
}
# The 17 fields of an order document, named as in the source payload.
ORDER = {
    "id": "BIGINT",
    "name": "STRING",
    "created_at": "STRING",
    "cancelled_at": "STRING",
    "financial_status": "STRING",
    "currency": "STRING",
    "total_price": "STRING",
    "current_total_price": "STRING",
    "subtotal_price": "STRING",
    "current_subtotal_price": "STRING",
    "total_discounts": "STRING",
    "current_total_discounts": "STRING",
    "total_shipping_price_set": "STRING",
    "current_total_tax": "STRING",
    "total_tax": "STRING",
    "line_items": array_of_structs(LINE_ITEM),
    "refunds": array_of_structs(REFUND),
}

TABLES = {
    "order_docs": {"store": "STRING", "fetched_at": "TIMESTAMP", **ORDER},
    "order_updates": {
        "update_id": "BIGINT",
        "store": "STRING",
        "topic": "STRING",
        "updated_at": "TIMESTAMP",
        "received_at": "TIMESTAMP",
        **ORDER,
    },
    "order_pages": {
        "response_id": "BIGINT",
        "pull_id": "BIGINT",
        "store": "STRING",
        "page_token": "STRING",
        "next_token": "STRING",
        "attempt": "INT",
        "fetched_at": "TIMESTAMP",
        "http_status": "INT",
        "body": "STRING",
    },
    "stores": {
        "store": "STRING",
        "shop_domain": "STRING",
        "time_zone": "STRING",
        "output_name": "STRING",
    },
    "export_specs": {
        "export_id": "BIGINT",
        "store": "STRING",
        "time_zone": "STRING",
        "start_local": "TIMESTAMP_NTZ",
        "end_local": "TIMESTAMP_NTZ",
    },
    "exchange_rates": {
        "rate_id": "BIGINT",
        "currency": "STRING",
        "rate_date": "DATE",
        "eur_per_unit": "STRING",
    },
}

# Schemas of the five reports, in the column order that downstream consumers expect.
_AUDIT_COMMON_FIELDS = {
    "store": "STRING",
    "week": "DATE",
    "created_at_paris": "STRING",
    "order_name": "STRING",
    "order_id": "BIGINT",
    "financial_status": "STRING",
    "is_cancelled": "BOOLEAN",
    "is_fully_refunded": "BOOLEAN",
    "is_zero_current_total": "BOOLEAN",
    "is_net_order": "BOOLEAN",
}
_SUMMARY = {
    "store": "STRING",
    "week": "DATE",
    "currency": "STRING",
    "gross_orders": "BIGINT",
    "net_orders": "BIGINT",
    "cancelled_orders": "BIGINT",
    "fully_refunded_orders": "BIGINT",
    "zero_current_total_orders": "BIGINT",
    "gross_sales": "DECIMAL(28,4)",
    "current_net_sales": "DECIMAL(28,4)",
    "refunds": "DECIMAL(38,4)",
    "gross_items": "BIGINT",
    "refunded_items": "BIGINT",
    "net_items": "BIGINT",
}
REPORTS = {
    "weekly_summary": _SUMMARY,
    "sku_weekly_detail": {
        "store": "STRING",
        "week": "DATE",
        "currency": "STRING",
        "sku": "STRING",
        "product_title": "STRING",
        "variant_title": "STRING",
        "order_count_containing_sku": "BIGINT",
        "gross_quantity": "BIGINT",
        "refunded_quantity": "BIGINT",
        "net_quantity": "BIGINT",
        "gross_line_sales": "DECIMAL(38,4)",
        "discounted_line_sales": "DECIMAL(38,4)",
        "estimated_net_line_sales": PRORATED_MONEY,
    },
    "reconciliation": {
        **_SUMMARY,
        "sku_estimated_net_line_sales": PRORATED_MONEY,
        "sku_discounted_line_sales": "DECIMAL(38,4)",
        "difference_current_total_vs_sku_net": PRORATED_MONEY,
        "explanation": "STRING",
    },
    "order_audit": {
        **_AUDIT_COMMON_FIELDS,
        "cancelled_at": "STRING",
        "currency": "STRING",
        "gross_total": MONEY,
        "current_total": MONEY,
        "subtotal_price": MONEY,
        "current_subtotal_price": MONEY,
        "total_discounts": MONEY,
        "current_total_discounts": MONEY,
        "shipping_amount": MONEY,
        "total_tax": MONEY,
        "current_total_tax": MONEY,
        "refund_amount": WIDE_MONEY,
        "gross_items": "BIGINT",
        "refunded_items": "BIGINT",
        "net_items": "BIGINT",
    },
    "line_audit": {
        **_AUDIT_COMMON_FIELDS,
        "currency": "STRING",
        "line_item_id": "BIGINT",
        "sku": "STRING",
        "product_title": "STRING",
        "variant_title": "STRING",
        "gross_quantity": "BIGINT",
        "refunded_quantity": "BIGINT",
        "net_quantity": "BIGINT",
        "unit_price": MONEY,
        "gross_line_sales": WIDE_MONEY,
        "line_discount": MONEY,
        "discounted_line_sales": WIDE_MONEY,
        "estimated_net_line_sales": PRORATED_MONEY,
    },
}
