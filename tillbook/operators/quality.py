"""Data quality checks on downloaded documents: unparseable values, excluded documents and missing orders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.common.frames import keep_where
from tillbook.common.running import preceding_max, with_running_aggregates
from tillbook.common.scratch import materialize
from tillbook.functions import dates
from tillbook.functions.columns import named_exprs
from tillbook.functions.lists import flatten_null_safe, coalesce_to_empty
from tillbook.functions.values import parse_order_number, parse_money
from tillbook.operators.orders import AMOUNT_FIELDS, parse_documents
from tillbook.period import DEFAULT_PERIOD, Period

CLOSING_DELAYS = (7, 30, 60, 90)

_ERROR_COLUMNS = (
    "invalid_reason AS reason",
    "bad_line_quantities",
    "bad_refund_quantities",
)
# Order numbers are first collapsed into contiguous ranges within blocks of this size.
_ORDER_NUMBER_BLOCK_SIZE = 65_536


def filter_valid_documents(documents: DataFrame) -> DataFrame:
    """Return the documents whose creation time and quantities can be parsed, with their columns unchanged."""
    return keep_where(parse_documents(documents), "invalid_reason IS NULL").selectExpr(
        *documents.columns
    )


def invalid_documents(documents: DataFrame) -> DataFrame:
    """Return the invalid documents with all source columns, the ``reason`` and counts of unparseable quantities."""
    invalid = keep_where(parse_documents(documents), "invalid_reason IS NOT NULL")
    return invalid.selectExpr(*documents.columns, *_ERROR_COLUMNS)


def count_documents_by_outcome(
    documents: DataFrame, stores: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count invalid, before-period, after-period and reported documents per store, including stores not in ``stores``."""
    outcome_expr = f"""CASE
        WHEN invalid_reason IS NOT NULL THEN 'invalid'
        WHEN local_ts < {dates.timestamp_ntz_literal(period.start)} THEN 'early'
        WHEN local_ts > {dates.timestamp_ntz_literal(period.end)} THEN 'late'
        ELSE 'reported'
    END"""
    outcomes = parse_documents(documents, period.zone).select(
        "store", "created_ts", *named_exprs(fate=outcome_expr)
    )
    return (
        outcomes.unionByName(
            stores.selectExpr("store", "true AS is_listed"), allowMissingColumns=True
        )
        .groupBy("store")
        .agg(
            *named_exprs(
                is_listed="count(is_listed) > 0",
                documents="count(fate)",
                invalid_documents="count_if(fate = 'invalid')",
                before_range="count_if(fate = 'early')",
                after_range="count_if(fate = 'late')",
                reported_documents="count_if(fate = 'reported')",
                first_created="min(created_ts) FILTER (WHERE fate = 'reported')",
                last_created="max(created_ts) FILTER (WHERE fate = 'reported')",
            )
        )
    )


def count_late_downloads(
    orders: DataFrame, zone: str = DEFAULT_PERIOD.zone
) -> DataFrame:
    """Count the orders per store and week that were first downloaded after the week closed.

    Each ``missing_after_<n>_days`` counts the orders missing from a report run n days after the week's end.
    An order whose creation time was corrected is counted in every week in which it has appeared.
    """
    first_download_date = f"CAST({dates.to_local_time('min(fetched_at)', dates.timezone_literal(zone))} AS DATE)"
    missing_count_exprs = {
        f"missing_after_{days}_days": f"count_if(days_late >= {days})"
        for days in CLOSING_DELAYS
    }
    return (
        orders.filter("order_id IS NOT NULL")
        .groupBy("store", "week", "order_id")
        .agg(
            *named_exprs(
                days_late=f"datediff({first_download_date}, date_add(week, 7))"
            )
        )
        .groupBy("store", "week")
        .agg(
            *named_exprs(
                orders="count(*)",
                **missing_count_exprs,
                complete_after_days="greatest(max(days_late) + 1, 0)",
            )
        )
    )


def profile_money_fields(documents: DataFrame) -> DataFrame:
    """Count missing, unparseable, zero and negative values per store and money field."""
    field_exprs = {
        **{field: f"array({field})" for field in AMOUNT_FIELDS.values()},
        "line_price": "line_items.price",
        "line_total_discount": "line_items.total_discount",
        "transaction_amount": f"{flatten_null_safe('refunds.transactions')}.amount",
    }
    stack_args = ", ".join(f"'{field}', {field}" for field in field_exprs)
    return (
        documents.select("store", *named_exprs(**field_exprs))
        .selectExpr(
            "store", f"stack({len(field_exprs)}, {stack_args}) AS (field_name, texts)"
        )
        .selectExpr(
            "store", "field_name", f"explode({coalesce_to_empty('texts')}) AS text"
        )
        .select("*", *named_exprs(amount=parse_money("text")))
        .groupBy("store", "field_name")
        .agg(
            *named_exprs(
                total_values="count(*)",
                missing_values="count_if(coalesce(text, '') = '')",
                unreadable_values="count_if(text <> '' AND amount IS NULL)",
                zero_values="count_if(amount = 0)",
                negative_values="count_if(amount < 0)",
            )
        )
    )


def find_order_number_gaps(documents: DataFrame) -> DataFrame:
    """Find the ranges of missing order numbers between each store's known numbers (gaps and islands).

    The order number is the trailing sequence of up to 18 digits in the order name. Numbers are first
    collapsed into contiguous ranges per block, so only those ranges need sorting across a whole store.
    """
    number_ranges = (
        documents.select("store", *named_exprs(number=parse_order_number("name")))
        .distinct()
        .selectExpr("*", f"number DIV {_ORDER_NUMBER_BLOCK_SIZE} AS block")
        .selectExpr(
            "*",
            "number - row_number() OVER (PARTITION BY store, block ORDER BY number) AS run",
        )
        .groupBy("store", "block", "run")
        .agg(*named_exprs(first_number="min(number)", last_number="max(number)"))
        .select("store", "first_number", "last_number")
    )
    return (
        with_running_aggregates(
            materialize(number_ranges),
            ["store"],
            ["first_number"],
            reached=preceding_max("last_number"),
        )
        .filter("first_number > reached + 1")
        .select(
            "store",
            *named_exprs(
                first_missing="reached + 1",
                last_missing="first_number - 1",
                missing_orders="first_number - reached - 1",
            ),
        )
    )
