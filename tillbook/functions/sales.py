"""Expressions for calculating refunds and line item sales."""

from __future__ import annotations

from tillbook.functions.lists import list_sum
from tillbook.functions.values import PRORATED_MONEY, WIDE_MONEY, money

_SHORT_LIST_THRESHOLD = 16


def is_refund_payment(transaction: str) -> str:
    """Check whether a transaction is a successful refund. Ignores case but not whitespace; null never matches."""
    return f"(lower({transaction}.kind) = 'refund' AND lower({transaction}.status) = 'success')"


def total_refunded(transactions: str) -> str:
    """Sum the successful refund amounts in an array of transactions."""
    return list_sum(
        transactions,
        f"if({is_refund_payment('item')}, {money('item.amount')}, 0)",
        WIDE_MONEY,
    )


def units_by_line(entries: str, line_ids: str) -> str:
    """For each of ``line_ids``, sum the matching quantities in an array of ``(line_item_id, quantity)``.

    Id matching is null-safe. Long arrays are first hashed into buckets to avoid comparing
    every line with every entry on wholesale orders.
    """

    def sum_matching_units(candidates: str) -> str:
        units = list_sum(
            candidates, "if(item.line_item_id <=> line_id, item.quantity, 0)"
        )
        return f"transform({line_ids}, line_id -> {units})"

    bucket_count = f"int(sqrt(size({entries})))"
    buckets = f"""transform(sequence(0, {bucket_count} - 1),
        bucket -> filter({entries}, entry -> pmod(hash(entry.line_item_id), {bucket_count}) = bucket))"""
    hash_lookup = f"transform(array({buckets}), buckets -> {sum_matching_units('buckets[pmod(hash(line_id), size(buckets))]')})[0]"
    return f"if(array_size({entries}) > {_SHORT_LIST_THRESHOLD}, {hash_lookup}, {sum_matching_units(entries)})"


def net_units(ordered: str, refunded: str) -> str:
    """Return ordered units minus refunded units, floored at 0."""
    return f"greatest({ordered} - {refunded}, 0)"


def gross_sales(units: str, unit_price: str) -> str:
    """Return a line item's sales before discounts."""
    return f"CAST({units} * {unit_price} AS {WIDE_MONEY})"


def discounted_sales(gross: str, discount: str) -> str:
    """Return a line item's sales after its line-level discount. The result may be negative."""
    return f"CAST({gross} - {discount} AS {WIDE_MONEY})"


def prorate(amount: str, part: str, total: str) -> str:
    """Return ``amount * part / total``, rounded half away from zero to 6 decimal places; 0 unless ``total`` is positive."""
    return f"""CASE
        WHEN {total} <= 0 THEN 0
        WHEN {part} = {total} THEN CAST({amount} AS {PRORATED_MONEY})
        ELSE CAST({amount} * {part} / {total} AS {PRORATED_MONEY})
    END"""


def safe_ratio(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator`` as a double; null unless ``denominator`` is positive."""
    return f"CASE WHEN {denominator} > 0 THEN CAST({numerator} AS DOUBLE) / CAST({denominator} AS DOUBLE) END"


def clamped_ratio(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator`` clamped to [0, 1]; 0 unless ``denominator`` is positive."""
    return f"least(greatest({safe_ratio(numerator, denominator)}, 0), 1)"
