"""Tests for financial analyses, using synthetic orders with results that can be calculated by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.building import (
    time_after_start,
    line,
    make_order,
    make_orders_df,
    make_refund_transaction,
)
from tests.comparing import collect_rows
from tillbook.operators import audits, differences, refunds


def allocated_sales_by_sku(spark, total, lines):
    allocations_df = differences.allocate_totals(
        make_orders_df(spark, [make_order(current_total_price=total, line_items=lines)])
    )
    return dict(collect_rows(allocations_df.select("sku", "allocated_sales")))


def refund(created_at, *transactions):
    return {"created_at": created_at, "transactions": list(transactions)}


def test_rounding_remainder_is_allocated_in_sku_order_and_preserves_sign(spark):
    lines = [
        line("C"),
        line("A", price=4),
        line("B"),
        line("A", price=6),
        line("D", price=0),
    ]
    allocations = allocated_sales_by_sku(spark, "-0.02", lines)
    assert allocations == {
        "A": Decimal("-0.0067"),
        "B": Decimal("-0.0067"),
        "C": Decimal("-0.0066"),
    }


@pytest.mark.parametrize("lines", [None, [], [line(price=-1)], [None]])
def test_order_without_positive_sales_is_allocated_to_null_sku(spark, lines):
    assert allocated_sales_by_sku(spark, "7.5", lines) == {None: Decimal("7.5")}


def test_max_supported_amounts_are_allocated_exactly(spark):
    max_amount = "99999999999999.9999"
    unscaled_total = 10**18 - 1
    units = {"A": 2**31 - 1, "B": 12345}
    allocations = allocated_sales_by_sku(
        spark,
        max_amount,
        [line(sku, count, max_amount) for sku, count in units.items()],
    )
    rounded_share = (2 * unscaled_total * units["B"] + sum(units.values())) // (
        2 * sum(units.values())
    )
    assert allocations == {
        "A": Decimal(unscaled_total - rounded_share) / 10**4,
        "B": Decimal(rounded_share) / 10**4,
    }


def test_reserve_applies_development_factors_and_ignores_future_refunds(spark):
    refunds_by_cohort = {
        "2026-05-04": {"2026-05-05": 2, "2026-05-12": 4},
        "2026-05-11": {"2026-05-12": 5, "2026-06-01": 9},
    }
    orders = [
        make_order(
            created_at=week,
            refunds=[
                refund(day, make_refund_transaction(amount))
                for day, amount in by_day.items()
            ],
        )
        for week, by_day in refunds_by_cohort.items()
    ]
    reserve_df = refunds.estimate_refund_reserve(
        refunds.build_cohort_triangle(make_orders_df(spark, orders))
    )
    assert sorted(collect_rows(reserve_df.drop("store", "currency"))) == [
        (date(2026, 5, 4), 1, 6, 1.0, 6.0),
        (date(2026, 5, 11), 0, 5, 3.0, 15.0),
    ]


def test_censored_order_leaves_risk_set_without_lowering_survival(spark):
    refunded = [
        make_order(
            day,
            refunds=[
                refund(
                    time_after_start(days=day).isoformat(), make_refund_transaction(1)
                )
            ],
        )
        for day in (1, 5)
    ]
    censored = [
        make_order(8, fetched_at=time_after_start(days=2)),
        make_order(9, fetched_at=time_after_start(days=9)),
    ]
    curve_df = refunds.compute_survival_curve(
        make_orders_df(spark, refunded + censored)
    )
    assert sorted(collect_rows(curve_df.drop("store"))) == [
        (1, 4, 1, 3 / 4),
        (5, 2, 1, 3 / 8),
    ]


def test_refund_is_unsettled_until_latest_download_shows_success(spark):
    unpaid_refunds = [
        refund(
            time_after_start(days=27).isoformat(),
            make_refund_transaction(8, status="failure"),
            make_refund_transaction(8, status="pending"),
        )
    ]
    settled_order = make_order(
        2,
        fetched_at=time_after_start(days=31),
        refunds=[
            refund(
                None,
                make_refund_transaction(8, status="failure"),
                make_refund_transaction(8),
            )
        ],
    )
    unsettled_df = refunds.find_unsettled_refunds(
        make_orders_df(
            spark,
            [
                make_order(1, refunds=unpaid_refunds),
                make_order(2, refunds=unpaid_refunds),
                settled_order,
            ],
        )
    )
    actual_df = unsettled_df.select(
        "order_id", "amount_pending", "amount_failed", "amount_owed", "days_open"
    )
    assert collect_rows(actual_df) == [(1, 8, 0, 8, 3)]


def test_unsettled_refunds_handle_partial_payments_null_ids_and_unknown_statuses(spark):
    transactions_by_order = {
        1: [make_refund_transaction(3), make_refund_transaction(70, status="PENDING")],
        2: [
            make_refund_transaction(70, status="error"),
            make_refund_transaction(70, status="failure"),
            make_refund_transaction(30),
        ],
        3: [
            make_refund_transaction(5, status="success "),
            make_refund_transaction(6, status=None),
            make_refund_transaction(9, kind="void", status="pending"),
        ],
        None: [make_refund_transaction(4, status="failure")],
    }
    orders = [
        make_order(order_id, refunds=[refund(None, *transactions)])
        for order_id, transactions in transactions_by_order.items()
    ]
    unsettled_df = refunds.find_unsettled_refunds(
        make_orders_df(
            spark,
            [*orders, *orders, make_order(None, fetched_at=time_after_start(days=40))],
        )
    )
    actual = collect_rows(
        unsettled_df.select("order_id", "amount_paid", "amount_owed", "amount_unclear")
    )
    assert sorted(actual, key=repr) == [
        (1, 3, 70, 0),
        (2, 30, 40, 0),
        (3, 0, 0, 11),
        (None, 0, 4, 0),
    ]


def test_duplicate_detection_handles_dst_transition(spark):
    timestamps = [
        "2025-10-26T02:55:00+02:00",
        "2025-10-26T02:05:00+01:00",
        "2025-10-26T01:15:00.5Z",
    ]
    baskets = [[line("A"), line("B")], [line("B"), line("A")], [line("A"), line("B")]]
    orders = [
        make_order(order_id, created_at=ts, line_items=basket)
        for order_id, (ts, basket) in enumerate(zip(timestamps, baskets))
    ]
    duplicates_df = audits.find_suspected_duplicates(
        make_orders_df(spark, orders + orders)
    )
    assert collect_rows(
        duplicates_df.select("order_id", "previous_order_id", "seconds_apart")
    ) == [(1, 0, 600)]
