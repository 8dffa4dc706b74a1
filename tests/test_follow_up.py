"""Tests for currency conversion, re-download plans, retention, journal posting and export diffs, on synthetic data."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.building import (
    time_after_start,
    line,
    make_order_update,
    to_naive,
    make_order,
    make_orders_df,
    make_refund_transaction,
    table,
)
from tests.comparing import assert_same_rows, collect_rows
from tillbook import build_reports
from tillbook.jobs import follow_up, retention
from tillbook.operators import currencies, journal, revisions


def test_conversion_uses_latest_valid_rate_as_of_local_order_date(spark):
    rate_values = [
        (1, "2025-05-30", "0.9"),
        (2, "2025-05-30", "0.800005"),
        (3, "2025-05-30", "n/a"),
        (4, "2025-06-03", "2"),
    ]
    exchange_rates = [
        {
            "rate_id": rate_id,
            "currency": "USD",
            "rate_date": date.fromisoformat(rate_date),
            "eur_per_unit": rate,
        }
        for rate_id, rate_date, rate in rate_values
    ]
    documents = [
        make_order(1, currency="USD"),
        make_order(2, currency="USD", created_at="2025-06-02T22:00:00Z", store="south"),
        make_order(3, currency="usd"),
        make_order(4, cancelled_at="2025-06-03"),
    ]
    sales_df = currencies.consolidate_sales(
        make_orders_df(spark, documents), table(spark, "exchange_rates", exchange_rates)
    )
    assert {store: metrics[:4] for store, _, *metrics in collect_rows(sales_df)} == {
        "north": [2, 1, 1, Decimal("18.0001")],
        "south": [1, 0, 1, 20],
        None: [3, 1, 2, Decimal("38.0001")],
    }


def test_redownload_plan_merges_adjacent_gaps_and_quarantines_reversed_gaps(
    spark, tmp_path, caplog
):
    hour_offsets = {1: 0, 3: 1, 6: 2, 7: 3, 8: 1.5, 9: 9, 11: 8, 12: 20}
    documents_df = table(
        spark,
        "order_docs",
        [
            make_order(order_id, created_at=time_after_start(hours=offset).isoformat())
            for order_id, offset in hour_offsets.items()
        ],
    )
    updates_df = table(
        spark,
        "order_updates",
        [
            make_order_update(
                1, "created", 0, 14, created_at=time_after_start(hours=21).isoformat()
            )
        ],
    )
    assert sorted(
        collect_rows(
            follow_up.plan_redownloads(documents_df, updates_df, str(tmp_path))
        )
    ) == [
        (
            "north",
            to_naive(time_after_start(hours=0)),
            to_naive(time_after_start(hours=2)),
            3,
            4,
        ),
        (
            "north",
            to_naive(time_after_start(hours=20)),
            to_naive(time_after_start(hours=21)),
            1,
            2,
        ),
    ]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/reversed_gaps").select("first_missing")
    ) == [(10,)]
    assert "1 gaps" in caplog.text and (tmp_path / "requests/for_store=north").is_dir()


def test_retention_keeps_latest_version_before_cutoff_and_is_idempotent(
    spark, tmp_path
):
    snapshots = [
        make_order(order_id, fetched_at=time_after_start(hours=2))
        for order_id in (1, 2, 2, None, None)
    ]
    updates = [
        make_order_update(1, "created", 0),
        make_order_update(2, "deleted", 2),
        *[make_order_update(3, "created", 5)] * 2,
        make_order_update(4, "paid", 6),
    ]
    archive_df = retention.build_archive(
        table(spark, "order_docs", snapshots), table(spark, "order_updates", updates)
    )
    retained_df = retention.expire_versions(
        archive_df, time_after_start(hours=5), f"{tmp_path}/once"
    )
    assert sorted(
        collect_rows(retained_df.filter("origin = 'feed'").select("update_id"))
    ) == [(2,), (3,), (4,)]
    summary_df = retention.summarize_retention(archive_df, retained_df).drop(
        "store", "version_month"
    )
    assert sorted(collect_rows(summary_df)) == [
        ("download", 5, 1, 1, 3),
        ("feed", 5, 1, 1, 3),
    ]
    assert_same_rows(
        retention.expire_versions(
            retained_df, time_after_start(hours=5), f"{tmp_path}/twice"
        ),
        retained_df,
    )
    assert collect_rows(
        retention.find_changed_orders(
            archive_df, retained_df.filter("update_id IS DISTINCT FROM 4")
        )
    ) == [("north", 1)]


def test_journal_posts_sale_and_refund_on_their_own_dates_and_rejects_unbalanced_entries(
    spark, tmp_path, monkeypatch
):
    refunds = [
        {
            "created_at": "2025-06-30T22:30:00Z",
            "transactions": [
                make_refund_transaction(4, id=7),
                make_refund_transaction(9, status="failure"),
            ],
        }
    ]
    sale = make_order(
        current_total_price="8", subtotal_price="10", total_tax="1.5", refunds=refunds
    )
    postings_df = follow_up.post_journal(
        table(spark, "order_docs", [sale]), f"{tmp_path}/journal"
    )
    sale_date = date(2025, 6, 2)
    refund_date = date(2025, 7, 1)
    assert sorted(
        collect_rows(
            postings_df.select("posted_on", "account", "amount", "transaction_id")
        )
    ) == [
        (sale_date, "adjustments", -0.5, None),
        (sale_date, "customers", 12, None),
        (sale_date, "goods", -10, None),
        (sale_date, "tax", -1.5, None),
        (refund_date, "customers", -4, 7),
        (refund_date, "refunds", 4, 7),
    ]
    customer_balances_df = (
        journal.compute_trial_balance(postings_df)
        .filter("account = 'customers'")
        .orderBy("month_start")
    )
    assert collect_rows(
        customer_balances_df.select("debits", "credits", "closing_balance")
    ) == [(12, 0, 12), (0, 4, 8)]

    monkeypatch.delitem(journal._SALE_POSTINGS, "adjustments")
    with pytest.raises(ValueError, match="does not balance"):
        follow_up.post_journal(table(spark, "order_docs", [sale]), f"{tmp_path}/faulty")
    assert not (tmp_path / "faulty").exists()


def test_report_versions_are_compared_as_multisets_with_null_safe_keys(spark):
    null_id_orders = [
        make_order(None, name="a", total_price="1"),
        make_order(None, name="b", total_price="2"),
    ]
    old_orders = [make_order(1), make_order(2), make_order(3), *null_id_orders]
    new_orders = [
        make_order(1),
        make_order(3, current_total_price="7", line_items=[line(quantity=2)]),
        make_order(4),
    ]
    new_orders += [
        make_order(None, name="a", total_price="2"),
        make_order(None, name="b", total_price="1"),
    ]
    audit_dfs = (
        build_reports(table(spark, "order_docs", rows))["order_audit"]
        for rows in (old_orders, new_orders)
    )
    changes_df = revisions.describe_changes(
        "order_audit", revisions.find_changed_rows("order_audit", *audit_dfs)
    )
    assert {row[7]: row[9:] for row in collect_rows(changes_df)} == {
        2: ("removed", None, 1, 0, 10, None),
        3: ("changed", "current_total,gross_items,net_items", 1, 1, 10, 7),
        4: ("added", None, 0, 1, None, 10),
        None: ("changed", "", 2, 2, 20, 20),
    }
