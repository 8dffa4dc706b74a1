"""Test one edge case per analysis, using synthetic orders and hand-calculated expected results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.building import (
    time_after_start,
    line,
    make_order_lines_df,
    listed,
    make_order_update,
    to_naive,
    make_order,
    make_orders_df,
    table,
)
from tests.comparing import collect_rows
from tillbook import Period
from tillbook.operators import catalogue, feed, prices, products, trends

SUMMER_PERIOD = Period(datetime(2025, 6, 2), datetime(2025, 8, 3, 23, 59, 59))


def make_order_in_week(week, *items, order_id=1, **fields):
    return make_order(
        order_id,
        created_at=time_after_start(weeks=week).isoformat(),
        line_items=list(items),
        **fields,
    )


def week_start_date(week):
    return time_after_start(weeks=week).date()


def collect_sorted(df, *columns):
    return sorted(collect_rows(df.select(*columns)), key=repr)


def test_week_spanning_two_quarters_is_split_by_local_date(spark):
    documents = [
        make_order(1, created_at="2025-06-30T21:59:59Z"),
        make_order(2, created_at="2025-06-30T22:00:00Z", cancelled_at="x"),
    ]
    quarters_df = trends.roll_up_sales_by_period(
        make_orders_df(spark, documents)
    ).filter("period_kind = 'quarter' AND store IS NULL")
    assert collect_sorted(quarters_df, "period_start", "average_net_order") == [
        (date(2025, 4, 1), 10),
        (date(2025, 7, 1), None),
    ]


def test_empty_week_is_zero_filled_and_next_growth_rate_is_null(spark):
    trend_df = trends.compute_sales_trend(
        make_orders_df(
            spark,
            [make_order_in_week(0), make_order_in_week(2, current_total_price="30")],
        ),
        SUMMER_PERIOD,
    )
    actual = collect_rows(
        trend_df.orderBy("week").select(
            "weekly_change", "weekly_growth", "moving_average", "running_sales"
        )
    )
    assert actual[:4] == [
        (None, None, None, 10),
        (-10, -1, None, 10),
        (30, None, None, 40),
        (-30, -1, 10, 40),
    ]


def test_tied_stores_share_rank_and_previous_rank_is_null_after_gap(spark):
    documents = [
        make_order_in_week(0),
        make_order_in_week(1, store="south"),
        make_order_in_week(2),
        make_order_in_week(2, store="south"),
    ]
    last_week_df = trends.rank_stores(make_orders_df(spark, documents)).filter(
        f"week = '{week_start_date(2)}'"
    )
    actual = collect_sorted(
        last_week_df, "store", "sales_rank", "sales_share", "previous_rank"
    )
    assert actual == [("north", 1, 0.5, None), ("south", 1, 0.5, 1)]


def test_store_timezone_shifts_order_to_previous_week(spark):
    orders_df = make_orders_df(spark, [make_order(created_at="2025-06-09T01:30:00Z")])
    stores_df = table(spark, "stores", [listed("north", "America/Los_Angeles")])
    shifted_df = trends.compute_timezone_week_shift(orders_df, stores_df)
    assert collect_sorted(
        shifted_df, "week", "paris_sales", "local_sales", "moved_out", "moved_in"
    ) == [
        (week_start_date(0), 0, 10, 0, 1),
        (week_start_date(1), 10, 0, 1, 0),
    ]
    hourly_rows = collect_sorted(
        trends.build_hourly_profile(orders_df, stores_df),
        "document_share",
        "iso_weekday",
        "local_hour",
    )
    assert (len(hourly_rows), hourly_rows[-1]) == (168, (1, 7, 18))


def test_anomaly_score_uses_unit_spread_for_constant_baseline(spark):
    documents = [make_order_in_week(week) for week in range(8)] + [
        make_order_in_week(8)
    ] * 7
    anomalies_df = trends.detect_order_anomalies(
        make_orders_df(spark, documents), SUMMER_PERIOD
    )
    assert collect_sorted(
        anomalies_df, "week", "baseline", "spread", "score", "is_anomaly"
    ) == [(week_start_date(8), 1, 0, 6, True)]


def test_discount_band_upper_bound_is_inclusive(spark):
    items = [
        line(total_discount=discount) for discount in ("1", "1.0001", "10.01", "-1")
    ] + [line(price=0)]
    assert collect_sorted(
        prices.summarise_discount_bands(
            make_order_lines_df(spark, [make_order_in_week(0, *items)])
        ),
        "band",
        "line_count",
    ) == [
        ("no_value", 1),
        ("none", 1),
        ("over_100", 1),
        ("up_to_10", 1),
        ("up_to_25", 1),
    ]


def test_bridge_splits_sales_change_into_volume_price_new_and_lost(spark):
    documents = [
        make_order_in_week(0, line("A", 2, 10), line("B", 1, 7)),
        make_order_in_week(5, line("A", 3, 12), line("C", 1, 5)),
    ]
    july_df = prices.build_price_volume_bridge(
        make_order_lines_df(spark, documents), SUMMER_PERIOD
    ).filter("month_start = '2025-07-01'")
    assert collect_rows(july_df.drop("store", "currency", "month_start")) == [
        (27, 41, 10, 6, 5, -7)
    ]


def test_price_periods_break_ties_by_lower_price_and_span_sales_gaps(spark):
    documents = [
        make_order_in_week(0, line(price=10), line(price=12)),
        make_order_in_week(3, line(price=10)),
        make_order_in_week(4, line(price=12)),
    ]
    periods_df = prices.build_price_periods(make_order_lines_df(spark, documents))
    assert collect_sorted(
        periods_df,
        "unit_price",
        "first_week",
        "last_week",
        "previous_price",
        "gross_quantity",
    ) == [
        (10, week_start_date(0), week_start_date(3), None, 3),
        (12, week_start_date(4), week_start_date(4), 10, 1),
    ]


def test_elasticity_is_minus_one_when_price_doubles_and_share_halves(spark):
    documents = [
        make_order_in_week(week, line("A", units, 40 // units), line("B", 10 - units))
        for week, units in enumerate([4, 2, 4, 2])
    ]
    assert collect_sorted(
        prices.estimate_price_elasticity(make_order_lines_df(spark, documents)),
        "sku",
        "elasticity",
    ) == [("A", -1)]


def test_top_skus_break_ties_by_sku_and_abc_classes_use_preceding_cumulative_share(
    spark,
):
    lines_df = make_order_lines_df(
        spark,
        [
            make_order_in_week(
                0, line("A", 16, 5), line("C", 1, 10), line("B", 1, 10), line("", 1, 99)
            )
        ],
    )
    actual = collect_sorted(
        products.get_top_skus(lines_df, count=2), "sales_rank", "sku", "sales_share"
    )
    assert actual == [(1, "A", 0.8), (2, "B", 0.1)]
    assert collect_sorted(
        products.assign_abc_classes(lines_df), "sku", "abc_class"
    ) == [("A", "A"), ("B", "B"), ("C", "B")]


def test_variant_refunds_are_capped_at_quantity_sold(spark):
    refunds = [{"refund_line_items": [{"line_item_id": 1, "quantity": "5"}]}]
    documents = [
        make_order_in_week(
            0,
            line(variant_title="S"),
            line(quantity=3, variant_title="L", id=2),
            refunds=refunds,
        ),
        make_order_in_week(0, line(quantity=9, variant_title="L"), cancelled_at="x"),
    ]
    refund_rates_df = products.compute_variant_refund_rates(
        make_order_lines_df(spark, documents)
    )
    assert collect_sorted(
        refund_rates_df, "variant_title", "refund_rate", "product_refund_rate"
    ) == [("L", 0, 0.25), ("S", 1, 0.25)]


def test_gap_requires_three_empty_weeks_between_sales_and_empty_quarter_is_null(spark):
    lines_df = make_order_lines_df(
        spark,
        [
            make_order_in_week(0, line(quantity=8)),
            make_order_in_week(4, line(quantity=8)),
            make_order_in_week(7, line()),
        ],
    )
    assert collect_sorted(
        products.find_sales_gaps(lines_df), "first_week", "last_week", "missed_units"
    ) == [(week_start_date(1), week_start_date(3), 3)]
    actual = collect_sorted(
        products.pivot_units_by_quarter(lines_df),
        "q1_2025",
        "q2_2025",
        "q3_2025",
        "total_net_quantity",
    )
    assert actual == [(None, 16, 1, 17)]


@pytest.fixture
def renamed_lines(spark):
    """Order lines where SKU B is retitled and then becomes SKU A, interleaved with lines that have no SKU."""
    return make_order_lines_df(
        spark,
        [
            make_order_in_week(
                0, line("B", title="Tee"), line(None, title="Shirt", id=2)
            ),
            make_order_in_week(1, line("B", title="Shirt"), order_id=2),
            make_order_in_week(2, line(None, title="Shirt", id=3), order_id=3),
            make_order_in_week(
                3,
                line("A", title="Shirt"),
                line("B", title="Shirt"),
                line("", title="Shirt", id=4),
                order_id=4,
            ),
        ],
    )


def test_latest_labels_are_current_and_sku_imputation_has_no_lookahead(renamed_lines):
    assert collect_sorted(
        catalogue.build_label_history(renamed_lines),
        "sku",
        "product_title",
        "line_count",
        "is_current",
    ) == [
        ("B", "Shirt", 2, True),
        ("B", "Tee", 1, False),
    ]
    assert collect_sorted(
        catalogue.impute_missing_skus(renamed_lines),
        "line_item_id",
        "proposed_sku",
        "donor_age_seconds",
    ) == [
        (2, None, None),
        (3, "B", 7 * 24 * 3600),
        (4, "A", 0),
    ]


def test_order_with_two_skus_in_same_identity_group_counts_once(renamed_lines):
    actual = collect_sorted(
        catalogue.build_identity_groups(renamed_lines), "sku", "group_sku", "group_size"
    )
    assert actual == [("A", "A", 2), ("B", "A", 2)]
    last_week_df = catalogue.build_unified_weekly_detail(renamed_lines).filter(
        f"week = '{week_start_date(3)}' AND group_sku = 'A'"
    )
    assert collect_sorted(
        last_week_df, "latest_title", "order_count", "net_quantity"
    ) == [("Shirt", 1, 2)]


@pytest.fixture
def story(spark):
    """Updates for an order that is created, paid, edited and deleted. The payment arrives twice, the next month."""
    paid = make_order_update(2, "paid", 1, received_at=time_after_start(days=40))
    edited = make_order_update(
        3,
        "edited",
        3,
        current_total_price="25",
        line_items=[line(quantity=2), line(id=2)],
    )
    deleted = make_order_update(4, "deleted", 24 * 35)
    return table(
        spark,
        "order_updates",
        [
            make_order_update(1, "created", 0, financial_status="pending"),
            edited,
            deleted,
            paid,
            paid,
        ],
    )


def test_deletion_closes_last_period_and_transitions_ignore_duplicates(story):
    assert collect_sorted(
        feed.build_state_periods(feed.extract_version_states(story)),
        "period_number",
        "valid_to",
        "is_current",
    ) == [
        (period_number, to_naive(time_after_start(hours=end_hour)), False)
        for period_number, end_hour in enumerate([1, 3, 24 * 35], start=1)
    ]
    assert collect_rows(feed.summarise_status_transitions(story)) == [
        ("north", "pending", "paid", 1, 1, 3600, 3600)
    ]


def test_month_end_sales_use_arrival_cutoff_and_ignore_stale_updates(story):
    assert collect_sorted(
        feed.compute_month_end_sales(story, SUMMER_PERIOD),
        "closing_date",
        "current_net_sales",
    ) == [(date(2025, 7, 1), 25)]


def test_detects_line_changes_and_out_of_order_updates(story):
    actual = collect_sorted(
        feed.detect_line_changes(story),
        "line_item_id",
        "update_id",
        "change_kind",
        "old_quantity",
        "new_quantity",
    )
    assert actual == [
        (1, 3, "quantity_changed", 1, 2),
        (2, 3, "added", None, 1),
    ]
    actual = collect_sorted(
        feed.profile_lateness(story),
        "messages",
        "surplus_copies",
        "over_two_days",
        "overtaken",
    )
    assert actual == [(4, 1, 1, 1)]


@pytest.mark.parametrize(
    ("hours", "verdict", "update_id"),
    [(-1, "no_earlier_version", None), (1, "agrees", 2), (3, "differs", 3)],
)
def test_snapshot_is_compared_to_feed_version_as_of_fetch_time(
    spark, story, hours, verdict, update_id
):
    snapshot_df = table(
        spark, "order_docs", [make_order(fetched_at=time_after_start(hours=hours))]
    )
    assert collect_sorted(
        feed.compare_snapshots_to_feed(snapshot_df, story), "verdict", "update_id"
    ) == [(verdict, update_id)]
