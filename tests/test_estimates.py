"""Tests for approximate aggregations and sampling, checked against exact results."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import ceil, floor, sqrt
from random import Random

import pytest

from tests.building import time_after_start, line, make_order, table
from tests.comparing import assert_same_rows, collect_rows
from tillbook.common.scratch import materialize
from tillbook.operators import audits, sketches
from tillbook.operators.lines import explode_order_lines
from tillbook.operators.orders import reported_orders


@pytest.fixture(scope="module")
def documents():
    """Generate orders with hot, mid-frequency and long-tail SKUs, plus duplicates, null IDs and empty labels."""
    rng = Random(5)

    def random_sku():
        return rng.choice(
            [
                "hot",
                "",
                f"mid {int(rng.expovariate(0.05))}",
                f"tail {rng.randrange(10**6)}",
            ]
        )

    generated_orders = [
        make_order(
            order_id,
            created_at=time_after_start(weeks=rng.choice([0, 1, 20])).isoformat(),
            current_total_price=f"{rng.lognormvariate(3, 1):.2f}",
            line_items=[line(random_sku(), variant_title=size) for size in "SM"],
        )
        for order_id in range(20_000)
    ]
    edge_cases = [
        make_order(None, line_items=[line("no ids")]),
        make_order(7, store="south", currency=None, line_items=None),
    ]
    return generated_orders + generated_orders[:3000] + edge_cases


@pytest.fixture(scope="module")
def orders(spark, documents):
    return reported_orders(materialize(table(spark, "order_docs", documents)))


def assert_close_counts(estimates, ids_by_key):
    assert estimates.keys() == ids_by_key.keys()
    errors = [
        (abs(estimates[key] - len(ids - {None})), len(ids - {None}))
        for key, ids in ids_by_key.items()
    ]
    assert all(error <= max(0.15 * count, 3) for error, count in errors)
    assert sum(error > max(0.05 * count, 2) for error, count in errors) <= ceil(
        len(errors) / 100
    )


def test_distinct_order_estimates_per_sku_are_within_tolerance(orders, documents):
    order_ids_by_sku = defaultdict(set)
    line_counts = Counter()
    for document in documents:
        for line_item in document["line_items"] or []:
            order_ids_by_sku[line_item["sku"]].add(document["id"])
            line_counts[line_item["sku"]] += 1
    actual = collect_rows(sketches.estimate_sku_orders(explode_order_lines(orders)))
    assert {sku: count for _, sku, count, _ in actual} == line_counts
    assert_close_counts(
        {sku: estimate for _, sku, _, estimate in actual}, order_ids_by_sku
    )
    assert ("north", "no ids", 1, 0) in actual


def test_materialized_weekly_sketches_count_multi_variant_order_once(orders, documents):
    order_ids_by_group = defaultdict(set)
    for document in documents:
        quarter_start_month = 4 if document["created_at"] < "2025-07" else 10
        for line_item in document["line_items"] or []:
            order_ids_by_group[quarter_start_month, line_item["title"]].add(
                document["id"]
            )
            order_ids_by_group[quarter_start_month, None].add(document["id"])
    rollup_df = sketches.roll_up_product_orders(
        materialize(sketches.build_weekly_order_sketches(explode_order_lines(orders)))
    )
    assert_close_counts(
        {
            (start.month, title): estimate
            for _, start, title, _, estimate in collect_rows(rollup_df)
        },
        order_ids_by_group,
    )


def test_quantile_rank_error_is_within_half_a_percent(orders, documents):
    values_by_store_month = defaultdict(list)
    for document in documents:
        values_by_store_month[
            document["store"], int(document["created_at"][5:7])
        ].append(float(document["current_total_price"]))
    actual = sketches.estimate_order_value_quantiles(orders).collect()
    assert len(actual) == len(values_by_store_month)
    for row in actual:
        values = sorted(values_by_store_month[row.store, row.month_start.month])
        assert (row.net_orders, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, quantile in sketches.QUANTILES.items():
            min_rank = floor((quantile - 0.005) * len(values))
            max_rank = ceil((quantile + 0.005) * len(values))
            assert row[name] in values[max(min_rank - 1, 0) : max_rank]


def test_finds_all_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    orders, documents
):
    exact_counts = Counter(
        line_item["sku"]
        for document in documents
        for line_item in document["line_items"] or []
        if line_item["sku"]
    )
    total = exact_counts.total()
    actual = {
        sku: (estimate, line_count)
        for _, sku, estimate, line_count in collect_rows(
            sketches.find_heavy_hitter_skus(explode_order_lines(orders))
        )
    }
    assert {
        sku for sku, count in exact_counts.items() if count >= total / 100
    } <= actual.keys()
    for sku, (estimate, line_count) in actual.items():
        assert line_count == total
        assert exact_counts[sku] >= total / 200 >= abs(estimate - exact_counts[sku])


def test_stratified_sample_is_uniform_deterministic_and_weighted_by_stratum_size(spark):
    large_strata = [
        make_order(order_id, store=f"store {store}")
        for store in range(30)
        for order_id in range(100)
    ]
    edge_cases = [
        make_order(
            1,
            currency=None,
            current_total_price="3",
            fetched_at=time_after_start(days=99),
        ),
        make_order(1),
        make_order(None),
    ]
    sample_df = audits.stratified_sample(
        reported_orders(
            table(spark, "order_docs", large_strata + large_strata[:500] + edge_cases)
        )
    )
    assert_same_rows(
        audits.stratified_sample(
            reported_orders(table(spark, "order_docs", edge_cases + large_strata[::-1]))
        ),
        sample_df,
    )
    assert collect_rows(sample_df.filter("store = 'north'")) == [
        ("north", None, True, 1, 1, 3, 1, 1.0)
    ]
    sampled_rows = sample_df.filter("store <> 'north'").collect()
    assert len({(row.store, row.order_id) for row in sampled_rows}) == 600
    assert len({(row.store, row.draw_number) for row in sampled_rows}) == 600
    assert {(row.stratum_size, row.weight) for row in sampled_rows} == {(100, 5.0)}
    assert abs(
        sum((row.order_id + 0.5) / 100 for row in sampled_rows) / 600 - 0.5
    ) <= 1.5 / sqrt(600)
