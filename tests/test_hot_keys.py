"""Tests that skewed partitions are split when aggregates are joined back to their rows. The data is synthetic."""

from __future__ import annotations

import pytest

from tests.building import (
    line,
    make_order_lines_df,
    make_order_update,
    make_order,
    table,
)
from tillbook.common import scratch
from tillbook.models import communities, recommendations
from tillbook.operators import baskets, catalogue, feed, titles
from tillbook.streaming.alerts import UnpaidOrders


@pytest.fixture
def items(spark):
    """Return basket items in which one hot SKU is bought twice with each of 3,000 other SKUs."""
    purchases_df = spark.range(6000).selectExpr(
        "'north' AS store",
        "id AS order_id",
        "explode(array('best', string(id DIV 2))) AS sku",
    )
    return scratch.materialize(purchases_df)


@pytest.fixture
def restless_feed(spark):
    """Return a skewed change feed in which nearly all updates belong to one order."""
    updates = [
        make_order_update(
            update_id, "edited", update_id / 100, update_id if update_id < 50 else 1
        )
        for update_id in range(3000)
    ]
    return scratch.materialize(table(spark, "order_updates", updates))


def test_pair_affinity_uses_skew_joins_for_hot_sku(items, split_joins):
    assert {"sku, store", "sku_b, store"} <= set(
        split_joins(baskets.compute_pair_affinity(items))
    )


def test_recommendations_use_skew_joins_for_hot_sku(items, split_joins):
    assert {"sku, store", "suggested_sku, store", "store"} <= set(
        split_joins(recommendations.suggest_skus(items))
    )


def test_community_detection_uses_skew_joins_for_hot_sku_and_its_community(
    items, split_joins
):
    skew_join_keys = split_joins(communities.detect_sku_communities(items))
    assert (
        skew_join_keys[0] in ("store", "sku, store")
        and "sku, store" in skew_join_keys[:2]
    )
    assert skew_join_keys.count("collection, store") >= 4


def test_fuzzy_matching_uses_skew_join_for_oversized_bucket(
    spark, setting, split_joins
):
    titles_df = spark.range(1500).selectExpr(
        "'north' AS store",
        "concat('plain cotton shirt ', left(sha1(string(id)), 8)) AS title",
    )
    setting("spark.sql.shuffle.partitions", 32)
    assert "bucket, store" in split_joins(titles.fuzzy_match_titles(titles_df))


def test_identity_groups_use_skew_joins_when_most_skus_share_a_title(
    spark, split_joins
):
    orders = [
        make_order(
            order_id,
            line_items=[
                line(
                    f"sku {order_id}", title="Gift" if order_id > 50 else str(order_id)
                )
            ],
        )
        for order_id in range(3000)
    ]
    lines_df = scratch.materialize(
        make_order_lines_df(spark, orders).select(
            "store", "sku", "product_title", "variant_title", "week", "created_ts"
        )
    )
    assert {"store, product_title, variant_title", "store, root"} <= set(
        split_joins(catalogue.build_identity_groups(lines_df))
    )


def test_snapshot_comparison_uses_skew_join_for_hot_order(
    spark, restless_feed, split_joins
):
    assert "order_id, store" in split_joins(
        feed.compare_snapshots_to_feed(
            table(spark, "order_docs", [make_order(1)]), restless_feed
        )
    )


def test_unpaid_order_alerts_use_skew_join_for_hot_order(
    spark, restless_feed, split_joins, tmp_path
):
    job = UnpaidOrders(spark, str(tmp_path))
    job.store(job.changes(restless_feed), 0)
    assert "store, order_id" in split_joins(job.read())
