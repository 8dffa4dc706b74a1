"""Test scalable replacements for windows and all-pairs joins against brute force on skewed inputs and long chains."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from tests.building import line, make_order, table
from tests.comparing import collect_rows
from tillbook.common import running
from tillbook.common.components import connected_components
from tillbook.common.frames import create_local_df
from tillbook.common.scratch import materialize
from tillbook.operators import baskets, differences, titles
from tillbook.operators.orders import reported_orders
from tillbook.operators.refunds import sum_refunded_quantity_by_line


@pytest.mark.parametrize("whole_group_rows", [10, 10_000])
def test_running_aggregates_match_with_and_without_group_splitting(
    spark, setting, monkeypatch, whole_group_rows
):
    setting(running.MAX_GROUP_ROWS_CONF, whole_group_rows)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    materialized_dfs = []
    monkeypatch.setattr(
        running,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    rng = Random(1)
    keys = [
        rng.choice(["hot", "hot", None, f"key {rng.randrange(99)}"])
        for _ in range(3000)
    ]
    rows = [
        (key, position, position if rng.random() < 0.005 else None)
        for position, key in enumerate(keys)
    ]
    expected, values_by_key = set(), defaultdict(list)
    for key, position, value in rows:
        preceding_values = [
            previous for previous in values_by_key[key] if previous is not None
        ]
        values_by_key[key].append(value)
        running_max = (
            value if value is not None else max(preceding_values, default=None)
        )
        expected.add(
            (
                key,
                position,
                value,
                len(values_by_key[key]),
                running_max,
                max(preceding_values, default=None),
                min(preceding_values, default=None),
            )
        )
    result_df = running.with_running_aggregates(
        create_local_df(
            spark, rng.sample(rows, len(rows)), "key STRING, place INT, value INT"
        ),
        ["key"],
        ["place"],
        number=running.running_sum("1"),
        highest=running.running_max("value"),
        highest_before=running.preceding_max("value"),
        lowest_before=running.preceding_min("value"),
    )
    assert Counter(collect_rows(result_df)) == Counter(expected)
    assert len(materialized_dfs) == (whole_group_rows < len(rows))
    assert all(
        size < len(rows) / 4
        for sliced_df in materialized_dfs
        for _, size in collect_rows(sliced_df.groupBy("_slice").count())
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = Random(2).sample(range(1000), 1000)
    edges = [("north", a, b) for a, b in zip(path_nodes, path_nodes[1:])]
    edges += [("south", 0, leaf) for leaf in range(300)] * 2
    edges += [("south", 500 + i, 500 + (i + 1) % 5) for i in range(5)] + [
        ("south", 999, 999)
    ]
    nodes_by_component = defaultdict(set)
    components_df = connected_components(
        create_local_df(spark, edges, "store STRING, a INT, b INT"), ["store"]
    )
    for store, node, root in collect_rows(
        components_df.select("store", "node", "root")
    ):
        nodes_by_component[store, root].add(node)
    assert sorted(
        (store, sorted(nodes)) for (store, _), nodes in nodes_by_component.items()
    ) == [
        ("north", [*range(1000)]),
        ("south", [*range(300)]),
        ("south", [*range(500, 505)]),
    ]


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, start=1):
        diagonal, costs[0] = costs[0], row
        for column, target_char in enumerate(target, start=1):
            min_cost = min(
                costs[column] + 1,
                costs[column - 1] + 1,
                diagonal + (source_char != target_char),
            )
            diagonal, costs[column] = costs[column], min_cost
    return costs[-1]


@pytest.mark.parametrize("bucket_size", [3, 1000])
def test_fuzzy_matching_finds_all_pairs_regardless_of_bucket_size(spark, bucket_size):
    # The titles and their typos are synthetic.
    rng, alphabet = Random(3), "ab é限\U0001f455"

    def add_typos(title):
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(title) + 1)
            title = (
                title[:position]
                + rng.choice(["", *alphabet])
                + title[position + rng.randrange(2) :]
            )
        return title

    base_titles = [
        "a",
        "abab",
        "aaaaaaaa",
        "限\U0001f455é ab",
        "blue cotton shirt",
        "blu cotton skirt",
    ]
    product_titles = sorted(
        {add_typos(base_title) for base_title in base_titles for _ in range(60)} - {""}
    )
    expected = {
        ("north", a, b, distance)
        for a, b in combinations(product_titles, 2)
        if (distance := edit_distance(a, b)) <= 2
    }
    rows = [("north", title) for title in product_titles] + [("south", "abab")]
    matches_df = titles.fuzzy_match_titles(
        create_local_df(spark, rows, "store STRING, title STRING"), bucket_size
    )
    assert Counter(collect_rows(matches_df)) == Counter(expected)


def test_fuzzy_matching_needs_few_splits_for_titles_with_common_prefix_and_suffix(
    spark, monkeypatch
):
    split_calls, original_cut = [], titles._cut
    monkeypatch.setattr(
        titles, "_cut", lambda df: split_calls.append(df) or original_cut(df)
    )
    codes = [
        first * 3 + second * 3
        for first in "abcdefghijklmnopqrst"
        for second in "ABCDEFGHIJKLMNOPQRST"
    ]
    product_titles = [
        f"{'gift card ' * 12}{code}{' for any store' * 8}" for code in [*codes, "aaAAA"]
    ]
    matches_df = titles.fuzzy_match_titles(
        create_local_df(
            spark,
            [("north", title) for title in product_titles],
            "store STRING, title STRING",
        )
    )
    assert collect_rows(matches_df) == [
        ("north", product_titles[-1], product_titles[0], 1)
    ]
    assert len(split_calls) <= 3


@pytest.fixture(scope="module")
def shopping():
    """Generate small baskets skewed toward a hot SKU and three overlapping wholesale baskets larger than one tile."""
    rng = Random(4)
    skus = [f"sku {i:03}" for i in range(900)]
    small_baskets = [
        {*rng.sample(skus[280:300], rng.randrange(4)), rng.choice(["hot", skus[0]])}
        for _ in range(150)
    ]
    return [
        *small_baskets,
        set(skus[:330]),
        set(skus[270:620]),
        set(skus[290:300] + skus[600:]),
    ]


def make_basket_items_df(spark, sku_sets):
    rows = [
        ("north", order_id, sku)
        for order_id, basket in enumerate(sku_sets)
        for sku in basket
    ]
    return create_local_df(spark, rows, "store STRING, order_id BIGINT, sku STRING")


def count_itemsets(sku_sets, size):
    return Counter(
        itemset for basket in sku_sets for itemset in combinations(sorted(basket), size)
    )


def test_repeated_pair_counts_are_exact_for_large_baskets(spark, shopping):
    actual = collect_rows(
        baskets.find_repeated_pairs(make_basket_items_df(spark, shopping))
    )
    expected = [
        ("north", *pair, count)
        for pair, count in count_itemsets(shopping, 2).items()
        if count >= 2
    ]
    assert sorted(actual) == sorted(expected)


def test_frequent_bundle_counts_are_exact_for_large_baskets(spark, shopping):
    frequent_skus = {
        sku for (sku,), count in count_itemsets(shopping, 1).items() if count >= 3
    }
    itemset_counts = sum(
        (
            count_itemsets([basket & frequent_skus for basket in shopping], size)
            for size in (2, 3, 4)
        ),
        Counter(),
    )
    actual = collect_rows(
        baskets.mine_frequent_bundles(make_basket_items_df(spark, shopping))
    )
    assert {row[1 : 1 + row[5]]: row[6] for row in actual} == {
        itemset: count for itemset, count in itemset_counts.items() if count >= 3
    }


def test_copurchase_pagerank_matches_reference_on_explicit_graph(spark, shopping):
    weights = defaultdict(dict)
    for (a, b), count in count_itemsets(shopping, 2).items():
        weights[a][b] = weights[b][a] = count
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(10):
        contributions = {
            sku: scores[sku] / sum(neighbours.values())
            for sku, neighbours in weights.items()
        }
        scores = {
            sku: 0.15 / len(weights)
            + 0.85
            * sum(
                contributions[neighbour] * weight
                for neighbour, weight in neighbours.items()
            )
            for sku, neighbours in weights.items()
        }
    actual = collect_rows(
        baskets.compute_copurchase_pagerank(make_basket_items_df(spark, shopping))
    )
    assert {sku: count for _, sku, count, _ in actual} == {
        sku: len(neighbours) for sku, neighbours in weights.items()
    }
    assert {sku: score for _, sku, _, score in actual} == pytest.approx(
        scores, rel=1e-10
    )


def test_large_basket_is_not_exploded_into_all_pairs(spark):
    large_basket_df = spark.range(200_000).selectExpr(
        "'north' AS store", "-1L AS order_id", "string(id) AS sku"
    )
    items_df = large_basket_df.unionByName(
        make_basket_items_df(spark, [{"1", "2", "outside"}])
    )
    assert collect_rows(baskets.find_repeated_pairs(items_df)) == [
        ("north", "1", "2", 2)
    ]
    deduplicated_df = baskets.deduplicate_baskets(items_df)
    degree_counts_df = (
        baskets.count_neighbours(deduplicated_df, baskets.index_skus(deduplicated_df))
        .groupBy("neighbour_count")
        .count()
    )
    assert sorted(collect_rows(degree_counts_df)) == [
        (2, 1),
        (199_999, 199_998),
        (200_000, 2),
    ]


def test_identical_baskets_are_deduplicated_before_pair_expansion(spark):
    items_df = spark.range(2000 * 300).selectExpr(
        "'north' AS store", "id DIV 300 AS order_id", "string(id % 300) AS sku"
    )
    assert baskets.deduplicate_baskets(items_df).count() == 2 * 300
    assert collect_rows(
        baskets.find_repeated_pairs(items_df).groupBy("pair_orders").count()
    ) == [(2000, 300 * 299 // 2)]


def test_large_order_processing_is_not_quadratic_in_line_count(spark):
    line_count = 30_000
    refund_lines = [
        {"line_item_id": line_id, "quantity": "1"} for line_id in range(line_count // 2)
    ]
    large_order = make_order(
        current_total_price="100",
        line_items=[
            line(f"sku {line_id}", 1, 1, id=line_id) for line_id in range(line_count)
        ],
        refunds=[{"refund_line_items": refund_lines}],
    )
    orders_df = reported_orders(materialize(table(spark, "order_docs", [large_order])))
    assert (
        differences.find_order_differences(orders_df).first().line_net_sales
        == line_count // 2
    )
    assert (
        differences.compute_unit_differences(orders_df).first().line_net_units
        == line_count // 2
    )
    assert (
        sum_refunded_quantity_by_line(orders_df).filter("verdict = 'ok'").count()
        == line_count // 2
    )
    assert (
        sum(
            row.allocated_sales
            for row in differences.allocate_totals(orders_df).collect()
        )
        == 100
    )
