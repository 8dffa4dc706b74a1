"""Model tests: accuracy on held-out sample orders, and behaviour on small synthetic datasets with known results."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import datetime
from itertools import permutations
from random import Random

import numpy as np
import pytest

from tests.building import (
    time_after_start,
    line,
    make_order_lines_df,
    make_order,
    make_orders_df,
    make_refund_transaction,
    table,
)
from tests.comparing import assert_same_rows, collect_rows
from tillbook.common.frames import create_local_df
from tillbook.common.scratch import materialize
from tillbook.models import (
    communities,
    forecasts,
    recommendations,
    refund_reasons,
    refund_risk,
    segments,
)
from tillbook.operators.baskets import build_basket_items
from tillbook.operators.orders import reported_orders
from tillbook.plans import inputs, predictions

NEW_YEAR = datetime(2026, 1, 1)
LATER = "2026-04-01"


def make_basket_orders(baskets, first_id=0, **fields):
    return [
        make_order(first_id + i, line_items=[*map(line, skus)], **fields)
        for i, skus in enumerate(baskets)
    ]


def test_refund_risk_auc_and_calibration_on_held_out_orders(spark, data_root, tmp_path):
    scored = (
        predictions.refund_risk_model(spark, str(data_root / "sf0.01"), str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    positives, negatives = (
        scored.refund_probability[scored.was_refunded == label].to_numpy()
        for label in (True, False)
    )
    roc_auc = np.mean(positives[:, None] > negatives)
    assert roc_auc >= 0.62
    assert abs(scored.refund_probability.mean() - scored.was_refunded.mean()) <= 0.03
    assert json.loads((tmp_path / "metrics.json").read_text())[
        "roc_area"
    ] == pytest.approx(roc_auc, abs=0.01)


def test_refund_risk_has_no_post_checkout_leakage(spark, tmp_path):
    refunds = [{"transactions": [make_refund_transaction(10)]}]
    refund_fields = {
        "refunds": refunds,
        "financial_status": "refunded",
        "current_total_price": "0",
    }
    training = make_basket_orders(
        [["tight jeans"]] * 40, **refund_fields
    ) + make_basket_orders([["scarf"]] * 60, 100)
    holdout = [
        make_order(201, created_at=LATER, line_items=[line("tight jeans")]),
        make_order(
            202, created_at=LATER, line_items=[line("tight jeans")], **refund_fields
        ),
        make_order(203, created_at=LATER, line_items=[line("scarf")]),
        make_order(
            204,
            created_at=LATER,
            line_items=[line("never seen", -3), None],
            store="new",
            currency=None,
        ),
        make_order(205, created_at=LATER, line_items=None, total_price=None),
        make_order(206, created_at=LATER, cancelled_at=LATER),
    ]
    scored_df = refund_risk.backtest(
        make_orders_df(spark, training + holdout + holdout),
        NEW_YEAR,
        f"{tmp_path}/model",
    ).rows
    risk = dict(collect_rows(scored_df.select("order_id", "refund_probability")))
    assert scored_df.count() == len(risk) == 5
    assert risk[201] == risk[202] > risk[203]
    rerun_df = refund_risk.backtest(
        make_orders_df(spark, holdout + training[::-1]), NEW_YEAR, f"{tmp_path}/again"
    ).rows
    assert dict(collect_rows(rerun_df.select("order_id", "refund_probability"))) == risk
    assert all(0 < probability < 1 for probability in risk.values())


def test_refund_risk_learns_rare_token_in_large_vocabulary(spark, tmp_path):
    refund_fields = {"refunds": [{"transactions": [make_refund_transaction(10)]}]}
    long_text_baskets = [
        [" ".join(f"w{i}" for i in range(start, start + 1000))]
        for start in range(0, 30_000, 1000)
    ]
    neutral = long_text_baskets * 3 + [[""]] * 100
    training = make_basket_orders(neutral) + make_basket_orders(
        neutral + [["flimsy"]] * 5, 1000, **refund_fields
    )
    holdout = make_basket_orders([["flimsy"], [""]], 300, created_at=LATER)
    documents_df = materialize(table(spark, "order_docs", training + holdout))
    scored_df, metrics = refund_risk.backtest(
        reported_orders(documents_df), NEW_YEAR, f"{tmp_path}/model"
    )
    risk = dict(collect_rows(scored_df.select("order_id", "refund_probability")))
    assert risk[300] > risk[301] + 0.02
    assert metrics["converged"]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_error_is_bounded_relative_to_naive_baselines(spark, data_root, scale):
    sample = (spark, str(data_root / scale))
    store_forecast_df, errors = forecasts.forecast_store_orders(inputs.orders(*sample))
    assert errors["forecast_error"] == pytest.approx(
        sum(abs(row[2] - row[3]) for row in collect_rows(store_forecast_df))
    )
    assert errors["forecast_error"] <= 1.25 * min(
        errors["last_week_error"], errors["mean_of_eight_error"]
    )
    sku_forecast_df, errors = forecasts.forecast_sku_demand(inputs.lines(*sample))
    assert errors["forecast_error"] == pytest.approx(
        sum((row[3] - row[4]) ** 2 for row in collect_rows(sku_forecast_df))
    )
    assert errors["forecast_error"] < min(
        errors["last_week_error"], errors["zero_error"]
    )


def test_forecasts_have_no_leakage_from_held_out_weeks(spark):
    steady = [
        make_order(
            week, created_at=time_after_start(weeks=week - 22, days=3).isoformat()
        )
        for week in range(68)
    ]
    spike = [
        make_order(
            99,
            created_at="2026-04-20",
            line_items=[line("TEE", 500), line("NEW"), line(None)],
        )
    ]
    forecast_df, errors = forecasts.forecast_sku_demand(
        make_order_lines_df(spark, steady + spike)
    )
    assert [
        row[1:]
        for row in sorted(
            collect_rows(
                forecast_df.selectExpr("week", "sku", "actual_units", "forecast_units")
            )
        )
    ] == [("TEE", actual, 1.0) for actual in (500, 0, 0, 0)]
    assert (errors["last_week_error"], errors["zero_error"]) == (499**2 + 3, 500**2)
    forecast_df, _ = forecasts.forecast_store_orders(
        make_orders_df(
            spark, steady + spike + [make_order(store="new", created_at=LATER)]
        )
    )
    assert [row[2:] for row in sorted(collect_rows(forecast_df))] == [(1, 1.0)] * 5 + [
        (0, 1.0)
    ] * 3


def test_store_forecast_follows_trend_and_ignores_outlier(spark):
    counts = [5 + week + 200 * (week == 61) for week in range(64)]
    orders = [
        make_order(created_at=time_after_start(weeks=week - 22, days=3).isoformat())
        for week in range(64)
    ]
    documents = [
        document for document, count in zip(orders, counts) for _ in range(count)
    ]
    forecast_df, _ = forecasts.forecast_store_orders(make_orders_df(spark, documents))
    assert [row[3] for row in sorted(collect_rows(forecast_df))] == [
        5 + week for week in range(64, 72)
    ]


def test_recommendations_beat_best_seller_baseline_on_held_out_baskets(
    spark, data_root
):
    _, metrics = recommendations.backtest(
        inputs.lines(spark, str(data_root / "sf0.1")), datetime(2026, 3, 1)
    )
    assert metrics["hits"] >= 1.05 * metrics["best_seller_hits"]


def test_every_training_sku_gets_top_k_recommendations_without_leakage(spark):
    training = make_basket_orders(
        [["lamp", "bulb"]] * 5 + [[sku] for sku in "abcdef"] * 6 + [["", None]]
    )
    small_store = make_basket_orders([["x"], ["y"]], store="south")
    holdout = make_basket_orders(
        [["lamp", "bulb"]] + [["lamp", "unseen"]] * 9, 500, created_at=LATER
    )
    suggestions_df, metrics = recommendations.backtest(
        make_order_lines_df(spark, training + small_store + holdout), NEW_YEAR
    )
    suggestions = defaultdict(list)
    for _, sku, _, suggested_sku in sorted(collect_rows(suggestions_df)):
        suggestions[sku].append(suggested_sku)
    assert (suggestions.pop("x"), suggestions.pop("y"), suggestions["lamp"]) == (
        ["y"],
        ["x"],
        ["bulb", *"abcd"],
    )
    assert suggestions.keys() == {"lamp", "bulb", *"abcdef"}
    assert all(
        len(set(top_skus) - {sku}) == len(top_skus) == 5
        for sku, top_skus in suggestions.items()
    )
    assert metrics == {"hits": 2, "best_seller_hits": 0}


def test_large_overlapping_baskets_are_not_exploded_into_all_pairs(spark):
    basket_exprs = (
        "'north' AS store",
        "id DIV 50000 AS order_id",
        "string(id % 50000 + id DIV 50000 * 5000) AS sku",
    )
    suggestions_df = recommendations.suggest_skus(
        spark.range(100_000).selectExpr(*basket_exprs)
    )
    overlap_count_expr = "count_if(int(suggested_sku) BETWEEN 5000 AND 49999)"
    assert collect_rows(suggestions_df.selectExpr("count(*)", overlap_count_expr)) == [
        (5 * 55_000, 5 * 55_000)
    ]


def collect_recommendations(spark, store_baskets, top_k=5):
    items = [
        (store, order_id, sku)
        for store, baskets in store_baskets.items()
        for order_id, skus in enumerate(baskets)
        for sku in skus
    ]
    suggestions_df = recommendations.suggest_skus(
        create_local_df(spark, items, "store STRING, order_id BIGINT, sku STRING"),
        top_k,
    )
    return sorted(collect_rows(suggestions_df))


def brute_force_recommendations(store, baskets, top_k):
    order_counts = Counter(sku for skus in baskets for sku in skus)
    pair_counts = Counter(pair for skus in baskets for pair in permutations(skus, 2))
    priors = {
        sku: 20 * count / order_counts.total() for sku, count in order_counts.items()
    }
    for sku in order_counts:
        cooccurrences = {
            other: pair_counts[sku, other] for other in order_counts if other != sku
        }
        ranked = sorted(
            (-(count * (count >= 2) + priors[other]), other)
            for other, count in cooccurrences.items()
        )
        yield from (
            (store, sku, rank, other)
            for rank, (_, other) in enumerate(ranked[:top_k], 1)
        )


def test_cooccurring_niche_skus_outrank_more_popular_skus(spark):
    sku_groups = [[f"{prefix}{i}" for i in range(16)] for prefix in "abc"]
    baskets = [["lamp", "bulb", *group] for group in sku_groups] + sku_groups * 4
    assert {("north", "lamp", 1, "bulb"), ("north", "bulb", 1, "lamp")} <= set(
        collect_recommendations(spark, {"north": baskets})
    )


@pytest.mark.parametrize("count", [1, 5])
def test_recommendations_match_brute_force(spark, count):
    rng, store_baskets = Random(8), {}
    for store in map(str, range(60)):
        skus = [*map(str, range(rng.choice([3, 6, 20, 60, 150])))]
        sizes = rng.choices([1, 2, 4, 5, 16, 17, 40, 100], k=rng.choice([3, 8, 40]))
        baskets = [rng.sample(skus, min(size, len(skus))) for size in sizes]
        store_baskets[store] = baskets + rng.choices(baskets, k=rng.randrange(5))
    expected = (
        row
        for store, baskets in store_baskets.items()
        for row in brute_force_recommendations(store, baskets, count)
    )
    assert collect_recommendations(spark, store_baskets, count) == sorted(expected)


@pytest.mark.parametrize(("count", "small_up_to"), [(1, 2), (5, 16)])
def test_cooccurrences_are_summed_across_small_and_large_baskets(
    spark, count, small_up_to
):
    rng, store_baskets = Random(9), {}
    for store in map(str, range(40)):
        skus = [*map(str, range(rng.choice([6, 20, 60, 150])))]
        sizes = rng.choices(
            [1, 2, 2, 2, 4, 5, 16, 17, 40, 100], k=rng.choice([3, 8, 40])
        )
        baskets = [rng.sample(skus, min(size, len(skus))) for size in sizes]
        store_baskets[store] = baskets + rng.choices(baskets, k=rng.randrange(5))
    rows = [
        (store, order_id, sku)
        for store, baskets in store_baskets.items()
        for order_id, skus in enumerate(baskets)
        for sku in skus
    ]
    items_df = create_local_df(spark, rows, "store STRING, order_id BIGINT, sku STRING")
    expected = (
        row
        for store, baskets in store_baskets.items()
        for row in brute_force_recommendations(store, baskets, count)
    )
    assert sorted(
        collect_rows(recommendations.suggest_skus(items_df, count, small_up_to))
    ) == sorted(expected)


def test_small_baskets_are_not_rejoined_per_candidate(spark, total_work):
    rng = Random(10)
    rows = [
        ("north", order_id, str(sku))
        for order_id in range(3000)
        for sku in rng.sample(range(40), 4)
    ]
    suggestions_df = recommendations.suggest_skus(
        create_local_df(spark, rows, "store STRING, order_id BIGINT, sku STRING")
    )
    assert 0 < total_work(suggestions_df)["joined_rows"] < 3 * len(rows)


def test_skus_shared_by_large_baskets_outrank_best_sellers(spark):
    basket_exprs = (
        "'north' AS store",
        "id DIV 50000 AS order_id",
        "string(id % 50000 + id DIV 50000 * 5000) AS sku",
    )
    single_item_exprs = (
        "'north' AS store",
        "id + 2 AS order_id",
        "string(id % 20 + id DIV 60 * 50000) AS sku",
    )
    items_df = (
        spark.range(100_000)
        .selectExpr(*basket_exprs)
        .union(spark.range(120).selectExpr(*single_item_exprs))
    )
    suggestions_df = recommendations.suggest_skus(items_df).where(
        "int(sku) BETWEEN 5000 AND 49999"
    )
    assert (
        suggestions_df.where("int(suggested_sku) BETWEEN 5000 AND 49999").count()
        == 5 * 45_000
    )


def test_segments_are_compact_and_do_not_depend_on_row_order(
    spark, data_root, tmp_path, caplog
):
    caplog.set_level("INFO", "tillbook")
    orders_df = inputs.orders(spark, str(data_root / "sf0.01"))
    segmented_df = segments.segment_orders(orders_df, f"{tmp_path}/one")
    assert_same_rows(
        segments.segment_orders(orders_df.repartition(5), f"{tmp_path}/other"),
        segmented_df,
    )
    assert "segments converged" in caplog.text
    pdf = segmented_df.toArrow().to_pandas()
    features = np.c_[
        np.log1p(pdf.gross_items),
        np.log1p(pdf.line_count),
        pdf.discount_share,
        pdf.shipping_share,
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == pdf.segment) >= 0.9
    assert (
        distances[np.arange(len(pdf)), pdf.segment].sum() <= 0.45 * (features**2).sum()
    )


@pytest.mark.parametrize("sizes", [[], [1], [1, 2], [1, 1000, 1001, 1002, 1003, 1004]])
def test_low_cardinality_input_gets_one_segment_per_distinct_point(
    spark, tmp_path, sizes
):
    orders = [
        make_order(order_id, line_items=[line(quantity=size)])
        for order_id, size in enumerate(sizes + sizes[:1] * 200)
    ]
    segmented_df = segments.segment_orders(
        make_orders_df(spark, orders), f"{tmp_path}/model"
    )
    rows = collect_rows(segmented_df.select("gross_items", "segment"))
    assert len(rows) == len(orders)
    assert len(set(rows)) == len({segment for _, segment in rows}) == len(sizes)


def test_detects_communities_connected_by_hub_sku(spark, monkeypatch):
    original_mergers = communities._mergers
    merge_counts = []

    def spy_mergers(flows):
        merge_counts.append((merges_df := original_mergers(flows)).count())
        return merges_df

    monkeypatch.setattr(communities, "_mergers", spy_mergers)
    rng = Random(6)
    expected_groups = [
        [f"{category} {i}" for i in range(8)]
        for category in ("garden", "kitchen", "office", "sport")
    ]
    baskets = [
        rng.sample(rng.choice(expected_groups), 3) + ["bag"] * (rng.random() < 0.2)
        for _ in range(600)
    ]
    communities_df = communities.detect_sku_communities(
        build_basket_items(
            make_order_lines_df(
                spark, make_basket_orders([*baskets, ["loner"], ["", None]])
            )
        )
    )
    assert merge_counts[-1] == 0 < min(merge_counts[:-1])
    members = defaultdict(list)
    for sku, community, size in sorted(
        collect_rows(communities_df.select("sku", "community_sku", "community_size"))
    ):
        members[community, size].append(sku)
    assert all(
        name in skus and size == len(skus) for (name, size), skus in members.items()
    )
    groups_without_hub = [
        [sku for sku in skus if sku != "bag"] for skus in members.values()
    ]
    assert sorted(filter(None, groups_without_hub)) == sorted(
        [*expected_groups, ["loner"]]
    )


def test_refund_reasons_ignore_boilerplate_prefixes_and_preserve_totals(spark):
    # These refund notes are synthetic.
    rng = Random(7)
    phrases_by_amount = {
        1: ["too small", "waist tight", "needs bigger size"],
        100: ["parcel lost", "never delivered", "courier late"],
        10_000: ["seam torn", "zip broken", "Naht gerissen"],
    }

    def make_note(phrases):
        prefix = rng.choice(["", "Buyer says: ", "By phone, "])
        return prefix + "; ".join(rng.sample(phrases, rng.choice([1, 2])))

    notes = [
        (make_note(phrases), amount)
        for amount, phrases in phrases_by_amount.items()
        for _ in range(150)
    ]
    notes += [
        ("la " * 5000 + "alas the ZIP is broken", 10_000),
        ("something else", 3),
        (None, 2),
        (" 123 ", 2),
    ]
    orders = [
        make_order(
            refunds=[{"note": note, "transactions": [make_refund_transaction(amount)]}]
        )
        for note, amount in notes
    ]
    reason_rows = refund_reasons.summarise_refund_reasons(
        make_orders_df(spark, orders)
    ).collect()
    phrases = {
        row.refund_amount: sorted((row.typical_phrases or row.reason).split("; "))
        for row in reason_rows
    }
    assert phrases == {
        150: sorted(phrases_by_amount[1]),
        150 * 100: sorted(phrases_by_amount[100]),
        151 * 10_000: sorted(map(str.lower, phrases_by_amount[10_000])),
        3: [refund_reasons.NO_REASON],
        4: [refund_reasons.NO_NOTE],
    }
    assert sum(row.refund_count for row in reason_rows) == len(notes)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sample_notes_yield_five_reasons_and_match_refund_total(
    spark, data_root, scale
):
    orders_df = inputs.orders(spark, str(data_root / scale))
    reason_rows = refund_reasons.summarise_refund_reasons(orders_df).collect()
    descriptions = {row.typical_phrases for row in reason_rows} - {None}
    assert len(descriptions) == 5
    assert not any("buyer says" in phrases for phrases in descriptions)
    assert (
        sum(row.refund_amount for row in reason_rows)
        == orders_df.selectExpr("sum(refund_amount)").first()[0]
    )
