"""Item-to-item SKU recommendations for each store, based on co-purchases.

The top-k lists are identical to those from counting every pair. Pairs in small baskets are all counted once. In large
baskets a pair is counted only if it could enter the top k. Each large basket shortlists its best sellers as candidates
for all of its SKUs, and the most frequently shortlisted candidates form an initial top k. Every other candidate is then
counted too, unless an upper bound shows that it cannot outrank the k-th suggestion.

The cost scales with the number of items, except where many large baskets overlap in many different ways. In that case
it can reach the number of pairs in those baskets.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, floor, log2

from tillbook.common.frames import top_n_per_group, union_all
from tillbook.common.scratch import materialize
from tillbook.functions import dates
from tillbook.functions.columns import named_exprs, sum_columns
from tillbook.models.outcome import ModelResult
from tillbook.operators.baskets import (
    BASKET_KEY,
    SKU_KEY,
    filter_basket_lines,
    deduplicate_baskets,
    salted_basket_join,
    count_sku_orders,
)

# Weight of the store-wide popularity prior, measured in co-purchases.
_PRIOR_PURCHASES = 20
# Balances the work between the two passes. Does not affect the result.
_CANDIDATES_PER_SUGGESTION = 3

_SUGGESTED_SKU_KEY = ["suggested_sku", "store"]
_PAIR_COLUMNS = [*SKU_KEY, "suggested_sku", "orders"]
_SUGGESTION_COLUMNS = ["store", "sku", "suggestion_rank", "suggested_sku"]


def _get_best_seller_candidates(sku_counts: DataFrame, k: int) -> DataFrame:
    """Pair each SKU with its store's best sellers, taking ``k + 1`` in case the SKU itself is among them."""
    best_sellers = top_n_per_group(
        sku_counts, ["store"], [desc("orders"), "sku"], k + 1, "place"
    )
    shortlists = best_sellers.groupBy("store").agg(
        *named_exprs(best="collect_list(struct(sku AS suggested_sku, orders))")
    )
    return (
        sku_counts.join(materialize(shortlists), "store")
        .selectExpr(*SKU_KEY, "inline(best)")
        .filter("sku <> suggested_sku")
    )


def _score_expr(pair_orders: str) -> str:
    return f"{pair_orders} + {_PRIOR_PURCHASES} * orders / purchases"


def _can_enter_top_k(upper_bound: str) -> str:
    """Build a predicate for whether a candidate with at most ``upper_bound`` co-purchases could enter the top k."""
    upper_bound = f"least({upper_bound}, orders)"
    return f"{upper_bound} >= 2 AND ({_score_expr(upper_bound)} > last_merit OR {_score_expr(upper_bound)} = last_merit AND suggested_sku < last_sku)"


def _select_most_popular(
    candidates: DataFrame, keys: list[str], limit: int
) -> DataFrame:
    return top_n_per_group(
        candidates, keys, [desc("orders"), "suggested_sku"], limit, "place"
    ).drop("place")


def _count_small_basket_pairs(
    small_baskets: DataFrame, large_baskets: DataFrame, sku_counts: DataFrame
) -> DataFrame:
    """Count small-basket co-purchases (``sure``) for the pairs that could reach two co-purchases in total.

    ``is_open`` marks pairs whose SKUs both also appear in large baskets. All other counts are final.
    """
    large_basket_skus = large_baskets.selectExpr(
        *SKU_KEY, "true AS in_large"
    ).distinct()
    repeat_skus = materialize(
        sku_counts.filter("orders > 1")
        .select(*SKU_KEY)
        .join(large_basket_skus, SKU_KEY, "left")
        .fillna(False)
    )
    pairs = (
        small_baskets.join(repeat_skus, SKU_KEY)
        .groupBy(*BASKET_KEY, "copies")
        .agg(*named_exprs(members="sort_array(collect_list(struct(sku, in_large)))"))
        .selectExpr("store", "copies", "members", "posexplode(members) AS (place, one)")
        .selectExpr(
            "store", "copies", "one", "explode(slice(members, 1, place)) AS other"
        )
        .groupBy(*named_exprs(sku_a="one.sku", sku_b="other.sku"), "store")
        .agg(
            *named_exprs(
                sure="sum(copies)", is_open="bool_or(one.in_large AND other.in_large)"
            )
        )
        .filter("sure >= 2 OR is_open")
        .selectExpr(
            "store",
            "sure",
            "is_open",
            "stack(2, sku_a, sku_b, sku_b, sku_a) AS (sku, suggested_sku)",
        )
    )
    return materialize(
        pairs.join(
            sku_counts.withColumnRenamed("sku", "suggested_sku"), _SUGGESTED_SKU_KEY
        )
    )


def _shortlist_basket_items(
    large_baskets: DataFrame, sku_counts: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Split each basket into its top ``limit`` best sellers and the remaining items."""
    items = large_baskets.selectExpr(*BASKET_KEY, "sku AS suggested_sku")
    items_with_counts = items.join(
        sku_counts.withColumnRenamed("sku", "suggested_sku"), _SUGGESTED_SKU_KEY
    )
    shortlisted = materialize(
        _select_most_popular(items_with_counts, BASKET_KEY, limit)
    )
    return shortlisted, materialize(
        items_with_counts.join(shortlisted, [*BASKET_KEY, "suggested_sku"], "left_anti")
    )


def _count_shortlisted_pairs(
    partial_counts: DataFrame, large_baskets: DataFrame, shortlisted: DataFrame
) -> DataFrame:
    """Compute each pair's ``votes``: its ``sure`` count plus co-purchases in large baskets that shortlist the candidate."""
    shortlisted_pairs = large_baskets.join(shortlisted, BASKET_KEY).filter(
        "sku <> suggested_sku"
    )
    count_dfs = [
        partial_counts.selectExpr(*_PAIR_COLUMNS, "sure", "sure AS votes"),
        shortlisted_pairs.selectExpr(*_PAIR_COLUMNS, "0L AS sure", "copies AS votes"),
    ]
    return materialize(
        union_all(count_dfs).groupBy(*_PAIR_COLUMNS).agg(*sum_columns("sure", "votes"))
    )


def _count_exact_pair_orders(
    pairs: DataFrame, large_baskets: DataFrame, sku_counts: DataFrame
) -> DataFrame:
    """Return the ``pairs`` that share two or more baskets, with their exact ``pair_orders`` count.

    This is the small-basket count (``sure``) plus the matches found by probing the rarer SKU's large baskets.
    """
    probe_columns = named_exprs(
        pair=f"struct({', '.join(_PAIR_COLUMNS)})",
        sure="coalesce(sure, 0)",
        sku="if(own_orders <= orders, sku, suggested_sku)",
        other="if(own_orders <= orders, suggested_sku, sku)",
    )
    probes = materialize(
        pairs.join(
            sku_counts.withColumnRenamed("orders", "own_orders"), SKU_KEY
        ).select("store", *probe_columns)
    )
    matches = large_baskets.join(probes, SKU_KEY).join(
        large_baskets.selectExpr(*BASKET_KEY, "sku AS other"),
        [*BASKET_KEY, "other"],
        "left_semi",
    )
    return (
        union_all(
            [
                matches.select("pair", "copies"),
                probes.selectExpr("pair", "sure AS copies"),
            ]
        )
        .groupBy("pair")
        .agg(*named_exprs(pair_orders="sum(copies)"))
        .filter("pair_orders >= 2")
        .select("pair.*", "pair_orders")
    )


def _prune_non_shortlisted_skus(non_shortlisted: DataFrame, k: int) -> DataFrame:
    """Group SKUs by the set of baskets that left them off the shortlist, and keep the ``k + 1`` most popular per group.

    For any source SKU, ``k`` of these outrank each pruned SKU, unless the pruned SKU has ``votes`` from other baskets.
    Sets of baskets are compared by their size and a 128-bit digest.
    """
    fingerprint_exprs = {
        "baskets": "count(*)",
        **{f"digest_{seed}": f"bit_xor(xxhash64({seed}, order_id))" for seed in (1, 2)},
    }
    fingerprints = non_shortlisted.groupBy(*_SUGGESTED_SKU_KEY, "orders").agg(
        *named_exprs(**fingerprint_exprs)
    )
    top_skus = _select_most_popular(fingerprints, ["store", *fingerprint_exprs], k + 1)
    return materialize(non_shortlisted.join(top_skus, _SUGGESTED_SKU_KEY, "left_semi"))


def _find_non_shortlisted_candidates(
    large_baskets: DataFrame, candidates: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Find the pairs that could enter the top k through large baskets alone, without any ``votes``.

    For each SKU, skip its largest baskets as long as their best candidate could not enter the top k even if it were in
    all of them, and search the rest. Baskets are ordered by floor(log2(size)) to keep the window small.
    """
    basket_stats = materialize(
        candidates.groupBy(*BASKET_KEY)
        .agg(
            *named_exprs(
                basket_size="count(*)",
                best="min(struct(-orders, suggested_sku, orders))",
            )
        )
        .withColumn("magnitude", floor(log2("basket_size")))
    )
    sku_baskets = large_baskets.drop("basket_size").join(basket_stats, BASKET_KEY)
    sku_window = Window.partitionBy(*SKU_KEY)
    cumulative_window = sku_window.orderBy(desc("magnitude"))
    buckets_to_search = materialize(
        sku_baskets.groupBy(*SKU_KEY, "magnitude")
        .agg(*named_exprs(copies="sum(copies)", best="min(best)"))
        .withColumns(
            {
                "most": F.sum("copies").over(cumulative_window),
                "best": F.min("best").over(cumulative_window),
            }
        )
        .select("*", "best.suggested_sku", "best.orders")
        .join(thresholds, SKU_KEY)
        .withColumn("is_open", expr(_can_enter_top_k("most")))
        .withColumn("skipped", F.sum(expr("if(is_open, 0, copies)")).over(sku_window))
        .filter("is_open")
        .select(*thresholds.columns, "magnitude", "skipped")
    )
    return (
        salted_basket_join(
            sku_baskets.join(buckets_to_search, [*SKU_KEY, "magnitude"]),
            candidates.join(basket_stats, BASKET_KEY),
            "suggested_sku",
        )
        .filter("sku <> suggested_sku")
        .groupBy(*_PAIR_COLUMNS, "skipped", "purchases", "last_merit", "last_sku")
        .agg(*named_exprs(met="sum(copies)"))
        .filter(_can_enter_top_k("met + skipped"))
        .select(*_PAIR_COLUMNS)
    )


def _find_shortlisted_candidates(
    large_baskets: DataFrame, votes: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Find the pairs in ``votes`` that could enter the top k if every large basket of the SKU added to their count."""
    bounds = materialize(
        thresholds.join(
            large_baskets.groupBy(*SKU_KEY).agg(*named_exprs(unseen="sum(copies)")),
            SKU_KEY,
            "left",
        )
    )
    return (
        votes.join(bounds, SKU_KEY)
        .filter(_can_enter_top_k("votes + coalesce(unseen, 0)"))
        .select(*_PAIR_COLUMNS)
    )


def _rank_candidates(candidates: DataFrame, score_expr: str, k: int) -> DataFrame:
    order_by = [expr(score_expr).desc(), "suggested_sku"]
    return top_n_per_group(candidates, ["store", "sku"], order_by, k, "suggestion_rank")


def suggest_best_sellers(items: DataFrame, k: int = 5) -> DataFrame:
    """Suggest the store's best sellers for every SKU, as a popularity baseline."""
    return _rank_candidates(
        _get_best_seller_candidates(count_sku_orders(items), k), "orders", k
    ).select(*_SUGGESTION_COLUMNS)


def suggest_skus(
    items: DataFrame, k: int = 5, max_small_basket_size: int = 256
) -> DataFrame:
    """Return each SKU's top ``k`` suggestions by co-purchases plus a popularity prior, the fallback for rare SKUs.

    A single co-purchase is treated as noise and counts as zero. Baskets up to ``max_small_basket_size`` are expanded
    into all of their pairs. This threshold affects only performance, never the result.
    """
    sku_counts = materialize(count_sku_orders(items))
    baskets = deduplicate_baskets(items)
    shortlist_size = _CANDIDATES_PER_SUGGESTION * k
    store_totals = materialize(
        sku_counts.groupBy("store").agg(*named_exprs(purchases="sum(orders)"))
    )
    small_baskets = baskets.filter(f"basket_size <= {max_small_basket_size}")
    large_baskets = baskets.filter(f"basket_size > {max_small_basket_size}")

    def update_top_k(suggestions: DataFrame, pairs: DataFrame) -> DataFrame:
        pair_counts = union_all(
            [
                suggestions.select(*_PAIR_COLUMNS, "pair_orders"),
                _count_exact_pair_orders(pairs, large_baskets, sku_counts),
            ]
        )
        candidates = (
            pair_counts.groupBy(*_PAIR_COLUMNS)
            .agg(*named_exprs(pair_orders="max(pair_orders)"))
            .join(store_totals, "store")
        )
        return _rank_candidates(candidates, _score_expr("pair_orders"), k)

    small_basket_pairs = _count_small_basket_pairs(
        small_baskets, large_baskets, sku_counts
    )
    shortlisted, non_shortlisted = _shortlist_basket_items(
        large_baskets, sku_counts, shortlist_size + 1
    )
    votes = _count_shortlisted_pairs(
        small_basket_pairs.filter("is_open"), large_baskets, shortlisted
    )
    initial_candidates = top_n_per_group(
        votes,
        SKU_KEY,
        [desc("votes"), desc("orders"), "suggested_sku"],
        shortlist_size,
        "place",
    )
    fallback_pairs = _get_best_seller_candidates(sku_counts, k).selectExpr(
        "*", "0L AS pair_orders"
    )
    exact_counts = small_basket_pairs.filter("NOT is_open").selectExpr(
        *_PAIR_COLUMNS, "sure AS pair_orders"
    )
    initial_top_k = materialize(
        update_top_k(union_all([fallback_pairs, exact_counts]), initial_candidates)
    )
    thresholds = initial_top_k.filter(f"suggestion_rank = {k}").select(
        *SKU_KEY,
        "purchases",
        *named_exprs(last_merit=_score_expr("pair_orders"), last_sku="suggested_sku"),
    )
    remaining_items = _prune_non_shortlisted_skus(non_shortlisted, k)
    extra_candidates = union_all(
        [
            _find_shortlisted_candidates(large_baskets, votes, thresholds),
            _find_non_shortlisted_candidates(
                large_baskets, remaining_items, thresholds
            ),
        ]
    )
    uncounted_pairs = extra_candidates.distinct().join(
        initial_top_k.filter("pair_orders > 0"), _PAIR_COLUMNS, "left_anti"
    )
    return update_top_k(
        initial_top_k, uncounted_pairs.join(votes, _PAIR_COLUMNS, "left")
    ).select(*_SUGGESTION_COLUMNS)


def count_hits(suggestions: DataFrame, items: DataFrame) -> int:
    """Count the ``items`` that have at least one of their suggestions in the same basket."""
    also_bought = items.withColumnRenamed("sku", "suggested_sku")
    hits = items.join(suggestions, SKU_KEY).join(
        also_bought, [*BASKET_KEY, "suggested_sku"], "left_semi"
    )
    return hits.select(*BASKET_KEY, "sku").distinct().count()


def backtest(lines: DataFrame, train_before: datetime, k: int = 5) -> ModelResult:
    """Train on the baskets first created before ``train_before`` (local time) and count hits on the rest."""
    items = materialize(
        filter_basket_lines(lines)
        .groupBy(*BASKET_KEY, "sku")
        .agg(*named_exprs(local_ts="min(local_ts)"))
    )
    train_baskets = items.filter(
        f"local_ts < {dates.timestamp_ntz_literal(train_before)}"
    ).selectExpr(*BASKET_KEY, "true AS trains")
    flagged_items = materialize(
        items.drop("local_ts").join(
            materialize(train_baskets.distinct()), BASKET_KEY, "left"
        )
    )
    train_df, test_df = (
        flagged_items.filter(condition).drop("trains")
        for condition in ("trains", "trains IS NULL")
    )
    suggestions = materialize(suggest_skus(train_df, k))
    metrics = {
        "hits": count_hits(suggestions, test_df),
        "best_seller_hits": count_hits(
            materialize(suggest_best_sellers(train_df, k)), test_df
        ),
    }
    return ModelResult(suggestions, metrics)
