"""Market basket analysis. A basket is the set of SKUs in one order from one store.

Baskets of every size are included, so a wholesale order must not be expanded into all of its pairs.
Each SKU's largest basket is its anchor (the ``home`` column), which is only looked up, never expanded.
Baskets with identical contents are deduplicated first, however many orders repeat them.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, monotonically_increasing_id

from tillbook.common.frames import most_selective_first, union_all
from tillbook.common.scratch import materialize
from tillbook.functions.columns import named_exprs, sum_columns

BASKET_KEY = most_selective_first(["store", "order_id"])
SKU_KEY = most_selective_first(["store", "sku"])

# Target number of members per salt bucket, used to spread the expansion of a large basket across tasks.
_SALT_BUCKET_SIZE = 256


def filter_basket_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with an order ID, a SKU and a positive quantity, including cancelled and refunded orders."""
    return lines.filter("order_id IS NOT NULL AND sku <> '' AND gross_quantity > 0")


def build_basket_items(lines: DataFrame) -> DataFrame:
    """Return one row per basket and SKU, materialized for reuse by the operators below."""
    return materialize(filter_basket_lines(lines).select(*BASKET_KEY, "sku").distinct())


def count_baskets(items: DataFrame) -> DataFrame:
    """Count the ``baskets`` in each store."""
    return items.groupBy("store").agg(*named_exprs(baskets="count(DISTINCT order_id)"))


def count_sku_orders(items: DataFrame) -> DataFrame:
    """Count the ``orders`` that contain each SKU."""
    return items.groupBy(*SKU_KEY).agg(*named_exprs(orders="count(*)"))


def filter_multi_sku_baskets(items: DataFrame) -> DataFrame:
    """Keep items from baskets with at least two SKUs and add ``basket_size``."""
    basket_sizes = items.groupBy(*BASKET_KEY).agg(*named_exprs(basket_size="count(*)"))
    return materialize(items.join(basket_sizes.filter("basket_size > 1"), BASKET_KEY))


def deduplicate_baskets(items: DataFrame) -> DataFrame:
    """Like ``filter_multi_sku_baskets``, but keep at most two representatives of each set of identical baskets.

    One has ``copies = 1`` and may be an anchor; the other's ``copies`` counts the remaining duplicates.
    Contents are compared by size and a 128-bit digest.
    """
    fingerprint = {
        "basket_size": "count(*)",
        **{f"digest_{seed}": f"bit_xor(xxhash64({seed}, sku))" for seed in (1, 2)},
    }
    representatives = (
        items.groupBy(*BASKET_KEY)
        .agg(*named_exprs(**fingerprint))
        .filter("basket_size > 1")
        .groupBy("store", *fingerprint)
        .agg(
            *named_exprs(
                last_id="max(order_id)", first_id="min(order_id)", alike="count(*)"
            )
        )
        .selectExpr(
            "store",
            "basket_size",
            "stack(2, last_id, 1L, first_id, alike - 1) AS (order_id, copies)",
        )
        .filter("copies > 0")
    )
    return materialize(items.join(representatives, BASKET_KEY))


def _assign_anchor_baskets(deduped_items: DataFrame) -> DataFrame:
    """Return each SKU's anchor basket (``home``), number of multi-SKU ``orders`` and total co-purchase ``weight``."""
    return deduped_items.groupBy(*SKU_KEY).agg(
        *named_exprs(
            home="max(struct(basket_size, order_id))",
            orders="sum(copies)",
            weight="sum(copies * (basket_size - 1))",
        )
    )


def salted_basket_join(
    left: DataFrame, right: DataFrame, hash_column: str
) -> DataFrame:
    """Join on the basket key, salting large baskets in ``right`` by ``hash_column`` and replicating ``left`` per bucket."""
    num_buckets = f"(basket_size DIV {_SALT_BUCKET_SIZE} + 1)"
    return left.selectExpr(
        "*", f"explode(sequence(0L, {num_buckets} - 1)) AS tile"
    ).join(
        right.selectExpr(
            "* EXCEPT (basket_size)",
            f"pmod(xxhash64({hash_column}), {num_buckets}) AS tile",
        ),
        [*BASKET_KEY, "tile"],
    )


def find_repeated_pairs(items: DataFrame) -> DataFrame:
    """Find every pair ``sku_a < sku_b`` that co-occurs in at least two baskets, with its exact ``pair_orders``.

    Only the largest basket that two SKUs share can be the anchor of either. Every such pair therefore
    co-occurs outside both anchors, and one lookup in the smaller anchor completes its count.
    """
    deduped_items = deduplicate_baskets(items)
    non_anchor = deduped_items.join(
        materialize(_assign_anchor_baskets(deduped_items)), SKU_KEY
    ).filter("order_id <> home.order_id")
    left, right = (
        non_anchor.withColumnsRenamed({"sku": f"sku_{side}", "home": f"home_{side}"})
        for side in "ab"
    )
    return (
        salted_basket_join(left, right.drop("copies"), "sku_b")
        .filter("sku_a < sku_b")
        .select(
            "*",
            *named_exprs(
                home_id="least(home_a, home_b).order_id", is_a_home="home_a < home_b"
            ),
        )
        .groupBy("store", "sku_a", "sku_b", "home_id", "is_a_home")
        .agg(*named_exprs(met_away="sum(copies)"))
        .selectExpr("*", "home_id AS order_id", "if(is_a_home, sku_b, sku_a) AS sku")
        .join(deduped_items, [*BASKET_KEY, "sku"], "left")
        .select(
            "store",
            "sku_a",
            "sku_b",
            *named_exprs(pair_orders="met_away + int(basket_size IS NOT NULL)"),
        )
        .filter("pair_orders >= 2")
    )


def compute_pair_affinity(items: DataFrame) -> DataFrame:
    """Compute lift and confidence in both directions for SKU pairs that share at least two baskets."""
    pairs = find_repeated_pairs(items)
    counts = materialize(count_sku_orders(items))
    for side in "ab":
        side_counts = counts.withColumnsRenamed(
            {"sku": f"sku_{side}", "orders": f"{side}_orders"}
        )
        pairs = pairs.join(side_counts, [f"sku_{side}", "store"])
    return pairs.join(materialize(count_baskets(items)), "store").select(
        *("store", "sku_a", "sku_b", "pair_orders", "a_orders", "b_orders"),
        *named_exprs(
            confidence_a_to_b="pair_orders / a_orders",
            confidence_b_to_a="pair_orders / b_orders",
            lift="double(pair_orders) * baskets / (double(a_orders) * b_orders)",
        ),
    )


def mine_frequent_bundles(
    items: DataFrame,
    min_orders: int = 3,
    min_support: Fraction = Fraction(2, 1000),
    max_size: int = 4,
) -> DataFrame:
    """Find each store's itemsets of 2 to ``max_size`` SKUs that meet ``min_orders`` and ``min_support``.

    Uses pattern growth, as in FP-growth, with a per-store threshold and a size limit, neither of
    which MLlib supports. Each intermediate row holds a frequent bundle, the later SKUs that can still
    extend it in some baskets, and the number of those baskets. Only frequent SKUs are candidates, so
    the support threshold bounds their number regardless of catalogue size.
    """
    basket_counts = materialize(count_baskets(items))
    is_frequent = f"orders >= {min_orders} AND orders * {min_support.denominator} >= baskets * {min_support.numerator}"
    frequent_skus = (
        count_sku_orders(items).join(basket_counts, "store").filter(is_frequent)
    )
    prefixes = (
        items.join(frequent_skus, SKU_KEY, "left_semi")
        .groupBy(*BASKET_KEY)
        .agg(*named_exprs(rest="sort_array(collect_list(sku))"))
        .groupBy("store", "rest")
        .agg(*named_exprs(orders="count(*)", bundle="CAST(array() AS ARRAY<STRING>)"))
    )
    bundles_by_size = []
    for _ in range(2, max_size + 1):
        extended = materialize(_extend_bundles(prefixes))
        frequent_bundles = materialize(
            extended.selectExpr("store", "bundle", "explode(rest) AS sku", "orders")
            .groupBy("store", "bundle", "sku")
            .agg(*sum_columns("orders"))
            .join(basket_counts, "store")
            .filter(is_frequent)
        )
        bundles_by_size.append(frequent_bundles)
        extensions = frequent_bundles.groupBy("store", "bundle").agg(
            *named_exprs(viable="collect_list(sku)")
        )
        prefixes = extended.join(materialize(extensions), ["store", "bundle"])
        prefixes = prefixes.withColumn("rest", array_intersect("rest", "viable"))
    sku_columns = {f"sku_{i + 1}": f"get(members, {i})" for i in range(max_size)}
    return (
        union_all(bundles_by_size)
        .select("*", *named_exprs(members="array_append(bundle, sku)"))
        .select(
            "store",
            *named_exprs(
                **sku_columns,
                bundle_size="size(members)",
                order_count="orders",
                support="orders / baskets",
            ),
        )
    )


def _extend_bundles(prefixes: DataFrame) -> DataFrame:
    """Extend each bundle by each SKU in ``rest`` except the last, summing the order counts of identical results."""
    return (
        prefixes.selectExpr("*", "posexplode(rest) AS (place, sku)")
        .filter("place + 1 < size(rest)")
        .groupBy(
            "store",
            *named_exprs(
                bundle="array_append(bundle, sku)",
                rest="slice(rest, place + 2, size(rest))",
            ),
        )
        .agg(*sum_columns("orders"))
    )


def index_skus(deduped_items: DataFrame) -> DataFrame:
    """Assign each SKU from ``deduplicate_baskets`` a unique ``number``, consecutive within an anchor basket."""
    return materialize(
        _assign_anchor_baskets(deduped_items)
        .orderBy("store", "home")
        .withColumn("number", monotonically_increasing_id())
    )


def count_neighbours(deduped_items: DataFrame, indexed_skus: DataFrame) -> DataFrame:
    """For each SKU from ``index_skus``, count exactly how many other SKUs share a basket with it.

    The indexing packs a large basket into a few 64-bit masks. A SKU's neighbours are the other members
    of its anchor basket, plus the bits set in its other baskets but not in the anchor.
    """
    indexed_items = deduped_items.join(indexed_skus, SKU_KEY)
    masks = materialize(
        indexed_items.groupBy(
            *BASKET_KEY, "basket_size", *named_exprs(word="number DIV 64")
        ).agg(*named_exprs(mask="bit_or(shiftleft(1L, int(number % 64)))"))
    )
    non_anchor = indexed_items.filter("order_id <> home.order_id").selectExpr(
        *BASKET_KEY, "basket_size", "number", "home.order_id AS home_id"
    )
    anchor_masks = masks.selectExpr(
        "store", "order_id AS home_id", "word", "mask AS home_mask"
    )
    non_anchor_counts = (
        salted_basket_join(non_anchor, masks, "word")
        .groupBy("store", "number", "home_id", "word")
        .agg(*named_exprs(mask="bit_or(mask)"))
        .join(anchor_masks, ["store", "home_id", "word"], "left")
        .selectExpr(
            "number",
            "bigint(bit_count(mask & ~coalesce(home_mask, 0L))) AS neighbour_count",
        )
    )
    anchor_counts = indexed_skus.selectExpr(
        "number", "home.basket_size - 1 AS neighbour_count"
    )
    return (
        union_all([anchor_counts, non_anchor_counts])
        .groupBy("number")
        .agg(*sum_columns("neighbour_count"))
    )


def compute_copurchase_pagerank(
    items: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each SKU's weighted PageRank and neighbour count in its store's co-purchase graph.

    SKU-to-SKU edges are never built. Rank contributions are summed per basket (``pool``) and joined
    back to its SKUs, which gives the same scores at a cost linear in the number of items. A negatively
    weighted self-loop cancels each SKU's own contributions. Scores are materialized after every
    iteration so that Spark can split a best seller's skewed links across many tasks.
    """
    deduped_items = deduplicate_baskets(items)
    skus = index_skus(deduped_items)
    nodes = materialize(
        skus.join(
            materialize(
                skus.groupBy("store").agg(*named_exprs(even_share="1 / count(*)"))
            ),
            "store",
        )
    )
    link_columns = ("store", "number", "even_share", "1 / weight AS pays")
    basket_links = deduped_items.join(nodes, SKU_KEY).selectExpr(
        *link_columns, "order_id AS pool", "false AS is_private", "copies AS draws"
    )
    self_loops = nodes.selectExpr(
        *link_columns, "number AS pool", "true AS is_private", "-orders AS draws"
    )
    links = materialize(union_all([basket_links, self_loops]))
    pool_key = ["pool", "is_private", "store"]
    scores = nodes.selectExpr("number", "even_share AS score")
    for _ in range(iterations):
        contributions = (
            links.join(scores, "number")
            .groupBy(*pool_key)
            .agg(*named_exprs(total="sum(score * pays)"))
        )
        score_expr = (
            f"(1 - {damping}D) * max(even_share) + {damping}D * sum(draws * total)"
        )
        scores = materialize(
            links.join(contributions, pool_key)
            .groupBy("number")
            .agg(*named_exprs(score=score_expr))
        )
    ranked = nodes.join(count_neighbours(deduped_items, skus), "number").join(
        scores, "number"
    )
    return ranked.select("store", "sku", "neighbour_count", "score")
