"""Detect communities of SKUs that are frequently bought together.

Baskets and SKUs are both assigned to communities to maximize the number of within-community
purchases above what is expected by chance (bipartite modularity; Barber, Physical Review E 76, 2007).
Subtracting the expected count stops a best seller from pulling its whole store into one community.

As in the Louvain method, single-node moves alternate with merges of whole communities. Each step is
at most linear in the number of purchases; SKU pairs are never generated. Aggregates are materialized
before being joined back, so Spark can split skewed keys (best sellers, huge communities) across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.common.scratch import materialize, materialize_with_cleanup
from tillbook.functions.columns import named_exprs, sum_columns
from tillbook.operators.baskets import (
    BASKET_KEY,
    SKU_KEY,
    filter_multi_sku_baskets,
    count_sku_orders,
)

_COMMUNITY_KEY = ["collection", "store"]


def detect_sku_communities(items: DataFrame) -> DataFrame:
    """Assign each SKU to a community, identified by the community's best-selling SKU.

    ``loyalty`` is the fraction of the SKU's multi-SKU baskets that belong to its community. A SKU
    that was only ever bought alone forms a singleton community with null loyalty.
    """
    multi_sku_items = filter_multi_sku_baskets(items)
    sku_counts = materialize(count_sku_orders(multi_sku_items))
    store_totals = materialize(
        sku_counts.groupBy("store").agg(*named_exprs(store_items="sum(orders)"))
    )
    links = materialize(
        multi_sku_items.join(sku_counts, SKU_KEY).join(store_totals, "store")
    )
    # Initialize each basket's label to its most popular SKU.
    baskets = materialize(
        links.groupBy(*BASKET_KEY).agg(
            *named_exprs(collection="max(struct(orders, sku)).sku", degree="count(*)")
        )
    )
    initial_skus = _propagate_labels(links, baskets, BASKET_KEY, SKU_KEY, "orders")
    skus = materialize_with_cleanup(
        items.sparkSession, lambda: _merge_communities(links, baskets, initial_skus)
    )
    skus = _propagate_labels(
        links,
        _propagate_labels(links, skus, SKU_KEY, BASKET_KEY, "basket_size"),
        BASKET_KEY,
        SKU_KEY,
        "orders",
    )
    members = materialize(
        count_sku_orders(items)
        .join(skus, SKU_KEY, "left")
        .selectExpr(
            *SKU_KEY,
            "orders",
            "coalesce(collection, sku) AS collection",
            "shared / degree AS loyalty",
        )
    )
    communities = members.groupBy(*_COMMUNITY_KEY).agg(
        *named_exprs(
            community_sku="min(struct(-orders, sku)).sku", community_size="count(*)"
        )
    )
    return members.join(materialize(communities), _COMMUNITY_KEY).select(
        "store", "sku", "community_sku", "community_size", "orders", "loyalty"
    )


def _propagate_labels(
    links: DataFrame,
    src_labels: DataFrame,
    src_key: list[str],
    dst_key: list[str],
    degree: str,
) -> DataFrame:
    """Assign each destination node to the source community where its link count most exceeds the expected count."""
    volumes = materialize(
        src_labels.groupBy(*_COMMUNITY_KEY).agg(*named_exprs(volume="sum(degree)"))
    )
    return materialize(
        links.join(src_labels.select(*src_key, "collection"), src_key)
        .groupBy(*dst_key, *named_exprs(degree=degree), "store_items", "collection")
        .agg(*named_exprs(shared="count(*)"))
        .join(volumes, _COMMUNITY_KEY)
        .groupBy(*dst_key, "degree")
        .agg(
            *named_exprs(
                best="max(struct(shared - degree * (volume / store_items) AS excess, collection, shared))"
            )
        )
        .select(*dst_key, "degree", "best.collection", "best.shared")
    )


def _merge_communities(
    links: DataFrame, baskets: DataFrame, skus: DataFrame
) -> DataFrame:
    """Merge communities until convergence and return the relabelled ``skus``. Each pass shrinks the community graph."""
    flows = (
        links.join(baskets.selectExpr(*BASKET_KEY, "collection AS buyer"), BASKET_KEY)
        .join(skus.selectExpr(*SKU_KEY, "collection AS seller"), SKU_KEY)
        .selectExpr("*", "1L AS shared")
    )
    while True:
        flows = materialize(
            flows.groupBy("store", "store_items", "buyer", "seller").agg(
                *sum_columns("shared")
            )
        )
        merges = materialize(_mergers(flows))
        if merges.isEmpty():
            return skus
        flows = _relabel_communities(
            _relabel_communities(flows, "buyer", merges), "seller", merges
        )
        skus = materialize(_relabel_communities(skus, "collection", merges))


def _mergers(flows: DataFrame) -> DataFrame:
    """Map each community to its best merge ``partner``, if that partner is larger and has no merge target itself."""
    bidirectional_flows = flows.selectExpr(
        *("store", "store_items", "shared"),
        "stack(2, buyer, seller, true, seller, buyer, false) AS (collection, partner, buys)",
    )
    volumes = materialize(
        bidirectional_flows.groupBy(*_COMMUNITY_KEY).agg(
            *named_exprs(
                bought="sum(if(buys, shared, 0))", sold="sum(if(buys, 0, shared))"
            )
        )
    )
    partner_volumes = volumes.withColumnsRenamed(
        {"collection": "partner", "bought": "partner_bought", "sold": "partner_sold"}
    )
    gain = "shared - (bought * (partner_sold / store_items) + sold * (partner_bought / store_items))"
    is_larger = "(partner_bought + partner_sold, partner) > (bought + sold, collection)"
    candidates = materialize(
        bidirectional_flows.filter("collection <> partner")
        .groupBy(*_COMMUNITY_KEY, "partner", "store_items")
        .agg(*sum_columns("shared"))
        .join(partner_volumes, ["partner", "store"])
        .join(volumes, _COMMUNITY_KEY)
        .groupBy(*_COMMUNITY_KEY)
        .agg(
            *named_exprs(
                best=f"max(struct({gain} AS gain, partner, {is_larger} AS is_larger))"
            )
        )
        .filter("best.gain > 0 AND best.is_larger")
        .select(*_COMMUNITY_KEY, "best.partner")
    )
    return candidates.join(
        candidates.selectExpr("store", "collection AS partner"),
        ["store", "partner"],
        "left_anti",
    )


def _relabel_communities(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = df.join(
        merges.withColumnRenamed("collection", column), ["store", column], "left"
    )
    return joined.selectExpr(
        f"* EXCEPT ({column}, partner)", f"coalesce(partner, {column}) AS {column}"
    )
