"""Approximate aggregations using fixed-size sketches that are merged before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.functions import dates
from tillbook.functions.columns import named_exprs, sum_columns
from tillbook.operators.reports import SKU_WEEK_KEY

# 2^13 HyperLogLog registers give a standard error of 1.2%. Small sets are stored sparsely.
_ORDER_SKETCH = "hll_sketch_agg(order_id, 13)"
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}


def estimate_sku_orders(lines: DataFrame) -> DataFrame:
    """Return the exact line count and approximate distinct order count per store and SKU."""
    return lines.groupBy("store", "sku").agg(
        *named_exprs(
            line_count="count(*)",
            estimated_orders=f"hll_sketch_estimate({_ORDER_SKETCH})",
        )
    )


def build_weekly_order_sketches(lines: DataFrame) -> DataFrame:
    """Aggregate units and a mergeable HyperLogLog sketch of order ids at the grain of the SKU detail."""
    return lines.groupBy(*SKU_WEEK_KEY).agg(
        *sum_columns("gross_quantity"), *named_exprs(order_sketch=_ORDER_SKETCH)
    )


def roll_up_product_orders(sketches: DataFrame) -> DataFrame:
    """Roll up units and approximate distinct orders by product and quarter. All-product totals have a null title."""
    quarter_keys = ["store", "quarter_start"]
    products = sketches.groupBy(
        "store", *named_exprs(quarter_start="trunc(week, 'quarter')"), "product_title"
    ).agg(
        *sum_columns("gross_quantity"),
        *named_exprs(order_sketch="hll_union_agg(order_sketch)"),
    )
    return products.groupingSets(
        [[*quarter_keys, "product_title"], quarter_keys], *quarter_keys, "product_title"
    ).agg(
        *sum_columns("gross_quantity"),
        *named_exprs(
            estimated_orders="hll_sketch_estimate(hll_union_agg(order_sketch))"
        ),
    )


def estimate_order_value_quantiles(
    orders: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate net order value quantiles per store, currency and month, with rank error at most ``1 / accuracy``."""
    quantiles = (
        f"percentile_approx(value, array{tuple(QUANTILES.values())}, {accuracy})"
    )
    return (
        orders.select(
            "store",
            "currency",
            "local_ts",
            *named_exprs(value="double(if(is_net_order, current_total, NULL))"),
        )
        .groupBy(
            "store",
            "currency",
            *named_exprs(month_start=dates.truncate_to_date("month", "local_ts")),
        )
        .agg(
            *named_exprs(net_orders="count(value)", min_value="min(value)"),
            *named_exprs(
                **{
                    name: f"{quantiles}[{index}]"
                    for index, name in enumerate(QUANTILES)
                }
            ),
            *named_exprs(max_value="max(value)"),
        )
        .filter("net_orders > 0")
    )


def find_heavy_hitter_skus(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every SKU that appears on at least ``min_share`` of its store's lines, and none below half that share.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the line count. It is sized
    to keep the error under ``min_share / 8``, and the threshold is set midway between the two bounds.
    """
    num_candidates = round(2 / min_share)
    num_counters = round(30 / min_share)
    return (
        lines.filter("sku <> ''")
        .groupBy("store")
        .agg(
            *named_exprs(
                store_lines="count(*)",
                heaviest=f"approx_top_k(sku, {num_candidates}, {num_counters})",
            )
        )
        .selectExpr(
            "store", "inline(heaviest) AS (sku, estimated_lines)", "store_lines"
        )
        .filter(f"estimated_lines >= {0.75 * min_share}D * store_lines")
    )
