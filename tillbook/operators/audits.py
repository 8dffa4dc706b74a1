"""Select orders for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillbook.common.frames import join_null_safe, top_n_per_group
from tillbook.common.running import preceding_max, with_running_aggregates
from tillbook.common.scratch import materialize
from tillbook.functions import dates
from tillbook.functions.columns import named_exprs
from tillbook.functions.values import normalize_label
from tillbook.operators.orders import ORDER_KEY, get_latest_downloads


def find_suspected_duplicates(
    orders: DataFrame, within_seconds: int = 600
) -> DataFrame:
    """Find orders placed at most ``within_seconds`` after another order with the same basket and total.

    Baskets are shuffled as SHA-256 hashes, and each order is compared only with the previous matching order.
    """
    basket = f"sort_array(zip_with(line_skus, line_quantities, (sku, units) -> struct({normalize_label('sku')} AS sku, units)))"
    hashed_orders = orders.select(
        *ORDER_KEY,
        *("fetched_at", "created_ts", "currency", "gross_total", "line_count"),
        *named_exprs(basket=f"unhex(sha2(to_json({basket}), 256))"),
    )
    candidates = materialize(
        get_latest_downloads(hashed_orders)
        .filter("line_count > 0")
        .drop("fetched_at", "line_count")
    )
    partition_by = ["store", "currency", "gross_total", "basket"]
    order_by = ["created_ts", "order_id"]
    return (
        with_running_aggregates(
            candidates,
            partition_by,
            order_by,
            previous=preceding_max("struct(created_ts, order_id)"),
        )
        .filter(
            f"{dates.micros_between('previous.created_ts', 'created_ts')} <= {within_seconds * 10**6}"
        )
        .selectExpr(
            *ORDER_KEY,
            "previous.order_id AS previous_order_id",
            f"{dates.seconds_between('previous.created_ts', 'created_ts')} AS seconds_apart",
            "currency",
            "gross_total",
        )
    )


def stratified_sample(
    orders: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample stratified by store, currency and net-order status, with sampling weights."""
    stratum_key = ["store", "currency", "is_net_order"]
    population = materialize(
        get_latest_downloads(orders).select(*stratum_key, "order_id", "current_total")
    )
    hash_order = [expr(f"xxhash64({seed}L, store, order_id)"), "order_id"]
    sample = top_n_per_group(
        population, stratum_key, hash_order, per_stratum, "draw_number"
    )
    stratum_sizes = population.groupBy(*stratum_key).agg(
        *named_exprs(stratum_size="count(*)")
    )
    return join_null_safe(sample, stratum_sizes, stratum_key).selectExpr(
        *stratum_key,
        *("draw_number", "order_id", "current_total", "stratum_size"),
        f"stratum_size / least(stratum_size, {per_stratum}) AS weight",
    )
