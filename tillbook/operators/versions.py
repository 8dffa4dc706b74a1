"""Merge downloads and change messages into a single version history per order.

The latest timestamp takes precedence. Ties go to change messages over downloads, then to the highest
``update_id``. Deletions are versioned as tombstones, so an older version cannot restore a deleted order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillbook.common.frames import first_per_group, union_all
from tillbook.common.sieve import mark_listed
from tillbook.functions.columns import named_exprs
from tillbook.operators.orders import (
    ORDER_KEY,
    is_reported,
    build_order_facts,
    reported_orders,
)
from tillbook.operators.reports import WEEK_KEY
from tillbook.period import DEFAULT_PERIOD, Period
from tillbook.schemas import ORDER

DOWNLOAD_VERSION = "named_struct('at', fetched_at, 'from_feed', false, 'update_id', 0L)"
FEED_VERSION = (
    "named_struct('at', updated_at, 'from_feed', true, 'update_id', update_id)"
)


def get_download_versions(documents: DataFrame) -> DataFrame:
    """Return the downloads with a non-null id, versioned by ``fetched_at``."""
    with_id = documents.filter("id IS NOT NULL")
    return with_id.selectExpr(
        "store", f"{DOWNLOAD_VERSION} AS version", "false AS is_deleted", *ORDER
    )


def get_feed_versions(updates: DataFrame) -> DataFrame:
    """Return the change messages, versioned by ``updated_at``."""
    return updates.selectExpr(
        "store", f"{FEED_VERSION} AS version", "topic = 'deleted' AS is_deleted", *ORDER
    )


def get_current_documents(documents: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest full document for each order that has not been deleted.

    Most orders have a single version. These are identified from the keys alone, to avoid shuffling their documents.
    """
    versions = union_all([get_download_versions(documents), get_feed_versions(updates)])
    key_hash = "xxhash64(store, id)"
    flagged = mark_listed(
        versions,
        key_hash,
        versions.groupBy(*named_exprs(key_hash=key_hash)).count().filter("count > 1"),
    )
    deduplicated = first_per_group(
        flagged.filter("maybe_listed"), ["store", "id"], [desc("version")]
    )
    latest_versions = union_all([flagged.filter("NOT maybe_listed"), deduplicated])
    return latest_versions.filter("NOT is_deleted").drop("is_deleted", "maybe_listed")


def build_version_facts(
    versions: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build order facts per version. ``counts`` flags whether reports include the order while that version is current."""
    return build_order_facts(versions, period.zone).select(
        "*", *named_exprs(counts=f"NOT is_deleted AND {is_reported(period)}")
    )


def compute_weekly_restatements(
    documents: DataFrame, updates: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the weeks whose published totals change after deduplicating each order to its latest version.

    Versions are projected to the required columns before deduplication, so full documents are never shuffled.
    """
    fact_columns = (*WEEK_KEY, "is_net_order", "current_total", "refund_amount")
    versions = build_version_facts(
        union_all([get_download_versions(documents), get_feed_versions(updates)]),
        period,
    )
    projected = versions.select("order_id", "version", "counts", *fact_columns)
    latest_versions = first_per_group(projected, ORDER_KEY, [desc("version")])
    sides = {
        "published": reported_orders(documents, period),
        "restated": latest_versions.filter("counts"),
    }
    value_exprs = {
        "net_orders": "int(is_net_order)",
        "net_sales": "current_total",
        "refunds": "refund_amount",
    }
    measures = {
        f"{side}_{name}": f"sum(if(side = '{side}', {value_exprs[name]}, 0))"
        for name in value_exprs
        for side in sides
    }
    change_kind = """CASE
        WHEN bool_and(side = 'restated') THEN 'added'
        WHEN bool_and(side = 'published') THEN 'removed'
        ELSE 'changed'
    END"""
    has_changes = " OR ".join(
        f"published_{name} <> restated_{name}" for name in value_exprs
    )
    return (
        union_all(
            orders.selectExpr(*fact_columns, f"'{side}' AS side")
            for side, orders in sides.items()
        )
        .groupBy(*WEEK_KEY)
        .agg(*named_exprs(change_kind=change_kind, **measures))
        .filter(f"change_kind <> 'changed' OR {has_changes}")
        .select(
            "*",
            *named_exprs(net_sales_change="restated_net_sales - published_net_sales"),
        )
    )
