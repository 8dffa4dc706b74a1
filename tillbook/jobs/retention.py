"""Compact the archive of downloads and change messages to the versions needed to reconstruct orders from a cutoff onward."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, when

from tillbook.common.frames import first_per_group, union_all
from tillbook.common.scratch import write_table
from tillbook.functions import dates
from tillbook.functions.columns import named_exprs
from tillbook.operators.versions import DOWNLOAD_VERSION, FEED_VERSION
from tillbook.period import DEFAULT_PERIOD
from tillbook.schemas import ORDER


def build_archive(documents: DataFrame, updates: DataFrame) -> DataFrame:
    """Union downloads and feed updates, keeping all columns and adding ``origin`` and ``version``."""
    downloads = documents.selectExpr(
        "*", "'download' AS origin", f"{DOWNLOAD_VERSION} AS version"
    )
    return downloads.unionByName(
        updates.selectExpr("*", "'feed' AS origin", f"{FEED_VERSION} AS version"), True
    )


def expire_versions(archive: DataFrame, cutoff: datetime, path: str) -> DataFrame:
    """Write the compacted archive to a new path. Removing the old archive is left to its owner.

    Retains one copy of every version at or after the timezone-aware ``cutoff``, plus each order's latest version
    before it, even if that is a deletion. Downloads without an id cannot be deduplicated and are all retained.
    """
    if not cutoff.tzinfo:
        raise ValueError("the horizon needs a time zone")
    # An order's versions before the cutoff share a null deduplication key; each later version has its own.
    dedup_key = when(col("version.at") >= cutoff, col("version"))
    versions = archive.filter("id IS NOT NULL").withColumn("era", dedup_key)
    latest_df = first_per_group(versions, ["era", "store", "id"], [desc("version")])
    compacted_df = write_table(
        union_all([latest_df.drop("era"), archive.filter("id IS NULL")]), path
    )
    if changed_order := find_changed_orders(archive, compacted_df).first():
        raise RuntimeError(
            f"{path} must not replace the archive, since a current document differs: {changed_order}"
        )
    return compacted_df


def find_changed_orders(archive: DataFrame, compacted_df: DataFrame) -> DataFrame:
    """Return the orders whose latest version differs between the original and compacted archives."""
    state_expr = (
        f"struct(version, xxhash64(topic, {', '.join(ORDER)}) AS content) AS state"
    )
    tagged_dfs = (
        df.filter("id IS NOT NULL").selectExpr(
            "store", "id", state_expr, f"{is_retained} AS is_kept"
        )
        for df, is_retained in ((archive, False), (compacted_df, True))
    )
    return (
        union_all(tagged_dfs)
        .groupBy("id", "store")
        .agg(
            *named_exprs(
                agrees="max(state) FILTER (WHERE is_kept) <=> max(state) FILTER (WHERE NOT is_kept)"
            )
        )
        .filter("NOT agrees")
        .select("store", "id")
    )


def summarize_retention(
    archive: DataFrame, compacted_df: DataFrame, zone: str = DEFAULT_PERIOD.zone
) -> DataFrame:
    """Count duplicate, expired and retained rows by store, origin and version month."""
    month = named_exprs(
        version_month=dates.truncate_to_date(
            "month", dates.to_local_time("version.at", dates.timezone_literal(zone))
        )
    )
    join_keys = ["store", "origin", "version_month"]
    original_counts = (
        archive.groupBy("store", "origin", "id", "version")
        .count()
        .groupBy("store", "origin", *month)
        .agg(
            *named_exprs(
                rows_before="sum(count)",
                copies_removed="sum(if(id IS NULL, 0, count - 1))",
            )
        )
    )
    retained_counts = compacted_df.groupBy("store", "origin", *month).agg(
        *named_exprs(rows_kept="count(*)")
    )
    return (
        original_counts.join(retained_counts, join_keys, "left")
        .fillna(0, ["rows_kept"])
        .selectExpr(
            *original_counts.columns,
            "rows_before - copies_removed - rows_kept AS versions_expired",
            "rows_kept",
        )
    )
