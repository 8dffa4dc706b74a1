"""Jobs that turn a raw download into clean tables. Output paths must not already exist."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation

from tillbook.common.actions import run_concurrently
from tillbook.common.frames import union_all
from tillbook.common.scratch import write_table
from tillbook.functions.columns import named_exprs
from tillbook.operators.orders import (
    get_latest_downloads,
    filter_reported_documents,
    reported_orders,
)
from tillbook.operators.quality import invalid_documents, filter_valid_documents
from tillbook.operators.reports import WEEK_KEY
from tillbook.period import DEFAULT_PERIOD, Period
from tillbook.schemas import ORDER
from tillbook.sources.pages import PageContent, split_page_content, explode_pages

logger = logging.getLogger(__name__)


def _write_tables(path: str, **tables: DataFrame) -> list[DataFrame]:
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark,
        [partial(write_table, df, f"{path}/{name}") for name, df in tables.items()],
    )


def load_pages(pages: DataFrame, path: str) -> PageContent:
    """Parse landed pages and write their documents and the corrupt pages in one pass, partitioned by ``is_corrupt``."""
    exploded_df = explode_pages(pages)
    exploded_df.write.partitionBy("is_corrupt").parquet(path)
    content = split_page_content(
        pages.sparkSession.read.schema(exploded_df.schema).parquet(path)
    )
    return content._replace(documents=content.documents.selectExpr("store", *ORDER))


def quarantine_invalid(documents: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write valid documents to ``clean`` and invalid ones, with their rejection reason, to ``quarantine``."""
    clean_df, quarantine_df = _write_tables(
        path,
        clean=filter_valid_documents(documents),
        quarantine=invalid_documents(documents),
    )
    return clean_df, quarantine_df


def write_invalid_report(documents: DataFrame, path: str) -> None:
    """Write a list of the invalid documents excluded from reports, with reasons. Validation reads only timestamps and quantities."""
    observation = Observation()
    invalid_df = invalid_documents(documents).selectExpr(
        "store", "id AS order_id", "fetched_at", "reason"
    )
    invalid_df.observe(observation, *named_exprs(documents="count(*)")).write.parquet(
        path
    )
    if count := observation.get.get("documents"):
        logger.warning(
            "%d invalid documents are left out; they are listed in %s", count, path
        )


def deduplicate(
    documents: DataFrame, path: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Write the latest reported download of each order. Documents without an id cannot be deduplicated and are all retained."""
    reported_df = filter_reported_documents(documents, period).selectExpr(
        *documents.columns, "order_id"
    )
    deduplicated_df = union_all(
        [get_latest_downloads(reported_df), reported_df.filter("order_id IS NULL")]
    )
    return write_table(deduplicated_df.drop("order_id"), path)


def compute_duplicate_impact(
    documents: DataFrame, deduplicated_df: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute weekly metrics for the deduplicated documents, and how much duplicates inflate them."""
    combined_df = union_all(
        reported_orders(df, period).selectExpr(
            *WEEK_KEY, "current_total", "refund_amount", f"{is_retained} AS is_retained"
        )
        for df, is_retained in ((documents, False), (deduplicated_df, True))
    )
    agg_exprs = {}
    for metric, value in {
        "documents": "1",
        "net_sales": "current_total",
        "refunds": "refund_amount",
    }.items():
        agg_exprs[f"retained_{metric}"] = f"sum(if(is_retained, {value}, 0))"
        agg_exprs[f"surplus_{metric}"] = f"sum(if(is_retained, -{value}, {value}))"
    return combined_df.groupBy(*WEEK_KEY).agg(*named_exprs(**agg_exprs))
