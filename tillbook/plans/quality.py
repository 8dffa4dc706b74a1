"""Data quality checks and cleaning jobs for downloaded orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.common.frames import cast_decimals_to_double
from tillbook.common.scratch import create_scratch_dir
from tillbook.functions.columns import named_exprs
from tillbook.functions.lists import list_size
from tillbook.jobs import cleaning, follow_up
from tillbook.operators import downloads, quality
from tillbook.operators.orders import build_order_facts
from tillbook.plans import inputs
from tillbook.sources.pages import land_pages, filter_page_responses, read_landed_pages


def scan_order_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land pages as JSON files per store, load them into a nested table and return one row per document."""
    output = output or create_scratch_dir(spark)
    land_pages(
        filter_page_responses(inputs.responses(spark, data_dir)), f"{output}/landed"
    )
    load_result = cleaning.load_pages(
        read_landed_pages(spark, f"{output}/landed"), f"{output}/loaded"
    )
    return cast_decimals_to_double(
        build_order_facts(load_result.documents).select(
            *("store", "order_id", "order_name", "created_at", "currency"),
            *("gross_total", "shipping_amount", "line_count"),
            *named_exprs(refund_count=list_size("refund_ids")),
        )
    )


def quarantine_invalid_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine documents that would fail an export, regardless of date, and return them with the reason."""
    _, quarantine = cleaning.quarantine_invalid(
        inputs.documents(spark, data_dir), output or create_scratch_dir(spark)
    )
    return quarantine.selectExpr(
        "store",
        "id AS order_id",
        "fetched_at",
        "created_at",
        "reason",
        "bad_line_quantities",
        "bad_refund_quantities",
    )


def deduplicate_order_docs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate orders, keeping the latest download, and report how much duplicates inflate weekly totals."""
    documents = inputs.documents(spark, data_dir)
    deduped = cleaning.deduplicate(
        documents,
        f"{output or create_scratch_dir(spark)}/retained",
        inputs.period(spark),
    )
    return cast_decimals_to_double(
        cleaning.compute_duplicate_impact(documents, deduped, inputs.period(spark))
    )


def report_input_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's downloaded documents by outcome to detect silent data loss."""
    documents = inputs.documents(spark, data_dir)
    stores = inputs.stores(spark, data_dir)
    return quality.count_documents_by_outcome(documents, stores, inputs.period(spark))


def late_download_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving orders per week that an early report would miss, to decide when reports are final."""
    return quality.count_late_downloads(
        inputs.orders(spark, data_dir), inputs.period(spark).zone
    )


def money_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how often each money field is negative or silently coerced to zero, across all documents."""
    return quality.profile_money_fields(inputs.documents(spark, data_dir))


def order_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of order numbers that are missing from all downloads and should be refetched."""
    return quality.find_order_number_gaps(inputs.documents(spark, data_dir))


def plan_redownload_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Plan creation-time windows to refetch for orders missing from both the downloads and the change feed."""
    documents = inputs.documents(spark, data_dir)
    updates = inputs.updates(spark, data_dir)
    return follow_up.plan_redownloads(
        documents, updates, output or create_scratch_dir(spark)
    )


def page_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise incomplete pulls, corrupt pages, throttling and server errors per store."""
    return downloads.summarise_fetch_health(inputs.responses(spark, data_dir))


def page_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types observed in pages to detect source schema drift early."""
    return downloads.detect_schema_drift(inputs.responses(spark, data_dir))


def page_cursor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each pull's pages in cursor order to identify pagination breaks and unreachable pages."""
    return downloads.resolve_cursor_chains(inputs.responses(spark, data_dir))
