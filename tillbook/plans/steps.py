"""Individual export steps, each returning its inputs alongside its result, for debugging report values.

These are projections over the same operators that build the reports. Spark prunes the unused steps from the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.common.frames import cast_decimals_to_double
from tillbook.common.scratch import create_scratch_dir
from tillbook.functions.columns import named_exprs
from tillbook.functions.lists import list_size
from tillbook.jobs.export import ExportConfig, export_documents
from tillbook.operators import reports
from tillbook.operators.lines import LABEL_COLUMNS
from tillbook.operators.orders import AMOUNT_FIELDS, ORDER_KEY, build_order_facts
from tillbook.plans import inputs
from tillbook.schemas import ORDER
from tillbook.sinks.report_folder import ReportFolder
from tillbook.sources.pages import (
    land_pages,
    filter_page_responses,
    parse_pages,
    read_landed_pages,
)
from tillbook.sources.tables import get_store_names


def _select_document_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    facts = build_order_facts(
        inputs.documents(spark, data_dir), inputs.period(spark).zone
    )
    return cast_decimals_to_double(facts.selectExpr(*ORDER_KEY, *columns))


def _select_order_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return cast_decimals_to_double(
        inputs.orders(spark, data_dir).selectExpr(*ORDER_KEY, *columns)
    )


def _select_line_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return cast_decimals_to_double(
        inputs.lines(spark, data_dir).selectExpr(*ORDER_KEY, "line_number", *columns)
    )


def _select_weekly_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return cast_decimals_to_double(
        reports.build_reconciliation(inputs.orders(spark, data_dir)).selectExpr(
            *reports.WEEK_KEY, *columns
        )
    )


def scan_stores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the pages and documents in each store's landing directory, reading all stores in one job."""
    landing_dir = f"{output or create_scratch_dir(spark)}/landed"
    land_pages(filter_page_responses(inputs.responses(spark, data_dir)), landing_dir)
    count_exprs = named_exprs(
        pages="count(*)",
        corrupt_pages="count_if(is_corrupt)",
        documents=f"sum({list_size('orders')})",
    )
    return (
        parse_pages(read_landed_pages(spark, landing_dir))
        .groupBy("store")
        .agg(*count_exprs)
    )


def select_order_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 17 schema fields of each document, serializing its two array columns as JSON."""
    field_exprs = {
        name: (
            f"to_json({name}, map('ignoreNullFields', 'false'))"
            if sql_type.startswith("ARRAY")
            else name
        )
        for name, sql_type in ORDER.items()
    }
    return inputs.documents(spark, data_dir).select(
        "store", *named_exprs(**field_exprs)
    )


def parse_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each document's creation time as a timestamp. Invalid values become null."""
    return _select_document_columns(spark, data_dir, "created_at", "created_ts")


def to_reporting_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each creation timestamp to local time in the reporting time zone."""
    return _select_document_columns(spark, data_dir, "created_ts", "local_ts")


def format_local_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each creation time as it appears in the audit tables."""
    return _select_document_columns(spark, data_dir, "created_at", "created_at_paris")


def reporting_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start date (Monday) of each document's reporting week."""
    return _select_document_columns(spark, data_dir, "created_at", "week")


def filter_created_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid documents created within the reporting period, regardless of status."""
    return _select_order_columns(spark, data_dir, "created_at", "financial_status")


def normalize_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each document's eight totals as numbers, defaulting missing or invalid values to 0."""
    return _select_document_columns(spark, data_dir, *AMOUNT_FIELDS)


def extract_shipping_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the shipping amount from each document's ``total_shipping_price_set``."""
    return _select_document_columns(
        spark, data_dir, "total_shipping_price_set", "shipping_amount"
    )


def order_refund_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amounts of each document's successful refund transactions."""
    return _select_document_columns(spark, data_dir, "refund_amount")


def flag_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents whose order is cancelled."""
    return _select_document_columns(spark, data_dir, "cancelled_at", "is_cancelled")


def flag_zero_current_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents whose current total is zero or negative."""
    return _select_document_columns(
        spark, data_dir, "current_total_price", "is_zero_current_total"
    )


def flag_fully_refunded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents whose refunds cover the original total."""
    return _select_document_columns(
        spark, data_dir, "gross_total", "refund_amount", "is_fully_refunded"
    )


def flag_net_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's net order flag and the three flags it is derived from."""
    return _select_document_columns(
        spark,
        data_dir,
        "is_cancelled",
        "is_fully_refunded",
        "is_zero_current_total",
        "is_net_order",
    )


def order_gross_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gross item quantity of each reported order."""
    return _select_order_columns(spark, data_dir, "line_count", "gross_items")


def order_refunded_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refunded quantity of each reported order, including refunds that match no line item."""
    return _select_order_columns(spark, data_dir, "refunded_items")


def order_net_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net item quantity of each reported order, floored at 0 at the order level."""
    return _select_order_columns(
        spark, data_dir, "gross_items", "refunded_items", "net_items"
    )


def normalize_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw quantity and its parsed integer value, which is null if invalid."""
    quantities_expr = (
        "inline(arrays_zip(line_items.quantity, line_quantities)) AS (quantity, units)"
    )
    return _select_document_columns(spark, data_dir, quantities_expr)


def explode_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the reported orders into one row per line item, including order-level columns."""
    return _select_line_columns(
        spark,
        data_dir,
        *(
            "line_item_id",
            "week",
            "created_at_paris",
            "order_name",
            "financial_status",
            "currency",
        ),
        *("is_cancelled", "is_fully_refunded", "is_zero_current_total", "is_net_order"),
    )


def default_product_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product labels used to group each line, defaulting missing values to empty strings."""
    return _select_line_columns(spark, data_dir, *LABEL_COLUMNS)


def match_line_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's refunded quantity, matched against refunds in the same document."""
    return _select_line_columns(spark, data_dir, "line_item_id", "refunded_quantity")


def compute_line_net_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's net quantity, floored at 0 at the line level."""
    return _select_line_columns(
        spark, data_dir, "gross_quantity", "refunded_quantity", "net_quantity"
    )


def line_gross_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's gross sales as quantity times unit price."""
    return _select_line_columns(
        spark, data_dir, "gross_quantity", "unit_price", "gross_line_sales"
    )


def compute_line_discounted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's sales after its line-level discount."""
    return _select_line_columns(
        spark, data_dir, "gross_line_sales", "line_discount", "discounted_line_sales"
    )


def compute_line_estimated_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate each line's discounted sales by its ratio of net to gross quantity."""
    return _select_line_columns(
        spark,
        data_dir,
        "discounted_line_sales",
        "gross_quantity",
        "net_quantity",
        "estimated_net_line_sales",
    )


def count_sku_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct order count for each row of the SKU detail."""
    detail = reports.sku_weekly_detail(inputs.lines(spark, data_dir))
    return detail.select(*reports.SKU_WEEK_KEY, "order_count_containing_sku")


def weekly_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line-level sales for each store, week and currency that has line items."""
    return cast_decimals_to_double(
        reports.compute_weekly_line_totals(inputs.lines(spark, data_dir))
    )


def join_weekly_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the weekly summary to the line totals, as an alternative way to compute the reconciliation metrics."""
    summary = reports.weekly_summary(inputs.orders(spark, data_dir))
    return cast_decimals_to_double(
        reports.join_line_totals(
            summary, reports.compute_weekly_line_totals(inputs.lines(spark, data_dir))
        )
    )


def fill_missing_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line-level sales for every summary row, defaulting to 0 for weeks without line items."""
    return _select_weekly_columns(spark, data_dir, *reports.LINE_TOTALS)


def compute_reconciliation_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order-level sales minus line-level sales for each week."""
    return _select_weekly_columns(
        spark,
        data_dir,
        "current_net_sales",
        "sku_estimated_net_line_sales",
        "difference_current_total_vs_sku_net",
    )


def build_reconciliation_note(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explanation for each week's reconciliation difference."""
    return _select_weekly_columns(
        spark, data_dir, "difference_current_total_vs_sku_net", "explanation"
    )


def sort_week_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly summary in its published sort order."""
    summary = reports.weekly_summary(inputs.orders(spark, data_dir))
    return cast_decimals_to_double(reports.sort_report(summary, "weekly_summary"))


def sort_week_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKU detail in its published sort order."""
    detail = reports.sku_weekly_detail(inputs.lines(spark, data_dir))
    return cast_decimals_to_double(reports.sort_report(detail, "sku_weekly_detail"))


def build_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reports and return their control totals without writing any output."""
    report_dfs = reports.build_reports(
        inputs.documents(spark, data_dir), inputs.period(spark)
    )
    return cast_decimals_to_double(
        reports.compute_control_totals(report_dfs, inputs.stores(spark, data_dir))
    )


def empty_input_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reports that have a schema but no rows because their store has no orders or no line items."""
    return reports.find_empty_reports(
        inputs.orders(spark, data_dir), inputs.stores(spark, data_dir)
    )


def write_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the listed stores' reports from the documents and return the control totals of the written files."""
    stores = inputs.stores(spark, data_dir)
    folder = ReportFolder(spark, output or create_scratch_dir(spark))
    export_documents(
        inputs.documents(spark, data_dir),
        folder,
        ExportConfig(get_store_names(stores), inputs.period(spark)),
    )
    return cast_decimals_to_double(
        reports.compute_control_totals(folder.read_all(), stores)
    )
