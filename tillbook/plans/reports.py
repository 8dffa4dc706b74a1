"""The five standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.common.frames import cast_decimals_to_double
from tillbook.common.scratch import create_scratch_dir
from tillbook.jobs.cleaning import write_invalid_report
from tillbook.operators import reports, widths
from tillbook.plans import inputs


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, sales, refunds and units by store, week and currency, as finance's source of truth."""
    return cast_decimals_to_double(
        reports.with_week_sort_position(
            reports.weekly_summary(inputs.orders(spark, data_dir))
        )
    )


def sku_weekly_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distinct orders, units and sales by store, week, currency, SKU and labels, for product analysis."""
    return cast_decimals_to_double(
        reports.with_sku_week_sort_position(
            reports.sku_weekly_detail(inputs.lines(spark, data_dir))
        )
    )


def reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the weekly summary against line-level sales and report each week's difference."""
    return cast_decimals_to_double(
        reports.with_week_sort_position(
            reports.build_reconciliation(inputs.orders(spark, data_dir))
        )
    )


def order_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one row per reported document to audit weekly totals. Write invalid documents to a separate table."""
    write_invalid_report(
        inputs.documents(spark, data_dir),
        f"{output or create_scratch_dir(spark)}/invalid_documents",
    )
    return cast_decimals_to_double(reports.order_audit(inputs.orders(spark, data_dir)))


def line_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one row per line item to audit SKU totals. Write invalid documents to a separate table."""
    write_invalid_report(
        inputs.documents(spark, data_dir),
        f"{output or create_scratch_dir(spark)}/invalid_documents",
    )
    return cast_decimals_to_double(reports.line_audit(inputs.lines(spark, data_dir)))


def column_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum length and display width of each report column per store, for spreadsheet layout."""
    return widths.compute_report_widths(inputs.orders(spark, data_dir))
