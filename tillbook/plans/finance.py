"""Finance queries: reconciliation, refunds and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.common.frames import cast_decimals_to_double
from tillbook.common.scratch import create_scratch_dir
from tillbook.jobs import follow_up
from tillbook.operators import audits, currencies, differences, journal, refunds
from tillbook.operators.reports import WEEK_KEY
from tillbook.operators.versions import get_current_documents
from tillbook.plans import inputs


def order_level_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders that contribute to each week's reconciliation difference."""
    return cast_decimals_to_double(
        differences.find_order_differences(inputs.orders(spark, data_dir))
    )


def reconciliation_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down weekly differences into shipping, tax, order-level discounts, unallocated refunds and a residual."""
    return cast_decimals_to_double(
        differences.break_down_differences(inputs.orders(spark, data_dir))
    )


def net_units_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile net units between the weekly summary and the SKU detail."""
    return differences.compute_unit_differences(inputs.orders(spark, data_dir))


def order_total_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with inconsistent amounts, for follow-up with the store."""
    return cast_decimals_to_double(
        differences.find_inconsistent_totals(inputs.orders(spark, data_dir))
    )


def exclusion_flag_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gross-to-net order bridge, which cannot be derived from the summary's overlapping flag counts."""
    return cast_decimals_to_double(
        differences.summarise_flag_overlap(inputs.orders(spark, data_dir))
    )


def allocate_order_totals_to_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate order totals to SKUs so that weekly SKU sales reconcile exactly with the finance total."""
    return cast_decimals_to_double(
        differences.allocate_totals(inputs.orders(spark, data_dir))
    )


def suspected_double_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate orders: the same checkout submitted twice within ten minutes."""
    return cast_decimals_to_double(
        audits.find_suspected_duplicates(inputs.orders(spark, data_dir))
    )


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 20 orders per store, currency and net-order status for manual audit."""
    return cast_decimals_to_double(
        audits.stratified_sample(inputs.orders(spark, data_dir))
    )


def successful_refund_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transactions included in reported refunds, each attributed to its order's week."""
    payments = refunds.explode_refund_payments(inputs.orders(spark, data_dir))
    return cast_decimals_to_double(
        payments.select(*WEEK_KEY, "order_id", "refund_id", "transaction_id", "amount")
    )


def refunded_quantity_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum refunded units per order line, flagging unmatched and over-refunded lines."""
    return refunds.sum_refunded_quantity_by_line(inputs.orders(spark, data_dir))


def refund_money_unit_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise refunds with a payment but no units, or vice versa, which make order and line sales diverge."""
    return cast_decimals_to_double(
        refunds.summarise_money_unit_mismatch(inputs.orders(spark, data_dir))
    )


def unsettled_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refunds with pending, failed or indeterminate payments: amounts owed to buyers but not yet reported."""
    return cast_decimals_to_double(
        refunds.find_unsettled_refunds(inputs.orders(spark, data_dir))
    )


def refunds_by_refund_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum refunds by the week they were paid, alongside the standard attribution to the order week."""
    return cast_decimals_to_double(
        refunds.sum_refunds_by_refund_week(
            inputs.orders(spark, data_dir), inputs.period(spark).zone
        )
    )


def refund_cohort_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative refunds for each weekly order cohort over the following 12 weeks."""
    return cast_decimals_to_double(
        refunds.build_cohort_triangle(
            inputs.orders(spark, data_dir), inputs.period(spark).zone
        )
    )


def refund_reserve_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate expected refunds for recent weeks from the development of earlier cohorts."""
    triangle = refunds.build_cohort_triangle(
        inputs.orders(spark, data_dir), inputs.period(spark).zone
    )
    return cast_decimals_to_double(
        refunds.estimate_refund_reserve(triangle, inputs.period(spark))
    )


def refund_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-to-refund survival curve, right-censoring unrefunded orders at download time."""
    return refunds.compute_survival_curve(inputs.orders(spark, data_dir))


def group_sales_in_one_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly store and group sales in euros, using the exchange rate on each order's creation date."""
    rates = inputs.exchange_rates(spark, data_dir)
    return cast_decimals_to_double(
        currencies.consolidate_sales(
            inputs.orders(spark, data_dir), rates, inputs.period(spark)
        )
    )


def post_sales_journal(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Post each order's latest version and refunds to a balanced journal and return the monthly trial balance."""
    current_docs = get_current_documents(
        inputs.documents(spark, data_dir), inputs.updates(spark, data_dir)
    )
    entries = follow_up.post_journal(
        current_docs,
        f"{output or create_scratch_dir(spark)}/journal",
        inputs.period(spark),
    )
    return cast_decimals_to_double(journal.compute_trial_balance(entries))
