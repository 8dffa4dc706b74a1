"""Refund analysis: the payments and units behind the reported totals, and cumulative refunds over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lead, product

from tillbook.common.frames import densify_groups, keep_where
from tillbook.common.scratch import materialize
from tillbook.functions import dates, sales
from tillbook.functions.columns import named_exprs
from tillbook.functions.lists import list_sum, coalesce_to_empty
from tillbook.functions.values import WIDE_MONEY, parse_timestamp, money, quantity
from tillbook.operators.orders import (
    ORDER_KEY,
    ORDER_ARRAY_COLUMNS,
    get_latest_downloads,
)
from tillbook.operators.reports import WEEK_KEY
from tillbook.period import DEFAULT_PERIOD, Period

COHORT_WEEKS = 12
FAILED_STATUSES = ("failure", "error")


def explode_refunds(orders: DataFrame) -> DataFrame:
    """Return one row per refund, with the amount paid (``refund_money``) and the units refunded (``refund_units``)."""
    fields = named_exprs(
        refund_id="refund_ids[refund_index]",
        refunded_at=parse_timestamp("refund_times[refund_index]"),
        note="refund_notes[refund_index]",
        returned="refund_line_lists[refund_index]",
    )
    totals = named_exprs(
        refund_money=sales.total_refunded("transactions"),
        refund_units=list_sum("returned", quantity("item.quantity")),
    )
    return (
        orders.selectExpr(
            "*",
            f"posexplode({coalesce_to_empty('refund_transactions')}) AS (refund_index, transactions)",
        )
        .select("*", *fields)
        .drop(*ORDER_ARRAY_COLUMNS)
        .select("*", *totals)
    )


def explode_refund_payments(orders: DataFrame) -> DataFrame:
    """Return one row per successful refund transaction, with its ``transaction_id`` and ``amount``."""
    return (
        explode_refunds(orders)
        .selectExpr("*", "posexplode(transactions) AS (transaction_index, payment)")
        .filter(sales.is_refund_payment("payment"))
        .select(
            "*",
            *named_exprs(transaction_id="payment.id", amount=money("payment.amount")),
        )
    )


def sum_refunded_quantity_by_line(orders: DataFrame) -> DataFrame:
    """Sum the refunded quantity per document and line id, and validate it against the matching order lines."""
    array_columns = named_exprs(
        refunded_ids="array_distinct(refund_lines.line_item_id)",
        sold="zip_with(line_ids, line_quantities, (line_item_id, quantity) -> struct(line_item_id, quantity))",
        counted="transform(line_ids, line_item_id -> struct(line_item_id, 1L AS quantity))",
    )
    sources = {
        "refunded_quantity": "refund_lines",
        "matching_lines": "counted",
        "ordered_quantity": "sold",
    }
    line_totals = ", ".join(
        sales.units_by_line(source, "refunded_ids") for source in sources.values()
    )
    verdict = """CASE
        WHEN matching_lines = 0 THEN 'unmatched'
        WHEN refunded_quantity > ordered_quantity THEN 'over_refunded'
        ELSE 'ok'
    END"""
    return (
        keep_where(orders, "array_size(refund_lines) > 0")
        .select("*", *array_columns)
        .selectExpr(
            *ORDER_KEY,
            f"inline(arrays_zip(refunded_ids, {line_totals})) AS (line_item_id, {', '.join(sources)})",
        )
        .select("*", *named_exprs(verdict=verdict))
    )


def summarise_money_unit_mismatch(orders: DataFrame) -> DataFrame:
    """Aggregate weekly refunds by whether they refunded money, units, both or neither."""
    refund_class = """CASE
        WHEN refund_money > 0 THEN if(refund_units > 0, 'both', 'money_only')
        ELSE if(refund_units > 0, 'units_only', 'neither')
    END"""
    return (
        explode_refunds(orders)
        .groupBy(*WEEK_KEY, *named_exprs(refund_class=refund_class))
        .agg(
            *named_exprs(
                refund_count="count(*)",
                refund_amount="sum(refund_money)",
                refunded_items="sum(refund_units)",
            )
        )
    )


def find_unsettled_refunds(orders: DataFrame) -> DataFrame:
    """Return refunds that are or may be outstanding, from each order's latest download and from orders without an id.

    - ``amount_pending`` is the sum of pending payments.
    - ``amount_failed`` is the largest failed payment minus the paid and pending amounts. It uses the maximum
      because retries repeat the same amount.
    - ``amount_owed`` is ``amount_pending`` plus ``amount_failed``.
    - ``amount_unclear`` is the sum of payments whose status is null, padded or unknown. No report counts them as
      paid, but they are not known to have failed, so they are not counted as owed either.
    """

    def amounts_expr(status_predicate: str) -> str:
        condition = f"lower(attempt.kind) = 'refund' AND (lower(attempt.status) {status_predicate})"
        amount = f"greatest({money('attempt.amount')}, 0)"
        return f"transform(filter(transactions, attempt -> {condition}), attempt -> {amount})"

    def total_expr(status_predicate: str) -> str:
        return list_sum(amounts_expr(status_predicate), sql_type=WIDE_MONEY)

    known_statuses = ("success", "pending", *FAILED_STATUSES)
    max_failed_amount = f"array_max({amounts_expr(f'IN {FAILED_STATUSES}')})"
    latest_fetches = materialize(
        orders.groupBy(*ORDER_KEY).agg(*named_exprs(last_fetched_at="max(fetched_at)"))
    )
    return (
        explode_refunds(orders)
        .select(
            "*",
            *named_exprs(
                amount_paid=total_expr("= 'success'"),
                amount_pending=total_expr("= 'pending'"),
            ),
        )
        .select(
            "*",
            *named_exprs(
                amount_failed=f"greatest({max_failed_amount} - amount_paid - amount_pending, 0)"
            ),
        )
        .select(
            *(
                *ORDER_KEY,
                "fetched_at",
                "refund_index",
                "refund_id",
                "week",
                "currency",
            ),
            *("amount_paid", "amount_pending", "amount_failed"),
            *named_exprs(
                amount_owed="amount_pending + amount_failed",
                amount_unclear=total_expr(
                    f"NOT IN {known_statuses} OR attempt.status IS NULL"
                ),
                days_open=f"{dates.micros_between('refunded_at', 'fetched_at')} DIV {24 * dates.MICROS_PER_HOUR}",
            ),
        )
        .transform(keep_where, "amount_owed > 0 OR amount_unclear > 0")
        .distinct()
        .join(latest_fetches, list(ORDER_KEY), "left")
        .filter("order_id IS NULL OR fetched_at = last_fetched_at")
        .drop("fetched_at", "last_fetched_at", "refund_index")
    )


def _refund_week_expr(refunded_at: str, zone: str) -> str:
    return dates.truncate_to_date(
        "week", dates.to_local_time(refunded_at, dates.timezone_literal(zone))
    )


def sum_refunds_by_refund_week(
    orders: DataFrame, zone: str = DEFAULT_PERIOD.zone
) -> DataFrame:
    """Sum refund payments by order week and by refund week, which is null if the refund time cannot be parsed."""
    stacked_weeks = f"stack(2, week, false, {_refund_week_expr('refunded_at', zone)}, true) AS (week, as_refunded)"
    return (
        explode_refund_payments(orders)
        .selectExpr("store", "currency", "amount", stacked_weeks)
        .groupBy(*WEEK_KEY)
        .agg(
            *named_exprs(
                by_order_week="sum(if(as_refunded, 0, amount))",
                by_refund_week="sum(if(as_refunded, amount, 0))",
            )
        )
        .select("*", *named_exprs(timing_difference="by_refund_week - by_order_week"))
    )


def build_cohort_triangle(
    orders: DataFrame, zone: str = DEFAULT_PERIOD.zone, weeks: int = COHORT_WEEKS
) -> DataFrame:
    """Return each order week's cumulative refunds at ages 0 to ``weeks`` weeks, and their share of gross sales.

    Each order is exploded into its sale at age 0 followed by its refunds, so both are aggregated in one pass.
    """
    age = dates.weeks_between(
        "week", _refund_week_expr(parse_timestamp("refund_time"), zone)
    )
    zero = f"CAST(0 AS {WIDE_MONEY})"
    refunds = f"""zip_with(refund_times, refund_transactions, (refund_time, transactions) -> named_struct(
        'age', {age}, 'sold', {zero}, 'refunded', {sales.total_refunded("transactions")}))"""
    sale = f"named_struct('age', 0, 'sold', CAST(gross_total AS {WIDE_MONEY}), 'refunded', {zero})"
    totals_by_age = (
        orders.selectExpr(
            *WEEK_KEY, f"inline(concat(array({sale}), {coalesce_to_empty(refunds)}))"
        )
        .filter(f"age <= {weeks}")
        .groupBy(*WEEK_KEY, *named_exprs(age_weeks="greatest(age, 0)"))
        .agg(*named_exprs(sold="sum(sold)", refunded="sum(refunded)"))
    )
    running_window = "OVER (PARTITION BY store, week, currency ORDER BY age_weeks)"
    return (
        densify_groups(totals_by_age, WEEK_KEY, "age_weeks", f"sequence(0, {weeks})")
        .select(
            "*",
            *named_exprs(
                cumulative_refunds=f"sum(refunded) {running_window}",
                gross_sales=f"sum(sold) {running_window}",
            ),
        )
        .select(
            "*",
            *named_exprs(
                refunded_share=sales.safe_ratio("cumulative_refunds", "gross_sales")
            ),
        )
        .drop("sold", "refunded", "gross_sales")
    )


def estimate_refund_reserve(
    triangle: DataFrame, period: Period = DEFAULT_PERIOD, weeks: int = COHORT_WEEKS
) -> DataFrame:
    """Project each week's refunds to maturity with the chain-ladder method, using only ages observed in ``period``."""
    cohort_window = Window.partitionBy(*WEEK_KEY).orderBy("age_weeks")
    age_window = "OVER (PARTITION BY store, currency, age_weeks)"
    observed_totals = named_exprs(
        earlier=f"sum(if(known_age > age_weeks, cumulative_refunds, 0)) {age_window}",
        later=f"sum(if(known_age > age_weeks, week_later, 0)) {age_window}",
    )
    link_ratio = expr(
        "if(earlier > 0 AND later > 0, double(later) / double(earlier), 1)"
    )
    return (
        triangle.repartition("store", "currency")
        .select(
            "*",
            *named_exprs(
                known_age=f"least({dates.weeks_between('week', dates.date_literal(period.last_week))}, {weeks})"
            ),
        )
        .withColumn("week_later", lead("cumulative_refunds").over(cohort_window))
        .select("*", *observed_totals)
        .withColumn(
            "growth_factor",
            product(link_ratio).over(
                cohort_window.rowsBetween(0, Window.unboundedFollowing)
            ),
        )
        .filter("age_weeks = known_age")
        .selectExpr(
            *WEEK_KEY,
            "known_age",
            "cumulative_refunds AS known_refunds",
            "growth_factor",
        )
        .select("*", *named_exprs(expected_refunds="known_refunds * growth_factor"))
    )


def compute_survival_curve(orders: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of each store's share of unrefunded orders, by days since creation.

    Orders without a refund are right-censored at their download time.
    """
    first_refund = f"""array_min(zip_with(refund_times, refund_transactions, (refund_time, transactions) ->
        if(exists(transactions, payment -> {sales.is_refund_payment("payment")}), {parse_timestamp("refund_time")}, NULL)))"""
    elapsed = dates.micros_between("created_ts", "coalesce(refunded_at, fetched_at)")
    latest_orders = get_latest_downloads(
        orders.select(
            *ORDER_KEY,
            "fetched_at",
            "created_ts",
            *named_exprs(refunded_at=first_refund),
        )
    )
    survival_rate = product(expr("1 - refunded_orders / at_risk")).over(
        Window.partitionBy("store").orderBy("age_days")
    )
    return (
        latest_orders.groupBy(
            "store",
            *named_exprs(
                age_days=f"int(greatest({elapsed} DIV {24 * dates.MICROS_PER_HOUR}, 0))"
            ),
        )
        .agg(*named_exprs(leaving="count(*)", refunded_orders="count(refunded_at)"))
        .select(
            "*",
            *named_exprs(
                at_risk="sum(leaving) OVER (PARTITION BY store ORDER BY age_days DESC)"
            ),
        )
        .filter("refunded_orders > 0")
        .select(
            "store",
            "age_days",
            "at_risk",
            "refunded_orders",
            survival_rate.alias("unrefunded_share"),
        )
    )
