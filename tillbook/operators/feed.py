"""Order history and delivery metrics derived from the change feed.

Order versions are sorted by ``updated_at`` and then ``update_id``, never by arrival time. The number of
versions per order is unbounded, so they are aggregated or processed with ``with_running_aggregates``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from tillbook.common.frames import most_selective_first, first_per_group
from tillbook.common.running import (
    preceding_max,
    preceding_min,
    running_sum,
    with_running_aggregates,
)
from tillbook.common.scratch import materialize
from tillbook.functions import dates
from tillbook.functions.columns import named_exprs, sum_columns
from tillbook.operators.orders import (
    ORDER_KEY,
    is_reported,
    get_latest_downloads,
    build_order_facts,
    get_valid_orders,
)
from tillbook.period import DEFAULT_PERIOD, Period

VERSION_ORDER = ("updated_at", "update_id")
FINANCIAL_STATE = "struct(financial_status, is_cancelled, current_total, refund_amount)"


def newest_first() -> list[Column]:
    """Return sort expressions that order versions from newest to oldest."""
    return [desc(column) for column in VERSION_ORDER]


def _with_previous_version(versions: DataFrame, *columns: str) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the order's previous version, null for the first version."""
    previous = preceding_max(f"struct({', '.join([*VERSION_ORDER, *columns])})")
    return with_running_aggregates(
        materialize(versions), ORDER_KEY, VERSION_ORDER, previous=previous
    )


def extract_version_states(updates: DataFrame) -> DataFrame:
    """Return each message's financial ``state``, which is null for a deletion."""
    state_expr = f"if(topic = 'deleted', NULL, {FINANCIAL_STATE})"
    return build_order_facts(updates).select(
        *ORDER_KEY, *VERSION_ORDER, *named_exprs(state=state_expr)
    )


def build_state_periods(states: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive versions in the same state.

    ``states`` must contain the full ``extract_version_states`` output for each order.
    """
    changes = (
        _with_previous_version(states.distinct(), "state")
        .filter("NOT (state <=> previous.state)")
        .drop("previous")
    )
    numbered_changes = with_running_aggregates(
        materialize(changes),
        ORDER_KEY,
        VERSION_ORDER,
        period_number=running_sum("int(state IS NOT NULL)"),
    )
    return (
        with_running_aggregates(
            numbered_changes,
            ORDER_KEY,
            newest_first(),
            valid_to=preceding_min("updated_at"),
        )
        .filter("state IS NOT NULL")
        .selectExpr(
            *ORDER_KEY,
            "int(period_number) AS period_number",
            "updated_at AS valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
            "state.*",
        )
    )


def compute_month_end_sales(
    updates: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each month's sales as of the start of every later month, using only messages received by then.

    One version is kept per order and month of receipt, so the number of months bounds each window partition.
    Orders unchanged over the same range of closing dates are aggregated before that range is exploded.
    """
    first_closing, last_closing = (
        f"add_months({dates.date_literal(month)}, 1)"
        for month in (period.first_month, period.last_month)
    )
    received_month = dates.truncate_to_date(
        "month", dates.to_local_time("received_at", dates.timezone_literal(period.zone))
    )
    versions = build_order_facts(updates, period.zone).select(
        *ORDER_KEY,
        *VERSION_ORDER,
        *("currency", "is_net_order", "current_total", "refund_amount"),
        *named_exprs(
            known_from=f"greatest(add_months({received_month}, 1), {first_closing})",
            sales_month=dates.truncate_to_date("month", "local_ts"),
            counts=f"topic <> 'deleted' AND {is_reported(period)}",
        ),
    )
    closing_window = "PARTITION BY store, order_id ORDER BY known_from"
    interval_totals = (
        first_per_group(
            versions.filter(f"known_from <= {last_closing}"),
            [*ORDER_KEY, "known_from"],
            newest_first(),
        )
        .selectExpr(
            "*",
            f"max(struct(updated_at, update_id)) OVER ({closing_window}) AS newest_known",
        )
        .filter("update_id = newest_known.update_id")
        .selectExpr(
            "*",
            f"coalesce(lead(known_from) OVER ({closing_window}), add_months({last_closing}, 1)) AS known_until",
        )
        .filter("counts")
        .groupBy("store", "currency", "sales_month", "known_from", "known_until")
        .agg(
            *named_exprs(
                known_orders="count(*)",
                net_orders="count_if(is_net_order)",
                current_net_sales="sum(current_total)",
                refunds="sum(refund_amount)",
            )
        )
    )
    return (
        interval_totals.selectExpr(
            "*",
            "explode(sequence(0, int(months_between(known_until, known_from)) - 1)) AS months_on",
        )
        .groupBy(
            "store",
            "currency",
            *named_exprs(closing_date="add_months(known_from, months_on)"),
            "sales_month",
        )
        .agg(*sum_columns("known_orders", "net_orders", "current_net_sales", "refunds"))
    )


def compare_snapshots_to_feed(documents: DataFrame, updates: DataFrame) -> DataFrame:
    """For each order in the feed, reconcile its latest download with the feed state as of the download time."""
    downloads = get_latest_downloads(
        build_order_facts(documents).select(
            *ORDER_KEY, "fetched_at", *named_exprs(downloaded=FINANCIAL_STATE)
        )
    )
    latest_version_expr = "max(struct(updated_at, update_id, state <=> downloaded AS agrees, state IS NULL AS is_deleted))"
    verdict_expr = """CASE
        WHEN fetched_at IS NULL THEN 'never_downloaded'
        WHEN said IS NULL THEN 'no_earlier_version'
        WHEN said.is_deleted THEN 'deleted'
        WHEN said.agrees THEN 'agrees'
        ELSE 'differs'
    END"""
    return (
        extract_version_states(updates)
        .join(materialize(downloads), most_selective_first(ORDER_KEY), "left")
        .groupBy(*ORDER_KEY, "fetched_at")
        .agg(
            *named_exprs(
                said=f"{latest_version_expr} FILTER (WHERE updated_at <= fetched_at)"
            )
        )
        .select(
            *ORDER_KEY,
            *named_exprs(verdict=verdict_expr),
            "fetched_at",
            "said.update_id",
        )
    )


def summarise_status_transitions(updates: DataFrame) -> DataFrame:
    """Return transition counts, order counts and median and maximum wait per store and financial status transition."""
    statuses = (
        updates.filter("topic <> 'deleted' AND financial_status IS NOT NULL")
        .selectExpr("store", "id AS order_id", *VERSION_ORDER, "financial_status")
        .distinct()
    )
    is_change = "NOT (financial_status <=> previous.financial_status)"
    status_changes = _with_previous_version(statuses, "financial_status").filter(
        is_change
    )
    transitions = materialize(
        _with_previous_version(status_changes.drop("previous"), "financial_status")
        .filter("previous IS NOT NULL")
        .select(
            *ORDER_KEY,
            *named_exprs(
                from_status="previous.financial_status",
                to_status="financial_status",
                wait=dates.seconds_between("previous.updated_at", "updated_at"),
            ),
        )
    )
    group_keys = ["store", "from_status", "to_status"]
    totals = transitions.groupBy(*group_keys).agg(
        *named_exprs(transitions="count(*)", order_count="count(DISTINCT order_id)")
    )
    lower_median, upper_median = (
        f"min(wait) FILTER (WHERE 2 * rows_up_to {op} transitions)"
        for op in (">=", ">")
    )
    return (
        _compute_cumulative_counts(transitions, group_keys, "wait")
        .join(materialize(totals), group_keys)
        .groupBy(*totals.columns)
        .agg(
            *named_exprs(
                median_wait_seconds=f"({lower_median} + {upper_median}) / 2",
                max_wait_seconds="max(wait)",
            )
        )
    )


def _compute_cumulative_counts(
    df: DataFrame, group_keys: list[str], value_column: str
) -> DataFrame:
    """Return each group's distinct values with a cumulative count, ``rows_up_to``, for computing exact quantiles."""
    counts = df.groupBy(*group_keys, value_column).count()
    return with_running_aggregates(
        counts, group_keys, [value_column], rows_up_to=running_sum("count")
    ).drop("count")


def detect_line_changes(updates: DataFrame) -> DataFrame:
    """Return the line items added, removed or changed in quantity between consecutive valid versions.

    Adjacent versions are linked using only their keys. Each line is then emitted as the new value for its own
    version and the old value for the next, so a single aggregation by version and line can compare the two.
    """
    versions = materialize(
        get_valid_orders(updates.filter("topic <> 'deleted'"))
        .select(*ORDER_KEY, *VERSION_ORDER, "line_ids", "line_quantities")
        .distinct()
    )
    version_key = "struct(updated_at, update_id)"
    line_change_key = (*ORDER_KEY, "update_id", "updated_at", "line_item_id")
    linked_versions = with_running_aggregates(
        versions, ORDER_KEY, VERSION_ORDER, earlier=preceding_max(version_key)
    )
    linked_versions = with_running_aggregates(
        linked_versions, ORDER_KEY, newest_first(), later=preceding_min(version_key)
    )
    change_kind_expr = """CASE
        WHEN old_quantity IS NULL THEN 'added'
        WHEN new_quantity IS NULL THEN 'removed'
        ELSE 'quantity_changed'
    END"""
    return (
        linked_versions.selectExpr(
            "*",
            f"stack(2, true, if(earlier IS NULL, NULL, {version_key}), false, later) AS (is_new, edit)",
        )
        .filter("edit IS NOT NULL")
        .drop(*VERSION_ORDER)
        .selectExpr(
            "*",
            "edit.*",
            "inline(arrays_zip(line_ids, line_quantities)) AS (line_item_id, units)",
        )
        .filter("line_item_id IS NOT NULL")
        .groupBy(*line_change_key)
        .agg(
            *named_exprs(
                old_quantity="sum(if(is_new, NULL, units))",
                new_quantity="sum(if(is_new, units, NULL))",
            )
        )
        .filter("NOT (old_quantity <=> new_quantity)")
        .select(
            *line_change_key,
            *named_exprs(change_kind=change_kind_expr),
            "old_quantity",
            "new_quantity",
        )
    )


def profile_lateness(updates: DataFrame) -> DataFrame:
    """Summarise late, duplicate and out-of-order messages per store."""
    messages = materialize(
        updates.groupBy(
            "store", *named_exprs(order_id="id"), *VERSION_ORDER, "received_at"
        ).agg(
            *named_exprs(
                copies="count(*)",
                delay=f"{dates.micros_between('updated_at', 'received_at')} / 1e6",
            )
        )
    )
    totals = (
        with_running_aggregates(
            messages,
            ORDER_KEY,
            newest_first(),
            newer_received_at=preceding_min("received_at"),
        )
        .groupBy("store")
        .agg(
            *named_exprs(
                messages="count(*)",
                surplus_copies="sum(copies - 1)",
                over_one_hour="count_if(delay > 3600)",
                over_two_days="count_if(delay > 2 * 24 * 3600)",
                overtaken="count_if(newer_received_at < received_at)",
            )
        )
    )
    p99_expr = "min(delay) FILTER (WHERE 100 * rows_up_to >= 99 * messages)"
    return (
        _compute_cumulative_counts(messages, ["store"], "delay")
        .join(materialize(totals), "store")
        .groupBy(*totals.columns)
        .agg(*named_exprs(p99_delay_seconds=p99_expr, max_delay_seconds="max(delay)"))
    )
