"""Post-export jobs: comparing exports, planning re-downloads of missing orders, and posting the accounting journal."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from tillbook.common.actions import run_concurrently
from tillbook.common.frames import union_all
from tillbook.common.scratch import materialize, scratch_scope, write_table
from tillbook.operators import journal, redownloads, revisions
from tillbook.operators.orders import reported_orders
from tillbook.period import DEFAULT_PERIOD, Period
from tillbook.schemas import REPORTS
from tillbook.sinks.report_folder import ReportFolder
from tillbook.sinks.store_tables import write_by_store

logger = logging.getLogger(__name__)


@scratch_scope()
def compare_exports(earlier: ReportFolder, later: ReportFolder, path: str) -> DataFrame:
    """Write each report's changed rows by store under a new path, and return a description of the changes."""

    def compare_report(report: str) -> DataFrame:
        changed_df = revisions.find_changed_rows(
            report, earlier.read(report), later.read(report)
        )
        return revisions.describe_changes(
            report, write_by_store(changed_df, f"{path}/{report}")
        )

    return union_all(
        run_concurrently(
            earlier.spark, [partial(compare_report, report) for report in REPORTS]
        )
    )


@scratch_scope()
def plan_redownloads(documents: DataFrame, updates: DataFrame, path: str) -> DataFrame:
    """Write each store's re-download ``requests`` under a new path. Gaps with no valid time window go to ``reversed_gaps``."""
    order_numbers = materialize(redownloads.get_known_order_numbers(documents, updates))
    gaps = materialize(redownloads.find_gap_intervals(order_numbers))
    if reversed_gap_count := write_table(
        gaps.filter("created_at_max < created_at_min"), f"{path}/reversed_gaps"
    ).count():
        logger.warning(
            "%d gaps would end before they start, and are set aside in %s/reversed_gaps",
            reversed_gap_count,
            path,
        )
    windows = redownloads.merge_gaps_into_windows(
        gaps.filter("created_at_max >= created_at_min"), order_numbers
    )
    return write_by_store(windows, f"{path}/requests")


@scratch_scope()
def post_journal(
    documents: DataFrame, path: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Write the journal to a new path, or raise if any entry is unbalanced. ``documents`` must be deduplicated by order."""
    postings = materialize(
        journal.build_postings(
            reported_orders(materialize(documents), period), period.zone
        )
    )
    if unbalanced_entry := journal.find_unbalanced_entries(postings).first():
        raise ValueError(
            f"the journal is not published, because an entry does not balance: {unbalanced_entry}"
        )
    return write_by_store(postings, path)
