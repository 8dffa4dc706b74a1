"""Tests that exports and report diffs shuffle only the necessary rows. The orders are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.building import line, make_order_update, make_order, table
from tests.comparing import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    collect_plan_metrics,
)
from tillbook import build_reports
from tillbook.common import sieve
from tillbook.common.scratch import materialize, create_scratch_dir, write_table
from tillbook.jobs import export
from tillbook.operators import revisions, versions
from tillbook.sinks.report_folder import ReportFolder


def write_order_docs(spark, documents):
    return write_table(
        table(spark, "order_docs", documents), f"{create_scratch_dir(spark)}/rows"
    )


def bytes_of(rows):
    return collect_plan_metrics(rows.repartition(2))["shuffled_bytes"]


@pytest.mark.parametrize(("slots", "most_others"), [(2**20, 10), (2, 9000)])
def test_membership_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, slots, most_others
):
    monkeypatch.setattr(sieve, "_SLOTS", slots)
    key_hashes_df = spark.range(1000).selectExpr("xxhash64(id) AS key_hash")
    match_flags = dict(
        collect_rows(
            sieve.mark_listed(spark.range(10_000), "xxhash64(id)", key_hashes_df)
        )
    )
    assert len(match_flags) == 10_000 and all(match_flags[key] for key in range(1000))
    assert sum(match_flags.values()) <= 1000 + most_others


def test_single_version_orders_avoid_full_row_shuffle(spark):
    documents_df = write_order_docs(
        spark, [make_order(order_id) for order_id in [*range(1000), 5]]
    )
    current_df = versions.get_current_documents(
        documents_df,
        table(spark, "order_updates", [make_order_update(1, "edited", 1, 7)]),
    )
    assert sorted(collect_rows(current_df.select("id"))) == [
        (order_id,) for order_id in range(1000)
    ]
    assert (
        0
        < collect_plan_metrics(current_df)["shuffled_bytes"]
        < bytes_of(documents_df) / 5
    )


def test_unchanged_report_rows_avoid_full_row_shuffle(spark, setting, total_work):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    unchanged = [make_order(order_id) for order_id in range(1, 1000)]
    snapshots = ([make_order(0, total_price=price), *unchanged] for price in "12")
    audit_dfs = [
        build_reports(write_order_docs(spark, orders))["order_audit"]
        for orders in snapshots
    ]
    changed_df = revisions.find_changed_rows("order_audit", *audit_dfs)
    assert sorted(collect_rows(changed_df.select("order_id", "edition"))) == [
        (0, "earlier"),
        (0, "later"),
    ]
    assert (
        0 < total_work(changed_df)["shuffled_bytes"] < sum(map(bytes_of, audit_dfs)) / 3
    )


def test_large_export_publishes_same_reports_without_shuffling_audits(
    spark, tmp_path, monkeypatch
):
    orders = [
        make_order(
            i % 90,
            store=f"shop{i % 3}",
            line_items=[line(sku=f"s{i % 7}"), line(sku=None)],
        )
        for i in range(120)
    ]
    documents_df = materialize(table(spark, "order_docs", orders).repartition(3))
    config = export.ExportConfig(["shop0", "shop1", "shop2", "idle"])
    plans = {}

    class SpyReportFolder(ReportFolder):
        def write_dataset(self, report, rows, places, draft):
            plans[report] = get_executed_plan(rows)
            super().write_dataset(report, rows, places, draft)

    small_sink = ReportFolder(spark, f"{tmp_path}/small")
    large_sink = SpyReportFolder(spark, f"{tmp_path}/large")
    export.export_documents(documents_df, small_sink, config)
    monkeypatch.setattr(export, "estimated_bytes", lambda rows: 2**40, raising=False)
    export.export_documents(documents_df, large_sink, config)
    assert "Exchange" not in plans["order_audit"] + plans["line_audit"]
    for report in plans:
        assert_same_rows(large_sink.read(report), small_sink.read(report))
    files = sorted(tmp_path.glob("large/reports/shop0/sku_weekly_detail/part-*"))
    skus = [sku for file in files for sku in pq.read_table(file)["sku"].to_pylist()]
    assert len(skus) == 8 and skus == sorted(skus)
