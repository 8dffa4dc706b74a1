"""Tests for physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest

from tests.comparing import get_executed_plan
from tillbook.common.scratch import (
    materialize,
    materialize_with_cleanup,
    create_scratch_dir,
    scratch_scope,
)
from tillbook.operators import reports
from tillbook.operators.orders import get_latest_downloads
from tillbook.plans import finance, inputs, steps, trends
from tillbook.plans.reports import column_width_profile
from tillbook.sources.pages import filter_page_responses, explode_pages


@pytest.fixture
def sample(spark, setting, data_root):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.maxMetadataStringLength", 5000)
    setting("spark.sql.debug.maxToStringFields", 500)
    return spark, str(data_root / "sf0.001")


@pytest.mark.parametrize(
    ("report", "shuffles"),
    [
        ("order_audit", 0),
        ("line_audit", 0),
        ("weekly_summary", 1),
        ("reconciliation", 1),
        ("sku_weekly_detail", 2),
    ],
)
def test_report_uses_single_pruned_scan_and_parses_once_in_jvm(
    sample, report, shuffles
):
    plan = get_executed_plan(reports.build_reports(inputs.documents(*sample))[report])
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert plan.count("from_utc_timestamp") == 1
    assert not re.search("Python|Join|note:string", plan)


def test_weekly_summary_prunes_line_item_schema_to_quantity(sample):
    assert "line_items:array<struct<quantity:string>>" in get_executed_plan(
        reports.weekly_summary(inputs.orders(*sample))
    )


def test_store_and_date_filters_are_pushed_down(sample):
    plan = get_executed_plan(
        reports.line_audit(inputs.lines(*sample)).filter("store = 'north'")
    )
    assert "EqualTo(store,north)" in plan
    assert "GreaterThanOrEqual(created_at,2024-12-30)" in plan


def test_line_explode_uses_whole_stage_codegen_to_avoid_array_copies(sample):
    assert re.search(
        r"\*\(\d+\) Generate posexplode",
        get_executed_plan(reports.line_audit(inputs.lines(*sample))),
    )


def test_orders_are_partially_deduplicated_before_shuffle(sample):
    _, _, map_side_plan = get_executed_plan(
        get_latest_downloads(inputs.orders(*sample)).select("gross_total")
    ).partition("Exchange")
    assert re.search("WindowGroupLimit.*Partial", map_side_plan)


def test_page_is_parsed_once(sample):
    assert (
        get_executed_plan(
            explode_pages(filter_page_responses(inputs.responses(*sample)))
        ).count("from_json")
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        finance.reconciliation_breakdown,
        finance.allocate_order_totals_to_skus,
        finance.refund_reserve_estimate,
        finance.refunds_by_refund_week,
        trends.period_sales_rollup,
        trends.weekly_sales_trend,
        trends.store_weekly_ranking,
        trends.weekly_order_anomalies,
    ],
)
def test_derived_reports_use_single_scan_and_no_joins(sample, query):
    plan = get_executed_plan(query(*sample))
    assert plan.count("FileScan") == 1
    assert not re.search("Join|Cartesian", plan)


@pytest.mark.parametrize(
    ("query", "scans"), [(column_width_profile, 2), (steps.empty_input_reports, 1)]
)
def test_cross_report_queries_avoid_one_scan_per_report(sample, query, scans):
    assert get_executed_plan(query(*sample)).count("order_docs.parquet") == scans


def test_materialize_uses_configured_checkpoint_dir(spark, setting, tmp_path):
    setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    setting("spark.checkpoint.dir", tmp_path)
    assert all(
        str(tmp_path) in file for file in materialize(spark.range(5)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_dirs(spark, setting, tmp_path):
    setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    setting("spark.checkpoint.dir", tmp_path)
    (tmp_path / "tillbook-of-another-run").mkdir()
    unscoped_df = materialize(spark.range(5))
    existing_dirs = set(tmp_path.iterdir())
    with scratch_scope():
        assert materialize(unscoped_df).count() == 5
        assert set(tmp_path.iterdir()) > existing_dirs
    assert set(tmp_path.iterdir()) == existing_dirs
    assert unscoped_df.count() == 5
    assert (
        materialize_with_cleanup(
            spark, lambda: materialize(materialize(unscoped_df))
        ).count()
        == 5
    )
    assert len(set(tmp_path.iterdir()) - existing_dirs) == 1


def test_create_scratch_dir_raises_on_cluster_without_checkpoint_dir(
    spark, monkeypatch
):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(spark)
