"""The five reports, against figures worked out by hand for the made-up page in ``ten_orders.json``."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.building import line, make_order, table
from tests.comparing import assert_same_rows, collect_rows
from tillbook import Period, build_reports
from tillbook.common.frames import create_local_df
from tillbook.common.scratch import materialize
from tillbook.jobs.cleaning import write_invalid_report
from tillbook.operators import reports, widths
from tillbook.schemas import REPORTS
from tillbook.sources.pages import split_page_content, explode_pages

PAGE = json.loads(Path(__file__).with_name("ten_orders.json").read_text())
TEN_ORDERS = {entry["id"]: entry for entry in PAGE["orders"]}


def build_reports_from_orders(spark, orders, stores=("north",)):
    pages = [(store, json.dumps({"orders": list(orders)})) for store in stores]
    exploded_df = explode_pages(
        create_local_df(spark, pages, "store STRING, body STRING")
    )
    return build_reports(split_page_content(materialize(exploded_df)).documents)


def format_rows(df):
    def format_value(value):
        return f"{value.normalize():f}" if isinstance(value, Decimal) else str(value)

    return ["|".join(map(format_value, row)) for row in collect_rows(df.drop("store"))]


@pytest.fixture(scope="module")
def built(spark):
    return build_reports_from_orders(spark, TEN_ORDERS.values())


def test_order_audit(built):
    flag_cols = (
        "is_cancelled",
        "is_fully_refunded",
        "is_zero_current_total",
        "is_net_order",
    )
    amount_cols = ("gross_total", "current_total", "shipping_amount", "refund_amount")
    quantity_cols = ("gross_items", "refunded_items", "net_items")
    audit_df = built["order_audit"].select(
        "order_id", "week", "created_at_paris", *flag_cols, *amount_cols, *quantity_cols
    )
    assert sorted(format_rows(audit_df)) == [
        "1|2024-12-30|2025-01-01 00:00:00|False|False|False|True|67|67|5|0|3|0|3",
        "2|2024-12-30|2025-01-05 23:59:59|False|False|False|True|29|9.66|0|19.34|3|2|1",
        "3|2025-01-06|2025-01-06 00:00:00|True|True|True|False|20|0|0|20|1|1|0",
        "4|2025-01-06|2025-01-07 12:00:00|False|False|False|True|60|40|0|0|5|3|2",
        "5|2025-03-24|2025-03-30 23:59:59|False|False|True|False|0|0|0|0|2|1|1",
        "6|2025-03-31|2025-03-31 00:00:00|False|False|False|True|5|5|0|0|0|0|0",
        "7|2025-10-20|2025-10-26 02:30:00|False|True|False|False|0.8|0.8|0|0.8|0|0|0",
        "8|2026-05-11|2026-05-17 23:59:59|True|False|False|False|20|20|0|0|1|0|1",
    ]


def test_line_audit(built):
    metric_cols = list(REPORTS["line_audit"])[-8:]
    assert sorted(
        format_rows(
            built["line_audit"].select("order_id", "line_item_id", *metric_cols)
        )
    ) == [
        "1|11|2|0|2|20|40|4|36|36",
        "1|12|1|0|1|20|20|0|20|20",
        "2|21|3|2|1|10|30|1|29|9.666667",
        "3|31|1|1|0|20|20|0|20|0",
        "4|41|1|2|0|20|20|0|20|0",
        "4|42|4|0|4|10|40|0|40|40",
        "5|None|2|1|1|7.5|15|0|15|7.5",
        "7|71|0|0|0|3|0|1|-1|0",
        "8|81|1|0|1|20|20|0|20|20",
    ]


def test_weekly_summary(built):
    assert format_rows(
        reports.sort_report(built["weekly_summary"], "weekly_summary")
    ) == [
        "2024-12-30|EUR|2|2|0|0|0|96|76.66|19.34|6|2|4",
        "2025-01-06|EUR|2|1|1|1|1|80|40|20|6|4|2",
        "2025-03-24|None|1|0|0|0|1|0|0|0|2|1|1",
        "2025-03-31|USD|1|1|0|0|0|5|5|0|0|0|0",
        "2025-10-20|EUR|1|0|0|1|0|0.8|0.8|0.8|0|0|0",
        "2026-05-11|EUR|1|0|1|0|0|20|20|0|1|0|1",
    ]


def test_sku_weekly_detail(built):
    assert format_rows(
        reports.sort_report(built["sku_weekly_detail"], "sku_weekly_detail")
    ) == [
        "2024-12-30|EUR|A|Tee|M|1|3|0|3|60|56|56",
        "2024-12-30|EUR|B|Cap||1|3|2|1|30|29|9.666667",
        "2025-01-06|EUR|A|Tee|L|1|1|2|0|20|20|0",
        "2025-01-06|EUR|A|Tee|M|1|1|1|0|20|20|0",
        "2025-01-06|EUR|B|Cap||1|4|0|4|40|40|40",
        "2025-03-24|None||||1|2|1|1|15|15|7.5",
        "2025-10-20|EUR|C|Pin||1|0|0|0|0|-1|0",
        "2026-05-11|EUR|A|Tee|M|1|1|0|1|20|20|20",
    ]


def test_reconciliation(built):
    sorted_df = reports.sort_report(built["reconciliation"], "reconciliation")
    sku_metric_cols = [column for column in sorted_df.columns if "sku" in column]
    assert format_rows(
        sorted_df.select("week", "currency", "current_net_sales", *sku_metric_cols)
    ) == [
        "2024-12-30|EUR|76.66|65.666667|85|10.993333",
        "2025-01-06|EUR|40|40|80|0",
        "2025-03-24|None|0|7.5|15|-7.5",
        "2025-03-31|USD|5|0|0|5",
        "2025-10-20|EUR|0.8|0|-1|0.8",
        "2026-05-11|EUR|20|20|20|0",
    ]


@pytest.mark.parametrize("source", ["line_audit", "sku_weekly_detail"])
def test_joining_built_reports_matches_reconciliation(built, source):
    assert_same_rows(
        reports.reconcile(built["weekly_summary"], built[source]),
        built["reconciliation"],
    )


def test_empty_input_yields_empty_reports_with_declared_schemas(spark):
    for name, report_df in build_reports_from_orders(spark, []).items():
        assert report_df.dtypes == [
            (column, sql_type.lower()) for column, sql_type in REPORTS[name].items()
        ]
        assert report_df.isEmpty()


def test_null_currency_sorts_last(spark):
    report_dfs = build_reports_from_orders(
        spark, [TEN_ORDERS[5], {**TEN_ORDERS[6], "created_at": "2025-03-30T12:00:00Z"}]
    )
    sorted_df = reports.sort_report(
        reports.with_week_sort_position(report_dfs["reconciliation"]), "reconciliation"
    )
    actual_df = sorted_df.select(
        "sort_position", "currency", "difference_current_total_vs_sku_net"
    )
    assert format_rows(actual_df) == ["1|USD|5", "2|None|-7.5"]


def test_duplicate_document_counts_twice_without_inflating_distinct_orders_or_line_refunds(
    spark,
):
    report_dfs = build_reports_from_orders(spark, [TEN_ORDERS[2]] * 2)
    assert format_rows(
        report_dfs["weekly_summary"].select("gross_orders", "refunds")
    ) == ["2|38.68"]
    assert format_rows(
        report_dfs["sku_weekly_detail"].select(
            "order_count_containing_sku", "gross_quantity"
        )
    ) == ["1|6"]
    assert format_rows(report_dfs["line_audit"].select("refunded_quantity")) == [
        "2",
        "2",
    ]


def test_null_id_counts_in_net_orders_but_not_gross_orders(spark):
    report_dfs = build_reports_from_orders(spark, [{**TEN_ORDERS[1], "id": None}])
    assert format_rows(
        report_dfs["weekly_summary"].select("gross_orders", "net_orders")
    ) == ["0|1"]
    assert format_rows(
        report_dfs["sku_weekly_detail"].select("order_count_containing_sku")
    ) == ["0"]


def test_reports_are_unaffected_by_row_order_or_cross_store_id_collisions(spark, built):
    for name, report_df in build_reports_from_orders(
        spark, reversed(TEN_ORDERS.values()), ["north"]
    ).items():
        assert_same_rows(report_df, built[name])
    for name, report_df in build_reports_from_orders(
        spark, TEN_ORDERS.values(), ["south", "north"]
    ).items():
        assert_same_rows(report_df.filter("store = 'north'"), built[name])


def test_timezone_and_date_range_are_configurable(spark):
    timestamps = [
        "2025-06-01T14:59:59Z",
        "2025-06-01T15:00:00Z",
        "2025-06-02T14:59:59Z",
        "2025-06-02T15:00:00Z",
    ]
    documents_df = table(
        spark,
        "order_docs",
        [make_order(order_id, created_at=ts) for order_id, ts in enumerate(timestamps)],
    )
    monday_in_tokyo = Period(
        datetime(2025, 6, 2), datetime(2025, 6, 2, 23, 59, 59), "Asia/Tokyo"
    )
    audit_df = build_reports(documents_df, monday_in_tokyo)["order_audit"]
    assert sorted(format_rows(audit_df.select("order_id", "week"))) == [
        "1|2025-06-02",
        "2|2025-06-02",
    ]


def test_max_supported_values_do_not_lose_precision(spark):
    price = Decimal("99999999999999.9999")
    units = 2**31 - 1
    refunds = [{"refund_line_items": [{"line_item_id": 1, "quantity": "1"}]}]
    documents_df = table(
        spark,
        "order_docs",
        [make_order(line_items=[line("A", units, price)] * 2, refunds=refunds)],
    )
    row = build_reports(documents_df)["reconciliation"].first()
    assert (row.gross_items, row.sku_estimated_net_line_sales) == (
        2 * units,
        2 * (units - 1) * price,
    )


def test_refunds_are_matched_to_line_items_in_large_order(spark):
    line_ids = [None, *range(30_000)]
    refund_lines = [
        {"line_item_id": line_id, "quantity": "1"}
        for line_id in line_ids[::2] + line_ids[::3]
    ]
    document = make_order(
        line_items=[line(id=line_id) for line_id in line_ids],
        refunds=[{"refund_line_items": refund_lines}],
    )
    audit_df = build_reports(materialize(table(spark, "order_docs", [document])))[
        "line_audit"
    ]
    expected = {
        line_id: (i % 2 == 0) + (i % 3 == 0) for i, line_id in enumerate(line_ids)
    }
    assert (
        dict(collect_rows(audit_df.select("line_item_id", "refunded_quantity")))
        == expected
    )


def test_invalid_documents_are_reported_and_count_is_logged(spark, caplog, tmp_path):
    orders = [
        make_order(1, created_at=None),
        make_order(2, line_items=[line(quantity="many")], store="south"),
        make_order(3),
    ]
    write_invalid_report(table(spark, "order_docs", []), f"{tmp_path}/none")
    write_invalid_report(table(spark, "order_docs", orders), f"{tmp_path}/some")
    assert sorted(
        collect_rows(spark.read.parquet(f"{tmp_path}/some").drop("fetched_at"))
    ) == [
        ("north", 1, "missing_created_at"),
        ("south", 2, "bad_line_quantity"),
    ]
    assert caplog.messages == [
        f"2 invalid documents are left out; they are listed in {tmp_path}/some"
    ]


def test_compute_max_lengths_supports_arbitrary_schema(spark):
    rows = [
        ("\U0001f455\U0001f455", Decimal("-670.0000"), None),
        (None, Decimal("0.8"), None),
    ]
    lengths_df = widths.compute_max_lengths(
        create_local_df(spark, rows, "t STRING, m DECIMAL(18,4), empty INT")
    )
    assert dict(collect_rows(lengths_df)) == {
        "t": 2,
        "m": len("-670.0"),
        "empty": len("empty"),
    }
