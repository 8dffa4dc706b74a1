"""Test the schema, key uniqueness and output files of queries that have no SQL equivalent."""

from __future__ import annotations

import pytest

from tests.comparing import collect_rows
from tillbook.plans.catalog import all_queries
from tillbook.plans.plain_sql import list_sql_queries

# Query name -> (key columns, value columns, expected entries in the output directory).
EXPECTED_SCHEMAS = {
    "approx_heavy_skus": (
        "store string, sku string",
        "estimated_lines bigint, store_lines bigint",
        [],
    ),
    "approx_order_value_quantiles": (
        "store string, currency string, month_start date",
        "net_orders bigint, min_value double, p25 double, p50 double, "
        "p75 double, p90 double, p99 double, max_value double",
        [],
    ),
    "approx_product_order_rollup": (
        "store string, quarter_start date, product_title string",
        "gross_quantity bigint, estimated_orders bigint",
        ["weekly_sketches"],
    ),
    "approx_sku_distinct_orders": (
        "store string, sku string",
        "line_count bigint, estimated_orders bigint",
        [],
    ),
    "stratified_audit_sample": (
        "store string, currency string, is_net_order boolean, draw_number int",
        "order_id bigint, current_total double, stratum_size bigint, weight double",
        [],
    ),
    "store_order_forecast": (
        "store string, week date",
        "actual_orders bigint, forecast_orders double",
        ["metrics.json"],
    ),
    "sku_demand_forecast": (
        "store string, sku string, week date",
        "actual_units bigint, forecast_units double",
        ["metrics.json"],
    ),
    "refund_risk_model": (
        "store string, order_id bigint",
        "was_refunded boolean, refund_probability double",
        ["metrics.json", "model"],
    ),
    "basket_recommendations": (
        "store string, sku string, suggestion_rank int",
        "suggested_sku string",
        ["metrics.json"],
    ),
    "order_segments": (
        "store string, order_id bigint",
        "gross_items bigint, line_count int, discount_share double, shipping_share double, segment int",
        ["model"],
    ),
    "sku_copurchase_communities": (
        "store string, sku string",
        "community_sku string, community_size bigint, orders bigint, loyalty double",
        [],
    ),
    "refund_note_topics": (
        "reason string, typical_phrases string, currency string",
        "refund_count bigint, refund_amount double, refunded_items bigint",
        [],
    ),
}


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_schema_key_uniqueness_and_output_files(spark, data_root, tmp_path, name):
    key_schema, value_schema, expected_files = EXPECTED_SCHEMAS[name]
    result_df = all_queries()[name](
        spark,
        str(data_root / "sf0.001"),
        **({"output": str(tmp_path)} if expected_files else {}),
    )
    assert ", ".join(map(" ".join, result_df.dtypes)) == f"{key_schema}, {value_schema}"
    keys = [row[: key_schema.count(",") + 1] for row in collect_rows(result_df)]
    assert 0 < len(keys) == len(set(keys))
    assert sorted(path.name for path in tmp_path.glob("[a-z]*")) == expected_files
