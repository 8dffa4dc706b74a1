"""Check that every query with a SQL equivalent returns the same rows in Spark and DuckDB."""

from __future__ import annotations

import pytest

from tests.building import listed, write_tables
from tests.comparing import assert_same_rows, run_duckdb_query
from tests.messy_tables import generate_messy_tables
from tillbook.common.running import MAX_GROUP_ROWS_CONF
from tillbook.plans.catalog import all_queries
from tillbook.plans.plain_sql import list_sql_queries, build_sql_statement


@pytest.fixture(scope="module")
def messy_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))


@pytest.fixture(scope="module")
def orderless_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("orderless"), {"stores": [listed("north")]}
    )


def assert_query_matches_sql(spark, data_dir, name):
    expected = run_duckdb_query(data_dir, build_sql_statement(name))
    assert expected.num_rows, "an empty result proves nothing"
    assert_same_rows(all_queries()[name](spark, str(data_dir)), expected)


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_sql_on_sample_tables(spark, data_root, name):
    assert_query_matches_sql(spark, data_root / "sf0.01", name)


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_sql_on_messy_tables_with_forced_group_splitting(
    spark, setting, messy_dir, name
):
    setting(MAX_GROUP_ROWS_CONF, 0)
    setting("spark.sql.shuffle.partitions", 3)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_query_matches_sql(spark, messy_dir, name)
