"""Helpers for inspecting Spark results and comparing them with each other or with DuckDB results."""

from __future__ import annotations

from collections import Counter
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.schemas import TABLES


def run_duckdb_query(data_dir: Path | str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_plan_metrics(df: DataFrame) -> Counter:
    """Execute ``df`` and return its plan's total ``joined_rows`` and uncompressed ``shuffled_bytes``."""
    df.toArrow()
    metrics = Counter()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        stack += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name == "Exchange":
            metrics["shuffled_bytes"] += node.metrics().apply("dataSize").value()
        elif "Join" in name:
            metrics["joined_rows"] += node.metrics().apply("numOutputRows").value()
    return metrics


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to naive UTC and make every column nullable."""
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    )
    return table.cast(pa.schema(zip(table.column_names, types)))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order and converting timestamps to naive UTC."""
    table = _normalize_table(
        result.toArrow() if isinstance(result, DataFrame) else result
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _to_multiset(table: pa.Table) -> Counter:
    def to_hashable(value: object) -> object:
        return repr(value) if isinstance(value, list | dict) else value

    return Counter(tuple(map(to_hashable, row)) for row in collect_rows(table))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return isclose(one, other, rel_tol=1e-12, abs_tol=1e-15)
    return one == other


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a small tolerance."""
    actual_table = _normalize_table(actual.toArrow())
    expected_table = _normalize_table(
        expected.toArrow() if isinstance(expected, DataFrame) else expected
    )
    assert [(field.name, field.type) for field in actual_table.schema] == [
        (field.name, field.type) for field in expected_table.schema
    ]
    actual_rows = _to_multiset(actual_table)
    expected_rows = _to_multiset(expected_table)
    unexpected = sorted((actual_rows - expected_rows).elements(), key=_sort_key)
    missing = sorted((expected_rows - actual_rows).elements(), key=_sort_key)
    assert len(unexpected) == len(
        missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(unexpected, missing):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"
