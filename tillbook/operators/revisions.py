"""Diff two editions of a report. Rows are matched by key and compared as multisets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.common.frames import join_null_safe, union_all
from tillbook.common.scratch import materialize
from tillbook.common.sieve import mark_listed
from tillbook.functions.columns import named_exprs
from tillbook.operators.orders import ORDER_KEY
from tillbook.operators.reports import CONTROL_COLUMNS, SKU_WEEK_KEY, WEEK_KEY
from tillbook.schemas import REPORTS

ROW_KEYS = {
    "weekly_summary": WEEK_KEY,
    "sku_weekly_detail": SKU_WEEK_KEY,
    "reconciliation": WEEK_KEY,
    "order_audit": ORDER_KEY,
    "line_audit": (*ORDER_KEY, "line_item_id"),
}

_EDITIONS = ("earlier", "later")
_ALL_KEYS = (*SKU_WEEK_KEY[1:], "order_id", "line_item_id")
_ROW_COUNT_DELTA = "sum(if(edition = 'later', 1, -1))"


def find_changed_rows(report: str, earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Return all full rows for each changed key, tagged with their ``edition``. Only keys and hashes are compared."""
    keys = ROW_KEYS[report]
    combined = union_all(
        df.selectExpr("*", f"'{edition}' AS edition")
        for edition, df in zip(_EDITIONS, (earlier, later))
    )
    candidates = materialize(_find_hash_mismatches(report, combined))
    changed = (
        candidates.groupBy(
            *keys, *named_exprs(digest=f"unhex(sha2({_row_json_expr(report)}, 256))")
        )
        .agg(*named_exprs(surplus=_ROW_COUNT_DELTA))
        .filter("surplus <> 0")
    )
    return join_null_safe(
        candidates, materialize(changed.select(*keys).distinct()), keys, "left_semi"
    )


def describe_changes(report: str, changed_rows: DataFrame) -> DataFrame:
    """Summarise the output of ``find_changed_rows`` as one row per key, with the change kind and changed columns.

    Key columns that apply only to other reports are null.
    """
    keys = ROW_KEYS[report]
    net_sales_column = CONTROL_COLUMNS[report][1]
    measures = {
        f"{edition}_rows": f"count_if(edition = '{edition}')" for edition in _EDITIONS
    } | {
        f"{edition}_net_sales": f"CAST(sum({net_sales_column}) FILTER (WHERE edition = '{edition}') AS DECIMAL(38,6))"
        for edition in _EDITIONS
    }
    columns = sorted(_get_compared_columns(report))
    value_columns = [column for column in columns if column not in keys]
    row_structs = {
        edition: f"min(struct({', '.join(value_columns)})) FILTER (WHERE edition = '{edition}')"
        for edition in _EDITIONS
    }
    column_diffs = ", ".join(
        f"if(earlier.{column} <=> later.{column}, NULL, '{column}')"
        for column in value_columns
    )
    # If the row counts differ, every column differs as a multiset.
    direct_diff = f"""CASE
        WHEN earlier_rows <> later_rows THEN '{",".join(columns)}'
        WHEN earlier_rows = 1 THEN concat_ws(',', {column_diffs})
    END"""
    totals = (
        changed_rows.groupBy(*keys)
        .agg(*named_exprs(**measures, **row_structs))
        .select(*keys, *measures, *named_exprs(evident=direct_diff))
    )
    return join_null_safe(
        totals, _diff_duplicate_keys(report, changed_rows), keys, "left"
    ).select(
        "store",
        *named_exprs(report=f"'{report}'"),
        *named_exprs(
            **{
                key: (
                    key
                    if key in keys
                    else f"CAST(NULL AS {REPORTS['line_audit'][key]})"
                )
                for key in _ALL_KEYS
            }
        ),
        *named_exprs(
            change_kind="CASE WHEN earlier_rows = 0 THEN 'added' WHEN later_rows = 0 THEN 'removed' ELSE 'changed' END",
            changed_columns="if(least(earlier_rows, later_rows) > 0, coalesce(evident, names, ''), NULL)",
        ),
        *measures,
    )


def _find_hash_mismatches(report: str, combined: DataFrame) -> DataFrame:
    """Return rows for keys whose summed 64-bit row hashes differ between editions. May include false positives.

    An order's lines are co-located, so they are pre-aggregated into one checksum before the shuffle.
    """
    key_hash = f"xxhash64({', '.join(key for key in ROW_KEYS[report] if key != 'line_item_id')})"
    checksum_delta = f"sum(CAST(xxhash64({_row_json_expr(report)}) AS DECIMAL(19,0)) * if(edition = 'later', 1, -1))"
    mismatches = (
        combined.groupBy(*named_exprs(key_hash=key_hash))
        .agg(*named_exprs(balance=checksum_delta))
        .filter("balance <> 0")
    )
    return (
        mark_listed(combined, key_hash, mismatches)
        .filter("maybe_listed")
        .drop("maybe_listed")
    )


def _diff_duplicate_keys(report: str, changed_rows: DataFrame) -> DataFrame:
    """Return the ``names`` of columns that differ as multisets, covering at least the keys with four or more rows."""
    keys = ROW_KEYS[report]
    key_hash = f"xxhash64({', '.join(keys)})"
    map_entries = ", ".join(
        f"'{column}', string({column})" for column in _get_compared_columns(report)
    )
    return (
        mark_listed(
            changed_rows,
            key_hash,
            changed_rows.groupBy(*named_exprs(key_hash=key_hash))
            .count()
            .filter("count >= 4"),
        )
        .filter("maybe_listed")
        .selectExpr(*keys, "edition", f"explode(map({map_entries})) AS (name, value)")
        .groupBy(*keys, "name", "value")
        .agg(*named_exprs(surplus=_ROW_COUNT_DELTA))
        .filter("surplus <> 0")
        .groupBy(*keys)
        .agg(*named_exprs(names="array_join(sort_array(collect_set(name)), ',')"))
    )


def _row_json_expr(report: str) -> str:
    return f"to_json(struct({', '.join(_get_compared_columns(report))}))"


def _get_compared_columns(report: str) -> list[str]:
    return [column for column in REPORTS[report] if column != "explanation"]
