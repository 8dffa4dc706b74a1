"""Compute display widths for table columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DataType, DateType, DecimalType, IntegralType

from tillbook.functions.columns import named_exprs
from tillbook.operators.lines import explode_order_lines
from tillbook.operators.reports import compute_reconciliation_metrics, sku_weekly_detail
from tillbook.schemas import REPORTS

# Column width is the maximum string length plus MARGIN, capped at MAX_WIDTH.
MARGIN = 2
MAX_WIDTH = 45


def _max_length_expr(value_expr: str, data_type: DataType) -> str:
    """Build a SQL aggregate expression for the maximum string length of ``value_expr``."""
    if isinstance(data_type, IntegralType | BooleanType | DateType):
        # The longest value is either the min or the max, so only those two need casting to string.
        return f"greatest(length(string(min({value_expr}))), length(string(max({value_expr}))))"
    str_expr = f"string({value_expr})"
    if isinstance(data_type, DecimalType) and data_type.scale:
        # Ignore trailing zeros, but keep at least one decimal place.
        return f"max(greatest(length(trim(TRAILING '0' FROM {str_expr})), length({str_expr}) - {data_type.scale - 1}))"
    return f"max(length({str_expr}))"


def compute_max_lengths(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute each column's maximum string length per group, including its header, in a single pass."""
    types = {
        field.name: field.dataType for field in df.schema if field.name not in keys
    }
    aggs = named_exprs(
        **{
            name: f"greatest({_max_length_expr(name, types[name])}, {len(name)})"
            for name in types
        }
    )
    return (
        df.groupBy(*keys)
        .agg(*aggs)
        .unpivot(list(keys), None, "column_name", "max_length")
    )


def compute_report_widths(orders: DataFrame) -> DataFrame:
    """Compute the display width of every report column, for each store with rows in any report.

    Takes two passes. Both audit tables are measured within the weekly aggregation, which also covers the
    summary and the reconciliation, so only the SKU detail needs a second pass.
    """
    lines = explode_order_lines(orders)
    audit_aggs = {
        **_build_length_aggregates(
            "order_audit", orders, "if(line_number > 1, NULL, {})"
        ),
        **_build_length_aggregates(
            "line_audit", lines, "if(line_number IS NULL, NULL, {})"
        ),
    }
    weekly = compute_reconciliation_metrics(orders, **audit_aggs)
    detail = sku_weekly_detail(lines)
    weekly_lengths = weekly.groupBy("store").agg(
        *named_exprs(
            **_build_length_aggregates("weekly_summary", weekly),
            **_build_length_aggregates("reconciliation", weekly),
        ),
        *named_exprs(**{name: f"max({name})" for name in audit_aggs}),
    )
    detail_lengths = detail.groupBy("store").agg(
        *named_exprs(**_build_length_aggregates("sku_weekly_detail", detail))
    )
    return (
        weekly_lengths.join(detail_lengths, "store", "left")
        .unpivot("store", None, "name", "longest")
        .select(
            "*",
            *named_exprs(
                report="split_part(name, '__', 1)",
                column_name="split_part(name, '__', 2)",
            ),
        )
        .select(
            "store",
            "report",
            "column_name",
            *named_exprs(max_length="greatest(longest, length(column_name))"),
        )
        .select("*", *named_exprs(width=f"least(max_length + {MARGIN}, {MAX_WIDTH})"))
    )


def _build_length_aggregates(
    report: str, df: DataFrame, template: str = "{}"
) -> dict[str, str]:
    """Build a max-length aggregate named ``<report>__<column>`` per measured column, using the schema of ``df``."""
    types = {field.name: field.dataType for field in df.schema}
    columns = (
        column for column in REPORTS[report] if column not in ("store", "explanation")
    )
    return {
        f"{report}__{column}": _max_length_expr(template.format(column), types[column])
        for column in columns
    }
