"""Helpers that build lists of aliased columns for ``select`` and ``agg``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named_exprs(**expressions: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return named_exprs(**{column: f"sum({column})" for column in columns})
