"""Expressions for a document's arrays, treating null arrays as empty.

Use ``zip_with`` to pass derived arrays to a lambda as arguments. Catalyst inlines a derived column that
is referenced only once into the lambda body, where it is recomputed for every element.
"""

from __future__ import annotations


def list_sum(items: str, item_expr: str = "item", sql_type: str = "BIGINT") -> str:
    """Sum ``item_expr``, which refers to each element as ``item``, over an array; 0 if the array is empty or null."""
    zero = f"CAST(0 AS {sql_type})"
    return f"coalesce(aggregate({items}, {zero}, (total, item) -> CAST(total + ({item_expr}) AS {sql_type})), {zero})"


def list_size(items: str) -> str:
    """Return the size of an array, or 0 if it is null."""
    return f"coalesce(array_size({items}), 0)"


def flatten_null_safe(arrays: str) -> str:
    """Flatten a nested array, skipping null inner arrays, which would make the built-in ``flatten`` return null."""
    return f"flatten(filter({arrays}, inner_list -> inner_list IS NOT NULL))"


def coalesce_to_empty(items: str) -> str:
    """Replace null with an empty array for ``explode``. On a bare column, Spark adds a size filter and evaluates it three times."""
    return f"coalesce({items}, array())"
