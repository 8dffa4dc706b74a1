"""Registry of built-in queries by name, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.plans import (
    changes,
    exports,
    finance,
    predictions,
    products,
    quality,
    reports,
    steps,
    streams,
    trends,
)

QUERY_MODULES = (
    reports,
    exports,
    quality,
    finance,
    trends,
    products,
    changes,
    streams,
    predictions,
    steps,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
