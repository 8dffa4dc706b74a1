"""The result type shared by the models."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame


class ModelResult(NamedTuple):
    """A model's output rows and its evaluation metrics on held-out data."""

    rows: DataFrame
    metrics: dict[str, float | None]
