"""Fixtures for the corpus tests."""

from __future__ import annotations

from pathlib import Path

import pytest


@pytest.fixture(autouse=True)
def few_partitions(setting) -> None:
    setting("spark.sql.shuffle.partitions", 3)
    setting("spark.sql.leafNodeDefaultParallelism", 3)


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> Path:
    return data_root / "sf0.01"
