"""Fixtures shared by all tests."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tillbook.common import scratch
from tillbook.session import apply_defaults

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The tests run many small queries, so planning and code generation dominate the runtime.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Results must not depend on the session time zone, so use an unusual one.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield apply_defaults(session)
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def split_joins(spark, setting, monkeypatch):
    """Return a function that executes a DataFrame and lists AQE skew join keys from it and earlier scratch writes."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "2k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", 4)
    skew_join_keys = []
    original_write_table = scratch.write_table

    def collect_skew_join_keys(df):
        df.toArrow()
        final_plan = (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("== Initial Plan ==")[0]
        )
        skew_join_keys.extend(
            re.sub(r"#\d+L?", "", keys)
            for keys in re.findall(r"Join\(skew=true\) \[(.*?)\]", final_plan)
        )
        return skew_join_keys

    def record_and_write(df, path):
        if "Join" in df._jdf.queryExecution().optimizedPlan().toString():
            collect_skew_join_keys(df)
        return original_write_table(df, path)

    monkeypatch.setattr(scratch, "write_table", record_and_write)
    return collect_skew_join_keys


@pytest.fixture
def total_work(monkeypatch):
    """Return a function that sums ``collect_plan_metrics`` over a DataFrame and all earlier scratch writes."""
    from tests.comparing import collect_plan_metrics

    metrics = Counter()
    original_write_table = scratch.write_table

    def record_and_write(df, path):
        metrics.update(collect_plan_metrics(df))
        return original_write_table(df, path)

    monkeypatch.setattr(scratch, "write_table", record_and_write)
    return lambda df: metrics + collect_plan_metrics(df)
