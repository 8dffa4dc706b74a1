"""Shared query inputs: source tables, fact tables and the reporting period."""

from __future__ import annotations

from contextlib import AbstractContextManager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.lines import explode_order_lines
from tillbook.operators.orders import reported_orders
from tillbook.period import DEFAULT_PERIOD, Period, end_time
from tillbook.session import settings
from tillbook.sources.tables import read_table

_PERIOD_SETTINGS = ("spark.tillbook.start", "spark.tillbook.end", "spark.tillbook.zone")


def period(spark: SparkSession) -> Period:
    """Return the reporting period from the session config, falling back to ``DEFAULT_PERIOD``."""
    start, end, zone = (
        spark.conf.get(key, default)
        for key, default in _period_to_settings(DEFAULT_PERIOD).items()
    )
    return Period(datetime.fromisoformat(start), end_time(end), zone)


def override_reporting_period(
    spark: SparkSession, report_period: Period
) -> AbstractContextManager[None]:
    """Return a context manager that temporarily overrides the reporting period."""
    return settings(spark, _period_to_settings(report_period))


def _period_to_settings(report_period: Period) -> dict[str, str]:
    return dict(
        zip(
            _PERIOD_SETTINGS,
            (
                report_period.start.isoformat(),
                report_period.end.isoformat(),
                report_period.zone,
            ),
        )
    )


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all downloaded order documents."""
    return read_table(spark, data_dir, "order_docs")


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all change feed messages."""
    return read_table(spark, data_dir, "order_updates")


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw responses from the paginated download."""
    return read_table(spark, data_dir, "order_pages")


def stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stores to export."""
    return read_table(spark, data_dir, "stores")


def exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all published exchange rates against the euro."""
    return read_table(spark, data_dir, "exchange_rates")


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order facts for the documents included in the standard reports."""
    return reported_orders(documents(spark, data_dir), period(spark))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line item facts for the documents included in the standard reports."""
    return explode_order_lines(orders(spark, data_dir))
