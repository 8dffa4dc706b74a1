"""Sales trends over time and comparisons across stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.common.frames import cast_decimals_to_double
from tillbook.operators import sketches, trends
from tillbook.plans import inputs


def period_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by calendar month, quarter and year, per store and overall. Weeks can span period boundaries."""
    return cast_decimals_to_double(
        trends.roll_up_sales_by_period(inputs.orders(spark, data_dir))
    )


def weekly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled weekly sales series for charting and year-over-year comparison."""
    return cast_decimals_to_double(
        trends.compute_sales_trend(inputs.orders(spark, data_dir), inputs.period(spark))
    )


def store_weekly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores within each week and currency."""
    return cast_decimals_to_double(trends.rank_stores(inputs.orders(spark, data_dir)))


def compute_reporting_zone_week_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how weekly totals shift between each store's local time zone and the reporting time zone."""
    orders = inputs.orders(spark, data_dir)
    stores = inputs.stores(spark, data_dir)
    return cast_decimals_to_double(
        trends.compute_timezone_week_shift(orders, stores, inputs.period(spark).zone)
    )


def compute_hourly_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's order distribution by hour of the week, for staffing and maintenance planning."""
    orders = inputs.orders(spark, data_dir)
    stores = inputs.stores(spark, data_dir)
    return trends.build_hourly_profile(orders, stores, inputs.period(spark).zone)


def weekly_order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weekly order counts that deviate sharply from recent weeks, e.g. after a flash sale or failed download."""
    return trends.detect_order_anomalies(
        inputs.orders(spark, data_dir), inputs.period(spark)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate net order value quantiles per store, currency and month, without sorting the orders."""
    return sketches.estimate_order_value_quantiles(inputs.orders(spark, data_dir))
