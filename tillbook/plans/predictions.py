"""Learned models. Those with a held-out test log their quality and keep it in ``metrics.json``."""

from __future__ import annotations

import json
import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.common.files import HadoopFileSystem
from tillbook.common.frames import cast_decimals_to_double
from tillbook.common.scratch import create_scratch_dir
from tillbook.models import (
    communities,
    forecasts,
    recommendations,
    refund_reasons,
    refund_risk,
    segments,
)
from tillbook.models.outcome import ModelResult
from tillbook.operators.baskets import build_basket_items
from tillbook.plans import inputs

logger = logging.getLogger(__name__)


def _report_model_metrics(
    model: str, result: ModelResult, output: str | None
) -> DataFrame:
    logger.info("%s on held-out data: %s", model, result.metrics)
    spark = result.rows.sparkSession
    output_dir = output or create_scratch_dir(spark)
    HadoopFileSystem(spark, output_dir).create(
        f"{output_dir}/metrics.json", json.dumps(result.metrics).encode()
    )
    return result.rows


def refund_risk_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: datetime = datetime(2026, 1, 1),
) -> DataFrame:
    """Predict each holdout order's refund probability from checkout-time features, alongside the actual outcome."""
    model_path = f"{output or create_scratch_dir(spark)}/model"
    result = refund_risk.backtest(
        inputs.orders(spark, data_dir), train_before, model_path
    )
    return _report_model_metrics("refund risk", result, output)


def store_order_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return forecast and actual net orders per store for the last eight weeks."""
    result = forecasts.forecast_store_orders(
        inputs.orders(spark, data_dir), inputs.period(spark)
    )
    return _report_model_metrics("order forecast", result, output)


def sku_demand_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return forecast and actual net units per SKU for the last four weeks, including slow-moving SKUs."""
    result = forecasts.forecast_sku_demand(
        inputs.lines(spark, data_dir), inputs.period(spark)
    )
    return _report_model_metrics("demand forecast", result, output)


def basket_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: datetime = datetime(2026, 3, 1),
) -> DataFrame:
    """Recommend five related SKUs for each SKU in a store."""
    return _report_model_metrics(
        "suggestions",
        recommendations.backtest(inputs.lines(spark, data_dir), train_before),
        output,
    )


def order_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster orders into six segments by basket size, discount depth and relative shipping cost."""
    return segments.segment_orders(
        inputs.orders(spark, data_dir), f"{output or create_scratch_dir(spark)}/model"
    )


def sku_copurchase_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of co-purchased SKUs per store, for merchandising and inventory planning."""
    return communities.detect_sku_communities(
        build_basket_items(inputs.lines(spark, data_dir))
    )


def refund_note_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring reasons from refund notes and summarise refunds by reason."""
    return cast_decimals_to_double(
        refund_reasons.summarise_refund_reasons(inputs.orders(spark, data_dir))
    )
