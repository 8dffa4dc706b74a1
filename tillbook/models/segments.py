"""K-means segmentation of orders by basket size, discount share and shipping share."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.common.actions import run_concurrently
from tillbook.common.frames import cached, create_local_df
from tillbook.common.scratch import materialize, write_table
from tillbook.functions.columns import named_exprs
from tillbook.functions.sales import clamped_ratio
from tillbook.operators.orders import ORDER_KEY, get_latest_downloads

logger = logging.getLogger(__name__)

FEATURES = (
    "ln(1 + gross_items)",
    "ln(1 + line_count)",
    "discount_share",
    "shipping_share",
)
MODEL_SCHEMA = (
    "segment INT, centre ARRAY<DOUBLE>, means ARRAY<DOUBLE>, deviations ARRAY<DOUBLE>"
)

_MIN_TASKS, _POINTS_PER_TASK = 4, 1_000_000
_MAX_ITERATIONS = 300
# A fit has converged once no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.002
# Floating-point sums vary slightly with the order of addition; rounding keeps reruns reproducible.
_DECIMAL_PLACES = 9


def build_order_features(orders: DataFrame) -> DataFrame:
    """Build size and share features from each order's latest download, if its total and units are positive."""
    share_columns = named_exprs(
        discount_share=clamped_ratio("total_discounts", "gross_total"),
        shipping_share=clamped_ratio("shipping_amount", "gross_total"),
    )
    return (
        get_latest_downloads(orders)
        .filter("gross_total > 0 AND gross_items > 0")
        .select(*ORDER_KEY, "gross_items", "line_count", *share_columns)
    )


def fit(features: DataFrame, num_segments: int = 6, restarts: int = 3) -> DataFrame:
    """Fit k-means and return a model table with each segment's standardised centroid and the scaling parameters."""

    def feature_stats_expr(statistic: str) -> str:
        return f"array({', '.join(f'round({statistic}({feature}), {_DECIMAL_PLACES})' for feature in FEATURES)})"

    means, stddevs = features.selectExpr(
        feature_stats_expr("avg"), feature_stats_expr("stddev_pop")
    ).first()
    points = materialize(
        features.groupBy(
            *named_exprs(
                point=f"array({', '.join(_standardise_features(means, stddevs))})"
            )
        ).count()
    )
    centroids = sorted(_fit_centroids(points, num_segments, restarts))
    rows = [
        (segment, centroid, means, stddevs)
        for segment, centroid in enumerate(centroids)
    ]
    return create_local_df(features.sparkSession, rows, MODEL_SCHEMA)


def _fit_centroids(
    points: DataFrame, num_segments: int, restarts: int
) -> list[list[float]]:
    """Fit k-means several times on distinct, weighted points and return the lowest-cost centroids.

    Points are partitioned and sorted by value, so the seeded fits do not depend on how the orders were stored.
    """
    point_count = points.count()
    if point_count <= num_segments:
        return [row.point for row in points.collect()]
    training_data = (
        points.repartition(_MIN_TASKS + point_count // _POINTS_PER_TASK, "point")
        .sortWithinPartitions("point")
        .select(array_to_vector(col("point")).alias("features"), "count")
    )
    with cached(training_data):
        params = {
            "weightCol": "count",
            "initSteps": num_segments,
            "maxIter": _MAX_ITERATIONS,
            "tol": _TOLERANCE,
        }
        estimators = (
            KMeans(k=num_segments, seed=seed, **params) for seed in range(restarts)
        )
        models = run_concurrently(
            points.sparkSession,
            [partial(estimator.fit, training_data) for estimator in estimators],
        )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 3))
    if best_model.summary.numIter < _MAX_ITERATIONS:
        logger.info(
            "the order segments converged in %d iterations", best_model.summary.numIter
        )
    else:
        logger.warning(
            "the order segments did not converge in %d iterations",
            best_model.summary.numIter,
        )
    return [
        centroid.round(_DECIMAL_PLACES).tolist()
        for centroid in best_model.clusterCenters()
    ]


def assign_segments(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``segment`` column identifying the nearest centroid."""
    distances = ["named_struct('distance', double('inf'), 'segment', 0)"]
    for segment, centroid, means, stddevs in model.collect():
        squared_diffs = (
            f"power({feature} - {coord}D, 2)"
            for feature, coord in zip(_standardise_features(means, stddevs), centroid)
        )
        distances.append(
            f"named_struct('distance', {' + '.join(squared_diffs)}, 'segment', {segment})"
        )
    return features.select(
        "*", *named_exprs(segment=f"array_min(array({', '.join(distances)})).segment")
    )


def segment_orders(
    orders: DataFrame, model_path: str, num_segments: int = 6
) -> DataFrame:
    """Fit the model, save it to a new path, and use the saved model to assign orders to segments."""
    features = materialize(build_order_features(orders))
    return assign_segments(
        features, write_table(fit(features, num_segments), model_path)
    )


def _standardise_features(means: list[float], stddevs: list[float]) -> list[str]:
    return [
        f"(({feature} - {mean}D) / {stddev}D)" if stddev else "0D"
        for feature, mean, stddev in zip(FEATURES, means, stddevs)
    ]
