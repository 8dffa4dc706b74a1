"""Predict the probability that an order gets a refund, using features available at checkout.

The model is a logistic regression, stored as a table of ``feature`` and ``weight``. Feature hashing maps tokens to a
fixed number of buckets (Weinberger et al., ICML 2009), so even rare tokens contribute and the model size does
not grow with the catalogue.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from tillbook.common.frames import create_local_df
from tillbook.common.scratch import (
    materialize,
    create_scratch_dir,
    scratch_scope,
    write_table,
)
from tillbook.functions import dates
from tillbook.functions.columns import named_exprs
from tillbook.functions.lists import coalesce_to_empty
from tillbook.functions.sales import clamped_ratio
from tillbook.models.outcome import ModelResult
from tillbook.operators.orders import ORDER_KEY, get_latest_downloads

logger = logging.getLogger(__name__)

# Ratios and logarithms keep the features currency-independent and on a similar scale.
_NUMERIC_FEATURES = {
    "log_lines": "ln(1 + line_count)",
    "log_items": "ln(1 + greatest(gross_items, 0))",
    "discount_depth": f"4 * {clamped_ratio('total_discounts', 'subtotal_price + total_discounts')}",
    "shipping_burden": clamped_ratio("shipping_amount", "gross_total"),
}
_INTERCEPT = "intercept"
_NUM_HASH_BUCKETS = 2**16
_MAX_ITERATIONS = 500
# The L2 penalty for the whole training set, so regularization weakens as the number of orders grows.
_PRIOR_STRENGTH = 20.0


def build_checkout_features(orders: DataFrame) -> DataFrame:
    """Build checkout features and the ``was_refunded`` label from the latest download of each uncancelled order.

    Products are represented by their title tokens, which generalize to unseen products.
    """

    def tokenize(prefix: str, column: str) -> str:
        words = rf"regexp_extract_all(lower(array_join({coalesce_to_empty(column)}, ' ')), r'[\p{{L}}\p{{M}}\p{{N}}]+', 0)"
        return f"transform(array_distinct({words}), word -> concat('{prefix}:', word))"

    context_tokens = (
        "array(concat('store:', store), concat('currency:', coalesce(currency, '')))"
    )
    tokens = f"concat({context_tokens}, {tokenize('title', 'line_titles')}, {tokenize('variant', 'line_variants')})"
    buckets = f"sort_array(array_distinct(transform({tokens}, token -> int(pmod(xxhash64(token), {_NUM_HASH_BUCKETS})))))"
    features = orders.select(
        *ORDER_KEY,
        *("fetched_at", "local_ts", "is_cancelled"),
        *named_exprs(
            was_refunded="refund_amount > 0", buckets=buckets, **_NUMERIC_FEATURES
        ),
    )
    return (
        get_latest_downloads(features)
        .filter("NOT is_cancelled")
        .drop("fetched_at", "is_cancelled")
    )


@scratch_scope()
def train(examples: DataFrame) -> ModelResult:
    """Fit the model on ``build_checkout_features`` output and return its non-zero weights and convergence metrics.

    Weights are rounded so that they don't depend on floating-point summation order.
    """
    spark = examples.sparkSession
    # One all-zero example per class keeps the fit well-defined when the data is empty or has only one class.
    dummy_examples = spark.range(2, numPartitions=1).select(
        *named_exprs(
            label="double(id)",
            buckets="CAST(array() AS ARRAY<INT>)",
            **dict.fromkeys(_NUMERIC_FEATURES, "0D"),
        )
    )
    train_df = examples.selectExpr(
        "double(was_refunded) AS label", "buckets", *_NUMERIC_FEATURES
    ).unionByName(dummy_examples)
    vectors = _to_sparse_vectors(train_df)
    reg_param = _PRIOR_STRENGTH / vectors.count()
    model = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=_MAX_ITERATIONS
    ).fit(vectors)
    iterations = model.summary.totalIterations
    if iterations >= _MAX_ITERATIONS:
        logger.warning(
            "the refund risk model did not converge in %d iterations", iterations
        )
    feature_names = [
        *(f"bucket:{bucket}" for bucket in range(_NUM_HASH_BUCKETS)),
        *_NUMERIC_FEATURES,
    ]
    rows = [
        row
        for row in zip(feature_names, model.coefficients.toArray().round(4).tolist())
        if row[1]
    ]
    weights = create_local_df(
        spark,
        [*rows, (_INTERCEPT, round(model.intercept, 4))],
        "feature STRING, weight DOUBLE",
    )
    return ModelResult(
        weights, {"iterations": iterations, "converged": iterations < _MAX_ITERATIONS}
    )


def _to_sparse_vectors(train_df: DataFrame) -> DataFrame:
    """Return each ``label`` with a sparse ``features`` vector: hash buckets followed by numeric features.

    Vectors are written directly in MLlib's storage layout. ``VectorAssembler`` would add column metadata for every
    bucket, which bloats every query plan and task.
    """
    numeric_indices = ", ".join(
        str(_NUM_HASH_BUCKETS + offset) for offset in range(len(_NUMERIC_FEATURES))
    )
    vector_expr = f"""named_struct(
        'type', 0Y,
        'size', {_NUM_HASH_BUCKETS + len(_NUMERIC_FEATURES)},
        'indices', concat(buckets, array({numeric_indices})),
        'values', concat(array_repeat(1D, size(buckets)), array({", ".join(_NUMERIC_FEATURES)})))"""
    spark = train_df.sparkSession
    path = f"{create_scratch_dir(spark)}/vectors"
    train_df.select("label", *named_exprs(features=vector_expr)).write.parquet(path)
    return spark.read.schema(
        StructType().add("label", "double").add("features", VectorUDT())
    ).parquet(path)


def score(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Predict ``refund_probability`` for ``build_checkout_features`` rows. Buckets not in the model have zero weight."""
    numeric_features = ", ".join(
        f"named_struct('feature', '{name}', 'value', {value})"
        for name, value in [
            (_INTERCEPT, "1D"),
            *zip(_NUMERIC_FEATURES, _NUMERIC_FEATURES),
        ]
    )
    hashed_features = "transform(buckets, bucket -> named_struct('feature', concat('bucket:', bucket), 'value', 1D))"
    features = f"concat(array({numeric_features}), {hashed_features})"
    # The bucket count bounds the model size, so it is safe to broadcast. A decimal sum is order-independent.
    return (
        examples.selectExpr(*ORDER_KEY, "was_refunded", f"inline({features})")
        .join(broadcast(model), "feature")
        .groupBy(*ORDER_KEY, "was_refunded")
        .agg(
            *named_exprs(
                refund_probability="1 / (1 + exp(-sum(CAST(value * weight AS DECIMAL(14, 8)))))"
            )
        )
    )


def backtest(orders: DataFrame, train_before: datetime, model_path: str) -> ModelResult:
    """Train on orders before ``train_before`` (local time), save the model to a new path, reload it and score the rest."""
    examples = materialize(build_checkout_features(orders))
    is_train = f"local_ts < {dates.timestamp_ntz_literal(train_before)}"
    weights, train_metrics = train(examples.filter(is_train))
    model = write_table(weights, model_path)
    predictions = materialize(score(model, examples.filter(f"NOT {is_train}")))
    eval_df = predictions.selectExpr(
        "double(was_refunded) AS label", "refund_probability"
    )
    metrics = eval_df.agg(
        *named_exprs(
            orders="count(*)",
            refunded_share="avg(label)",
            mean_probability="avg(refund_probability)",
        )
    ).first()
    has_both_classes = 0 < (metrics.refunded_share or 0) < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="refund_probability")
    roc_auc = evaluator.evaluate(eval_df) if has_both_classes else None
    return ModelResult(
        predictions, {**metrics.asDict(), "roc_area": roc_auc, **train_metrics}
    )
