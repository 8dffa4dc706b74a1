"""A quality classifier: kernel ridge regression over text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a fixed-size dot product.
Fitting then needs only the normal equations, which are summed per partition, so training covers every labelled
document in one pass. Keeping the sums per fold allows the penalty to be selected by cross-validation without another
pass, and gives every example an out-of-fold score. Isotonic regression then calibrates those scores to
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from tillbook.common.scratch import materialize, scratch_scope
from tillbook.llm.documents import with_struct_fields
from tillbook.llm.text_statistics import NUM_STATISTICS, compute_text_statistics
from tillbook.llm.workers import Fields, map_slices, apply_arrow_udf

_NUM_FOLDS = 4
_RIDGE_PENALTIES = (1e-3, 1e-2, 1e-1, 1.0, 10.0)
_BINS_PER_UNIT = 500
# Weight of the raw score in the result. It only breaks ties between texts with the same calibrated probability.
_TIE_BREAK = 1e-3


@dataclass(frozen=True)
class FourierFeatureMap:
    """Maps statistics to features whose dot products approximate a Gaussian kernel, plus a final intercept feature."""

    lowest: np.ndarray
    highest: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def drawn(
        cls,
        lowest: np.ndarray,
        highest: np.ndarray,
        widths: np.ndarray,
        size: int,
        seed: int,
    ) -> FourierFeatureMap:
        """Sample a random map to ``size`` features, given the kernel width for each statistic."""
        return cls(
            lowest,
            highest,
            np.random.default_rng(seed).standard_normal((len(widths), size // 2))
            / widths[:, None],
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        # Clip to the training range, because the kernel cannot extrapolate far from its examples.
        angles = np.clip(statistics, self.lowest, self.highest) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` on the ``features``, with a calibration curve from ``raw_scores`` to ``probabilities``."""

    features: FourierFeatureMap
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        raw = np.einsum(
            "ij,j->i", self.features(compute_text_statistics(texts)), self.weights
        )
        calibrated = np.interp(raw, self.raw_scores, self.probabilities)
        return calibrated + _TIE_BREAK * ((1 + np.tanh(raw - 0.5)) / 2 - calibrated)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    num_features: int = 256,
    bandwidth: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the ``text`` of all documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    ``bandwidth`` is the kernel width relative to the spread of the examples. Null ids and labels are ignored,
    conflicting labels are averaged, and duplicate rows count once. With no examples, every text scores 0.5.
    The amount of data collected to the driver depends only on ``num_features``, not on the number of documents.
    """
    with scratch_scope():
        examples = materialize(_build_training_examples(docs, labels))
        min_values, max_values, stddevs = map(np.array, _summarize_statistics(examples))
        widths = (
            bandwidth
            * np.sqrt(NUM_STATISTICS)
            * np.where(max_values > min_values, stddevs, 1)
        )
        feature_map = FourierFeatureMap.drawn(
            min_values, max_values, widths, num_features, seed
        )
        equations = _normal_equations(examples, feature_map)
        best_penalty = min(
            _RIDGE_PENALTIES,
            key=lambda penalty: _cross_validation_error(equations, penalty),
        )
        bins = _score_bins(
            examples, feature_map, _cross_validation_weights(equations, best_penalty)
        )
    calibration_curve = fit_isotonic_curve(bins or [(0.5, 0.5, 1)])
    return QualityModel(
        feature_map,
        _ridge_weights(equations.sum(axis=0), best_penalty),
        *calibration_curve,
    )


def with_quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1, based only on ``text``. Null text is scored as empty. Requires no shuffle."""
    return with_struct_fields(docs, _score_column(docs, model))


def keep_good_documents(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving the schema."""
    return docs.filter(_score_column(docs, model)["score"] >= min_score)


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    return apply_arrow_udf(
        docs.sparkSession,
        lambda texts: {"score": model.score(texts)},
        "score double",
        "text",
    )


def fit_isotonic_curve(
    bins: Iterable[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the isotonic curve's points for bins of (mean score, mean label, size), by pooling adjacent violators."""
    pools: list[np.ndarray] = []
    for score, label, size in sorted(bins):
        pool = np.array([score * size, label * size, size], float)
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, label_sums, sizes = np.array(pools).T
    return score_sums / sizes, label_sums / sizes


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``statistics``, ``label`` and ``fold`` of each labelled document. Duplicate texts share a fold."""

    def extract_statistics(batch: pa.RecordBatch) -> Fields:
        return {
            "doc_id": batch["doc_id"],
            "statistics": list(compute_text_statistics(batch["text"])),
        }

    # Materialize so that Spark can split the skewed join when many texts share an id.
    doc_labels = materialize(
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    return (
        map_slices(
            docs.select("doc_id", "text"),
            extract_statistics,
            "doc_id long, statistics array<double>",
        )
        .distinct()
        .join(doc_labels, "doc_id")
        .select(
            "statistics",
            "label",
            pmod(xxhash64("statistics"), lit(_NUM_FOLDS)).alias("fold"),
        )
    )


def _summarize_statistics(examples: DataFrame) -> tuple[list[float], ...]:
    """Return the minimum, maximum and standard deviation of each statistic, or zeros if there are no examples."""
    columns = [col("statistics")[i] for i in range(NUM_STATISTICS)]
    agg_exprs = (
        array(*(coalesce(agg(column), lit(0.0)) for column in columns))
        for agg in (F.min, F.max, stddev_pop)
    )
    return tuple(examples.agg(*agg_exprs).first())


def _statistics_matrix(examples: pa.RecordBatch) -> np.ndarray:
    return examples["statistics"].flatten().to_numpy().reshape(-1, NUM_STATISTICS)


def _normal_equations(
    examples: DataFrame, feature_map: FourierFeatureMap
) -> np.ndarray:
    """Return the augmented matrix [Z'Z | Z'y] for each fold, where Z holds its features and y its labels."""
    dim = feature_map(np.zeros((1, NUM_STATISTICS))).shape[1]
    shape = (_NUM_FOLDS, dim, dim + 1)

    def to_record_batch(row_indices: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"row": row_indices, "sums": list(sums)})

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            with_labels = np.column_stack(
                [feature_map(_statistics_matrix(batch)), batch["label"]]
            )
            for fold in range(_NUM_FOLDS):
                fold_rows = with_labels[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :dim].T @ fold_rows
        yield to_record_batch(np.arange(_NUM_FOLDS * dim), sums.reshape(-1, dim + 1))

    def merge_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_NUM_FOLDS * dim, dim + 1))
        for batch in batches:
            np.add.at(
                sums,
                batch["row"].to_numpy(),
                batch["sums"].flatten().to_numpy().reshape(-1, dim + 1),
            )
        if len(nonzero_rows := np.flatnonzero(sums.any(axis=1))):
            yield to_record_batch(nonzero_rows, sums[nonzero_rows])

    schema = "row long, sums array<double>"
    equations = np.zeros((_NUM_FOLDS * dim, dim + 1))
    totals = (
        examples.mapInArrow(compute_partial_sums, schema)
        .repartition("row")
        .mapInArrow(merge_partial_sums, schema)
    )
    for row, sums in totals.collect():
        equations[row] = sums
    return equations.reshape(shape)


def _ridge_weights(equations: np.ndarray, penalty: float) -> np.ndarray:
    """Solve the ridge regression, shrinking the weights towards 0 and the intercept towards 0.5."""
    prior = np.append(np.zeros(len(equations) - 1), 0.5)
    gram = equations[:, :-1]
    moments = equations[:, -1]
    return prior + np.linalg.solve(
        gram + penalty * np.eye(len(gram)), moments - gram @ prior
    )


def _cross_validation_weights(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.stack(
        [
            _ridge_weights(equations.sum(axis=0) - held_out, penalty)
            for held_out in equations
        ]
    )


def _cross_validation_error(equations: np.ndarray, penalty: float) -> float:
    """Return the total out-of-fold squared error, up to an additive constant."""
    folds = zip(equations, _cross_validation_weights(equations, penalty))
    return sum(
        weights @ (held_out[:, :-1] @ weights - 2 * held_out[:, -1])
        for held_out, weights in folds
    )


def _score_bins(
    examples: DataFrame, feature_map: FourierFeatureMap, weights_by_fold: np.ndarray
) -> list[tuple[float, float, int]]:
    """Group out-of-fold scores into a bounded number of bins, returning each bin's mean score, mean label and size."""

    def score_batch(batch: pa.RecordBatch) -> Fields:
        raw = (
            feature_map(_statistics_matrix(batch))
            * weights_by_fold[batch["fold"].to_numpy()]
        ).sum(axis=1)
        return {"raw": raw.clip(-1, 2), "label": batch["label"]}

    bins = (
        map_slices(examples, score_batch, "raw double, label double")
        .groupBy(floor(col("raw") * _BINS_PER_UNIT))
        .agg(avg("raw"), avg("label"), count("*"))
    )
    return [tuple(row[1:]) for row in bins.collect()]
