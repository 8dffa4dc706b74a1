"""Tests for the quality classifier: accuracy on held-out documents and small synthetic cases."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    random_words,
    collect_records,
    collect_and_check_conflicting_columns,
    read_sample_records,
    with_conflicting_columns,
)
from tillbook.common.frames import create_local_df
from tillbook.llm import queries
from tillbook.llm.quality_model import (
    FourierFeatureMap,
    fit_quality_model,
    fit_isotonic_curve,
    keep_good_documents,
    with_quality_scores,
)
from tillbook.llm.text_statistics import compute_text_statistics


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id BIGINT, quality INT")


def test_held_out_scores_are_accurate_and_calibrated_without_label_leakage(
    spark, data_root, tmp_path
):
    sample_path = data_root / "sf0.1"
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_sample_records(sample_path, "labels")
    }
    (tmp_path / "documents.parquet").symlink_to(sample_path / "documents.parquet")
    labels = queries.read_corpus_table(spark, str(sample_path), "labels").withColumn(
        "held_out", queries.is_held_out()
    )
    flipped_labels_df = labels.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    rows = collect_records(queries.quality_scores(spark, str(tmp_path)))
    assert len(rows) == 10_000
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    held_out_rows = [
        row for row in rows if row["held_out"] and row["doc_id"] in true_labels
    ]
    scores, labels = np.array(
        [(row["score"], true_labels[row["doc_id"]]) for row in held_out_rows]
    ).T
    assert np.mean((scores >= 0.5) == labels) >= 0.98
    assert np.mean(scores[labels == 1][:, None] > scores[labels == 0]) >= 0.98
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.01)


def test_learns_nonlinear_boundary_despite_edge_case_rows(spark):
    rng = Random(11)
    label_by_length = {8: 0, 100: 1, 1500: 0}
    lengths = [*label_by_length] * 40
    rows = [
        (doc_id, " ".join(random_words(rng, length)))
        for doc_id, length in enumerate(lengths)
    ]
    labels = [
        (doc_id, label_by_length[length]) for doc_id, length in enumerate(lengths[:90])
    ]
    edge_case_rows = [
        (None, text) for text in [*EDGE_CASE_TEXTS, "very long " * 500_000]
    ]
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, rows + rows[:10] + edge_case_rows)
    )
    model = fit_quality_model(
        docs_df,
        make_labels_df(
            spark, [*labels, *labels[:5], (None, 1), (100, None), (101, 7), (999, 0)]
        ),
    )
    scored_rows = collect_and_check_conflicting_columns(
        with_quality_scores(docs_df, model)
    )
    assert all(0 <= row["score"] <= 1 for row in scored_rows)
    assert len({row["score"] for row in scored_rows if not row["text"]}) == 1
    filtered_df = keep_good_documents(docs_df.filter("doc_id >= 90"), model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row["doc_id"] for row in collect_records(filtered_df)) == list(
        range(91, 120, 3)
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1)], 1), ([(1, 0)], 0)])
def test_score_is_constant_with_single_class_or_no_labels(spark, labels, score):
    docs_df = make_corpus_df(spark, [(1, "some words"), (2, None)])
    model = fit_quality_model(
        docs_df if labels else make_corpus_df(spark, []), make_labels_df(spark, labels)
    )
    assert [
        row["score"] for row in collect_records(with_quality_scores(docs_df, model))
    ] == pytest.approx([score] * 2, abs=1e-3)
    assert keep_good_documents(docs_df, model).count() == (2 if score else 0)
    assert with_quality_scores(make_corpus_df(spark, []), model).count() == 0


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(12).normal(size=(30, 3))
    features = FourierFeatureMap.drawn(
        np.full(3, -9), np.full(3, 9), np.full(3, 2.0), size=20_000, seed=0
    )(points)[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 2.0**2))
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_calibration_pools_decreasing_bins():
    scores, labels = fit_isotonic_curve(
        [(0.9, 1.0, 1), (0.1, 0.0, 5), (0.3, 0.8, 1), (0.5, 0.4, 3)]
    )
    assert (scores.tolist(), labels.tolist()) == (
        pytest.approx([0.1, 0.45, 0.9]),
        pytest.approx([0, 0.5, 1]),
    )


def test_text_statistics_are_independent_of_other_rows_in_batch():
    texts = [*EDGE_CASE_TEXTS, "one", "one one", "Two words. " * 9]
    batch_stats = compute_text_statistics(pa.array(texts))
    assert np.isfinite(batch_stats).all() and not batch_stats[:2].any()
    assert batch_stats.tolist() == [
        compute_text_statistics(pa.array([text], pa.string()))[0].tolist()
        for text in texts
    ]
