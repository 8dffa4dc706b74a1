"""Test that the rows of a heavily skewed document ID are split across tasks. All texts are synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from tests.comparing import collect_rows
from tests.llm.corpora import make_corpus_df, random_words
from tillbook.common.scratch import materialize
from tillbook.llm.jaccard import with_similarity_clusters
from tillbook.llm.quality_model import fit_quality_model
from tillbook.llm.substrings import remove_duplicate_substrings

NUM_COPIES = 6000


@pytest.fixture
def repeated_row(spark):
    """Build a corpus with ``NUM_COPIES`` copies of a 60-word document and a near duplicate with one extra word."""
    text = " ".join(random_words(Random(1), 60))
    return materialize(
        make_corpus_df(spark, [(1, text)] * NUM_COPIES + [(2, f"{text} more")])
    )


def test_substring_dedup_uses_skew_join_for_duplicate_rows(
    spark, repeated_row, split_joins
):
    result = remove_duplicate_substrings(repeated_row)
    assert "key" in split_joins(spark.range(0))
    assert Counter(collect_rows(result.select("doc_id", "n_removed"))) == {
        (1, 0): NUM_COPIES,
        (2, 60): 1,
    }


def test_similarity_clustering_uses_skew_join_for_duplicate_rows(
    spark, repeated_row, split_joins
):
    result = with_similarity_clusters(repeated_row)
    assert "key" in split_joins(spark.range(0))
    assert Counter(collect_rows(result.select("doc_id", "class_id", "n_links"))) == {
        (1, 1, 1): NUM_COPIES,
        (2, 1, 1): 1,
    }


def test_label_lookup_uses_skew_join_for_shared_doc_id(spark, split_joins):
    rng = Random(2)
    docs = make_corpus_df(
        spark, [(1, " ".join(random_words(rng, 5 + i % 40))) for i in range(600)]
    )
    labels = materialize(
        spark.range(3).selectExpr("id AS doc_id", "int(id % 2) AS quality")
    )
    fit_quality_model(docs, labels)
    assert "doc_id" in split_joins(spark.range(0))
