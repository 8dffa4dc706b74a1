"""Test scaled sketches against exact shingle sets. All texts are synthetic."""

from __future__ import annotations

import re
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.comparing import get_executed_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    random_words,
    collect_records,
    collect_and_check_conflicting_columns,
    with_conflicting_columns,
    split_words,
)
from tillbook.common.frames import create_local_df
from tillbook.llm.fingerprints import (
    Sketcher,
    estimate_containment,
    corpus_sketch,
    estimate_jaccard,
    with_containment_in,
    with_sketches,
)
from tillbook.llm.queries import read_corpus_table

SAMPLE_WORDS = random_words(Random(4), 100_000)


def compare_sketches(spark, pairs, sketcher=Sketcher()) -> list[dict]:
    pairs_df = create_local_df(
        spark,
        [tuple(map(" ".join, pair)) for pair in pairs],
        "one STRING, other STRING",
    )
    left, right = col("one"), col("other")
    result_columns = {
        "contained": estimate_containment(left, right),
        "alike": estimate_jaccard(left, right),
        "merged": sketcher.merge(left, right),
    }
    return collect_records(
        pairs_df.withColumns(
            {"one": sketcher.sketch(left), "other": sketcher.sketch(right)}
        ).withColumns(result_columns)
    )


def test_sketch_keeps_hashes_below_threshold_or_falls_back_to_minimum(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e " * 50,
        *(
            " ".join(SAMPLE_WORDS[:length])
            for length in (4, 5, 6, 30, len(SAMPLE_WORDS))
        ),
    ]
    docs = with_conflicting_columns(
        make_corpus_df(spark, [(None, text) for text in texts] * 2)
    )
    rows = collect_and_check_conflicting_columns(
        with_sketches(docs).withColumn("all", Sketcher(fraction=1).sketch(col("text")))
    )
    assert len(rows) == 2 * len(texts)
    for row in rows:
        words = split_words(row["text"])
        assert len(row["all"]) == len(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
        assert row["sketch"] == (
            [value for value in row["all"] if value < 2**60] or row["all"][:1]
        )
    assert max(len(row["sketch"]) for row in rows) == pytest.approx(
        len(SAMPLE_WORDS) / 8, rel=0.03
    )


def test_containment_is_accurate_for_very_different_text_lengths(spark):
    half_quoted = SAMPLE_WORDS[500:2500] + random_words(Random(5), 2000)
    pairs = [
        (SAMPLE_WORDS[7000:7200], SAMPLE_WORDS),
        (half_quoted, SAMPLE_WORDS),
        (SAMPLE_WORDS, SAMPLE_WORDS[:25_000]),
        (half_quoted[2000:], SAMPLE_WORDS),
    ]
    rows = compare_sketches(spark, pairs)
    assert [row["contained"] for row in rows] == [
        1,
        pytest.approx(0.5, abs=0.07),
        pytest.approx(0.25, abs=0.02),
        0,
    ]
    assert [row["alike"] for row in rows] == pytest.approx(
        [0.002, 0.02, 0.25, 0], abs=0.02
    )


def test_short_and_empty_texts_match_only_themselves(spark):
    rows = compare_sketches(
        spark,
        [([], []), (["hi"], ["hi"]), (["hi"], ["ho"]), ([], ["hi"]), (["hi"], [])],
    )
    assert [(row["contained"], row["alike"]) for row in rows] == [
        (1, 1),
        (1, 1),
        (0, 0),
        (0, 0),
        (0, 0),
    ]


def test_merged_sketches_equal_full_text_sketch(spark):
    word_lists = [
        SAMPLE_WORDS[start : start + length]
        for start in range(0, 200, 20)
        for length in (6, 12, 400)
    ]
    merged = compare_sketches(
        spark,
        [
            (words[: len(words) // 2 + 2], words[len(words) // 2 - 2 :])
            for words in word_lists
        ],
    )
    assert [row["merged"] for row in merged] == [
        row["one"] for row in compare_sketches(spark, zip(word_lists, word_lists))
    ]


def test_estimates_containment_in_corpus(spark):
    reference_docs = make_corpus_df(
        spark,
        enumerate(
            " ".join(SAMPLE_WORDS[start : start + 1004])
            for start in range(0, 5000, 1000)
        ),
    )
    rows = [
        (1, " ".join(SAMPLE_WORDS[900:3100])),
        (2, " ".join(SAMPLE_WORDS[3000:7000])),
        (3, " ".join(SAMPLE_WORDS[9000:9500])),
        (4, None),
    ]
    actual = collect_records(
        with_containment_in(
            make_corpus_df(spark, rows * 2), corpus_sketch(reference_docs)
        ).orderBy("doc_id")
    )
    assert [row["containment"] for row in actual[::2]] == [
        1,
        pytest.approx(0.5, abs=0.07),
        0,
        0,
    ]
    assert (
        with_containment_in(
            make_corpus_df(spark, []), corpus_sketch(make_corpus_df(spark, []))
        ).count()
        == 0
    )


def test_short_quote_containment_in_text_has_no_false_negatives(spark):
    rows = [
        (
            start < 400,
            " ".join(SAMPLE_WORDS[start : start + 12]),
            " ".join(SAMPLE_WORDS[:400]),
        )
        for start in range(0, 800, 20)
    ]
    quote_sketch, source_sketch = (
        Sketcher().sketch(col(name)) for name in ("part", "whole")
    )
    containment_columns = {
        "by_text": estimate_containment(quote_sketch, source_sketch, col("whole")),
        "by_sketch": estimate_containment(quote_sketch, source_sketch),
    }
    actual = collect_records(
        create_local_df(
            spark, rows, "quoted BOOLEAN, part STRING, whole STRING"
        ).withColumns(containment_columns)
    )
    assert all(row["by_text"] == row["quoted"] for row in actual)
    assert {row["by_sketch"] for row in actual if row["quoted"]} == {1, None}


def test_short_quote_containment_in_corpus_has_no_false_negatives(spark):
    reference_docs = make_corpus_df(spark, [(0, " ".join(SAMPLE_WORDS[:400]))])
    docs = make_corpus_df(
        spark,
        [
            (start, " ".join(SAMPLE_WORDS[start : start + 12]))
            for start in range(0, 800, 20)
        ],
    )

    def collect_containment(**options):
        result = with_containment_in(docs, corpus_sketch(reference_docs), **options)
        return [row["containment"] for row in collect_records(result.orderBy("doc_id"))]

    assert set(collect_containment()[:20]) == {1, None}
    assert collect_containment(texts=reference_docs) == [1] * 20 + [0] * 20


def test_sketching_splits_text_once_without_shuffle_or_python_udf(spark, sample_dir):
    plan = get_executed_plan(
        with_sketches(read_corpus_table(spark, str(sample_dir), "documents"))
    )
    assert plan.count("regexp_extract_all") == 1
    assert not re.search("Exchange|Python|Arrow", plan)
