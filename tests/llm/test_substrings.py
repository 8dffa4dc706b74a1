"""Tests for substring deduplication against a brute-force reference that stores every n-gram. All texts are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    random_words,
    collect_records,
    collect_and_check_conflicting_columns,
    read_sample_records,
    sha256,
    with_conflicting_columns,
    split_words,
)
from tillbook.llm import queries
from tillbook.llm.substrings import remove_duplicate_substrings


def expected_retained_words(
    texts: dict[int, str | None], size: int
) -> dict[int, list[str]]:
    seen_ngrams, retained_words = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - size + 1):
            ngram = tuple(words[start : start + size])
            if ngram in seen_ngrams:
                removed_positions.update(range(start, start + size))
            seen_ngrams.add(ngram)
        retained_words[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
    return retained_words


def assert_matches_brute_force(
    rows: list[dict], texts: dict[int, str | None], size: int
) -> None:
    expected = expected_retained_words(texts, size)
    assert {row["doc_id"] for row in rows} == texts.keys()
    for row in rows:
        assert split_words(row["text"]) == expected[row["doc_id"]]
        assert (
            row["n_words"]
            == len(split_words(texts[row["doc_id"]]))
            == row["n_removed"] + len(expected[row["doc_id"]])
        )
        assert row["n_removed"] == sum(
            span["end"] - span["start"] for span in row["repeats"]
        )
        assert row["n_removed"] or row["text"] == texts[row["doc_id"]]


def test_removes_exactly_the_duplicate_ngrams_from_sample_documents(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_sample_records(sample_dir)}
    expected = {
        doc_id: (
            len(split_words(texts[doc_id])) - len(retained_words),
            sha256(" ".join(retained_words)),
        )
        for doc_id, retained_words in expected_retained_words(texts, 20).items()
    }
    rows = collect_records(queries.repeated_passages(spark, str(sample_dir)))
    assert {
        row["doc_id"]: (row["n_removed"], row["kept_sha256"]) for row in rows
    } == expected
    assert sum(row["n_removed"] for row in rows) > 10_000


@pytest.mark.parametrize(("size", "anchor"), [(12, 3), (9, 9)])
def test_two_word_vocabulary_with_anchors_first_seen_in_other_contexts(
    spark, size, anchor
):
    rng = Random(size)
    texts = {
        doc_id - 20: " ".join(random_words(rng, rng.randrange(150), vocabulary=2))
        for doc_id in range(60)
    }
    assert_matches_brute_force(
        collect_records(
            remove_duplicate_substrings(
                make_corpus_df(spark, texts.items()), size, anchor
            )
        ),
        texts,
        size,
    )


def test_handles_edge_cases_long_texts_duplicate_rows_and_frequent_passage(
    spark, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = Random(1)
    passage = random_words(rng, 70)
    long_doc = random_words(rng, 200_000)
    tokenized_docs = [
        random_words(rng, 5) + (passage if i % 3 == 0 else []) + random_words(rng, 5)
        for i in range(300)
    ]
    tokenized_docs += [
        long_doc + long_doc[1000:1500],
        long_doc[99_990:100_010],
        long_doc[500:519],
        ["la"] * 5000,
        ["tick", "tock"] * 300,
    ]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *map(" ".join, tokenized_docs)]))
    rows = [*texts.items(), *list(texts.items())[:50]]
    results = collect_and_check_conflicting_columns(
        remove_duplicate_substrings(
            with_conflicting_columns(make_corpus_df(spark, rows))
        )
    )
    assert len(results) == len(rows)
    assert_matches_brute_force(results, texts, 20)


def test_frequent_passage_with_anchors_first_seen_elsewhere_avoids_per_ngram_join(
    spark, total_work
):
    rng, n_copies = Random(4), 200
    passage = random_words(rng, 119)
    fragments = [
        random_words(rng, 1) + passage[start : start + 19] + random_words(rng, 1)
        for start in range(101)
    ]
    texts = dict(enumerate(map(" ".join, fragments + [passage] * n_copies)))
    result_df = remove_duplicate_substrings(make_corpus_df(spark, texts.items()))
    n_ngrams = n_copies * (len(passage) - 19)
    assert 0 < total_work(result_df)["joined_rows"] < n_ngrams
    assert_matches_brute_force(collect_records(result_df), texts, 20)


def test_preserves_whitespace_merges_spans_and_orders_edge_case_ids(spark):
    rows = [
        (None, "a b c z"),
        (5, "x\ta b c d e\n\ny  a b c"),
        (-(2**63), "a b c d e"),
        (9, "p q r 1"),
        (9, "p q r 2"),
    ]
    results = collect_records(
        remove_duplicate_substrings(make_corpus_df(spark, rows), min_words=3)
    )
    results_by_id = {row["doc_id"]: row for row in results}
    assert [results_by_id[doc_id]["text"] for doc_id in (-(2**63), 5, None)] == [
        "a b c d e",
        "x\ty  ",
        "z",
    ]
    assert results_by_id[5]["repeats"] == [
        {"start": 1, "end": 6},
        {"start": 7, "end": 10},
    ]
    assert sorted(row["n_removed"] for row in results if row["doc_id"] == 9) == [0, 3]


def test_empty_input_preserves_columns_and_oversized_anchor_raises(spark):
    result_df = remove_duplicate_substrings(make_corpus_df(spark, []))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "text", "n_words", "n_removed", "repeats"],
        0,
    )
    with pytest.raises(ValueError, match="anchor_words"):
        remove_duplicate_substrings(
            make_corpus_df(spark, []), min_words=5, anchor_words=6
        )
