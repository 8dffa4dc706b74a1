"""Tests for the quality rules against a pure-Python reference implementation. All texts are synthetic."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

from tests.comparing import get_executed_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_words,
    collect_records,
    collect_and_check_conflicting_columns,
    read_sample_records,
    with_conflicting_columns,
    split_words,
)
from tillbook.common.frames import create_local_df
from tillbook.llm import queries
from tillbook.llm.quality_rules import QualityThresholds, apply_quality_rules


def make_source_docs_df(spark, rows):
    return create_local_df(spark, rows, "doc_id BIGINT, source STRING, text STRING")


def expected_text_metrics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def count_boilerplate_words(
    docs: list[dict], max_line_documents: int
) -> dict[int, int]:
    def normalize_lines(doc):
        return [
            tuple(split_words(line))
            for line in re.sub("[0-9]+", "0", doc["text"].lower()).split("\n")
        ]

    texts_by_source_line = defaultdict(set)
    for doc in docs:
        for line in normalize_lines(doc):
            texts_by_source_line[doc["source"], line].add(doc["text"])
    return {
        doc["doc_id"]: sum(
            len(line)
            for line in normalize_lines(doc)
            if len(texts_by_source_line[doc["source"], line]) > max_line_documents
        )
        for doc in docs
    }


def test_sample_metrics_and_verdicts_match_reference(spark, data_root):
    docs = read_sample_records(data_root / "sf0.1")
    texts = {doc["doc_id"]: doc["text"] for doc in docs}
    boilerplate_counts = count_boilerplate_words(docs, 10)
    result_df = queries.rule_verdicts(spark, str(data_root / "sf0.1"))
    rows = collect_records(result_df)
    assert len(rows) == len(docs) and sum(boilerplate_counts.values()) > 1000
    for row in rows:
        n_removed = boilerplate_counts[row["doc_id"]]
        n_remaining = row["n_words"] - n_removed
        assert row.items() >= expected_text_metrics(texts[row["doc_id"]]).items()
        assert row["n_boilerplate_words"] == n_removed
        assert row["kept"] == (
            not row["base_failed"]
            and n_remaining >= 10
            and 100 * n_remaining >= 30 * row["n_words"]
        )
    assert not re.search("Python|Arrow|array_except", get_executed_plan(result_df))


def test_handles_edge_cases_long_texts_and_duplicate_rows(spark):
    rng = Random(6)
    long_doc = random_words(rng, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 8,
        "la " * 9,
        "a\n\na\n \n \na \na",
        " ".join(long_doc + long_doc[:500] + ["la"] * 50_000),
    ]
    texts += [
        " ".join(random_words(rng, rng.randrange(80), vocabulary=2)) for _ in range(100)
    ]
    rows = [(i % 50 or None, None, text) for i, text in enumerate(texts)] * 2
    results = collect_and_check_conflicting_columns(
        apply_quality_rules(with_conflicting_columns(make_source_docs_df(spark, rows)))
    )
    assert Counter(row["text"] for row in results) == Counter(texts * 2)
    assert all(
        row.items() >= expected_text_metrics(row["text"]).items()
        and row["kept"] != row["base_failed"]
        for row in results
    )


def test_removes_only_lines_shared_by_many_distinct_texts_on_same_host(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = Random(7)
    bodies = [" ".join(random_words(rng, 30)) for _ in range(40)]
    menu = " ".join(random_words(rng, 25))
    rows = [
        (n, host, f"Page  {n} OF 9\n{bodies[n]}\n\n{menu}")
        for n, host in enumerate(["a"] * 4 + [None] * 4 + ["b"] * 3)
    ]
    rows += [(20, "a", f"page 1 of 2\n{menu}\nlittle else"), (0, "b", rows[8][2])]
    rows += [(30 + n, "a", bodies[39]) for n in range(9)]
    rows += [(50 + n, "large", f"{bodies[n]}\n{menu * (n < 4)}") for n in range(30)]
    thresholds = QualityThresholds(max_line_documents=3, max_line_share=0.2)
    results_by_key = {
        (row["doc_id"], row["source"]): row
        for row in collect_records(
            apply_quality_rules(make_source_docs_df(spark, rows), limits=thresholds)
        )
    }
    for doc_id, host, text in rows:
        row = results_by_key[doc_id, host]
        if doc_id == 20:
            assert (row["text"], row["base_failed"], row["kept"]) == (
                "little else",
                False,
                False,
            )
        elif doc_id < 8 and host != "b":
            assert (row["text"], row["n_boilerplate_lines"], row["kept"]) == (
                f"{bodies[doc_id]}\n",
                2,
                True,
            )
        else:
            assert (row["text"], row["n_boilerplate_lines"], row["kept"]) == (
                text,
                0,
                True,
            )


def test_removes_footer_on_large_host_despite_low_document_share(spark):
    body_expr = "translate(string(id), '0123456789', 'abcdefghij')"
    footer_expr = "CASE WHEN id < 101 THEN 'all rights reserved' WHEN id < 201 THEN 'thank you' END"
    docs_df = spark.range(120_000).selectExpr(
        "id AS doc_id",
        "'huge' AS source",
        f"concat_ws(char(10), {body_expr}, {footer_expr}) AS text",
    )
    cleaned_rows = collect_records(
        apply_quality_rules(docs_df)
        .filter("n_boilerplate_lines > 0")
        .select("doc_id", "n_boilerplate_words")
    )
    assert {
        row["doc_id"]: row["n_boilerplate_words"] for row in cleaned_rows
    } == dict.fromkeys(range(101), 3)


def test_empty_input_preserves_columns(spark):
    result_df = apply_quality_rules(make_source_docs_df(spark, []))
    assert (result_df.columns[:3], result_df.columns[-1], result_df.count()) == (
        ["doc_id", "source", "text"],
        "kept",
        0,
    )
