"""Test language identification on held-out documents and synthetic edge cases."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    make_corpus_df,
    collect_records,
    collect_and_check_conflicting_columns,
    read_sample_records,
    with_conflicting_columns,
)
from tillbook.common.frames import create_local_df
from tillbook.llm import queries
from tillbook.llm.language import LanguageFilters, fit_language_filters, with_language


def make_examples_df(spark, rows):
    return create_local_df(spark, rows, "lang STRING, text STRING")


def random_text(rng: Random, alphabet: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_sample_records(sample_dir)
    }
    docs = queries.read_corpus_table(spark, str(sample_dir), "documents").withColumn(
        "held_out", queries.is_held_out()
    )
    masked_df = docs.selectExpr(
        "doc_id", "text", "if(held_out, 'spoiled', lang) AS lang"
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_records(queries.document_languages(spark, str(tmp_path)))
    assert len(rows) == len(true_labels)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    assert all(0 <= row["score"] <= 1 and row["lang_pred"] != "spoiled" for row in rows)
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        >= 0.98
    )


def test_handles_many_languages_noisy_labels_and_edge_cases(spark):
    rng = Random(8)
    alphabets = {
        f"l{i}": "".join(chr(0x430 + 3 * i + offset) for offset in range(4))
        for i in range(10)
    }
    training_rows = [
        (lang, random_text(rng, alphabet, 2000)) for lang, alphabet in alphabets.items()
    ]
    training_rows += [
        ("l3", random_text(rng, alphabets["l3"], 2000)),
        ("l0", random_text(rng, alphabets["l9"], 50)),
    ]
    training_rows += [
        (None, "unlabelled words"),
        ("mute", None),
        ("mute", "123 !!!"),
        ("l1", ""),
    ]
    filters = fit_language_filters(make_examples_df(spark, training_rows))
    assert sorted(filters.languages) == sorted(alphabets)

    cases = {
        random_text(rng, alphabet, 12).upper(): lang
        for lang, alphabet in alphabets.items()
    }
    cases |= dict.fromkeys([None, "", " \n", "12 + 3 😀"], "und") | {"漢": "l3"}
    cases[
        f"{random_text(rng, alphabets['l1'], 50_000)} {random_text(rng, alphabets['l8'], 300_000)}"
    ] = "l8"
    docs = with_conflicting_columns(
        make_corpus_df(spark, [(None, text) for text in cases] * 2)
    )
    rows = collect_and_check_conflicting_columns(with_language(docs, filters))
    assert (len(rows), {row["text"]: row["lang_pred"] for row in rows}) == (
        2 * len(cases),
        cases,
    )
    assert all(
        (row["score"] == 0) == (row["lang_pred"] == "und" or row["text"] == "漢")
        for row in rows
    )


def test_saturated_filter_false_positives_do_not_change_prediction(spark):
    rng = np.random.default_rng(9)
    inserted_hashes, probe_hashes = (
        rng.integers(0, 2**64, count, dtype=np.uint64) for count in (700_000, 100_000)
    )
    saturated = LanguageFilters.holding(
        ("sparse", "crowded"), np.ones(len(inserted_hashes), int), inserted_hashes
    )
    assert (saturated.lookup(inserted_hashes) == 2).all()
    assert (saturated.lookup(probe_hashes) == 2).mean() == pytest.approx(
        saturated.false_positive_rates[1], abs=0.01
    )
    assert saturated.false_positive_rates[1] > 0.6

    alphabet = "".join(map(chr, range(0x4E00, 0x5E00)))
    training_text = random_text(Random(1), alphabet, 500)
    unseen_text = random_text(Random(2), alphabet, 1000)
    sparse = fit_language_filters(make_examples_df(spark, [("sparse", training_text)]))
    combined = LanguageFilters(saturated.languages, saturated.masks | sparse.masks)
    assert combined.predict(pa.array([f"{training_text} {unseen_text}"]))[
        "lang_pred"
    ].to_pylist() == ["sparse"]


def test_predicts_undetermined_without_training_data(spark):
    filters = fit_language_filters(make_examples_df(spark, []))
    assert collect_records(
        with_language(make_corpus_df(spark, [(1, "words")]), filters).drop("text")
    ) == [{"doc_id": 1, "lang_pred": "und", "score": 0}]
    assert with_language(make_corpus_df(spark, []), filters).count() == 0
