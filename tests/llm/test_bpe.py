"""Test BPE against the tokenizers library. All texts, including the garbled ones, are synthetic."""

from __future__ import annotations

import json
import string
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import get_executed_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    collect_records,
    collect_and_check_conflicting_columns,
    read_sample_records,
    sha256,
    with_conflicting_columns,
)
from tillbook.common.frames import create_local_df
from tillbook.llm import bpe, codec, queries
from tillbook.llm.merges import MergeTable
from tillbook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000'sSt1.aé\u0301Σİ’",
    "'ll",
    "<|endoftext|>",
    "<|startoftext|>",
]


@cache
def loaded(name: str) -> tuple[codec.Codec, Tokenizer]:
    tokenizer_json = Path(tokenizer_path(name)).read_text(encoding="utf-8")
    return codec.Codec(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    bpe_codec, reference = loaded(name)
    expected_ids = [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    ids, offsets = bpe_codec.encode(pa.array(texts, pa.string()))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected_ids
    expected_texts = [
        reference.decode(token_ids, skip_special_tokens=False)
        for token_ids in expected_ids
    ]
    assert (
        bpe_codec.decode(pa.array(expected_ids, pa.list_(pa.int32()))) == expected_texts
    )


@parametrize_tokenizers
@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=20
        ).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_matches_reference_on_mixed_whitespace_marks_and_special_tokens(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@parametrize_tokenizers
def test_matches_reference_on_low_code_points_in_multiple_positions(name):
    assert_matches_reference_tokenizer(
        name,
        [f"{char}a{char} {char}  {char}1{char}\n" for char in map(chr, range(0x3100))],
    )


@parametrize_tokenizers
def test_matches_reference_on_long_words_with_cache_overflow(name, monkeypatch):
    monkeypatch.setattr(codec, "_REMEMBERED_BYTES", 0)
    random_word = "".join(Random(10).choices(string.ascii_lowercase, k=200_000))
    for _ in range(2):
        assert_matches_reference_tokenizer(
            name,
            [
                "a" * 100_001,
                "ha" * 50_000,
                random_word,
                " " * 10_000 + "x",
                "漢字" * 20_000,
            ],
        )


def test_sample_round_trip_matches_reference(spark, sample_dir):
    reference = loaded(WORD_TOKENIZER)[1]
    expected = {}
    for row in read_sample_records(sample_dir):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        expected[row["doc_id"]] = [
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(reference.decode(ids, False)),
        ]
    result = queries.token_round_trip(spark, str(sample_dir))
    assert {doc_id: rest for doc_id, *rest in result.collect()} == expected
    assert (
        get_executed_plan(result).count("ArrowEvalPython"),
        get_executed_plan(result).count("Exchange"),
    ) == (1, 0)


def test_round_trip_preserves_edge_case_and_duplicate_rows(spark):
    path = tokenizer_path(BYTE_TOKENIZER)
    texts = [*EDGE_CASE_TEXTS, "very long " * 400_000] * 2
    docs = with_conflicting_columns(
        make_corpus_df(spark, [(None, text) for text in texts])
    )
    rows = collect_and_check_conflicting_columns(
        bpe.decode(bpe.encode(docs, path), f"file://{path}").drop("ids")
    )
    assert [row["decoded"] for row in rows] == [text or "" for text in texts]
    assert bpe.round_trip(make_corpus_df(spark, []), path).count() == 0


def test_decode_handles_null_unknown_and_truncated_ids(spark):
    reference = loaded(BYTE_TOKENIZER)[1]
    hello_id = reference.token_to_id("hello")
    partial_emoji_id = reference.encode("😀").ids[0]
    ids_df = create_local_df(
        spark,
        [(None,), ([],), ([None, -1, hello_id, 10**6],), ([partial_emoji_id],)],
        "ids ARRAY<INT>",
    )
    decoded = [
        row["decoded"]
        for row in collect_records(bpe.decode(ids_df, tokenizer_path(BYTE_TOKENIZER)))
    ]
    assert decoded == ["", "", "hello", "\ufffd"]


def test_rejects_unsupported_configs_and_out_of_order_merges():
    config = json.loads(
        Path(tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    for override in (
        {"pre_tokenizer": {"type": "Whitespace"}},
        {"normalizer": {"type": "Prepend", "prepend": "_"}},
    ):
        with pytest.raises(ValueError, match="unsupported tokenizer"):
            codec.Codec(json.dumps(config | override))
    with pytest.raises(ValueError, match="rank after"):
        MergeTable(np.array([[2, 0, 3], [0, 1, 2]]))
