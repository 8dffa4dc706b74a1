"""Test that sequence packing round-trips exactly against the tokenizers library. All texts are synthetic."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.comparing import get_executed_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    collect_records,
    read_sample_records,
    with_conflicting_columns,
)
from tillbook.llm import queries
from tillbook.llm.packing import assemble_sequences, pack_documents
from tillbook.llm.queries import BYTE_TOKENIZER, tokenizer_path


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def sort_and_validate_pieces(pieces: list[dict], sequence_length: int) -> list[dict]:
    """Sort pieces by sequence and offset, asserting that they are contiguous and fill every sequence but the last."""
    sorted_pieces = sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    )
    position = 0
    for piece in sorted_pieces:
        assert (piece["sequence_id"], piece["offset"]) == divmod(
            position, sequence_length
        )
        assert 0 < piece["length"] <= sequence_length - piece["offset"]
        position += piece["length"]
    return sorted_pieces


def test_packs_every_sample_token_exactly_once(spark, sample_dir, ids_of):
    expected = {
        row["doc_id"]: ids_of(row["text"]) for row in read_sample_records(sample_dir)
    }
    result = queries.packed_pieces(spark, str(sample_dir))
    token_counts = defaultdict(int)
    for piece in sort_and_validate_pieces(collect_records(result), 1024):
        ids, start = expected[piece["doc_id"]], piece["start"]
        assert (start, piece["doc_tokens"]) == (token_counts[piece["doc_id"]], len(ids))
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(ids[start : start + piece["length"]], "<u4").tobytes()
        )
        token_counts[piece["doc_id"]] += piece["length"]
    assert token_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert "hashpartitioning" not in get_executed_plan(result)


def test_packs_edge_case_long_and_duplicate_rows_with_empty_partitions(spark, ids_of):
    rows = [
        (i or None, text)
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, "a <|endoftext|>", "long, " * 400_000]
        )
    ] * 2
    docs = with_conflicting_columns(make_corpus_df(spark, rows)).repartition(
        12, "doc_id"
    )
    unpacked_docs = []
    for piece in sort_and_validate_pieces(
        collect_records(
            pack_documents(docs, tokenizer_path(BYTE_TOKENIZER), length=100)
        ),
        100,
    ):
        if piece["start"] == 0:
            unpacked_docs.append([piece["doc_id"]])
        unpacked_docs[-1] += np.frombuffer(piece["ids"], "<u4").tolist()
    assert Counter(map(tuple, unpacked_docs)) == Counter(
        (doc_id, *ids_of(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    ("words", "last"), [(10, [257, 257, 0, 9, 9, 9, 9, 9]), (11, [257, 257, 257, 0])]
)
def test_pads_last_sequence_unless_length_is_power_of_two(spark, words, last):
    docs = make_corpus_df(spark, [(1, " a" * 2), (2, " a" * (words - 3))]).coalesce(1)
    pieces = pack_documents(docs, tokenizer_path(BYTE_TOKENIZER), length=8)
    first, second = collect_records(
        assemble_sequences(pieces, length=8, pad_id=9).orderBy("sequence_id")
    )
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in (first, second)] == [
        [257, 257, 0, *[257] * 5],
        last,
    ]
    assert [tuple(boundary.values()) for boundary in first["boundaries"]] == [
        (0, 3, 1, 0),
        (3, 5, 2, 0),
    ]
    assert (second["n_tokens"], second["boundaries"][0]["start"]) == (words - 7, 5)


def test_empty_input_produces_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_documents(make_corpus_df(spark, []), tokenizer_path(BYTE_TOKENIZER))
        ).count()
        == 0
    )
