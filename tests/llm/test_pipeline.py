"""Test the corpus pipeline. All documents, including the low-quality texts and credentials, are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_words,
    collect_records,
    collect_and_check_conflicting_columns,
    with_conflicting_columns,
)
from tillbook.common.frames import create_local_df
from tillbook.common.scratch import materialize
from tillbook.llm.queries import BYTE_TOKENIZER, tokenizer_path

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def write_data_dir(spark, data_dir, rows, labels=()):
    documents = [(doc_id, text, None, None, None) for doc_id, text in rows]
    create_local_df(spark, documents, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_df(spark, labels, "doc_id BIGINT, quality INT").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = Random(13)

    def make_text(num_words=80):
        return " ".join(random_words(rng, num_words))

    clean_docs = {doc_id: make_text() for doc_id in range(40)}
    low_quality_docs = {
        doc_id: "$$$ ".join(random_words(rng, 80)).upper() for doc_id in range(40, 70)
    }
    unique_text = make_text()
    text_before_secret = make_text()
    dirty_docs = {
        100: clean_docs[0],
        101: f"{clean_docs[1]} thanks",
        102: f"{' '.join(clean_docs[2].split()[10:70])} {unique_text}",
        103: f"{text_before_secret} token = madeupmadeupmadeup",
    }
    labels = [
        (doc_id, int(doc_id not in low_quality_docs))
        for doc_id in [*range(60), *dirty_docs]
    ]
    data_dir = write_data_dir(
        spark, tmp_path, (clean_docs | low_quality_docs | dirty_docs).items(), labels
    )
    ids_by_doc: dict[int, list[int]] = {}
    for piece in collect_records(corpus_pipeline.run(spark, data_dir).orderBy("start")):
        ids_by_doc.setdefault(piece["doc_id"], []).extend(
            np.frombuffer(piece["ids"], "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert texts == clean_docs | {
        102: unique_text,
        103: f"{text_before_secret} token = [SECRET]",
    }


PASSAGE = " ".join(random_words(Random(14), 30))
SECRET = "password: madeupmadeup"
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, SECRET),
    (20, f"{PASSAGE} {'la ' * 50_000}"),
    (21, PASSAGE),
] * 2
EXPECTED_EDGE_CASE_TEXTS = {
    0: None,
    **dict(list(enumerate(EDGE_CASE_TEXTS))[3:]),
    None: "password: [SECRET]",
    20: f"{PASSAGE} la ",
}


@pytest.mark.parametrize(
    ("rows", "left"),
    [([], {}), (EDGE_CASE_ROWS, EXPECTED_EDGE_CASE_TEXTS)],
    ids=["empty", "odd"],
)
def test_stages_preserve_schema_for_edge_case_and_empty_input(
    spark, tmp_path, rows, left
):
    data_dir = write_data_dir(spark, tmp_path, rows)
    docs = with_conflicting_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    docs = docs.selectExpr(
        "*",
        *(
            f"-1 AS {name}"
            for name in ("score", "class_id", "n_words", "n_removed", "n_secrets")
        ),
    )
    *stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in stages:
        result = materialize(stage(spark, docs, data_dir))
        assert result.dtypes == docs.dtypes
        docs = result
    actual = collect_and_check_conflicting_columns(docs)
    assert (len(actual), {row["doc_id"]: row["text"] for row in actual}) == (
        len(left),
        left,
    )
    assert all(
        row["n_removed"] == -1 and row["n_chars"] == (row["text"] and len(row["text"]))
        for row in actual
    )
    assert {
        piece["doc_id"]
        for piece in collect_records(packing_stage(spark, docs, data_dir))
    } == left.keys()


def test_cli_writes_padded_sequences(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    corpus_pipeline.main(
        [
            "--input",
            write_data_dir(spark, tmp_path, [(1, "a b")]),
            "--output",
            f"{tmp_path}/sequences",
        ]
    )
    [sequence] = collect_records(spark.read.parquet(f"{tmp_path}/sequences"))
    assert (sequence["n_tokens"], len(sequence["ids"])) == (3, 4 * 1024)
