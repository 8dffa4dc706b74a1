"""Predefined queries that each apply one operator to a full table in a data directory and return a compact summary.

Texts and token ids are hashed so that two runs can be compared without storing their full output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillbook.llm import bpe
from tillbook.llm.documents import text_or_empty, split_into_words
from tillbook.llm.jaccard import with_similarity_clusters
from tillbook.llm.language import fit_language_filters, with_language
from tillbook.llm.packing import pack_documents
from tillbook.llm.quality_model import (
    QualityModel,
    fit_quality_model,
    with_quality_scores,
)
from tillbook.llm.quality_rules import apply_quality_rules
from tillbook.llm.secret_scan import DETECTORS, STRONG_DETECTORS, find_secrets
from tillbook.llm.substrings import remove_duplicate_substrings
from tillbook.llm.urls import UrlRule, classify_urls
from tillbook.session import apply_defaults

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SITE_RULES = (
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table from a data directory."""
    return apply_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{name}"


def is_held_out() -> Column:
    """Return whether a document is in the deterministic one-third holdout set. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string").cast("binary")) % 3)
        .eqNullSafe(1)
        .alias("held_out")
    )


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality classifier on the ``docs`` that appear in the ``labels`` table, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return fit_quality_model(docs.filter(~is_held_out()), labels.filter(~is_held_out()))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after deduplicating passages of 20 or more words, keeping the first occurrence."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(concat_ws(" ", split_into_words(text_or_empty())), 256).alias(
            "kept_sha256"
        ),
        size("repeats").cast("long").alias("n_repeats"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize credentials per document: strong finding counts by kind, and all spans including linked weak ones.

    A strong finding's span covers the full match, so an assignment's span starts at the key name.
    """
    kinds = lit([detector.kind for detector in DETECTORS])

    def to_sortable_label(span: Column) -> Column:
        start = when(span.weak, span.start).otherwise(span.match_start)
        label = concat_ws(":", span.kind, start, span.end)
        return struct(
            start.alias("start"),
            array_position(kinds, span.kind).alias("rank"),
            label.alias("label"),
        )

    def format_spans(spans: Column | str) -> Column:
        return array_join(sort_array(transform(spans, to_sortable_label))["label"], ",")

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_findings(detector.kind) for detector in STRONG_DETECTORS),
        sha2(format_spans(F.filter("secrets", lambda span: ~span.weak)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, linking at Jaccard similarity >= 0.8 on five-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_similarity_clusters(docs).select("doc_id", "class_id", "n_links")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``SITE_RULES``, falling back to the URL term blocklist."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), SITE_RULES
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "weight",
        array_join("terms", ",").alias("terms"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the quality rules after per-source boilerplate removal."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return apply_quality_rules(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "n_boilerplate_lines",
        "n_boilerplate_words",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, excluding the holdout set from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    filters = fit_language_filters(docs.filter(~is_held_out()))
    return with_language(docs, filters).select(
        "doc_id", is_held_out(), "lang_pred", "score"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with the word tokenizer, returning the token count and hashes of both results."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, tokenizer_path(WORD_TOKENIZER, tokenizer_dir)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, training on the labeled documents outside the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_quality_scores(docs, train_quality_model(spark, docs, data_dir)).select(
        "doc_id",
        is_held_out(),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences with the byte tokenizer and return the position of each chunk."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(docs, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
