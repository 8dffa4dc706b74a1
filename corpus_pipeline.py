"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the last preserve the
schema of ``docs``, including any columns beyond ``doc_id`` and ``text``. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tillbook.common.scratch import materialize_with_cleanup
from tillbook.llm.documents import rewrite_text
from tillbook.llm.jaccard import drop_near_duplicates
from tillbook.llm.packing import assemble_sequences, pack_documents
from tillbook.llm.quality_model import keep_good_documents
from tillbook.llm.queries import (
    BYTE_TOKENIZER,
    read_corpus_table,
    tokenizer_path,
    train_quality_model,
)
from tillbook.llm.secret_scan import redact_secrets
from tillbook.llm.substrings import remove_duplicate_substrings


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labels in ``sf_dir``. Keep all if there are no labels."""
    return keep_good_documents(docs, train_quality_model(spark, docs, sf_dir))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first row of each cluster of exact and near duplicates. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings after their first occurrence, and drop documents that become empty as a result."""
    return rewrite_text(
        docs,
        lambda df: remove_duplicate_substrings(df).filter(
            "n_removed = 0 OR n_removed < n_words"
        ),
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping rows. Null texts and texts without credentials are unchanged."""
    return rewrite_text(docs, redact_secrets)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack into 1,024-token sequences, returning one row per document piece with its token IDs and their checksum."""
    return pack_documents(docs, tokenizer_path(BYTE_TOKENIZER)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", keep_one_per_class),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_corpus_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        # A stage's materialized input is cleaned up as soon as its output is written.
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the training sequences."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="the folder of documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    assemble_sequences(run(spark, args.input)).write.parquet(args.output)


if __name__ == "__main__":
    main()
