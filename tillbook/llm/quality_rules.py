"""Rule-based quality filtering using only built-in Spark functions.

Per-document rules reject text that is too short or too repetitive. Boilerplate (menus, footers and notices) is
detected across documents, as lines shared by many documents from the same host. Those lines are removed, and
documents with too little remaining text are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillbook.common.scratch import materialize, materialize_with_cleanup
from tillbook.llm.documents import (
    WHITESPACE_CHARS,
    document_key,
    let,
    text_or_empty,
    with_struct_fields,
    join_findings,
    split_into_words,
)
from tillbook.session import apply_defaults, shuffle_cleanup_enabled

_SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent``
    of them are in duplicate n-grams of ``repeat_window`` words. A line is boilerplate if it appears in more than
    ``max_line_documents`` of a host's documents, and also exceeds either the fraction ``max_line_share`` or the
    absolute count ``line_documents_ceiling``. A document that has boilerplate removed is rejected if fewer than
    ``min_words_left`` words or less than ``min_percent_left`` of its words remain.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_documents: int = 10
    max_line_share: float = 0.001
    min_words_left: int = 10
    min_percent_left: int = 30
    line_documents_ceiling: int = 100


def with_text_metrics(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add per-document text metrics without a shuffle. Null text is treated as empty.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: the number of ``#*$%&|<>`` characters;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words in duplicate n-grams, including the first occurrence;
    - ``base_failed``: whether the text is too short or too repetitive.
    """
    text = text_or_empty()
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOLS)),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words, limits.repeat_window),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    failed_expr = f"n_words < {limits.min_words} OR 100 * n_repeat_words > {limits.max_repeat_percent} * n_words"
    return with_struct_fields(
        docs, let(split_into_words(text), compute_metrics)
    ).withColumn("base_failed", expr(failed_expr))


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and flag documents to keep. Adds the ``with_text_metrics`` columns and:

    - ``n_boilerplate_lines`` and ``n_boilerplate_words``: the number of lines and words removed;
    - ``kept``: whether the document passes the base checks and retains enough text after boilerplate removal.

    Line comparison ignores case, spacing and numeric values. Blank lines and null text are preserved. Documents
    with identical text count once, so a widely copied article is left for deduplication rather than misclassified
    as boilerplate. Nulls in ``host_col`` are grouped as a single host.
    """
    spark = apply_defaults(docs.sparkSession)
    host_hash = xxhash64(col(host_col), col(host_col).isNull())
    join_key = concat(document_key(), unhex(F.hex(host_hash)))
    with shuffle_cleanup_enabled(spark):
        boilerplate = materialize_with_cleanup(
            spark,
            lambda: _find_boilerplate(
                _explode_lines(docs, join_key, host_hash), limits
            ),
        )

    def build_output_columns(findings: Column) -> dict[str, Column]:
        n_removed = coalesce(findings["words"], lit(0))
        n_remaining = col("n_words") - n_removed
        too_few_words = (n_remaining < limits.min_words_left) | (
            100 * n_remaining < limits.min_percent_left * col("n_words")
        )
        return {
            "text": when(
                n_removed > 0, _remove_lines(col("text"), findings["numbers"])
            ).otherwise(col("text")),
            "n_boilerplate_lines": coalesce(
                array_size(findings["numbers"]), lit(0)
            ).cast("long"),
            "n_boilerplate_words": n_removed,
            "kept": ~col("base_failed") & ~((n_removed > 0) & too_few_words),
        }

    return join_findings(
        with_text_metrics(docs, limits), boilerplate, build_output_columns, join_key
    )


def _count_repeated_words(words: Column, size: int) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting keeps this fast on long texts."""

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(get(starts, i + 1) - start, lit(size))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, i - 1)["hash"], get(sorted_ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_from_hashes(hashes: Column) -> Column:
        sorted_ngrams = sort_array(
            transform(
                hashes, lambda value, i: struct(value.alias("hash"), i.alias("start"))
            )
        )
        return when(
            F.size(array_distinct(hashes)) < F.size(hashes),
            let(let(sorted_ngrams, find_duplicate_starts), count_covered_words),
        )

    ngram_hashes = transform(
        sequence(lit(1), F.size(words) - size + 1),
        lambda start: xxhash64(F.slice(words, start, size)),
    )
    return coalesce(
        when(F.size(words) > size, let(ngram_hashes, count_from_hashes)), lit(0)
    )


def _explode_lines(docs: DataFrame, join_key: Column, host_hash: Column) -> DataFrame:
    """Return one row per non-blank line, with its index (``number``), word count (``words``) and hash (``line``)."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        return let(
            split_into_words(line),
            lambda words: struct(
                line_number.alias("number"),
                F.size(words).alias("words"),
                xxhash64(words).alias("line"),
            ),
        )

    normalised = regexp_replace(lower("text"), "[0-9]+", "0")
    return (
        docs.select(
            join_key.alias("key"),
            host_hash.alias("host"),
            xxhash64("text").alias("content"),
            "text",
        )
        .select(
            "key",
            "host",
            "content",
            inline(transform(split(normalised, "\n"), build_line_struct)),
        )
        .filter("words > 0")
    )


def _find_boilerplate(lines: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the boilerplate line ``numbers`` and their total ``words`` for each document with boilerplate.

    Both aggregations are materialized so that Spark can split join partitions skewed by a common host or line.
    """
    lines = materialize(lines)
    host_counts = materialize(
        lines.groupBy("host").agg(count_distinct("content").alias("host_documents"))
    )
    host_threshold = least(
        limits.max_line_share * col("host_documents"),
        lit(limits.line_documents_ceiling),
    )
    frequent_lines = materialize(
        lines.groupBy("line", "host")
        .agg(count_distinct("content").alias("documents"))
        .filter(col("documents") > limits.max_line_documents)
        .join(host_counts, "host")
        .filter(col("documents") > host_threshold)
        .select("line", "host")
    )
    return (
        lines.join(frequent_lines, ["line", "host"], "left_semi")
        .select("key", "number", "words")
        .distinct()
        .groupBy("key")
        .agg(collect_list("number").alias("numbers"), F.sum("words").alias("words"))
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(split(text, "\n"), join_remaining_lines)
