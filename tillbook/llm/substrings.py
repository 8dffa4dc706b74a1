"""Substring deduplication using seed-and-extend matching.

1. **Anchor.** Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the n-gram with the minimum hash in
   every window of the threshold length. The selection depends only on the window's words, so identical windows
   have the same anchor at the same offset. Adjacent windows usually share an anchor, so anchors are sparse.
2. **Seed.** Each occurrence of an anchor is paired only with the anchor's first occurrence, so the number of
   seeds grows linearly rather than quadratically with the number of documents that share a passage.
3. **Extend.** Each seed is extended word by word in both directions. Matches that reach the threshold are
   duplicates, and overlapping ones are merged into maximal spans. Only the text blocks around seeds are shuffled
   for comparison, so row size does not grow with a document's length or its number of matching documents.
4. **Reseed.** A window that does not match the first occurrence may still duplicate another unmatched window.
   These few windows are matched against each other by hash, so no duplicates are missed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    collect_list,
    collect_set,
    concat,
    count,
    struct,
    transform,
)

from tillbook.common.scratch import materialize, materialize_with_cleanup
from tillbook.llm import flat
from tillbook.llm.documents import document_key, join_findings
from tillbook.llm.flat import Words
from tillbook.llm.workers import Fields, map_slices, apply_arrow_udf
from tillbook.session import apply_defaults, shuffle_cleanup_enabled

_BLOCK_WORDS = 64
_RESULT_SCHEMA = "text string, n_words long, n_removed long, repeats array<struct<start: long, end: long>>"


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 20, anchor_words: int | None = None
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that also occurs at an earlier position.

    Positions are ordered by document id, then by offset within the document. Duplicates are detected on the
    original input, so the first occurrence of each is kept. ``text`` is replaced by the deduplicated text,
    preserving the whitespace between remaining words; null text stays null. Adds:

    - ``n_words`` and ``n_removed``: the input word count and the number of words removed;
    - ``repeats``: the maximal duplicate spans, as half-open ranges of word positions in the input text.

    ``anchor_words`` (half of ``min_words`` by default) affects performance but never the result. Shorter
    anchors are sparser, but produce more chance matches. Rows with the same id and text are treated as one
    document, so they are not deduplicated against each other.
    """
    winnowing = _Winnowing(min_words, anchor_words or (min_words + 1) // 2)
    spark = apply_defaults(docs.sparkSession)
    texts = docs.select(document_key().alias("key"), "text")
    with shuffle_cleanup_enabled(spark):
        duplicate_spans = materialize_with_cleanup(
            spark, lambda: _find_duplicate_spans(texts, winnowing)
        )
    return join_findings(
        docs,
        duplicate_spans,
        lambda findings: apply_arrow_udf(
            spark, _cut, _RESULT_SCHEMA, "text", findings["spans"]
        ),
    )


def _find_duplicate_spans(texts: DataFrame, winnowing: _Winnowing) -> DataFrame:
    """Return the duplicate ``spans`` for each document that has any. Spans may overlap."""
    pairs = materialize_with_cleanup(
        texts.sparkSession, lambda: _candidate_block_pairs(texts, winnowing)
    )
    excerpts = materialize(_extract_block_texts(texts, pairs, winnowing))
    excerpt_pairs = pairs.join(
        excerpts.toDF("source", "source_block", "source_excerpt"),
        ["source", "source_block"],
    ).join(excerpts, ["key", "block"])
    matches = materialize(
        map_slices(
            excerpt_pairs,
            winnowing.extend,
            "key binary, start int, end int, anchor long, content long",
        )
    )
    return _resolve_duplicate_spans(matches, winnowing.window)


def _candidate_block_pairs(texts: DataFrame, winnowing: _Winnowing) -> DataFrame:
    """Pair each document block with every ``source`` block that contains the first occurrence of one of its anchors."""
    schema = "anchor long, key binary, at int, lead int, windows int"
    anchors = materialize(map_slices(texts, winnowing.anchors, schema))
    # Materialize so that Spark can split join partitions skewed by a very common anchor.
    first_occurrences = materialize(
        anchors.groupBy("anchor")
        .agg(F.min(struct("key", "at")).alias("first"), count("*").alias("occurrences"))
        .filter("occurrences > 1")
        .selectExpr("anchor", "first.key AS source", "first.at AS source_at")
    )
    return (
        anchors.join(first_occurrences, "anchor")
        .filter("key <> source OR at <> source_at")
        .selectExpr(
            "key",
            f"int(at DIV {_BLOCK_WORDS}) AS block",
            "source",
            f"int(source_at DIV {_BLOCK_WORDS}) AS source_block",
            "struct(at, source_at, lead, windows) AS seed",
        )
        .groupBy("key", "block", "source", "source_block")
        .agg(collect_set("seed").alias("seeds"))
    )


def _extract_block_texts(
    texts: DataFrame, pairs: DataFrame, winnowing: _Winnowing
) -> DataFrame:
    """Return the text of each distinct block referenced by either side of ``pairs``."""
    # Materialize so that Spark can split join partitions skewed by a heavily duplicated row.
    required_blocks = materialize(
        pairs.select("key", "block")
        .union(pairs.select("source", "source_block"))
        .groupBy("key")
        .agg(collect_set("block").alias("blocks"))
    )
    texts_with_blocks = texts.join(required_blocks.hint("merge"), "key")
    return map_slices(
        texts_with_blocks, winnowing.excerpts, "key binary, block int, excerpt binary"
    ).distinct()


def _resolve_duplicate_spans(matches: DataFrame, window_size: int) -> DataFrame:
    """Combine each document's extended matches with its unmatched windows, excluding each window's first occurrence.

    Only the first occurrence of each content hash is sent back to its document, so the copies of a window are
    never collected in one place.
    """
    first_occurrences = (
        matches.filter("content IS NOT NULL")
        .groupBy("content", "anchor")
        .agg(F.min(struct("key", "start")).alias("place"))
        .selectExpr("place.key", "place.start AS first")
    )
    candidates = matches.selectExpr(
        "key",
        "if(content IS NULL, struct(start, end), NULL) AS grown",
        "if(content IS NULL, NULL, start) AS open",
    )
    duplicate_windows = transform(
        array_except(collect_list("open"), collect_list("first")),
        lambda start: struct(start.alias("start"), (start + window_size).alias("end")),
    )
    return (
        candidates.unionByName(first_occurrences, allowMissingColumns=True)
        .groupBy("key")
        .agg(concat(collect_list("grown"), duplicate_windows).alias("spans"))
        .filter("size(spans) > 0")
    )


@dataclass(frozen=True)
class _Winnowing:
    """The text-processing steps of seed-and-extend, for windows of ``window`` words and anchors of ``gram`` words."""

    window: int
    gram: int

    def __post_init__(self) -> None:
        if not 1 <= self.gram <= self.window:
            raise ValueError("anchor_words must be between 1 and min_words")

    @property
    def slack(self) -> int:
        """The maximum number of words a window can extend beyond its anchor on one side."""
        return self.window - self.gram

    def anchors(self, docs: pa.RecordBatch) -> Fields:
        """Return each anchor's hash, its word position (``at``) and the number of ``windows`` that selected it.

        The first of those windows starts ``lead`` words before the anchor.
        """
        words = Words.of(docs["text"])
        ngram_hashes = flat.ngram_hashes(words.hashes(), self.gram)
        starts = flat.ngram_starts(words.bounds, self.window)
        min_positions = (
            starts
            + sliding_window_view(ngram_hashes, self.slack + 1).argmin(axis=1)[starts]
            if len(starts)
            else starts
        )
        first_windows = np.flatnonzero(flat.run_starts(min_positions))
        anchor_positions = min_positions[first_windows]
        rows = np.searchsorted(words.bounds, anchor_positions, side="right") - 1
        return {
            "anchor": ngram_hashes[anchor_positions].view(np.int64),
            "key": docs["key"].take(rows),
            "at": anchor_positions - words.bounds[rows],
            "lead": anchor_positions - starts[first_windows],
            "windows": np.diff(first_windows, append=len(min_positions)),
        }

    def excerpts(self, docs: pa.RecordBatch) -> Fields:
        """Extract each requested block with enough context to cover any window anchored in it."""
        words = Words.of(docs["text"])
        blocks, bounds = flat.flatten_lists(docs["blocks"])
        blocks = blocks.to_numpy()
        rows = flat.sequence_indices(bounds)
        first_word = words.bounds[rows] + self._excerpt_start(blocks)
        context_ends = (blocks + 1) * _BLOCK_WORDS + self.window - 1
        last_word = (
            words.bounds[rows] + np.minimum(context_ends, words.counts[rows]) - 1
        )
        byte_ranges = zip(
            words.starts[first_word].tolist(), words.ends[last_word].tolist()
        )
        excerpts = [words.data[start:end].tobytes() for start, end in byte_ranges]
        return {"key": docs["key"].take(rows), "block": blocks, "excerpt": excerpts}

    def extend(self, pairs: pa.RecordBatch) -> Fields:
        """Extend seeds into duplicate spans, and also return unmatched windows with their ``content`` hash."""
        words = Words.of(pa.concat_arrays([pairs["excerpt"], pairs["source_excerpt"]]))
        hashes = words.hashes()
        blocks = np.concatenate([pairs["block"], pairs["source_block"]])
        doc_offsets = words.bounds[:-1] - self._excerpt_start(blocks)
        seeds, bounds = flat.flatten_lists(pairs["seeds"])
        anchor_pos, source_anchor_pos, lead, window_counts = (
            field.to_numpy() for field in seeds.flatten()
        )
        target_rows = flat.sequence_indices(bounds)
        source_rows = target_rows + len(pairs)
        target_idx = doc_offsets[target_rows] + anchor_pos
        source_idx = doc_offsets[source_rows] + source_anchor_pos

        max_left = np.minimum(
            target_idx - words.bounds[target_rows],
            source_idx - words.bounds[source_rows],
        )
        max_right = np.minimum(
            words.bounds[target_rows + 1] - target_idx,
            words.bounds[source_rows + 1] - source_idx,
        )
        starts = target_idx - _common_prefix_lengths(
            hashes, target_idx - 1, source_idx - 1, -1, np.minimum(max_left, self.slack)
        )
        ends = target_idx + _common_prefix_lengths(
            hashes, target_idx, source_idx, 1, np.minimum(max_right, self.window)
        )
        long_enough = ends - starts >= self.window
        duplicate_starts, duplicate_ends = flat.merge_overlapping_spans(
            starts[long_enough], ends[long_enough]
        )

        window_starts = flat.concat_ranges(target_idx - lead, window_counts)
        seed_idx = np.repeat(np.arange(len(target_idx)), window_counts)
        is_unmatched = (window_starts < starts[seed_idx]) | (
            window_starts + self.window > ends[seed_idx]
        )
        unmatched_starts = window_starts[is_unmatched]

        all_starts = np.concatenate([duplicate_starts, unmatched_starts])
        rows = np.searchsorted(words.bounds, all_starts, side="right") - 1
        nulls = pa.nulls(len(duplicate_starts), pa.int64())

        def build_hash_column(size: int, positions: np.ndarray) -> pa.Array:
            return pa.concat_arrays(
                [
                    nulls,
                    pa.array(flat.ngram_hashes(hashes, size)[positions].view(np.int64)),
                ]
            )

        return {
            "key": pairs["key"].take(rows),
            "start": all_starts - doc_offsets[rows],
            "end": np.concatenate([duplicate_ends, unmatched_starts + self.window])
            - doc_offsets[rows],
            "anchor": build_hash_column(self.gram, target_idx[seed_idx[is_unmatched]]),
            "content": build_hash_column(self.window, unmatched_starts),
        }

    def _excerpt_start(self, blocks: np.ndarray) -> np.ndarray:
        return np.maximum(blocks * _BLOCK_WORDS - self.slack, 0)


def _common_prefix_lengths(
    hashes: np.ndarray,
    target_idx: np.ndarray,
    source_idx: np.ndarray,
    step: int,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Count consecutive matching words from each pair of indices in direction ``step``, up to ``max_lengths``."""
    lengths = np.zeros(len(target_idx), np.int64)
    active = np.flatnonzero(max_lengths > 0)
    while len(active):
        offsets = step * lengths[active]
        active = active[
            hashes[target_idx[active] + offsets] == hashes[source_idx[active] + offsets]
        ]
        lengths[active] += 1
        active = active[lengths[active] < max_lengths[active]]
    return lengths


def _cut(texts: pa.Array, spans: pa.Array) -> Fields:
    """Remove the given word spans and their trailing whitespace from each text."""
    words = Words.of(texts)
    spans, bounds = flat.flatten_lists(spans)
    doc_offsets = words.bounds[flat.sequence_indices(bounds)]
    starts, ends = flat.merge_overlapping_spans(
        *(doc_offsets + field.to_numpy() for field in spans.flatten())
    )
    bounds = np.searchsorted(starts, words.bounds)
    rows = flat.sequence_indices(bounds)

    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], words.byte_bounds[rows + 1]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[flat.concat_ranges(byte_starts, byte_ends - byte_starts)] = False
    deduplicated = flat.to_binary_array(
        words.data[keep_mask],
        words.byte_bounds - flat.lengths_to_bounds(byte_ends - byte_starts)[bounds],
    )
    is_null = texts.is_null().to_numpy(zero_copy_only=False)
    return {
        "text": deduplicated.cast(pa.binary())
        .view(pa.string())
        .take(pa.array(np.arange(len(texts)), mask=is_null)),
        "n_words": words.counts,
        "n_removed": flat.segment_sums(ends - starts, bounds),
        "repeats": flat.to_struct_lists(
            {"start": starts - words.bounds[rows], "end": ends - words.bounds[rows]},
            bounds,
        ),
    }
