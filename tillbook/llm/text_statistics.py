"""Text statistics used as features by the quality classifier. No language-specific word lists are required."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from tillbook.llm import flat
from tillbook.llm.flat import Words

# A non-ASCII character counts as one lowercase letter, based on its UTF-8 leading byte.
_BYTE_CLASSES = {
    "other": b"",
    "small": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "continuation": bytes(range(0x80, 0xC0)),
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "stop": b".,;:",
    "emphasis": b"!?",
    "quote": b"\"'()-",
    "newline": b"\n",
    "space": b" \t\x0b\x0c\r",
}
_BYTE_TO_CLASS = np.zeros(256, np.uint8)
for _number, _members in enumerate(_BYTE_CLASSES.values()):
    _BYTE_TO_CLASS[list(_members)] = _number

_NON_WHITESPACE_CLASSES = (
    "small",
    "capital",
    "digit",
    "stop",
    "emphasis",
    "quote",
    "other",
)
_SHORT_WORD_BYTES = 3
_HASH_BITS = np.uint64(42)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of length, character-class and repetition features per text. Empty text yields all zeros."""
    words = Words.of(texts)
    bin_indices = (
        np.repeat(
            np.arange(len(texts)) * len(_BYTE_CLASSES), np.diff(words.byte_bounds)
        )
        + _BYTE_TO_CLASS[words.data]
    )
    histogram = np.bincount(
        bin_indices, minlength=len(texts) * len(_BYTE_CLASSES)
    ).reshape(len(texts), len(_BYTE_CLASSES))
    class_counts = dict(zip(_BYTE_CLASSES, histogram.T))
    n_non_whitespace = sum(class_counts[name] for name in _NON_WHITESPACE_CLASSES)
    hashes = words.hashes()

    def sqrt_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        # The square root spreads out small ratios, which is where most texts differ.
        return np.sqrt(numerator / np.maximum(denominator, 1))

    def sqrt_word_ratio(word_mask: np.ndarray) -> np.ndarray:
        return sqrt_ratio(flat.segment_sums(word_mask, words.bounds), words.counts)

    first_bytes = words.data[words.starts]
    repeats_previous_word = ~flat.run_starts(hashes) & ~flat.run_starts(
        flat.sequence_indices(words.bounds)
    )
    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(n_non_whitespace / np.maximum(words.counts, 1)),
            np.log1p(words.counts / (class_counts["newline"] + 1)),
            *(
                sqrt_ratio(class_counts[name], n_non_whitespace)
                for name in _NON_WHITESPACE_CLASSES
            ),
            sqrt_word_ratio(words.ends - words.starts <= _SHORT_WORD_BYTES),
            sqrt_word_ratio((first_bytes >= ord("A")) & (first_bytes <= ord("Z"))),
            sqrt_word_ratio(repeats_previous_word),
            *(
                sqrt_ratio(
                    _count_repeated_ngrams(hashes, words.bounds, size), words.counts
                )
                for size in (1, 2, 5)
            ),
        ]
    )


def _count_repeated_ngrams(
    hashes: np.ndarray, bounds: np.ndarray, size: int
) -> np.ndarray:
    """Count, for each text, the n-grams of ``size`` words that duplicate an earlier n-gram."""
    ngram_bounds = flat.lengths_to_bounds(np.maximum(np.diff(bounds) - size + 1, 0))
    ngram_hashes = flat.ngram_hashes(hashes, size)[flat.ngram_starts(bounds, size)]
    sort_keys = flat.sequence_indices(ngram_bounds).astype(
        np.uint64
    ) << _HASH_BITS | ngram_hashes >> (np.uint64(64) - _HASH_BITS)
    return flat.segment_sums(~flat.run_starts(np.sort(sort_keys)), ngram_bounds)


NUM_STATISTICS = compute_text_statistics(pa.array([""])).shape[1]
