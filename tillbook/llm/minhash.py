"""Word shingling, 8-bit MinHash signatures, and Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012) on b-bit signatures (Li and Koenig, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tillbook.llm import flat
from tillbook.llm.flat import Words
from tillbook.llm.workers import Fields

SIGNATURE_SIZE = 256
_VALUES_PER_STEP = 32
_COLLISION_PROBABILITY = 1 / 256
_PERMUTATIONS = flat.mix64(np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)
_MATRIX_COLUMNS = 2048


def hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``size``-word shingle hashes and their per-text bounds. A shorter or empty text yields one shingle."""
    words = Words.of(texts)
    padded_bounds = flat.lengths_to_bounds(np.maximum(words.counts, size))
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[flat.concat_ranges(padded_bounds[:-1], words.counts)] = words.hashes()
    hashes = flat.ngram_hashes(padded, size)[flat.ngram_starts(padded_bounds, size)]
    return hashes, flat.lengths_to_bounds(np.diff(padded_bounds) - size + 1)


def sketch(texts: pa.Array, size: int) -> Fields:
    """Return each text's shingle count, a 128-bit ``digest`` of its shingle sequence, and its MinHash ``signature``."""
    hashes, bounds = hash_shingles(texts, size)
    values = hashes.astype(np.uint32) | np.uint32(1)
    min_hashes = np.stack(
        [np.minimum.reduceat(values * factor, bounds[:-1]) for factor in _PERMUTATIONS],
        axis=1,
    )
    signatures = flat.mix64(min_hashes.astype(np.uint64)).astype(np.uint8)
    return {
        "shingles": np.diff(bounds),
        "digest": [
            xxhash.xxh3_128_digest(text_hashes)
            for text_hashes in np.split(hashes, bounds[1:-1])
        ],
        "signature": [signature.tobytes() for signature in signatures],
    }


def band_size(threshold: float, tolerance: float) -> int:
    """Return the largest LSH band size whose false negative rate at ``threshold`` is at most ``tolerance``."""
    for size in range(SIGNATURE_SIZE, 0, -1):
        if (1 - threshold**size) ** (SIGNATURE_SIZE // size) <= tolerance:
            return size
    raise ValueError(
        f"signatures of {SIGNATURE_SIZE} values cannot keep this tolerance at a threshold of {threshold}"
    )


@dataclass(frozen=True)
class SequentialPruner:
    """Sequential test that prunes a pair with fewer than ``needed[i]`` matching signature values after step i."""

    needed: tuple[int, ...]

    @classmethod
    def at(cls, threshold: float, tolerance: float) -> SequentialPruner:
        """Build a pruner that drops pairs once P(similarity >= threshold | matches) < tolerance (uniform prior)."""
        grid = np.union1d(np.linspace(0, 1, 2001), [threshold])
        match_rate = np.clip(grid + (1 - grid) * _COLLISION_PROBABILITY, 0, 1 - 1e-12)
        min_matches = []
        for num_compared in range(
            _VALUES_PER_STEP, SIGNATURE_SIZE + 1, _VALUES_PER_STEP
        ):
            matches = np.arange(num_compared + 1)[:, None]
            log_likelihood = matches * np.log(match_rate) + (
                num_compared - matches
            ) * np.log1p(-match_rate)
            likelihood = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            posterior = likelihood[:, grid >= threshold].sum(axis=1) / likelihood.sum(
                axis=1
            )
            min_matches.append(int(np.argmax(posterior >= tolerance)))
        return cls(tuple(min_matches))

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of ``signatures`` row indices that pass every step. Later steps skip pruned pairs."""
        matches = np.zeros(len(left), np.int16)
        for values, min_matches in zip(
            np.hsplit(signatures, len(self.needed)), self.needed
        ):
            matches += (values[left] == values[right]).sum(axis=1, dtype=np.int16)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right


def exact_similarities(
    texts: pa.Array, size: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the Jaccard similarity of the shingle sets in rows ``left[i]`` and ``right[i]``, which must differ.

    All intersection sizes come from multiplying the incidence matrix of texts and shared shingles by its transpose.
    """
    hashes, bounds = hash_shingles(texts, size)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    rows = flat.sequence_indices(bounds)[order]
    is_distinct = flat.run_starts(hashes) | flat.run_starts(rows)
    hashes = hashes[is_distinct]
    rows = rows[is_distinct]
    set_sizes = np.bincount(rows, minlength=len(texts))

    is_run_start = flat.run_starts(hashes)
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = rows[is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    intersection_sizes = np.zeros(len(left))
    split_indices = np.flatnonzero(flat.run_starts(columns // _MATRIX_COLUMNS))[1:]
    for chunk_rows, chunk_cols in zip(
        np.split(rows, split_indices),
        np.split(columns % _MATRIX_COLUMNS, split_indices),
    ):
        incidence = np.zeros((len(texts), _MATRIX_COLUMNS), np.float32)
        incidence[chunk_rows, chunk_cols] = 1
        intersection_sizes += (incidence @ incidence.T)[left, right]
    return intersection_sizes / (
        set_sizes[left] + set_sizes[right] - intersection_sizes
    )


def row_similarities(texts: pa.Array, other_texts: pa.Array, size: int) -> list[float]:
    """Return the row-wise Jaccard similarity between the shingle sets of ``texts`` and ``other_texts``."""

    def build_shingle_sets(column: pa.Array) -> list[np.ndarray]:
        hashes, bounds = hash_shingles(column, size)
        return [
            np.unique(text_hashes) for text_hashes in np.split(hashes, bounds[1:-1])
        ]

    def jaccard(left: np.ndarray, right: np.ndarray) -> float:
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return intersection_size / (len(left) + len(right) - intersection_size)

    return list(
        map(jaccard, build_shingle_sets(texts), build_shingle_sets(other_texts))
    )
