"""Vectorized byte-pair encoding (BPE) merges over a batch of words.

The symbols of all words are stored in one flat array. Each iteration merges all occurrences of the lowest-ranked pair
in each word. Ranks come from a binary search over the sorted pair keys, and are recomputed only for pairs adjacent
to a merge. Finished words are removed from the array, so each iteration processes only the remaining ones.
"""

from __future__ import annotations

import numpy as np

_NO_RANK = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules in rank order. Each row of ``rules`` holds the left, right and merged token ids."""

    def __init__(self, rules: np.ndarray) -> None:
        left, right, self._products = rules.astype(np.int32).reshape(-1, 3).T
        ranks = np.arange(len(left), dtype=np.int32)
        token_ranks = np.full(rules.max(initial=0) + 1, -1)
        token_ranks[self._products] = ranks
        # Without this ordering, merging all occurrences of a pair at once could differ from merging them sequentially.
        if (np.maximum(token_ranks[left], token_ranks[right]) >= ranks).any():
            raise ValueError("every merge must rank after those that make its parts")
        keys = _pair_keys(left, right)
        order = np.lexsort((-ranks, keys))
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[order], np.int32(_NO_RANK))

    def merge(self, symbols: np.ndarray, is_last: np.ndarray) -> np.ndarray:
        """Return the id of the token starting at each symbol, or -1 if none. ``is_last`` flags the end of each word."""
        tokens = np.full(len(symbols), -1, np.int32)
        symbols, offsets = symbols.astype(np.int32), np.arange(
            len(symbols), dtype=np.int32
        )
        ranks, stale = np.full(len(symbols), _NO_RANK, np.int32), np.ones(
            len(symbols), bool
        )
        while len(symbols):
            pair_starts = np.flatnonzero(stale & ~is_last)
            ranks[pair_starts] = self._rank_of(
                symbols[pair_starts], symbols[pair_starts + 1]
            )
            word_ends = np.flatnonzero(is_last) + 1
            word_lengths = np.diff(word_ends, prepend=0)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_ends - word_lengths), word_lengths
            )
            is_active = min_ranks != _NO_RANK
            finished = np.flatnonzero(~is_active)
            tokens[offsets[finished]] = symbols[finished]

            merge_starts = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_starts] = self._products[ranks[merge_starts]]
            ranks[merge_starts] = _NO_RANK
            is_last = is_last.copy()
            is_last[merge_starts] = is_last[merge_starts + 1]
            is_active[merge_starts + 1] = False
            stale[:] = False
            stale[merge_starts] = True
            keep = np.flatnonzero(is_active)
            symbols, offsets, ranks, is_last, stale = (
                arr[keep] for arr in (symbols, offsets, ranks, is_last, stale)
            )
            stale[:-1] |= stale[1:]
        return tokens

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_keys(left, right)
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NO_RANK)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting with the first, in each run of overlapping pairs such as ``aaaa``."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(pair_starts, prepend=-2) != 1, pair_starts, 0)
    )
    return pair_starts[(pair_starts - run_start) % 2 == 0]
