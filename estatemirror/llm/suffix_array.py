"""A suffix array over one shard of word ids, with vectorized lookups."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from estatemirror.llm.arrays import GOLDEN_RATIO_64, mix64, run_start_mask


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. Symbols must be non-negative, and the last unique.

    Uses prefix doubling: each round doubles the compared length and re-sorts only the suffixes still tied.
    """
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    ranks = symbols.astype(np.int64)
    base, step = max(size, int(symbols.max()) + 1), 1
    while len(tied):
        suffixes = order[tied]
        keys = ranks[suffixes] * base + ranks[np.minimum(suffixes + step, size - 1)]
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_run_start = run_start_mask(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        step = 2 * step
    return order


class SuffixIndex:
    """Searches for spans of ``symbols`` within the first ``num_indexed`` symbols.

    Every text in ``symbols`` ends with a unique sentinel, so no match crosses a text boundary. The first
    ``exact`` symbols of a match are compared directly. The rest of its length is found with 64-bit
    rolling hashes, which avoids quadratic time on long, repetitive texts.

    Pass the ``order`` of an earlier index to reuse it if its indexed symbols sort in the same way.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        num_indexed: int,
        exact: int,
        order: np.ndarray | None = None,
    ):
        self._symbols, self._exact = symbols, exact
        self.order = (
            build_suffix_array(symbols[:num_indexed]) if order is None else order
        )

    def longest_matches(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the length of the longest prefix of each query span that occurs in the index."""
        insertion_points = self._bisect(starts, lengths, past_equal=False)
        neighbors = (
            self.order[np.maximum(insertion_points - 1, 0)],
            self.order[np.minimum(insertion_points, len(self.order) - 1)],
        )
        return np.maximum(
            *[
                self._common_lengths(starts, suffix_starts, lengths)
                for suffix_starts in neighbors
            ]
        )

    def occurrences(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open range of ``order`` that holds the occurrences of each query span."""
        return self._bisect(starts, lengths, past_equal=False), self._bisect(
            starts, lengths, past_equal=True
        )

    def _bisect(
        self, starts: np.ndarray, lengths: np.ndarray, past_equal: bool
    ) -> np.ndarray:
        """Count the suffixes that sort before each query span, including those that start with it if ``past_equal``."""
        insertion_points = np.zeros(len(starts), np.int64)
        for bit in reversed(range(len(self.order).bit_length())):
            probes = np.minimum(insertion_points + (1 << bit), len(self.order))
            suffix_starts = self.order[probes - 1]
            lcp = self._common_lengths(starts, suffix_starts, lengths)
            is_smaller = (
                self._symbols[suffix_starts + lcp] < self._symbols[starts + lcp]
            )
            insertion_points = np.where(
                np.where(lcp == lengths, past_equal, is_smaller),
                probes,
                insertion_points,
            )
        return insertion_points

    def _common_lengths(
        self, starts: np.ndarray, suffix_starts: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        lcp = np.zeros(len(starts), np.int64)
        active = np.flatnonzero(max_lengths)
        for length in range(1, self._exact + 1):
            active = active[
                self._symbols[starts[active] + length - 1]
                == self._symbols[suffix_starts[active] + length - 1]
            ]
            lcp[active] = length
            active = active[max_lengths[active] > length]
            if not len(active):
                return lcp

        powers, prefix_sums = self._rolling_hash
        left = starts[active]
        right = suffix_starts[active]
        low = lcp[active]
        high = np.minimum(max_lengths[active], len(self.order) - right)
        while (low < high).any():
            mid = (low + high + 1) // 2
            is_match = (prefix_sums[left + mid] - prefix_sums[left]) * powers[
                right
            ] == (prefix_sums[right + mid] - prefix_sums[right]) * powers[left]
            low = np.where(is_match, mid, low)
            high = np.where(is_match, high, mid - 1)
        lcp[active] = low
        return lcp

    @cached_property
    def _rolling_hash(self) -> tuple[np.ndarray, np.ndarray]:
        powers = np.cumprod(np.full(len(self._symbols), GOLDEN_RATIO_64))
        return powers, np.insert(np.cumsum(mix64(self._symbols) * powers), 0, 0)
