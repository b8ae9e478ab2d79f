"""Keyed pseudorandom permutation of an integer range, computed without a lookup table."""

from __future__ import annotations

import hashlib

import numpy as np

from estatemirror.llm.arrays import mix64


class FeistelPermutation:
    """A permutation of ``range(size)`` that is deterministic across machines for a given key.

    An eight-round Feistel network permutes a domain whose size is the smallest power of four that is at
    least ``size``. Out-of-range values are permuted again until they are in range (cycle walking), which
    takes at most four passes on average. Intended for shuffling; not cryptographically secure.
    """

    def __init__(self, size: int, key: str):
        self._size = size
        self._half_bits = (max(size - 1, 1).bit_length() + 1) // 2
        self._round_keys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys)

    def inverse(self, permuted_indices: np.ndarray) -> np.ndarray:
        return self._walk(permuted_indices, self._round_keys[::-1])

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = values.astype(np.uint64)
        mask = (1 << self._half_bits) - 1
        if (values >= self._size).any():
            raise ValueError(f"Only integers from 0 to {self._size - 1} are permuted.")
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> self._half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ mix64(right ^ key) & mask
            values[pending] = right << self._half_bits | left
            pending = pending[values[pending] >= self._size]
        return values.view(np.int64)
