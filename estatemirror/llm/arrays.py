"""NumPy building blocks for the work inside one task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into 64-bit hashes, one to one."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where consecutive stretches of these lengths begin, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, end to end."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before it."""
    heads = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=heads[1:])
    return heads


def sum_by_key(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the total of the amounts of each."""
    order = np.argsort(keys)
    keys = keys[order]
    heads = np.flatnonzero(run_start_mask(keys))
    return keys[heads], np.add.reduceat(amounts[order], heads, dtype=np.int64)


@dataclass(frozen=True)
class RaggedArray:
    """Rows of different lengths in one flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """The bytes of a string or binary column. A null is an empty row."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(
        cls, lists: pa.ListArray, values: pa.Array | None = None
    ) -> RaggedArray:
        """The rows of a list column, holding its elements or else ``values``. A null is an empty row."""
        values = lists.flatten() if values is None else values
        return cls(
            np.asarray(values),
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    @classmethod
    def of_rows(
        cls, rows: Sequence[np.ndarray | Sequence[int]], dtype: type
    ) -> RaggedArray:
        values = np.concatenate([np.asarray(row, dtype) for row in (*rows, ())])
        return cls(values, lengths_to_offsets([len(row) for row in rows]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """The same rows with other values in them."""
        return RaggedArray(values, self.offsets)

    def where(self, keep: np.ndarray) -> RaggedArray:
        """The same rows with only the values that ``keep`` marks."""
        kept = np.flatnonzero(keep)
        return RaggedArray(self.values[kept], np.searchsorted(kept, self.offsets))

    def take(self, rows: np.ndarray) -> RaggedArray:
        lengths = self.lengths[rows]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[rows], lengths)],
            lengths_to_offsets(lengths),
        )

    def reduce(self, operation: np.ufunc = np.add) -> np.ndarray:
        """Each row reduced to one number, by default its sum. An empty row gives 0."""
        result = np.zeros(len(self), np.result_type(self.values, np.int64))
        filled = self.lengths > 0
        result[filled] = operation.reduceat(
            self.values, self.offsets[:-1][filled], dtype=result.dtype
        )
        return result

    def tallied(self) -> tuple[RaggedArray, np.ndarray]:
        """The distinct values of each row in order, and how often each occurs in its row."""
        ordered = self.holding(self.values.copy())
        for row in ordered:
            row.sort()
        heads = run_start_mask(ordered.values)
        heads[self.offsets[:-1][self.lengths > 0]] = True
        return ordered.where(heads), np.diff(np.flatnonzero(heads), append=len(heads))

    def slices(self, limit: int) -> Iterator[tuple[slice, RaggedArray]]:
        """Consecutive rows in groups of at most ``limit`` values. A longer row is a group of its own."""
        first = 0
        while first < len(self):
            stop = max(
                first + 1,
                int(np.searchsorted(self.offsets, self.offsets[first] + limit, "right"))
                - 1,
            )
            offsets = self.offsets[first : stop + 1]
            yield slice(first, stop), RaggedArray(
                self.values[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            first = stop

    def to_lists(self, values: pa.Array | None = None) -> pa.ListArray:
        """The rows as Arrow lists, of ``values`` if they are given."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()),
            self.values if values is None else values,
        )

    def to_binary(self) -> pa.BinaryArray:
        """The raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class HashIndex:
    """Finds many 64-bit keys at once among a fixed list of distinct keys, by linear probing."""

    def __init__(self, keys: np.ndarray):
        self._keys = np.append(keys, np.uint64(0))
        self._bits = max(4, (4 * len(keys)).bit_length())
        self._slots = np.full(1 << self._bits, -1, np.int32)
        waiting = np.arange(len(keys))
        slots = self._home(keys)
        while len(waiting):
            free = self._slots[slots] < 0
            self._slots[slots[free]] = waiting[free]
            displaced = self._slots[slots] != waiting
            waiting = waiting[displaced]
            slots = self._after(slots[displaced])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key in the list, or -1, which picks a default appended to a table of values."""
        slots = self._home(keys)
        found = self._slots[slots]
        probing = np.flatnonzero((found >= 0) & (self._keys[found] != keys))
        slots = slots[probing]
        while len(probing):
            slots = self._after(slots)
            found[probing] = met = self._slots[slots]
            other = (met >= 0) & (self._keys[met] != keys[probing])
            probing, slots = probing[other], slots[other]
        return found

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN_RATIO_64) >> (64 - self._bits)).view(np.int64)

    def _after(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._slots) - 1)
