"""Vectorized word and character operations on batches of UTF-8 texts."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from estatemirror.llm.arrays import (
    RaggedArray,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

SPACE_CODE_POINT = ord(" ")

# Sets of word separator bytes. Bytes of non-ASCII characters are always part of a word.
ASCII_SPACE = b" \t\n\v\f\r"
ASCII_NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

OTHER, LETTER, NUMBER, SPACE = range(4)
# The code points with Unicode's White_Space property.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
_WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, with ASCII letters lowercased.

    Attributes:
        data: The concatenated bytes of all texts.
        starts: The start offset of each word in ``data``.
        lengths: The length of each word in bytes.
        offsets: The index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray, separators: bytes = ASCII_SPACE) -> Words:
        translation_table = bytes(
            separators[0] if byte in separators else byte for byte in range(256)
        ).lower()
        data = np.frombuffer(
            texts.values.tobytes().translate(translation_table), np.uint8
        )
        in_word = data != separators[0]
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
        return cls(
            data,
            starts,
            inclusive_ends + 1 - starts,
            np.searchsorted(starts, texts.offsets),
        )

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each word, with one row per text."""
        hashes = mix64(self._packed(self.starts, self.lengths))
        long_words = np.flatnonzero(self.lengths > 8)
        extra_chunks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, extra_chunks)
        chunk_hashes = mix64(
            self._packed(
                self.starts[word_idx] + chunk_offsets,
                self.lengths[word_idx] - chunk_offsets,
            )
            ^ mix64(chunk_offsets)
        )
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(extra_chunks)[:-1]
        )
        return RaggedArray(mix64(hashes + self.lengths.view(np.uint64)), self.offsets)

    def endings(self, num_bytes: int) -> np.ndarray:
        """Return the last ``num_bytes`` bytes of each word, packed into one integer."""
        suffix_lengths = np.minimum(self.lengths, num_bytes)
        return self._packed(self.starts + self.lengths - suffix_lengths, suffix_lengths)

    def spellings(self) -> pa.BinaryArray:
        deltas = np.zeros(len(self.data) + 1, np.int8)
        deltas[self.starts] = 1
        deltas[self.starts + self.lengths] -= 1
        in_word = np.cumsum(deltas[:-1], dtype=np.int8).view(bool)
        return RaggedArray(
            self.data[in_word], lengths_to_offsets(self.lengths)
        ).to_binary()

    def _packed(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to eight bytes from each start offset into one integer."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        sliding_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        return sliding_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def find_character_starts(texts: RaggedArray) -> np.ndarray:
    """Return the offset of each character's first byte, followed by the total byte count."""
    return np.flatnonzero(np.append(texts.values & 0xC0 != 0x80, True))


def decode_code_points(texts: RaggedArray) -> RaggedArray:
    continuation_bytes = np.flatnonzero(texts.values & 0xC0 == 0x80)
    code_points = np.frombuffer(
        texts.values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return RaggedArray(
        code_points, texts.offsets - np.searchsorted(continuation_bytes, texts.offsets)
    )


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup table from code point to ``LETTER``, ``NUMBER``, ``SPACE`` or ``OTHER``."""
    characters = _all_characters()
    kinds = np.full(len(characters), OTHER, np.uint8)
    kinds[np.asarray(pc.utf8_is_alpha(characters))] = LETTER
    kinds[np.asarray(pc.utf8_is_numeric(characters))] = NUMBER
    kinds[_WHITE_SPACE] = SPACE
    return kinds


@cache
def lower_case() -> np.ndarray:
    """Return a lookup table from code point to its simple lowercase mapping."""
    return decode_code_points(
        RaggedArray.of_bytes(pc.utf8_lower(_all_characters()))
    ).values


def combining_mark_mask() -> np.ndarray:
    """Return a mask of the code points that are combining marks, such as accents and vowel signs."""
    return np.asarray(pc.match_substring_regex(_all_characters(), r"\p{M}"))


def _all_characters() -> pa.StringArray:
    """Return one string per code point. Surrogates, which UTF-8 cannot encode, become question marks."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    encoded = RaggedArray.of_bytes(pa.array([all_chars.encode(errors="replace")]))
    return (
        RaggedArray(encoded.values, find_character_starts(encoded))
        .to_binary()
        .cast(pa.string())
    )
