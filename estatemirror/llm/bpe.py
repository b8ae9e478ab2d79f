"""Byte-level BPE encoding and decoding.

Texts are pre-tokenized into pieces, and each distinct piece in a batch is encoded once. Pieces are
bucketed by length into padded matrices, one piece per row. In each iteration, every row merges its leftmost
lowest-rank pair, the matrix shrinks by one column, and finished rows are removed. Only the two pairs
adjacent to a merge need a new lookup in the hash table of mergeable pairs.

Encoding requires no shuffle. The ids match those of ``tiktoken``'s ``encode_ordinary`` with the same
ranks and ``SPLIT_PATTERN``.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Mapping
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatemirror.errors import UsageError
from estatemirror.llm.arrays import HashIndex, RaggedArray, concat_ranges
from estatemirror.llm.runtime import (
    SLICE_BYTES,
    make_arrow_udf,
    apply_text_kernel,
    with_struct_fields,
)
from estatemirror.llm.texts import (
    SPACE_CODE_POINT,
    SPACE,
    character_kinds,
    find_character_starts,
    decode_code_points,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# The pre-tokenization regex that the vocabularies assume, and the contraction suffixes that it splits off.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Larger batches have fewer distinct pieces to encode per byte of input.
ENCODE_BATCH_BYTES = 2 * SLICE_BYTES
# A matrix needs up to one iteration per column, so pieces longer than the widest bucket use a heap instead.
_BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256)
_PADDING = -1
_NO_MERGE = np.iinfo(np.int32).max


class Tokenizer:
    """BPE tokenizer in which a token's id is also its merge rank. It is serialized to executors with the tasks."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise UsageError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.size = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._spellings = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self.size)], pa.binary()
        )
        self.byte_lengths = RaggedArray.of_bytes(self._spellings).lengths
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._merges = np.array(merges, np.int32).reshape(-1, 3)
        self._pairs = HashIndex(_pack_pair_keys(self._merges[:, 0], self._merges[:, 1]))
        self._pair_ranks = np.append(self._merges[:, 2], np.int32(_NO_MERGE))
        self._merges_by_pair: dict[tuple[int, int], int] = {}

    def encoded(self, text: Column | str) -> Column:
        """Encode a text column to token ids, empty for null or empty text. Special tokens are treated as plain text."""
        return apply_text_kernel(
            lambda texts: self.encode(texts).to_lists(),
            "array<int>",
            text,
            size=ENCODE_BATCH_BYTES,
        )

    def decoded(self, ids: Column | str) -> Column:
        """Decode a token id column to bytes, or null if the array is null or contains a null or unknown id."""
        return make_arrow_udf(self.decode, "binary")(ids)

    def encode(self, texts: RaggedArray) -> RaggedArray:
        starts = find_piece_starts(texts)
        pieces = RaggedArray(texts.values, starts).to_binary().dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices.to_numpy())
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(starts, texts.offsets)]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        ids = RaggedArray.of_lists(id_lists, id_lists.flatten().fill_null(-1))
        tokens = self._spellings.take(
            pa.array(ids.values, mask=(ids.values < 0) | (ids.values >= self.size))
        )
        token_bytes = RaggedArray.of_bytes(tokens)
        is_invalid = (ids.where(np.asarray(tokens.is_null())).lengths > 0) | np.asarray(
            id_lists.is_null()
        )
        return pc.if_else(
            is_invalid,
            None,
            RaggedArray(
                token_bytes.values, token_bytes.offsets[ids.offsets]
            ).to_binary(),
        )

    def _encode_pieces(self, piece_bytes: pa.BinaryArray) -> RaggedArray:
        """Encode each piece. A piece never has more ids than bytes, so the output buffer reuses its byte offsets."""
        pieces = RaggedArray.of_bytes(piece_bytes)
        byte_ids = self._byte_ids[pieces.values]
        starts = pieces.offsets[:-1]
        lengths = pieces.lengths
        ids = np.full(len(byte_ids), _PADDING, np.int32)
        # A piece found in the vocabulary maps directly to its id, even if no sequence of merges produces it.
        ids[starts] = (
            pc.index_in(piece_bytes, self._spellings).fill_null(_PADDING).to_numpy()
        )
        buckets = np.where(
            ids[starts] == _PADDING, np.searchsorted(_BUCKET_WIDTHS, lengths), -1
        )
        for bucket, width in enumerate(_BUCKET_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            positions = concat_ranges(starts[rows], lengths[rows])
            valid_mask = np.arange(width) < lengths[rows, None]
            matrix = np.full(valid_mask.shape, _PADDING, np.int32)
            matrix[valid_mask] = byte_ids[positions]
            ids[positions] = self._merge_rows(matrix)[valid_mask]
        for row in np.flatnonzero(buckets == len(_BUCKET_WIDTHS)):
            positions = slice(starts[row], starts[row] + lengths[row])
            ids[positions] = self._merge_long(byte_ids[positions].tolist())
        return pieces.holding(ids).where(ids != _PADDING)

    def _merge_rows(self, tokens: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each row of a padded matrix until no mergeable pairs remain."""
        result, rows = np.full_like(tokens, _PADDING), np.arange(len(tokens))
        ranks = np.full_like(tokens, _NO_MERGE)
        ranks[:, :-1] = self._rank(tokens[:, :-1], tokens[:, 1:])
        while len(rows):
            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(rows)), pos]
            done, active = np.flatnonzero(min_ranks == _NO_MERGE), np.flatnonzero(
                min_ranks != _NO_MERGE
            )
            result[rows[done], : tokens.shape[1]] = tokens[done]
            rows, tokens, ranks, pos, min_ranks = (
                array.take(active, axis=0)
                for array in (rows, tokens, ranks, pos, min_ranks)
            )

            prefix_mask = np.arange(tokens.shape[1] - 1) <= pos[:, None]
            tokens, ranks = (
                np.where(prefix_mask, array[:, :-1], array[:, 1:])
                for array in (tokens, ranks)
            )
            tokens[np.arange(len(rows)), pos], ranks[np.arange(len(rows)), pos] = (
                min_ranks,
                _NO_MERGE,
            )
            for left in (pos - 1, pos):
                valid = np.flatnonzero((left >= 0) & (left + 1 < tokens.shape[1]))
                ranks[valid, left[valid]] = self._rank(
                    tokens[valid, left[valid]], tokens[valid, left[valid] + 1]
                )
        return result

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """Apply BPE merges to one long piece in O(n log n) using a heap. Tokens consumed by a merge become padding."""
        if not self._merges_by_pair:
            self._merges_by_pair = {
                (left, right): rank for left, right, rank in self._merges.tolist()
            }
        merges = self._merges_by_pair
        num_tokens = len(tokens)
        heap = sorted(
            (merges[pair], pos)
            for pos, pair in enumerate(pairwise(tokens))
            if pair in merges
        )
        tokens.append(_PADDING)
        prev_pos = list(range(-1, num_tokens))
        next_pos = [*range(1, num_tokens + 1), num_tokens]
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if merges.get((tokens[pos], tokens[right_pos])) != rank:
                continue
            tokens[pos], tokens[right_pos] = rank, _PADDING
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for left_pos in (prev_pos[pos], pos):
                if (pair := (tokens[left_pos], tokens[next_pos[left_pos]])) in merges:
                    heapq.heappush(heap, (merges[pair], left_pos))
        return tokens[:num_tokens]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[
            self._pairs.find(_pack_pair_keys(left, right).ravel())
        ].reshape(left.shape)


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer from a rank file with one base64-encoded token and its rank per line.

    ``path`` defaults to ``DEFAULT_RANK_FILE`` in the directory given by the ``TOKENIZER_DIR`` environment variable.
    Only the machine that submits the job needs the file.
    """
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise UsageError(
            f"Name a rank file, or set {TOKENIZER_DIR_ENV_VAR} to a folder that holds {DEFAULT_RANK_FILE}."
        )
    return _read_rank_file(
        Path(path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_RANK_FILE))
    )


def encode(
    documents: DataFrame,
    tokenizer: Tokenizer,
    postprocess: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add or replace the ``token_ids`` column with the untruncated encoding of ``text``.

    All rows are kept, including duplicates. Null or empty text yields an empty array.

    ``postprocess`` maps the ids to a struct, whose fields are added instead. If built with ``make_arrow_udf``, it
    runs in the same Python worker as the encoder. Prefer that to a separate Python step on the result: Spark writes
    to a task's second worker without reading from it until the connection's buffers are full in both directions,
    which can deadlock the task.
    """
    ids = tokenizer.encoded("text")
    return with_struct_fields(
        documents, postprocess(ids) if postprocess else F.struct(ids.alias("token_ids"))
    )


def decode(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace the ``decoded`` column with the bytes decoded from ``token_ids``.

    The column is binary because a token sequence may end mid-character. See ``Tokenizer.decoded`` for null handling.
    """
    return with_struct_fields(
        documents, F.struct(tokenizer.decoded("token_ids").alias("decoded"))
    )


def find_piece_starts(texts: RaggedArray) -> np.ndarray:
    """Return the starting byte offset of each ``SPLIT_PATTERN`` match, followed by the total byte count."""
    characters = decode_code_points(texts)
    code_points = characters.values
    char_classes = character_kinds().take(characters.values)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[characters.offsets] = True
    is_piece_start = is_text_start.copy()
    is_piece_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before non-whitespace. If it is a space, it prefixes the next piece.
    is_last_space = (
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_text_start[1:-1]
    )
    is_piece_start[:-2] |= is_last_space
    is_piece_start[1:-1] &= ~(is_last_space & (code_points[:-1] == SPACE_CODE_POINT))

    apostrophes = np.flatnonzero(is_piece_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_piece_start[matches + 1], is_piece_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return find_character_starts(texts)[np.flatnonzero(is_piece_start)]


@cache
def _read_rank_file(path: Path) -> Tokenizer:
    entries = (line.split() for line in path.read_bytes().splitlines() if line)
    return Tokenizer({base64.b64decode(token): int(rank) for token, rank in entries})


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left.astype(np.int64) << 32) + right).view(np.uint64)
