"""Document fingerprints from which the changed paragraphs of two versions can be recovered.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of a
text's paragraph digests. Each digest is inserted into three cells, and each cell stores a count,
the XOR of its digests and the XOR of their checksums. Subtracting two tables cancels any number of
shared paragraphs. The difference is decoded by peeling: a pure cell (one holding a single digest)
yields that digest, and removing it can make further cells pure. If peeling stalls, the difference
exceeds the table's capacity, and both tables are rebuilt at twice the size.

A paragraph is a non-blank line with surrounding ASCII whitespace stripped. Repeated paragraphs are
counted separately, and paragraph order is ignored. Null text is treated as empty.

The public functions are row-wise column expressions that require no shuffle, so they are unaffected
by other columns, duplicate rows or empty DataFrames.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from estatemirror.errors import UsageError
from estatemirror.llm.arrays import (
    RaggedArray,
    mix64,
    run_start_mask,
    make_struct_array,
)
from estatemirror.llm.runtime import make_arrow_udf, apply_text_kernel, sanitize_text

# Usually enough to decode a difference of up to about ten paragraphs.
DEFAULT_CELLS = 24

_CELLS_PER_DIGEST = 3
_CELL_DTYPE = np.dtype([("digests", "<u8"), ("checksums", "<u4"), ("count", "<i4")])
_CHANGE_DTYPE = np.dtype([("row", "<i8"), ("digest", "<u8"), ("sign", "<i4")])
_DIFFERENCE_TYPE = "struct<likeness: double, removed: array<bigint>, added: array<bigint>, cells: bigint>"


def fingerprint(text: Column | str, num_cells: int = DEFAULT_CELLS) -> Column:
    """Return the text's base64-encoded IBLT. Its length depends only on ``num_cells``, a multiple of three."""
    _validate_cell_count(num_cells)

    def kernel(texts: RaggedArray) -> pa.Array:
        return pa.array(
            [
                base64.b64encode(table.tobytes())
                for table in _tables(_hash_paragraphs(texts), num_cells)
            ]
        )

    return apply_text_kernel(kernel, "string", text)


def paragraph_digests(text: Column | str) -> Column:
    """Return each paragraph's digest in order, for mapping the digests in a diff back to paragraphs."""

    def kernel(texts: RaggedArray) -> pa.ListArray:
        digests = _hash_paragraphs(texts)
        return digests.to_lists(digests.values.view(np.int64))

    return apply_text_kernel(kernel, "array<bigint>", text)


def diff_fingerprints(
    old: Column | str, new: Column | str, num_cells: int = DEFAULT_CELLS
) -> Column:
    """Diff two versions using only their stored fingerprints, with the same result schema as ``diff_texts``.

    Returns null if the difference is too large to decode, or if either input is not a fingerprint
    with ``num_cells`` cells.
    """
    _validate_cell_count(num_cells)
    table_bytes = num_cells * _CELL_DTYPE.itemsize

    def kernel(*sides: pa.BinaryArray) -> pa.StructArray:
        is_valid = np.logical_and(
            *[RaggedArray.of_bytes(side).lengths == table_bytes for side in sides]
        )
        buffers = (
            RaggedArray.of_bytes(pc.if_else(is_valid, side, bytes(table_bytes)))
            for side in sides
        )
        old_tables, new_tables = (
            buffer.values.view(_CELL_DTYPE).reshape(-1, num_cells) for buffer in buffers
        )
        changes, is_decoded = _peel(old_tables, new_tables)
        old_counts = old_tables["count"].sum(axis=1) // _CELLS_PER_DIGEST
        return pc.if_else(
            is_valid & is_decoded,
            _build_differences(
                changes, old_counts, np.full(len(old_tables), num_cells)
            ),
            None,
        )

    return make_arrow_udf(kernel, _DIFFERENCE_TYPE)(
        *[F.try_to_binary(side, F.lit("base64")) for side in (old, new)]
    )


def diff_texts(
    old: Column | str, new: Column | str, num_cells: int = DEFAULT_CELLS
) -> Column:
    """Diff two texts by subtracting their fingerprints, doubling the table size until decoding succeeds.

    The result contains the digests of the ``removed`` and ``added`` paragraphs, the number of ``cells``
    used, and ``likeness``: the Jaccard similarity of the paragraphs, or 1 if neither text has any.
    """
    _validate_cell_count(num_cells)

    def kernel(old_texts: RaggedArray, new_texts: pa.Array) -> pa.StructArray:
        versions = _hash_paragraphs(old_texts), _hash_paragraphs(
            RaggedArray.of_bytes(new_texts)
        )
        change_batches, table_sizes, pending_rows = (
            [],
            np.full(len(old_texts), num_cells),
            np.arange(len(old_texts)),
        )
        while len(pending_rows):
            changes, is_decoded = _peel(
                *[
                    _tables(
                        version.take(pending_rows), int(table_sizes[pending_rows[0]])
                    )
                    for version in versions
                ]
            )
            changes["row"] = pending_rows[changes["row"]]
            change_batches.append(changes)
            pending_rows = pending_rows[~is_decoded]
            table_sizes[pending_rows] *= 2
        return _build_differences(
            np.concatenate(change_batches), versions[0].lengths, table_sizes
        )

    return apply_text_kernel(kernel, _DIFFERENCE_TYPE, old, sanitize_text(new))


def _hash_paragraphs(texts: RaggedArray) -> RaggedArray:
    """Hash each paragraph with its occurrence number, since identical digests would cancel under XOR."""
    rows = []
    for text in texts:
        counts, digests = {}, []
        for paragraph in filter(None, map(bytes.strip, text.tobytes().split(b"\n"))):
            occurrence = counts[paragraph] = counts.get(paragraph, 0) + 1
            digests.append(xxhash.xxh3_64_intdigest(b"%d %b" % (occurrence, paragraph)))
        rows.append(digests)
    return RaggedArray.of_rows(rows, np.uint64)


def _tables(digests: RaggedArray, num_cells: int) -> np.ndarray:
    tables = np.zeros((len(digests), num_cells), _CELL_DTYPE)
    _update_cells(tables, digests.owners(), digests.values, np.int32(1))
    return tables


def _update_cells(
    tables: np.ndarray, rows: np.ndarray, digests: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    """Insert or delete each digest in one cell per third of its table. Return the updated cells' flat indices."""
    num_cells = tables.shape[1]
    flat_cells = tables.reshape(-1)
    checksums = _compute_checksums(digests)
    updated_indices = []
    subtable_size = num_cells // _CELLS_PER_DIGEST
    for subtable, seed in enumerate(mix64(num_cells + np.arange(_CELLS_PER_DIGEST))):
        indices = (
            rows * num_cells
            + subtable * subtable_size
            + (mix64(digests ^ seed) % subtable_size).view(np.int64)
        )
        np.add.at(flat_cells["count"], indices, signs)
        np.bitwise_xor.at(flat_cells["digests"], indices, digests)
        np.bitwise_xor.at(flat_cells["checksums"], indices, checksums)
        updated_indices.append(indices)
    return np.concatenate(updated_indices)


def _peel(
    old_tables: np.ndarray, new_tables: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the table differences. Return the changes for fully decoded rows and a mask of those rows."""
    residual = np.empty_like(old_tables)
    residual["count"] = old_tables["count"] - new_tables["count"]
    for field in ("digests", "checksums"):
        residual[field] = old_tables[field] ^ new_tables[field]

    change_batches = [np.empty(0, _CHANGE_DTYPE)]
    candidate_indices = np.flatnonzero(residual["count"])
    # Each iteration permanently clears at least one cell of a table, so the cell count bounds the loop.
    for _ in range(residual.shape[1]):
        cells = residual.reshape(-1)[candidate_indices]
        is_pure = (np.abs(cells["count"]) == 1) & (
            _compute_checksums(cells["digests"]) == cells["checksums"]
        )
        if not is_pure.any():
            break
        change_columns = [
            candidate_indices[is_pure] // residual.shape[1],
            cells["digests"][is_pure],
            cells["count"][is_pure],
        ]
        changes = _sort_changes(np.rec.fromarrays(change_columns, _CHANGE_DTYPE))
        changes = changes[
            run_start_mask(changes["row"]) | run_start_mask(changes["digest"])
        ]
        change_batches.append(changes)
        candidate_indices = _update_cells(
            residual, changes["row"], changes["digest"], -changes["sign"]
        )
    is_decoded = ~residual.view(np.uint64).any(axis=1)
    changes = np.concatenate(change_batches)
    return changes[is_decoded[changes["row"]]], is_decoded


def _build_differences(
    changes: np.ndarray, old_counts: np.ndarray, table_sizes: np.ndarray
) -> pa.StructArray:
    changes, rows = _sort_changes(changes), np.arange(len(table_sizes) + 1)
    removed, added = (
        RaggedArray(side["digest"].astype(np.int64), np.searchsorted(side["row"], rows))
        for side in (changes[changes["sign"] > 0], changes[changes["sign"] < 0])
    )
    union_sizes = old_counts + added.lengths
    similarity = np.where(
        union_sizes > 0,
        (old_counts - removed.lengths) / np.maximum(union_sizes, 1),
        1.0,
    )
    return make_struct_array(
        likeness=similarity,
        removed=removed.to_lists(),
        added=added.to_lists(),
        cells=table_sizes,
    )


def _sort_changes(changes: np.ndarray) -> np.ndarray:
    return changes[np.lexsort((changes["digest"], changes["row"]))]


def _compute_checksums(digests: np.ndarray) -> np.ndarray:
    return mix64(digests).astype(np.uint32)


def _validate_cell_count(num_cells: int) -> None:
    if num_cells < 1 or num_cells % _CELLS_PER_DIGEST:
        raise UsageError(
            f"The number of cells must be a positive multiple of {_CELLS_PER_DIGEST}."
        )
