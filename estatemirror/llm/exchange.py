"""Learn Brown classes by distributed exchange clustering (Kneser and Ney, 1993; Uszkoreit and Brants, 2008).

Corpus bigrams are counted once and partitioned into blocks, each holding all bigrams of its units.
Each round processes a third of the blocks and moves each of their units to the class that maximizes
the corpus likelihood. Class bigrams are then recounted. If conflicting moves lowered the likelihood,
the lower-gain half is rolled back, repeatedly if necessary.

Bigrams, classes and moves are DataFrames, and the number of blocks grows with the corpus. Tasks read
class assignments from shared storage, using one byte per unit when there are fewer than 256 classes.
Only the class bigram counts and a histogram of gains are collected to the driver, and their sizes are
independent of the corpus size.

Unit 0 is the text boundary. It is the only member of class 0 and never moves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatemirror.errors import UsageError
from estatemirror.llm.arrays import (
    RaggedArray,
    mix64,
    lengths_to_offsets,
    run_start_mask,
    sum_by_key,
)
from estatemirror.llm.runtime import read_stored_batches
from estatemirror.storage.scratch import (
    IterationCheckpointer,
    materialize,
    new_scratch_path,
    write_and_read_back,
)

UNIT_BITS = 32
# Packed counts of the bigrams that start with a unit in the block (after) and, reversed, those that end with one (before).
BLOCK_SCHEMA = "block bigint, after binary, before binary"

# Units updated concurrently cannot see each other's moves, so each sweep is split into rounds.
_TURNS = 3
_LEAST_BLOCKS = 96
_BLOCK_TOKENS = 1 << 20
_MIN_GAIN = 1e-3
_MOVES_SCHEMA = "unit bigint, home int, target int, priority int"


@dataclass(frozen=True)
class Clustering:
    """The ``class`` assigned to each observed ``unit``, and the matrix of class transition counts."""

    class_of: DataFrame
    transitions: np.ndarray

    @property
    def log_likelihood(self) -> float:
        """The corpus log likelihood under the class bigram model, up to a constant independent of the clustering."""
        return _log_likelihood(self.transitions)


@dataclass(frozen=True)
class _ClassAssignment:
    """Class assignments loaded lazily by tasks. ``turns`` maps each round to its move files and minimum accepted priority."""

    units: int
    classes: int
    turns: dict[int, tuple[list[str], int]] = field(default_factory=dict)

    @cached_property
    def class_of(self) -> np.ndarray:
        class_of = assign_initial_classes(self.units, self.classes)
        for files, min_priority in self.turns.values():
            for batch in read_stored_batches(files):
                units, source_classes, target_classes, priorities = map(
                    np.asarray, batch.columns
                )
                class_of[units] = np.where(
                    priorities >= min_priority, target_classes, source_classes
                )
        return class_of


def get_block_count(num_tokens: int) -> int:
    """Return the number of blocks to use for a corpus of ``num_tokens`` tokens."""
    return max(_LEAST_BLOCKS, num_tokens // _BLOCK_TOKENS)


def assign_initial_classes(num_units: int, num_classes: int) -> np.ndarray:
    """Assign units to classes round-robin, reserving class 0 for unit 0."""
    class_ids = np.arange(1, num_classes + 1, dtype=np.min_scalar_type(num_classes))
    return np.insert(
        np.tile(class_ids, num_units // num_classes + 1)[: num_units - 1], 0, 0
    )


def encode_bigrams(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each unit bigram as a single 64-bit key."""
    return left.astype(np.uint64) << UNIT_BITS | right.astype(np.uint64)


def pack_bigram_counts(bigram_keys: np.ndarray, num_blocks: int) -> pa.RecordBatch:
    """Count keys from ``encode_bigrams`` and pack them into one ``BLOCK_SCHEMA`` row per non-empty block."""
    packed_by_direction = []
    for keys in (bigram_keys, bigram_keys << UNIT_BITS | bigram_keys >> UNIT_BITS):
        unique_keys, counts = np.unique(keys, return_counts=True)
        block_ids = ((unique_keys >> UNIT_BITS) % num_blocks).astype(
            np.min_scalar_type(num_blocks)
        )
        rows_by_block = enumerate(
            RaggedArray(
                np.argsort(block_ids, kind="stable"),
                lengths_to_offsets(np.bincount(block_ids)),
            )
        )
        packed_by_direction.append(
            {
                block: _packed(unique_keys[rows], counts[rows])
                for block, rows in rows_by_block
                if len(rows)
            }
        )
    nonempty_blocks = sorted(
        packed_by_direction[0].keys() | packed_by_direction[1].keys()
    )
    after, before = (
        pa.array(map(payloads.get, nonempty_blocks), pa.binary())
        for payloads in packed_by_direction
    )
    return pa.record_batch(
        {
            "block": pa.array(nonempty_blocks, pa.int64()),
            "after": after,
            "before": before,
        }
    )


def cluster_units(
    bigrams_df: DataFrame, num_units: int, num_classes: int, sweeps: int
) -> Clustering:
    """Run ``sweeps`` passes of exchange clustering over all units. The likelihood never decreases between rounds.

    Args:
        bigrams_df: The output of ``pack_bigram_counts`` for the whole corpus.
        num_units: The maximum unit ID plus one. Units are initially assigned to classes round-robin.
    """
    if num_units > 1 << UNIT_BITS:
        raise UsageError(
            f"Units are numbered in {UNIT_BITS} bits, which is too few for {num_units}."
        )
    blocks_df = materialize(
        bigrams_df.groupBy("block").applyInArrow(_merge_block_counts, BLOCK_SCHEMA)
    )

    def collect_transitions(assignment: _ClassAssignment) -> np.ndarray:
        rows = (
            blocks_df.select("after")
            .mapInArrow(partial(_count_transitions, assignment), "counts binary")
            .collect()
        )
        total = sum(
            (np.frombuffer(counts) for counts, in rows),
            np.zeros((num_classes + 1) ** 2),
        )
        return total.reshape(num_classes + 1, num_classes + 1)

    current = _ClassAssignment(num_units, num_classes)
    checkpointers = [IterationCheckpointer() for _ in range(_TURNS)]
    transitions = collect_transitions(current)
    for round_id in list(range(_TURNS)) * sweeps:
        active_blocks_df = blocks_df.where(F.col("block") % _TURNS == round_id)
        moves_df, _ = checkpointers[round_id].advance(
            active_blocks_df.mapInArrow(
                partial(_propose_moves, current, transitions), _MOVES_SCHEMA
            )
        )
        for min_priority in _priority_thresholds(moves_df):
            current = replace(
                current,
                turns=current.turns | {round_id: (moves_df.inputFiles(), min_priority)},
            )
            if _log_likelihood(
                new_transitions := collect_transitions(current)
            ) >= _log_likelihood(transitions):
                break
        transitions = new_transitions
    unit_classes_df = blocks_df.select("after").mapInArrow(
        partial(_emit_unit_classes, current), "unit bigint, class bigint"
    )
    return Clustering(
        write_and_read_back(
            unit_classes_df, new_scratch_path(bigrams_df.sparkSession, "classes")
        ),
        transitions,
    )


def compute_move_gains(
    transitions: np.ndarray,
    source_class: np.ndarray,
    out_counts: np.ndarray,
    in_counts: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return the log likelihood gain of moving a unit from ``source_class`` to each class, with other units fixed.

    The arguments after ``transitions`` describe either a single unit or a batch with one row per unit.

    Args:
        out_counts: How often each class follows the unit, excluding self-loops.
        in_counts: How often each class precedes the unit, excluding self-loops.
        self_loops: How often the unit follows itself.
    """
    shape, (source_class, self_loops), (out_counts, in_counts) = (
        out_counts.shape,
        np.atleast_1d(source_class, self_loops),
        np.atleast_2d(out_counts, in_counts),
    )
    source_mask = source_class[:, None] == np.arange(len(transitions))
    intra_class_counts = out_counts + in_counts + self_loops[:, None]
    unit_counts = (out_counts.sum(axis=1) + self_loops)[:, None]
    gains = _x_log_x_delta(
        transitions.diagonal() - source_mask * intra_class_counts, intra_class_counts
    )
    gains -= 2 * _x_log_x_delta(
        transitions.sum(axis=1) - source_mask * unit_counts, unit_counts
    )
    for columns, forward_counts, reverse_counts in (
        (transitions.T, out_counts, in_counts),
        (transitions, in_counts, out_counts),
    ):
        for neighbour_class, column in enumerate(columns):
            rows = np.flatnonzero(forward_counts[:, neighbour_class])
            delta = forward_counts[rows, neighbour_class, None]
            is_same_class = source_class[rows] == neighbour_class
            base_counts = column - source_mask[rows] * delta
            base_counts[is_same_class] -= reverse_counts[rows[is_same_class]]
            neighbour_gains = _x_log_x_delta(base_counts, delta)
            neighbour_gains[:, neighbour_class] = 0
            gains[rows] += neighbour_gains
    return (gains - gains[source_mask][:, None]).reshape(shape)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _x_log_x_delta(counts: np.ndarray, delta: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + delta) - _x_log_x(counts)


def _log_likelihood(transitions: np.ndarray) -> float:
    return _x_log_x(transitions).sum() - 2 * _x_log_x(transitions.sum(axis=1)).sum()


def _priority_thresholds(moves_df: DataFrame) -> Iterator[int]:
    """Yield increasing priority thresholds that accept all moves, then the top half, and so on until none remain."""
    yield 1
    histogram = sorted(
        moves_df.where("priority > 0").groupBy("priority").count().collect()
    )
    while histogram:
        cumulative_counts = np.cumsum([count for _, count in histogram])
        median_index = np.searchsorted(cumulative_counts, cumulative_counts[-1] / 2)
        yield histogram[median_index].priority + 1
        histogram = histogram[median_index + 1 :]


def _packed(bigram_keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode sorted keys and compress them with their counts. Most values are small, so byte shuffling helps."""
    values = np.concatenate(
        [bigram_keys[:1], np.diff(bigram_keys), counts.view(np.uint64)]
    ).astype("<u8", copy=False)
    byte_planes = values.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(byte_planes).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def _unpack_counts(parcel: bytes) -> tuple[np.ndarray, np.ndarray]:
    byte_planes = np.frombuffer(
        pa.decompress(parcel[8:], int.from_bytes(parcel[:8]), "zstd", asbytes=True),
        np.uint8,
    )
    deltas, counts = (
        np.stack(byte_planes.reshape(8, -1), axis=1).view("<u8").reshape(2, -1)
    )
    return np.cumsum(deltas), counts.astype(np.int64)


def _merge_block_counts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = dict.fromkeys(
        ("after", "before"), (np.empty(0, np.uint64), np.empty(0, np.int64))
    )
    for batch in batches:
        for direction, total in totals.items():
            partial_counts = map(
                _unpack_counts, batch[direction].drop_null().to_pylist()
            )
            totals[direction] = sum_by_key(
                *map(np.concatenate, zip(total, *partial_counts))
            )
    yield pa.record_batch(
        {"block": [key[0].as_py()]}
        | {direction: [_packed(*total)] for direction, total in totals.items()}
    )


def _decode_bigrams(
    parcel: pa.BinaryScalar,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode one direction of a block into arrays of the block's units (sorted), their neighbours and the counts."""
    bigram_keys, counts = _unpack_counts(parcel.as_py())
    return (
        (bigram_keys >> UNIT_BITS).view(np.int64),
        (bigram_keys & (1 << UNIT_BITS) - 1).view(np.int64),
        counts,
    )


def _count_transitions(
    assignment: _ClassAssignment, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    size = assignment.classes + 1
    total = np.zeros(size * size)
    for left, right, counts in (
        _decode_bigrams(payload) for batch in batches for payload in batch["after"]
    ):
        flat_indices = (
            assignment.class_of[left].astype(np.int64) * size
            + assignment.class_of[right]
        )
        total += np.bincount(flat_indices, counts, size * size)
    yield pa.record_batch({"counts": [total.tobytes()]})


def _emit_unit_classes(
    assignment: _ClassAssignment, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_units, _, _ in (
        _decode_bigrams(payload) for batch in batches for payload in batch["after"]
    ):
        units = block_units[run_start_mask(block_units)]
        yield pa.record_batch(
            {"unit": units, "class": assignment.class_of[units].astype(np.int64)}
        )


def _propose_moves(
    assignment: _ClassAssignment,
    transitions: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for payloads in (
        payloads
        for batch in batches
        for payloads in zip(batch["after"], batch["before"])
    ):
        (units, out_counts), (_, in_counts) = (
            _count_neighbour_classes(*_decode_bigrams(payload), assignment)
            for payload in payloads
        )
        source_classes = assignment.class_of[units]
        gains = compute_move_gains(
            transitions,
            source_classes,
            out_counts[:, :-1],
            in_counts[:, :-1],
            out_counts[:, -1],
        )
        gains[:, 0] = gains[units == 0] = 0
        columns = {
            "home": source_classes,
            "target": gains.argmax(axis=1),
            "priority": _gains_to_priorities(units, gains.max(axis=1)),
        }
        yield pa.record_batch(
            {"unit": units}
            | {name: column.astype(np.int32) for name, column in columns.items()}
        )


def _gains_to_priorities(units: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """Quantize gains on a log scale (eight levels per doubling) with a six-bit tiebreaker. Negligible gains map to 0."""
    levels = 1 + (8 * np.log2(np.maximum(gains / _MIN_GAIN, 1))).astype(np.uint64)
    return (levels << 6 | mix64(units) >> 58) * (gains > _MIN_GAIN)


def _count_neighbour_classes(
    block_units: np.ndarray,
    neighbours: np.ndarray,
    counts: np.ndarray,
    assignment: _ClassAssignment,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct units and their bigram counts by neighbour class. The last column holds self-loops."""
    width = assignment.classes + 2
    run_starts = run_start_mask(block_units)
    columns = np.where(
        block_units == neighbours, np.int64(width - 1), assignment.class_of[neighbours]
    )
    flat_indices = (np.cumsum(run_starts) - 1) * width + columns
    return block_units[run_starts], np.bincount(
        flat_indices, counts, run_starts.sum() * width
    ).reshape(-1, width)
