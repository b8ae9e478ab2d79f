"""Write and read binary token shards stored in training order.

Documents are sorted by id, each followed by an end-of-text token, and concatenated into one stream
that is split into fixed-length sequences. A keyed permutation assigns each sequence a *slot* (its
index in training order), and each shard file stores a range of slots as raw little-endian token ids.
Training can therefore read the files sequentially and resume from any slot with a single seek.

The output depends only on the documents and the arguments, not on Spark's partitioning. Each file
is published atomically, and a retried task writes identical bytes. ``layout.json`` is written last
and marks the folder as complete.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote, urlsplit
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemirror.errors import UsageError
from estatemirror.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from estatemirror.llm.bpe import ENCODE_BATCH_BYTES, Tokenizer
from estatemirror.llm.feistel import FeistelPermutation
from estatemirror.llm.runtime import frugal, prepare, iter_text_slices, sanitize_text
from estatemirror.operators.frames import get_shuffle_partitions
from estatemirror.storage import folders
from estatemirror.storage.scratch import materialize

LAYOUT_FILE = "layout.json"
_RUN_TOKENS, _READ_BYTES = 1 << 13, 4 << 20


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read a folder of shards.

    Attributes:
        key: The permutation key.
        tokens: Number of tokens in the stream. The last sequence is padded with ``end_of_text``.
        length: Number of tokens per sequence.
        per_shard: Number of sequences in each shard except the last.
        token_type: The NumPy dtype of a token id.
    """

    key: str
    tokens: int
    length: int
    per_shard: int
    token_type: str
    end_of_text: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.length * np.dtype(self.token_type).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.sequences, self.key)

    def slots(self, shard: int) -> range:
        return range(
            shard * self.per_shard, min((shard + 1) * self.per_shard, self.sequences)
        )


def write_shards(
    documents: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    key: str,
    length: int = 2048,
    per_shard: int | None = None,
    waves: int = 4,
) -> ShardLayout:
    """Tokenize the full ``text`` of every row and write the shards to a new ``folder``.

    A null or empty text adds only its end-of-text token, whose id is the first after the vocabulary.
    Duplicate rows are kept. Null document ids sort first, and ties are broken by a hash of the text.
    Empty input produces no shards. Other columns are ignored.

    Args:
        folder: Output path on a file system that PyArrow supports and all executors can access.
        per_shard: Sequences per shard. Defaults to a power of two near the square root of the sequence count.
        waves: Number of passes used to write the shards. More passes reduce the data shuffled at once.
    """
    spark = documents.sparkSession
    folder = folders.qualify_path(spark, folder)
    if folders.list_entries(spark, folder):
        raise UsageError(f"{folder} is not empty.")
    if min(length, waves, 1 if per_shard is None else per_shard) < 1:
        raise UsageError("Sequences, shards and waves cannot be empty.")
    token_type = "<u2" if tokenizer.size < 1 << 16 else "<u4"
    with frugal(spark):
        runs_df, block_offsets = _encode_token_runs(documents, tokenizer, token_type)
        num_tokens = int(block_offsets[-1])
        per_shard = per_shard or 1 << ((num_tokens // length).bit_length() + 1) // 2
        layout = ShardLayout(
            key, num_tokens, length, per_shard, token_type, tokenizer.size
        )
        if pad_length := -num_tokens % length:
            pad_bytes = np.full(pad_length, layout.end_of_text, token_type).tobytes()
            runs_df = runs_df.union(
                spark.range(0, 1, 1, 1).select(
                    *map(F.lit, (len(block_offsets) - 1, 0, pad_length, pad_bytes))
                )
            )
        for start, stop in pairwise(
            sorted({layout.shards * wave // waves for wave in range(waves + 1)})
        ):
            _write_wave(runs_df, block_offsets, layout, range(start, stop), folder)
    folders.create_file_atomically(
        spark, f"{folder}/{LAYOUT_FILE}", json.dumps(asdict(layout)).encode(), folder
    )
    return layout


def read_layout(folder: str) -> ShardLayout:
    file_system, root = _resolve_filesystem(folder)
    with file_system.open_input_stream(f"{root}/{LAYOUT_FILE}") as stream:
        return ShardLayout(**json.loads(stream.read()))


def iter_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield each sequence's token ids in training order, starting at ``first_slot``, for use in a training loop."""
    layout = read_layout(folder)
    for shard in range(first_slot // layout.per_shard, layout.shards):
        for _, token_ids in _read_shard(folder, layout, shard, first_slot):
            yield from token_ids


def read_shards(spark: SparkSession, folder: str, first_slot: int = 0) -> DataFrame:
    """Return one row per slot, starting at ``first_slot``, with the sequence's bytes in ``record``.

    ``sequence`` is its index in the stream, and ``n_tokens`` is its length excluding padding.
    """
    prepare(spark)
    folder = folders.qualify_path(spark, folder)
    layout = read_layout(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for slots, token_ids in _read_shard(folder, layout, shard, first_slot):
                sequences = layout.order.inverse(slots)
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "sequence": sequences,
                        "record": token_ids.to_binary(),
                    }
                )

    shard_ids_df = spark.range(
        first_slot // layout.per_shard, layout.shards, 1, get_shuffle_partitions(spark)
    )
    return shard_ids_df.mapInArrow(
        read_partition, "slot bigint, sequence bigint, record binary"
    ).selectExpr(
        "slot",
        "sequence",
        f"slot div {layout.per_shard} AS shard",
        f"slot % {layout.per_shard} * {layout.stride} AS byte_offset",
        f"least({layout.length}, {layout.tokens} - sequence * {layout.length}) AS n_tokens",
        "record",
    )


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _encode_token_runs(
    documents: DataFrame, tokenizer: Tokenizer, token_type: str
) -> tuple[DataFrame, np.ndarray]:
    """Tokenize the documents and return materialized runs of token ids, plus each block's offset in the stream.

    A run's ``start`` is relative to its ``block``.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for columns, texts in iter_text_slices(batches, ENCODE_BATCH_BYTES):
            token_ids = tokenizer.encode(texts)
            stream = np.insert(
                token_ids.values, token_ids.offsets[1:], tokenizer.size
            ).astype(token_type)
            runs = RaggedArray(
                stream, np.append(np.arange(0, len(stream), _RUN_TOKENS), len(stream))
            )
            block = pa.repeat(columns["block"][0], len(runs))
            starts = offset + runs.offsets[:-1]
            yield pa.record_batch(
                {
                    "block": block,
                    "start": starts,
                    "size": runs.lengths,
                    "ids": runs.to_binary(),
                }
            )
            offset += len(stream)

    texts_df = documents.select(
        "doc_id",
        F.xxhash64(sanitize_text()).alias("tie"),
        sanitize_text().alias("text"),
    )
    sorted_df = texts_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    blocks_df = sorted_df.select(F.spark_partition_id().alias("block"), "text")
    encoded_df = blocks_df.mapInArrow(
        encode_partition, "block int, start bigint, size bigint, ids binary"
    )
    runs_df = materialize(encoded_df, compression="zstd")
    block_sizes = dict(runs_df.groupBy("block").sum("size").collect())
    return runs_df, lengths_to_offsets(
        [block_sizes.get(block, 0) for block in range(max(block_sizes, default=-1) + 1)]
    )


def _write_wave(
    runs_df: DataFrame,
    block_offsets: np.ndarray,
    layout: ShardLayout,
    shards: range,
    folder: str,
) -> None:
    """Write the given shards. Each task receives a sorted range of complete shards and streams it to files."""
    segments_df = runs_df.mapInArrow(
        partial(_split_runs_by_sequence, block_offsets, layout, shards),
        "shard bigint, position bigint, ids binary",
    )
    num_tasks = min(get_shuffle_partitions(runs_df.sparkSession), len(shards))
    partitioned_df = segments_df.repartitionById(
        num_tasks,
        F.expr(f"int((shard - {shards.start}) * {num_tasks} div {len(shards)})"),
    )
    written_df = partitioned_df.sortWithinPartitions("position").mapInArrow(
        partial(_write_shard_files, layout, folder), "shard bigint"
    )
    if written_df.count() != len(shards):
        raise RuntimeError(f"Some of the shards from {shards.start} on got no tokens.")


def _split_runs_by_sequence(
    block_offsets: np.ndarray,
    layout: ShardLayout,
    shards: range,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split runs at sequence boundaries and set each segment's ``position`` to its token offset in training order."""
    for batch in batches:
        run_starts = (
            block_offsets[batch["block"].to_numpy()] + batch["start"].to_numpy()
        )
        run_ends = run_starts + batch["size"].to_numpy()
        segment_counts = (
            (run_ends - 1) // layout.length - run_starts // layout.length + 1
        )
        sequences = concat_ranges(run_starts // layout.length, segment_counts)
        sequence_starts = sequences * layout.length
        segment_starts = np.maximum(
            sequence_starts, np.repeat(run_starts, segment_counts)
        )
        segment_ends = np.minimum(
            sequence_starts + layout.length, np.repeat(run_ends, segment_counts)
        )
        token_ids = RaggedArray(
            RaggedArray.of_bytes(batch["ids"]).values.view(layout.token_type),
            lengths_to_offsets(segment_ends - segment_starts),
        )
        slots = layout.order.forward(sequences)
        shard_ids = slots // layout.per_shard
        positions = slots * layout.length + segment_starts - sequence_starts
        segments = pa.record_batch(
            {"shard": shard_ids, "position": positions, "ids": token_ids.to_binary()}
        )
        yield segments.filter((shard_ids >= shards.start) & (shard_ids < shards.stop))


def _write_shard_files(
    layout: ShardLayout, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_shard_chunks() -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            data = RaggedArray.of_bytes(batch["ids"])
            chunk_starts = np.flatnonzero(run_start_mask(shard_ids))
            yield from zip(
                shard_ids[chunk_starts].tolist(),
                RaggedArray(
                    data.values, data.offsets[np.append(chunk_starts, len(shard_ids))]
                ),
            )

    file_system, root = _resolve_filesystem(folder)
    file_system.create_dir(root)
    for shard, chunks in groupby(iter_shard_chunks(), itemgetter(0)):
        temp_path = f"{root}/.{shard_name(shard)}.{uuid4().hex}"
        with file_system.open_output_stream(temp_path) as stream:
            bytes_written = sum(stream.write(data) for _, data in chunks)
        if bytes_written != len(layout.slots(shard)) * layout.stride:
            raise RuntimeError(
                f"Shard {shard} came out with {bytes_written} bytes, which does not fit its slots."
            )
        file_system.move(temp_path, f"{root}/{shard_name(shard)}")
        yield pa.record_batch({"shard": [shard]})


def _read_shard(
    folder: str, layout: ShardLayout, shard: int, first_slot: int
) -> Iterator[tuple[np.ndarray, RaggedArray]]:
    """Yield slots and their token ids in chunks of a few megabytes."""
    (file_system, root), slots, slots_per_read = (
        _resolve_filesystem(folder),
        layout.slots(shard),
        max(1, _READ_BYTES // layout.stride),
    )
    with file_system.open_input_file(f"{root}/{shard_name(shard)}") as file:
        for start in range(max(slots.start, first_slot), slots.stop, slots_per_read):
            count = min(slots_per_read, slots.stop - start)
            data = file.read_at(
                count * layout.stride, (start - slots.start) * layout.stride
            )
            token_ids = np.frombuffer(data, layout.token_type, count * layout.length)
            yield np.arange(start, start + count), RaggedArray(
                token_ids, np.arange(count + 1) * layout.length
            )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    uri = (
        quote(folder, safe="/:@")
        if urlsplit(folder).scheme
        else Path(folder).resolve().as_uri()
    )
    return FileSystem.from_uri(uri)
