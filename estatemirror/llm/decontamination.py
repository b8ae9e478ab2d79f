"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards of a few megabytes and builds a word-level suffix array
per shard. Every suffix of every benchmark item is binary-searched in every shard, which gives its
longest exact match and the range of its occurrences. The corpus is not shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A *window*
is an n-gram of ``window`` consecutive words from an item, or the whole item if it is shorter. A
document word is a *hit* if it falls within an occurrence of a window.

Spark tokenizes the benchmark, splits it into blocks of bounded size and writes them to shared storage.
Each task streams the blocks against its suffix arrays, so a benchmark of any size needs only one pass
over the corpus. Items with null text or no words match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatemirror.errors import UsageError
from estatemirror.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    make_struct_array,
)
from estatemirror.llm.runtime import (
    apply_text_kernel,
    prepare,
    read_stored_batches,
    iter_text_slices,
    sanitize_text,
    with_struct_fields,
)
from estatemirror.llm.suffix_array import SuffixIndex
from estatemirror.llm.texts import ASCII_NOT_ALPHANUMERIC, Words
from estatemirror.storage.scratch import materialize

SHARD_BYTES = 6 << 20

_BLOCK_SCHEMA = (
    "size bigint, items array<struct<item_id: string, words: array<binary>>>"
)
# Readers load a whole row group into memory, so have the writer check the row group size after every block.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
}
_CONTAMINATION_TYPE = (
    "struct<n_words: bigint, n_hit: bigint, contaminated: boolean,"
    " hit_spans: array<struct<start: int, end: int>>, item_ids: array<string>>"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Criteria for flagging a document as contaminated.

    Attributes:
        window: Number of consecutive item words required for a match.
        percent: Minimum percentage of a document's words that must be hits. At least one hit is required.
        block_characters: Amount of benchmark text a task searches at a time. Does not affect results.
        blocks_per_pass: Number of stored blocks a task fetches per read. Does not affect results.
    """

    window: int = 13
    percent: int = 5
    block_characters: int = 4 << 20
    blocks_per_pass: int = 8

    def __post_init__(self):
        if min(self.window, self.blocks_per_pass) < 1:
            raise UsageError(
                "A window has at least one word, and a pass at least one block."
            )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Annotate every row, including duplicates, with the overlap between its ``text`` and ``benchmark`` (item_id, text).

    Adds or overwrites ``n_words``, ``n_hit``, ``contaminated``, ``hit_spans`` (zero-based, end-exclusive
    ranges of hit words) and ``item_ids`` (sorted, deduplicated strings). Items with a null ID still
    produce hits but are omitted from ``item_ids``. Null text is treated as having no words.
    """
    return with_struct_fields(documents, _contamination_column(benchmark, rule))


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Filter out contaminated rows, leaving the columns unchanged. Rows with null or empty text are kept."""
    return documents.where(~_contamination_column(benchmark, rule)["contaminated"])


def longest_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Find the longest exact match in the corpus for each item suffix whose first word occurs there.

    Returns ``item_id`` (as a string), ``item_word`` (the suffix's start position), ``n_words``, and the
    match location: ``doc_id`` and ``doc_word``. Ties are broken by lowest ``doc_id`` (nulls last), then
    earliest position. Items with the same ID are aggregated together.
    """
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    schema = f"item_id string, item_word bigint, n_words bigint, doc_id {texts.dtypes[0][1]}, doc_word bigint"
    best_match = F.expr(
        "min_by(struct(n_words, doc_id, doc_word), struct(-n_words, isnull(doc_id), doc_id, doc_word))"
    )
    matches_df = texts.mapInArrow(
        partial(_find_longest_matches, _write_benchmark_blocks(benchmark, rule), rule),
        schema,
    )
    return (
        matches_df.groupBy("item_id", "item_word")
        .agg(best_match.alias("best"))
        .select("item_id", "item_word", "best.*")
    )


class _BenchmarkBlock:
    """A block of tokenized benchmark items."""

    def __init__(self, parts: list[pa.StructArray]):
        self.ids = pa.chunked_array(
            [part.field("item_id") for part in parts], pa.string()
        ).combine_chunks()
        words = pa.chunked_array(
            [part.field("words") for part in parts], pa.list_(pa.binary())
        ).combine_chunks()
        self.spellings = words.flatten()
        self.lengths = np.asarray(words.value_lengths(), np.int64)


class _DocumentShard:
    """An indexed shard of documents, with the longest match for each item suffix in a benchmark block."""

    def __init__(
        self,
        texts: RaggedArray,
        items: _BenchmarkBlock,
        rule: ContaminationRule,
        suffix_array: np.ndarray | None,
    ):
        words = Words.of(texts, ASCII_NOT_ALPHANUMERIC)
        self.n_words = np.diff(words.offsets)
        encoded = pa.concat_arrays(
            [words.spellings(), items.spellings]
        ).dictionary_encode()
        lengths = np.concatenate([self.n_words, items.lengths])
        sentinels = len(encoded.dictionary) + np.arange(len(lengths))
        symbols = np.insert(encoded.indices.to_numpy(), np.cumsum(lengths), sentinels)
        offsets = lengths_to_offsets(lengths + 1)
        self.document_offsets = offsets[: len(texts) + 1]
        self.index = SuffixIndex(
            symbols, self.document_offsets[-1], rule.window, suffix_array
        )

        self.suffix_items = np.repeat(np.arange(len(items.lengths)), items.lengths)
        self.suffix_words = concat_ranges(0, items.lengths)
        self._suffixes = offsets[len(texts) + self.suffix_items] + self.suffix_words
        self.longest = self.index.longest_matches(
            self._suffixes, items.lengths[self.suffix_items] - self.suffix_words
        )

    def occurrences(
        self, suffixes: np.ndarray, lengths: np.ndarray
    ) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
        """Return the positions and length of each distinct prefix, and the prefix index for each suffix."""
        match_ranges = np.stack(
            [*self.index.occurrences(self._suffixes[suffixes], lengths), lengths]
        )
        (low, high, lengths), prefix_indices = np.unique(
            match_ranges, axis=1, return_inverse=True
        )
        return (
            RaggedArray(
                self.index.order[concat_ranges(low, high - low)],
                lengths_to_offsets(high - low),
            ),
            lengths,
            prefix_indices,
        )

    def first_occurrences(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the earliest position of each suffix's longest match."""
        bounds = zip(
            *self.index.occurrences(self._suffixes[suffixes], self.longest[suffixes])
        )
        return np.array(
            [self.index.order[low:high].min() for low, high in bounds], np.int64
        )

    def documents_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.document_offsets, positions, "right") - 1


def _search_blocks(
    texts: RaggedArray, files: Sequence[str], rule: ContaminationRule
) -> Iterator[tuple[_BenchmarkBlock, _DocumentShard]]:
    """Search ``texts`` for each benchmark block. Document words get their IDs first, so the suffix array can be reused."""
    suffix_array = None
    for items in _read_benchmark_blocks(files, rule):
        shard = _DocumentShard(texts, items, rule, suffix_array)
        suffix_array = shard.index.order
        yield items, shard


def _write_benchmark_blocks(benchmark: DataFrame, rule: ContaminationRule) -> list[str]:
    """Tokenize the benchmark, write it out in blocks and return the file paths."""
    prepare(benchmark.sparkSession)
    items_df = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), sanitize_text().alias("text")
    )
    blocks_df = items_df.mapInArrow(partial(_tokenize_items, rule), _BLOCK_SCHEMA)
    return materialize(blocks_df, **_SMALL_ROW_GROUP_OPTIONS).inputFiles()


def _tokenize_items(
    rule: ContaminationRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for columns, texts in iter_text_slices(batches, rule.block_characters):
        words = Words.of(texts, ASCII_NOT_ALPHANUMERIC)
        word_lists = RaggedArray(words.starts, words.offsets).to_lists(
            words.spellings()
        )
        items = pa.ListArray.from_arrays(
            [0, len(texts)],
            make_struct_array(item_id=columns["item_id"], words=word_lists),
        )
        yield pa.record_batch(
            {"size": [len(texts.values) + len(texts)], "items": items}
        )


def _read_benchmark_blocks(
    files: Sequence[str], rule: ContaminationRule
) -> Iterator[_BenchmarkBlock]:
    """Yield at least one block, coalescing small ones. A block exceeds the size limit only if a single item does."""
    parts, buffered_size = [], 0
    for batch in read_stored_batches(files, rule.blocks_per_pass):
        for size, items in zip(batch["size"].to_pylist(), batch["items"]):
            if parts and buffered_size + size > rule.block_characters:
                yield _BenchmarkBlock(parts)
                parts, buffered_size = [], 0
            parts.append(items.values)
            buffered_size += size
    yield _BenchmarkBlock(parts)


def _contamination_column(benchmark: DataFrame, rule: ContaminationRule) -> Column:
    """Build a struct column of contamination results for ``text``, merged across all benchmark blocks."""
    return apply_text_kernel(
        partial(_search_shard, _write_benchmark_blocks(benchmark, rule), rule),
        _CONTAMINATION_TYPE,
        "text",
        size=SHARD_BYTES,
    )


def _search_shard(
    files: Sequence[str], rule: ContaminationRule, texts: RaggedArray
) -> pa.StructArray:
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    results = make_struct_array(
        hit_spans=pa.nulls(len(texts), spans_type),
        item_ids=pa.nulls(len(texts), pa.list_(pa.string())),
    )
    for items, shard in _search_blocks(texts, files, rule):
        results = _merge_block_matches(shard, items, rule, results)
    return results


def _merge_block_matches(
    shard: _DocumentShard,
    items: _BenchmarkBlock,
    rule: ContaminationRule,
    prev_results: pa.StructArray,
) -> pa.StructArray:
    window_lengths = np.minimum(items.lengths, rule.window)[shard.suffix_items]
    matched_suffixes = np.flatnonzero(shard.longest >= window_lengths)
    positions, lengths, window_indices = shard.occurrences(
        matched_suffixes, window_lengths[matched_suffixes]
    )

    starts, ends = _merge_hit_spans(
        shard, positions, lengths, pc.struct_field(prev_results, "hit_spans")
    )
    n_hit = starts.holding(ends - starts.values).reduce()
    return make_struct_array(
        n_words=shard.n_words,
        n_hit=n_hit,
        contaminated=(n_hit > 0) & (100 * n_hit >= rule.percent * shard.n_words),
        hit_spans=starts.to_lists(make_struct_array(start=starts.values, end=ends)),
        item_ids=_collect_item_ids(
            shard,
            items,
            positions,
            window_indices,
            matched_suffixes,
            pc.struct_field(prev_results, "item_ids"),
        ),
    )


def _merge_hit_spans(
    shard: _DocumentShard,
    positions: RaggedArray,
    lengths: np.ndarray,
    prev_spans: pa.ListArray,
) -> tuple[RaggedArray, np.ndarray]:
    """Merge new occurrences with the previous spans. Return the span starts, grouped by document, and the span ends."""
    offsets = shard.document_offsets
    prev_starts, prev_ends = (
        RaggedArray.of_lists(prev_spans, bounds)
        for bounds in prev_spans.flatten().flatten()
    )
    base_offsets = offsets[prev_starts.owners()]
    all_starts = np.concatenate([positions.values, prev_starts.values + base_offsets])
    all_ends = np.concatenate(
        [
            positions.values + np.repeat(lengths, positions.lengths),
            prev_ends.values + base_offsets,
        ]
    )
    hit_mask = (
        np.cumsum(
            np.bincount(all_starts, minlength=offsets[-1])
            - np.bincount(all_ends, minlength=offsets[-1])
        )
        > 0
    )
    starts, ends = np.flatnonzero(np.diff(hit_mask, prepend=False)).reshape(-1, 2).T
    base_offsets = offsets[shard.documents_at(starts)]
    return (
        RaggedArray(starts - base_offsets, np.searchsorted(starts, offsets)),
        ends - base_offsets,
    )


def _collect_item_ids(
    shard: _DocumentShard,
    items: _BenchmarkBlock,
    positions: RaggedArray,
    window_indices: np.ndarray,
    suffixes: np.ndarray,
    prev_ids: pa.ListArray,
) -> pa.ListArray:
    window_indices, item_indices = np.unique(
        np.stack([window_indices, shard.suffix_items[suffixes]]), axis=1
    )
    matched_docs = (
        positions.holding(shard.documents_at(positions.values))
        .tallied()[0]
        .take(window_indices)
    )
    ids_by_doc = [set(ids or ()) for ids in prev_ids.to_pylist()]
    for item_id, doc_indices in zip(
        items.ids.take(item_indices).to_pylist(), matched_docs
    ):
        for doc_index in doc_indices.tolist():
            ids_by_doc[doc_index].add(item_id)
    return pa.array([sorted(ids - {None}) for ids in ids_by_doc], pa.list_(pa.string()))


def _find_longest_matches(
    files: Sequence[str], rule: ContaminationRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for columns, texts in iter_text_slices(
        (batch.sort_by("doc_id") for batch in batches), SHARD_BYTES
    ):
        for items, shard in _search_blocks(texts, files, rule):
            matched_suffixes = np.flatnonzero(shard.longest)
            first_positions = shard.first_occurrences(matched_suffixes)
            doc_indices = shard.documents_at(first_positions)
            yield pa.record_batch(
                {
                    "item_id": items.ids.take(shard.suffix_items[matched_suffixes]),
                    "item_word": shard.suffix_words[matched_suffixes],
                    "n_words": shard.longest[matched_suffixes],
                    "doc_id": columns["doc_id"].take(doc_indices),
                    "doc_word": first_positions - shard.document_offsets[doc_indices],
                }
            )
