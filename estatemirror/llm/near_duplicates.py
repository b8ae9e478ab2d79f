"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

A document's shingle set contains its distinct sequences of ``width`` consecutive words, after
lowercasing A-Z and splitting on ASCII whitespace. A shorter document has a single shingle of all
its words. Text that is null or has no words has an empty set and never matches. Shingles are
compared by their 64-bit hashes.

Two steps prune most documents before the join in ``set_join``, without losing any matches:

1. Identical shingle sets are deduplicated.
2. Sets with too many exclusive shingles (found in no other set) are dropped, as they cannot reach
   the similarity threshold. Checking part of the hash range is enough to prove this for most documents.

Every row is treated as a document, and ``doc_id`` is only a label. Repeated rows are therefore
duplicates of each other, and null IDs sort last. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatemirror.errors import UsageError
from estatemirror.llm import set_join
from estatemirror.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    make_struct_array,
)
from estatemirror.llm.runtime import (
    PACKED_BUCKET_SCHEMA,
    SLICE_BYTES,
    broadcast_if_small,
    frugal,
    apply_text_kernel,
    pack_buckets,
    iter_text_slices,
    unpack_records,
    unique_column_name,
    sanitize_text,
)
from estatemirror.llm.texts import Words
from estatemirror.operators.frames import get_shuffle_partitions
from estatemirror.operators.graph import connected_components
from estatemirror.operators.joins import skew_safe_join, join_parent
from estatemirror.storage.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    write_and_read_back,
)

# The two halves of a set's 128-bit digest. Only the first is used to identify the set that owns a shingle.
_DIGEST_COLUMNS = ["owner", "check"]
_SET_SUMMARY_TYPE = "struct<owner: bigint, check: bigint, size: bigint>"
# Shingle hashes are truncated to 32 bits within a bucket. A collision can only make one look shared, which is safe.
_SHINGLE_OWNER_DTYPE = np.dtype([("shingle", "<u4"), ("owner", "<i8")])
_MULTIPLE_OWNERS = 0
_RECORDS_PER_BUCKET = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine when two documents are near-duplicates.

    Attributes:
        width: Number of words per shingle.
        percent: Minimum Jaccard similarity of the shingle sets, as a percentage.
        boundary: See ``set_join.find_similar_pairs``.
    """

    width: int = 5
    percent: int = 80
    boundary: int | None = None

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise UsageError(
                "A shingle has at least one word, and a similarity lies between 1 and 100 percent."
            )


def find_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum ID in its connected component."""
    with frugal(documents.sparkSession):
        assignments_df = _assign_representatives(documents, config)
        return _materialize(
            assignments_df.selectExpr(
                "document.doc_id", "size AS n_shingles", "leader.doc_id AS component_id"
            )
        )


def find_duplicate_pairs(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to sets.

    Each set is represented by its minimum ``doc_id``. The first DataFrame holds pairs of representatives
    with ``a <= b``. The second holds ``doc_id`` and ``representative`` for every row. The number of pairs
    is quadratic in group size, so prefer ``find_duplicate_groups`` when only the groups are needed.
    """
    with frugal(documents.sparkSession):
        digests_df, sets_df, edges_df = _run_similarity_join(
            documents, config, spanning=False
        )
        pairs_df = join_parent(
            join_parent(edges_df, "a", sets_df, one="first.doc_id"),
            "b",
            sets_df,
            other="first.doc_id",
        )
        members_df = skew_safe_join(
            digests_df, sets_df.select(*_DIGEST_COLUMNS, "first"), _DIGEST_COLUMNS
        )
        return (
            _materialize(
                pairs_df.selectExpr("array_sort(array(one, other)) AS ids").selectExpr(
                    "ids[0] AS a", "ids[1] AS b"
                )
            ),
            _materialize(
                members_df.selectExpr(
                    "document.doc_id",
                    "coalesce(first, document).doc_id AS representative",
                )
            ),
        )


def deduplicate_documents(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each duplicate group, preserving the input schema.

    Rows without words are always kept. Ties are broken deterministically by a hash of the text, then
    by the other columns.
    """
    join_key = unique_column_name(documents, "document")
    with frugal(documents.sparkSession):
        by_document = (
            _assign_representatives(documents, config)
            .where("size > 0")
            .groupBy(F.col("document").alias(join_key))
        )
        key_stats_df = by_document.agg(
            F.expr("bool_and(document = leader) AS leads"), F.count("*").alias("times")
        )
        duplicate_keys_df = _materialize(key_stats_df.where("NOT leads OR times > 1"))

    def join_on_keys(keys_df: DataFrame, num_keys: int, how: str) -> DataFrame:
        return documents.join(
            broadcast_if_small(keys_df.select(join_key), num_keys),
            _document_key() == F.col(join_key),
            how,
        )

    retained_df = join_on_keys(duplicate_keys_df, duplicate_keys_df.count(), "anti")
    tied_keys_df = duplicate_keys_df.where("leads")
    if not (num_tied_keys := tied_keys_df.count()):
        return retained_df
    tied_rows_df = join_on_keys(tied_keys_df, num_tied_keys, "semi").select(
        _document_key().alias("document"), F.struct("*").alias("row")
    )
    deduplicated_df = tied_rows_df.groupBy("document").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return retained_df.union(deduplicated_df.select("row.*"))


def build_shingle_sets(texts: RaggedArray, width: int) -> RaggedArray:
    """Return the sorted, distinct shingle hashes of each text."""
    word_hashes = Words.of(texts).hashes()
    padded_offsets = lengths_to_offsets(word_hashes.lengths + width)
    padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_hashes.lengths)] = (
        word_hashes.values
    )
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for offset in range(width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += padded_hashes[offset : offset + len(window_hashes)]
    counts = np.maximum(word_hashes.lengths - width + 1, word_hashes.lengths > 0)
    return RaggedArray(
        mix64(window_hashes[concat_ranges(padded_offsets[:-1], counts)]),
        lengths_to_offsets(counts),
    ).tallied()[0]


def _document_key() -> Column:
    return F.struct(
        F.isnull("doc_id").alias("anonymous"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def _materialize(df: DataFrame) -> DataFrame:
    return write_and_read_back(df, new_scratch_path(df.sparkSession, "near-duplicates"))


def _assign_representatives(
    documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each row's ``document``, ``size`` and ``leader``, the minimum document key in its component."""
    digests_df, sets_df, edges_df = _run_similarity_join(
        documents, config, spanning=True
    )
    joined_df = sets_df.join(connected_components(edges_df), "id", "left")
    components_df = joined_df.withColumn("component", F.coalesce("component", "id"))
    representatives_df = components_df.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    set_assignments_df = skew_safe_join(
        components_df, representatives_df, "component"
    ).select(*_DIGEST_COLUMNS, "leader")
    return skew_safe_join(digests_df, set_assignments_df, _DIGEST_COLUMNS).withColumn(
        "leader", F.coalesce("leader", "document")
    )


def _run_similarity_join(
    documents: DataFrame, config: SimilarityConfig, spanning: bool
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's set digest, the sets that are duplicated or are join candidates, and the edges between set IDs."""
    set_summary = apply_text_kernel(
        partial(_summarize_shingle_sets, config.width), _SET_SUMMARY_TYPE, "text"
    )
    texts_df = documents.select(_document_key().alias("document"), "text")
    digests_df, metrics = materialize_with_metrics(
        texts_df.select("document", F.inline(F.array(set_summary))),
        shingles=F.sum("size"),
    )

    exclusive_counts_df = _estimate_exclusive_shingles(
        documents, config, metrics["shingles"] or 0
    )
    by_set = digests_df.where("size > 0").groupBy(*_DIGEST_COLUMNS, "size")
    distinct_sets_df = by_set.agg(
        F.min("document").alias("first"), F.count("*").alias("copies")
    )
    candidate_condition = (
        f"100 * (size - coalesce(private, 0)) >= {config.percent} * size"
    )
    flagged_df = distinct_sets_df.join(exclusive_counts_df, "owner", "left").withColumn(
        "may_link", F.expr(candidate_condition)
    )
    filtered_df = flagged_df.where("may_link OR copies > 1")
    indexed_df = filtered_df.select(
        F.monotonically_increasing_id().alias("id"),
        *_DIGEST_COLUMNS,
        "first",
        "may_link",
    )
    sets_df, metrics = materialize_with_metrics(
        indexed_df, candidates=F.count_if("may_link")
    )

    num_candidates = metrics["candidates"]
    candidate_keys_df = broadcast_if_small(
        sets_df.where("may_link").selectExpr("first AS document", "id"), num_candidates
    )
    tokens = apply_text_kernel(
        partial(_build_shingle_lists, config.width), "array<bigint>", "text"
    )
    candidates_df = (
        texts_df.join(candidate_keys_df, "document")
        .groupBy("id")
        .agg(F.first("text").alias("text"))
    )
    shingles_df = candidates_df.select("id", F.explode(F.array(tokens)).alias("tokens"))
    join_input_df = materialize(
        shingles_df.withColumn("size", F.size("tokens").cast("bigint"))
    )
    return (
        digests_df,
        sets_df,
        materialize(
            set_join.find_similar_pairs(
                join_input_df, num_candidates, config.percent, config.boundary, spanning
            )
        ),
    )


def _summarize_shingle_sets(width: int, texts: RaggedArray) -> pa.StructArray:
    shingle_sets = build_shingle_sets(texts, width)
    owners, checksums = _hash_shingle_sets(shingle_sets)
    return make_struct_array(owner=owners, check=checksums, size=shingle_sets.lengths)


def _hash_shingle_sets(shingle_sets: RaggedArray) -> np.ndarray:
    return (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64)
        .reshape(-1, 2)
        .T
    )


def _build_shingle_lists(width: int, texts: RaggedArray) -> pa.ListArray:
    shingle_sets = build_shingle_sets(texts, width)
    return shingle_sets.to_lists(shingle_sets.values.view(np.int64))


def _estimate_exclusive_shingles(
    documents: DataFrame, config: SimilarityConfig, num_shingles: int
) -> DataFrame:
    """Return, for each ``owner``, a lower bound on the number of its shingles that occur in no other set.

    Samples two thirds more of the hash range than is needed, on average, to prune a fully unique document.
    """
    sample_fraction = min(0.99, (100 - config.percent + 0.1) / 60)
    num_buckets = max(
        4 * get_shuffle_partitions(documents.sparkSession),
        int(num_shingles * sample_fraction) // _RECORDS_PER_BUCKET,
    )

    def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in iter_text_slices(batches, 6 * SLICE_BYTES):
            shingle_sets = build_shingle_sets(texts, config.width)
            sample = shingle_sets.where(
                shingle_sets.values < np.uint64(sample_fraction * 2**64)
            )
            hashes, owners = _resolve_shingle_owners(
                sample.values, _hash_shingle_sets(shingle_sets)[0, sample.owners()]
            )
            yield pack_buckets(
                (hashes >> 32) % num_buckets,
                np.rec.fromarrays([hashes, owners], _SHINGLE_OWNER_DTYPE),
            )

    samples_df = documents.select(sanitize_text().alias("text")).mapInArrow(
        sample_shingles, PACKED_BUCKET_SCHEMA
    )
    counts_df = samples_df.groupBy("bucket").applyInArrow(
        _count_exclusive_shingles, "owner bigint, private bigint"
    )
    return counts_df.groupBy("owner").agg(F.sum("private").alias("private"))


def _count_exclusive_shingles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shingles = np.empty(0, np.uint32)
    owners = np.empty(0, np.int64)
    for batch in batches:
        records = unpack_records(batch["parcel"], _SHINGLE_OWNER_DTYPE)
        shingles, owners = _resolve_shingle_owners(
            np.append(shingles, records["shingle"]), np.append(owners, records["owner"])
        )
    owners, counts = np.unique(owners[owners != _MULTIPLE_OWNERS], return_counts=True)
    yield pa.record_batch({"owner": owners, "private": counts})


def _resolve_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct shingle with its owner, or ``_MULTIPLE_OWNERS`` if it has more than one."""
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    run_starts = np.flatnonzero(run_start_mask(shingles))
    has_single_owner = np.minimum.reduceat(owners, run_starts) == np.maximum.reduceat(
        owners, run_starts
    )
    return shingles[run_starts], np.where(
        has_single_owner, owners[run_starts], _MULTIPLE_OWNERS
    )
