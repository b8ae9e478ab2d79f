"""Jobs that run each text operator on a data directory with the project's standard parameters.

The directory contains ``documents`` (doc_id, text, lang, ...), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url), each stored as ``<name>.parquet``. Jobs return results for
every input row. Large outputs are replaced by their SHA-256 digests so that runs can be compared.
"""

from __future__ import annotations

import hashlib
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemirror.llm import (
    bpe,
    class_lm,
    decontamination,
    language_id,
    near_duplicates,
    quality,
    token_counts,
    training_shards,
    url_filter,
)
from estatemirror.llm.arrays import RaggedArray, make_struct_array
from estatemirror.llm.runtime import make_arrow_udf
from estatemirror.operators.frames import repartition_small_scan
from estatemirror.storage.scratch import materialize, new_scratch_path

# Default URL rules, as (host, path, verdict).
URL_RULES = (
    ("com", "/", url_filter.ALLOW),
    ("example.com", "/en/", url_filter.BLOCK),
    ("www.example.com", "/en/", url_filter.ALLOW),
    ("net", "/es/", url_filter.BLOCK),
    ("net", "/fr/", url_filter.BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, repartitioning ``documents`` if it has too few files to use all cores."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return repartition_small_scan(df) if name == "documents" else df


def get_reference_sql() -> dict[str, str]:
    """Return equivalent DuckDB SQL for some of the jobs, written against views named after the tables."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*.sql"))
    }


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct five-word shingle count and its duplicate group at 0.8 Jaccard similarity."""
    return near_duplicates.find_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark's 13-word n-grams, and which items it matches."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based bigram model. One seventh is ``held_out`` from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = class_lm.fit(documents.where(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded bytes."""
    documents = read_table(spark, data_dir, "documents")
    return encode_with_digests(documents, bpe.load_tokenizer(rank_file), keep_ids=False)


def encode_with_digests(
    documents: DataFrame, tokenizer: bpe.Tokenizer, *, keep_ids: bool = True
) -> DataFrame:
    """Tokenize each row and hash both its token IDs (as little-endian 32-bit integers) and the decoded bytes.

    Encoding, decoding and hashing run in a single Python worker. The decoded bytes never leave the
    worker, and the token IDs are returned only if ``keep_ids`` is set.
    """
    field_types = {
        "n_tokens": "bigint",
        "ids_sha256": "string",
        "decoded_sha256": "string",
    }
    if keep_ids:
        field_types["token_ids"] = "array<int>"

    def summarize_tokens(token_ids: pa.ListArray) -> pa.StructArray:
        columns = (
            token_ids.value_lengths(),
            _hash_token_ids(token_ids),
            _hash_bytes(tokenizer.decode(token_ids)),
            token_ids,
        )
        return make_struct_array(**dict(zip(field_types, columns)))

    summary_udf = make_arrow_udf(
        summarize_tokens,
        ", ".join(f"{name} {data_type}" for name, data_type in field_types.items()),
    )
    return bpe.encode(documents, tokenizer, summary_udf).select("doc_id", *field_types)


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: DataFrame | None = None
) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Pages that match no rule are allowed."""
    if rules is None:
        default_rules = F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES])
        rules = spark.range(0, 1, 1, 1).select(
            F.inline(default_rules).alias("host", "path", "verdict")
        )
    verdicts_df = url_filter.apply_url_rules(
        read_table(spark, data_dir, "pages"), rules
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def training_order(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: str = "epoch 0",
    rank_file: str | None = None,
) -> DataFrame:
    """Write all documents as shards of 2048-token sequences, then read them back and return one row per slot.

    Shards are written to ``output_dir``, which defaults to a new directory in the shared scratch space.
    """
    shard_dir = output_dir or new_scratch_path(spark, "shards")
    training_shards.write_shards(
        read_table(spark, data_dir, "documents"),
        bpe.load_tokenizer(rank_file),
        shard_dir,
        key,
    )
    return (
        training_shards.read_shards(spark, shard_dir)
        .withColumn("record_sha256", F.sha2("record", 256))
        .drop("record")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth is ``held_out`` from training to measure accuracy."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, of=5)
    )
    profiles = language_id.fit(documents.where("NOT held_out"))
    return language_id.identify_languages(documents, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def sentence_token_counts(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return per-sentence token counts, which sum to ``doc_tokens``. An empty document has one row with a null span."""
    counts_df = token_counts.count_by_section(
        read_table(spark, data_dir, "documents"), bpe.load_tokenizer(rank_file)
    )
    sentences_df = counts_df.select(
        "doc_id",
        "n_tokens",
        F.posexplode_outer("sections").alias("sentence_no", "sentence"),
    )
    return sentences_df.selectExpr(
        "doc_id",
        "sentence_no",
        "sentence.start AS start_char",
        "sentence.end AS end_char",
        "coalesce(sentence.n_tokens, 0) AS n_tokens",
        "coalesce(sentence.n_crossing, 0) AS n_crossing",
        "n_tokens AS doc_tokens",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels for one fifth of the documents are ``held_out`` from training."""
    features_df = materialize(
        quality.extract_features(read_table(spark, data_dir, "documents"))
    )
    held_out = _in_fold(0, of=5)
    model = quality.fit(
        features_df, read_table(spark, data_dir, "labels").where(~held_out)
    )
    score = model.score_statistics("statistics")
    scored_df = features_df.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= quality.DEFAULT_MIN_SCORE).cast("int")
    )


def _in_fold(fold: int, *, of: int) -> Column:
    """Test fold membership using the CRC32 of ``doc_id``, so splits are reproducible across runs and tools."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _hash_token_ids(token_ids: pa.ListArray) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(ids.astype("<u4")).hexdigest()
            for ids in RaggedArray.of_lists(token_ids)
        ]
    )


def _hash_bytes(column: pa.BinaryArray) -> pa.Array:
    return pa.array(
        [
            None if data is None else hashlib.sha256(data).hexdigest()
            for data in column.to_pylist()
        ]
    )
