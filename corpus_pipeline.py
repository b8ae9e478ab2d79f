"""Pipeline that turns raw documents into token ids for training.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder contains ``documents``, ``labels`` and ``benchmark`` as ``<name>.parquet``. Each stage
consumes the full output of the previous one. The first four only filter rows and leave all columns unchanged.
Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from estatemirror.llm import bpe, decontamination, language_id, near_duplicates, quality
from estatemirror.llm.queries import encode_with_digests, read_table
from estatemirror.session import build_session
from estatemirror.storage.scratch import IterationCheckpointer


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier fitted on the labelled documents. Texts without words are always dropped."""
    model = quality.fit(
        quality.extract_features(docs), read_table(spark, sf_dir, "labels")
    )
    return quality.filter_by_quality(docs, model)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain no letters or match none of the languages that the documents are labelled with."""
    return language_id.filter_by_fitted_thresholds(docs, docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each cluster of exact and near duplicates. Texts without words are always kept."""
    return near_duplicates.deduplicate_documents(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Texts without words are always kept."""
    return decontamination.remove_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text. Null text yields no tokens."""
    return encode_with_digests(docs, bpe.load_tokenizer())


PIPELINE_STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is checkpointed to shared storage, replacing the previous one."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in PIPELINE_STAGES:
        docs, _ = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and tokenize documents."
    )
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
