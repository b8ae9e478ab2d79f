"""Integration tests for the jobs and the corpus pipeline, run on the sample tables."""

import hashlib
import os
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from estatemirror.llm import queries
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    tokenizers,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def corpus_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="module")
def corpus(corpus_dir) -> pd.DataFrame:
    texts, labels = (
        pd.read_parquet(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    rows = texts.merge(labels, how="left")
    checksums = rows.doc_id.map(lambda doc_id: zlib.crc32(b"%d" % doc_id))
    return rows.assign(
        ids=rows.text.map(tokenizers().library.encode_ordinary), checksum=checksums
    )


def run_reference_sql(name: str, data_dir: str, **tables: pd.DataFrame) -> pd.DataFrame:
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "pages"):
            conn.register(
                table,
                (
                    tables[table]
                    if table in tables
                    else pd.read_parquet(f"{data_dir}/{table}.parquet")
                ),
            )
        return conn.sql(queries.get_reference_sql()[name]).df()


def join_to_corpus(corpus: pd.DataFrame, result_df) -> pd.DataFrame:
    merged = result_df.toPandas().merge(corpus, on="doc_id", validate="one_to_one")
    assert len(merged) == len(corpus)
    return merged


@pytest.mark.parametrize("name", queries.get_reference_sql())
def test_job_matches_reference_sql(spark, corpus_dir, name):
    result_df = getattr(queries, name)(spark, corpus_dir)
    expected = run_reference_sql(name, corpus_dir)
    assert result_df.columns == list(expected.columns)
    assert_same_rows(result_df, expected.itertuples(index=False))


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, corpus_dir, corpus
):
    rows = join_to_corpus(corpus, queries.class_model_scores(spark, corpus_dir))
    assert (rows.held_out == (rows.checksum % 7 == 2)).all()
    assert set(rows.train_tokens) == {rows[~rows.held_out].n_known.sum()}
    held_out = rows[rows.held_out]
    assert (held_out.score > held_out.base_score).mean() > 0.95


def test_bpe_round_trip_digests_match_token_ids_and_text(spark, corpus_dir, corpus):
    for row in join_to_corpus(
        corpus, queries.bpe_round_trip(spark, corpus_dir)
    ).itertuples():
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (np.array(row.ids, "<u4"), row.text.encode())
        ]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [
            len(row.ids),
            *digests,
        ]


def test_training_order_covers_all_tokens(spark, corpus_dir, corpus):
    rows = queries.training_order(spark, corpus_dir).toPandas()
    assert sorted(rows.slot) == sorted(rows.sequence) == list(range(len(rows)))
    assert rows.n_tokens.sum() == corpus.ids.map(len).sum() + len(corpus)


def test_sentence_token_counts_sum_to_document_total(spark, corpus_dir, corpus):
    sentences_df = queries.sentence_token_counts(spark, corpus_dir)
    rows = join_to_corpus(
        corpus, sentences_df.groupBy("doc_id", "doc_tokens").sum("n_tokens")
    )
    assert (
        list(rows["sum(n_tokens)"]) == list(rows.doc_tokens) == list(rows.ids.map(len))
    )


def test_language_id_is_accurate_on_held_out_documents(spark, corpus_dir, corpus):
    rows = join_to_corpus(corpus, queries.document_languages(spark, corpus_dir))
    assert (rows.held_out == (rows.checksum % 5 == 0)).all()
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() > 0.98


def test_quality_classifier_is_accurate_on_held_out_documents(
    spark, corpus_dir, corpus
):
    rows = join_to_corpus(corpus, queries.document_quality(spark, corpus_dir))
    acceptance_rates = rows[rows.held_out].groupby("quality").predicted.mean()
    assert acceptance_rates[0] < 0.1 and acceptance_rates[1] > 0.95


def test_pipeline_keeps_only_clean_documents(spark, corpus_dir, corpus):
    result = (
        corpus_pipeline.run(spark, corpus_dir).toPandas().merge(corpus, on="doc_id")
    )
    assert list(result.token_ids.map(list)) == list(result.ids)
    assert (result.quality == 0).sum() <= 2

    def get_unique_uncontaminated_ids(rows: pd.DataFrame) -> set[int]:
        groups, hits = (
            run_reference_sql(name, corpus_dir, documents=rows[["doc_id", "text"]])
            for name in ("near_duplicate_groups", "benchmark_contamination")
        )
        return set(groups.component_id) - set(hits[hits.contaminated].doc_id)

    assert get_unique_uncontaminated_ids(result) == set(result.doc_id)
    clean_ids = get_unique_uncontaminated_ids(corpus) & set(
        corpus[corpus.quality == 1].doc_id
    )
    assert len(clean_ids & set(result.doc_id)) > 0.98 * len(clean_ids)


def test_language_stage_drops_unknown_languages_in_known_script(
    spark, corpus_dir, corpus
):
    # Synthetic passages: Finnish, Polish, Turkish, Indonesian and random letters.
    unknown_language_texts = [
        "Talo seisoo kadun päässä, ja omistaja asuu siellä lastensa kanssa. Kesällä he käyvät järvellä uimassa.",
        "Dom stoi na końcu ulicy, a właściciel mieszka w nim z dziećmi. Latem jeżdżą nad jezioro.",
        "Ev sokağın sonunda duruyor ve sahibi orada çocuklarıyla birlikte yaşıyor. Yazın göle yüzmeye gidiyorlar.",
        "Rumah itu berdiri di ujung jalan, dan pemiliknya tinggal di sana bersama anak-anaknya. Mereka suka berenang.",
        "jcnpmh tgvly hseasquwemfdp hi xkrqz wboj ufgnvt lpyd",
    ]
    known_language_texts = [
        "the owner and the street",
        "der Eigentümer",
        "Thank you",
        "La maison est au bout de la rue.",
    ]
    unlabeled_df = documents(
        spark,
        [
            (None, text, None)
            for text in (*unknown_language_texts, *known_language_texts)
        ],
        "lang",
    )
    df = (
        queries.read_table(spark, corpus_dir, "documents")
        .select(unlabeled_df.columns)
        .union(unlabeled_df)
    )
    filtered_rows = corpus_pipeline.keep_known_languages(
        spark, df, corpus_dir
    ).collect()
    assert sorted(row.text for row in filtered_rows if row.doc_id is None) == sorted(
        known_language_texts
    )
    assert {row.doc_id for row in filtered_rows} >= set(
        corpus[corpus.quality != 0].doc_id
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, sample_dir, name, stage
):
    rows = [(*row, [None, "en"][i % 2]) for i, row in enumerate(EDGE_CASE_ROWS)]
    df = with_conflicting_columns(
        documents(spark, rows, "lang"),
        "score",
        "quality",
        "findings",
        "document",
        "token_ids",
    )
    result_df = stage(spark, df, sample_dir)
    if name == "tokenization":
        assert result_df.count() == len(rows)
    else:
        assert result_df.columns == df.columns and set() < set(
            result_df.collect()
        ) <= set(df.collect())
    assert stage(spark, documents(spark, [], "lang"), sample_dir).collect() == []
