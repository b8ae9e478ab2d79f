import re

import numpy as np
import pytest

from estatemirror.llm import quality
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
HIGH_QUALITY_TEXTS = [generate_text(seed, 30 + seed) for seed in range(60)]
# Synthetic low-quality samples: all caps, symbol-heavy text and a single repeated word.
LOW_QUALITY_TEXTS = [
    variant
    for text in HIGH_QUALITY_TEXTS[:10]
    for variant in (text.upper(), text.replace(" ", "### "), "buy " * len(text))
]


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        (i, int(i < len(HIGH_QUALITY_TEXTS)))
        for i in range(len(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS))
    ]
    features_df = quality.extract_features(
        documents(spark, list(enumerate(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS)))
    )
    return quality.fit(features_df, spark.createDataFrame(labels, LABEL_SCHEMA))


def test_extracts_expected_features_from_short_text(spark):
    values = (
        quality.extract_features(documents(spark, [(1, "Go go GO!\nyes, 42\nyes, 42")]))
        .first()
        .statistics
    )
    sizes, ratios = np.split(np.array(values), [len(quality.SIZE_FEATURES)])
    assert np.expm1(sizes) == pytest.approx(
        [7, 19 / 7, np.std([2, 2, 3, 4, 2, 4, 2]), 7 / 3]
    )
    assert np.sin(ratios) ** 2 == pytest.approx(
        [3 / 12, 4 / 25, 2 / 25, 1 / 25, 5 / 7, 4 / 7, 2 / 7, 1 / 7, 1 / 3]
    )


def test_scores_match_regularized_discriminant_analysis_reference(spark):
    rng = np.random.default_rng(8)
    num_features = len(quality.FEATURES)
    classes = [
        rng.normal(9, 1.3, (70, num_features)),
        rng.normal(9.2, 1, (130, num_features)),
    ]
    points, priors = np.vstack(classes), [0.35, 0.65]
    pooled_covariance = sum(
        prior * np.cov(rows.T, bias=True) for prior, rows in zip(priors, classes)
    )
    densities = []
    for prior, rows in zip(priors, classes):
        covariance = 0.9 * (
            0.7 * np.cov(rows.T, bias=True) + 0.3 * pooled_covariance
        ) + 0.1 * np.diag(points.var(axis=0))
        centered = points - rows.mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        densities.append(
            prior * np.exp(-distances / 2) / np.sqrt(np.linalg.det(covariance))
        )

    features_df = spark.createDataFrame(
        list(enumerate(points.tolist())), "doc_id bigint, statistics array<double>"
    )
    labels = [
        *[(i, int(i >= 70)) for i in range(200)],
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 0),
    ]
    fitted_model = quality.fit(
        features_df,
        with_conflicting_columns(
            spark.createDataFrame(labels, LABEL_SCHEMA), "statistics"
        ),
        0.3,
        0.1,
    )
    scores = [
        score
        for score, in features_df.select(
            fitted_model.score_statistics("statistics")
        ).collect()
    ]
    assert scores == pytest.approx(densities[1] / sum(densities))


def test_fit_uses_one_python_worker_per_task(spark, monkeypatch):
    features_df = quality.extract_features(
        documents(spark, [(0, LOW_QUALITY_TEXTS[0]), (1, HIGH_QUALITY_TEXTS[0])])
    )
    original_collect = type(features_df).collect
    plans = []

    def spy_collect(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(type(features_df), "collect", spy_collect)
    quality.fit(features_df, spark.createDataFrame([(0, 0), (1, 1)], LABEL_SCHEMA))
    assert [
        re.findall(r"\w+(?:EvalPython|InArrow|InPandas)", plan) for plan in plans
    ] == [["ArrowEvalPython"]]


def test_filter_keeps_only_high_quality_unseen_texts(spark, model):
    text = generate_text(99, 70)
    rows = [(1, text), (2, text.upper()), (3, "spam " * 70), (4, None), (5, " ")]
    df = with_conflicting_columns(documents(spark, rows), "score")
    assert quality.filter_by_quality(df, model).collect() == df.collect()[:1]


def test_edge_case_rows_score_between_0_and_1(spark, model):
    rows = quality.score(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "score"), model
    ).collect()
    assert [(row.doc_id, row.text) for row in rows] == EDGE_CASE_ROWS
    assert all(0 <= row.score <= bool((row.text or "").strip()) for row in rows)
    assert quality.score(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(903, 1)]])
def test_scores_are_neutral_when_a_class_is_missing(spark, labels):
    df = documents(spark, EDGE_CASE_ROWS[:5])
    neutral_model = quality.fit(
        quality.extract_features(df), spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert [
        row.score for row in quality.score(df, neutral_model).collect()
    ] == pytest.approx([0, 0, 0, 0.5, 0.5])
