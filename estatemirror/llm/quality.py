"""Document quality classification using regularised quadratic discriminant analysis (QDA).

Good and bad documents are each modelled as a Gaussian over transformed text features. Low-quality
text varies much more than prose, so the class covariances differ widely, which a quadratic decision
boundary can exploit. Each covariance is shrunk towards the pooled covariance and towards the
diagonal (Friedman, 1989), which keeps it invertible when a feature is constant within a class.

Fitting aggregates moments over all labelled rows and collects only those sums to the driver.
Scoring requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatemirror.llm.arrays import RaggedArray, run_start_mask
from estatemirror.llm.runtime import (
    make_arrow_udf,
    apply_text_kernel,
    prepare,
    with_struct_fields,
)
from estatemirror.llm.texts import (
    LETTER,
    NUMBER,
    OTHER,
    SPACE,
    Words,
    character_kinds,
    decode_code_points,
    lower_case,
)
from estatemirror.operators.joins import skew_safe_join

DEFAULT_MIN_SCORE = 0.3

# To stabilise variance, sizes are log-transformed and ratios use the arcsine square root transform.
SIZE_FEATURES = ("words", "word_length", "word_length_spread", "words_per_line")
RATIO_FEATURES = (
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "short_words",
    "distinct_words",
    "commonest_word",
    "echoed_words",
    "repeated_lines",
)
FEATURES = SIZE_FEATURES + RATIO_FEATURES

_CAPITAL, _PUNCTUATION = SPACE + 1, SPACE + 2
_PROSE_PUNCTUATION = ".,;:'\"()-¡¿«»–—‘’“”„…、。，"


@dataclass(frozen=True)
class _Gaussian:
    """Gaussian model of one class. ``whitening`` is the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density plus the log prior, up to a constant shared by all classes."""
        mahalanobis = np.square(
            np.einsum("nj,ij->ni", features - self.mean, self.whitening)
        ).sum(axis=1)
        return self.log_prior + np.log(np.diag(self.whitening)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Predicts the probability that a document is good. Text that is null or has no words scores 0."""

    bad: _Gaussian
    good: _Gaussian

    def score_text(self, text: Column | str) -> Column:
        return apply_text_kernel(
            lambda texts: self._probabilities(_compute_features(texts)), "double", text
        )

    def score_statistics(self, features: Column | str) -> Column:
        """Compute the same score as ``score_text`` from precomputed features, without rereading the text."""
        return make_arrow_udf(
            lambda vectors: self._probabilities(_lists_to_matrix(vectors)), "double"
        )(features)

    def _probabilities(self, features: np.ndarray) -> pa.Array:
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        has_words = features[:, FEATURES.index("words")] > 0
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)) * has_words)


def extract_features(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``statistics``, the vector of transformed ``FEATURES`` for its full text."""
    vectors = apply_text_kernel(
        lambda texts: _matrix_to_lists(_compute_features(texts)),
        "array<double>",
        "text",
    )
    return documents.select("doc_id", vectors.alias("statistics"))


def fit(
    features_df: DataFrame,
    labels_df: DataFrame,
    pooling: float = 0.02,
    ridge: float = 0.02,
) -> QualityModel:
    """Fit a model on the rows from ``extract_features`` that have a ``quality`` of 0 or 1 in ``labels_df``.

    Other labels and null IDs are ignored. Labels are deduplicated, but duplicate documents are counted
    each time. If either class has no examples, the classes cannot be distinguished and every text
    with words scores 0.5.

    Args:
        pooling: Weight of the pooled covariance in each class covariance.
        ridge: Weight of the overall variances added to the diagonal. Must be positive.
    """
    prepare(features_df.sparkSession)
    valid_labels_df = (
        labels_df.where(F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").cast("int"))
        .distinct()
    )
    training_df = skew_safe_join(
        features_df.select("doc_id", "statistics"), valid_labels_df, "doc_id", "inner"
    ).drop("doc_id")
    num_features = len(FEATURES)
    moments = _compute_moments(training_df)

    counts = moments[:, 0, 0]
    sums = moments[:, 0, 1:]
    products = moments[:, 1:, 1:]
    if not counts.all():
        return QualityModel(
            *[_Gaussian(np.zeros(num_features), np.eye(num_features), 0.0)] * 2
        )
    priors = counts / counts.sum()
    means = sums / counts[:, None]
    covariances = (
        products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    )
    pooled_cov = np.tensordot(priors, covariances, 1)
    variances = np.maximum(
        np.diag(pooled_cov) + priors.prod() * (means[1] - means[0]) ** 2, 1e-2
    )
    shrunk_covs = (1 - ridge) * (
        (1 - pooling) * covariances + pooling * pooled_cov
    ) + ridge * np.diag(variances)
    return QualityModel(
        *map(
            _Gaussian,
            means,
            np.linalg.inv(np.linalg.cholesky(shrunk_covs)),
            np.log(priors),
        )
    )


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` to every row, including duplicates, replacing any column with that name."""
    return with_struct_fields(
        documents, F.struct(model.score_text("text").alias("score"))
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float = DEFAULT_MIN_SCORE
) -> DataFrame:
    """Keep rows that score at least ``min_score``, preserving the input schema."""
    return documents.where(model.score_text("text") >= min_score)


def _compute_features(texts: RaggedArray) -> np.ndarray:
    code_points = decode_code_points(texts)
    character_groups = code_points.holding(
        _build_character_group_table().take(code_points.values)
    )
    group_counts = np.array(
        [np.bincount(row, minlength=_PUNCTUATION + 1) for row in character_groups]
    ).T
    words = Words.of(texts)
    word_hashes = words.hashes()
    line_hashes = Words.of(texts, b"\n").hashes()
    distinct_words, word_frequencies = word_hashes.tallied()
    is_consecutive_repeat = ~run_start_mask(word_hashes.values) & ~run_start_mask(
        word_hashes.owners()
    )

    n_words = np.maximum(word_hashes.lengths, 1)
    n_characters = np.maximum(code_points.lengths, 1)
    mean_word_length = word_hashes.holding(words.lengths).reduce() / n_words
    variance = (
        word_hashes.holding(words.lengths**2).reduce() / n_words - mean_word_length**2
    )
    raw_features = {
        "words": word_hashes.lengths,
        "word_length": mean_word_length,
        "word_length_spread": np.sqrt(np.maximum(variance, 0)),
        "words_per_line": word_hashes.lengths / np.maximum(line_hashes.lengths, 1),
        "capitals": group_counts[_CAPITAL]
        / np.maximum(group_counts[_CAPITAL] + group_counts[LETTER], 1),
        "digits": group_counts[NUMBER] / n_characters,
        "punctuation": group_counts[_PUNCTUATION] / n_characters,
        "symbols": group_counts[OTHER] / n_characters,
        "short_words": word_hashes.holding(words.lengths <= 3).reduce() / n_words,
        "distinct_words": distinct_words.lengths / n_words,
        "commonest_word": distinct_words.holding(word_frequencies).reduce(np.maximum)
        / n_words,
        "echoed_words": word_hashes.holding(is_consecutive_repeat).reduce() / n_words,
        "repeated_lines": (line_hashes.lengths - line_hashes.tallied()[0].lengths)
        / np.maximum(line_hashes.lengths, 1),
    }
    sizes, ratios = (
        np.column_stack([raw_features[name] for name in names])
        for names in (SIZE_FEATURES, RATIO_FEATURES)
    )
    return np.hstack([np.log1p(sizes), np.arcsin(np.sqrt(ratios))])


@cache
def _build_character_group_table() -> np.ndarray:
    groups = character_kinds().copy()
    groups[lower_case() != np.arange(len(groups))] = _CAPITAL
    groups[[ord(char) for char in _PROSE_PUNCTUATION]] = _PUNCTUATION
    return groups


def _compute_moments(training_df: DataFrame) -> np.ndarray:
    """Return one matrix per class containing the count, feature sums and sums of feature products.

    Uses native Spark aggregation. A Python UDF could run in the same task as feature extraction, and
    executors would then keep two Python workers per core, along with their memory, for all later jobs.
    """
    factors = [F.lit(1.0), *[F.col("statistics")[i] for i in range(len(FEATURES))]]
    exploded_df = training_df.select(
        "quality", "statistics", F.posexplode(F.array(*factors)).alias("row", "factor")
    )
    sums_df = exploded_df.groupBy("quality", "row").agg(
        *[F.sum(F.col("factor") * other) for other in factors]
    )
    moments = np.zeros((2, len(factors), len(factors)))
    for label, row_index, *totals in sums_df.collect():
        moments[label, row_index] = totals
    return moments


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * len(FEATURES)
    ).to_lists()


def _lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, len(FEATURES))
