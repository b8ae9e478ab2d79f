"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of a text or language. A text is assigned the
language with the smallest out-of-place distance: the sum, over the text's profile, of each n-gram's
rank difference from the language profile. A missing n-gram is penalised by the profile size.

N-grams are one to three characters long and are extracted from lowercased, space-padded words.
Frequency ties are broken by length (shortest first), then alphabetically. Training counts n-grams
over all labelled text, with partial aggregation before the shuffle. Prediction requires no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatemirror.errors import UsageError
from estatemirror.llm.arrays import (
    HashIndex,
    RaggedArray,
    concat_ranges,
    make_struct_array,
    sum_by_key,
)
from estatemirror.llm.runtime import (
    apply_text_kernel,
    prepare,
    iter_text_slices,
    sanitize_text,
    with_struct_fields,
)
from estatemirror.llm.texts import (
    SPACE_CODE_POINT,
    LETTER,
    character_kinds,
    decode_code_points,
    combining_mark_mask,
    lower_case,
)

UNDETERMINED = "und"
PROFILE_SIZE = 500
# Limits the size of the model collected to the driver and sent to executors.
MOST_LANGUAGES = 300
# Text in a script unseen during training scores about 0; prose in a trained language scores far higher.
DEFAULT_MIN_SCORE = 0.1
# An unseen language in a known script scores about half the 10th percentile of labelled texts of the same length.
TYPICAL_SCORE_RATIO = 0.6

_CHARACTER_BITS = 21
_TEXT_SEPARATOR = np.array([SPACE_CODE_POINT, SPACE_CODE_POINT], np.uint32)
_CHUNK_SIZE = 1 << 18
_USUAL_QUANTILE, _LEAST_EXAMPLES = 0.1, 20


class LanguageProfiles:
    """Ranked n-gram profiles for each trained language."""

    def __init__(self, ranked_ngrams: dict[str, list[int]], size: int):
        self.languages = sorted(ranked_ngrams)
        self.size = size
        self._profiles = RaggedArray.of_rows(
            [ranked_ngrams[language] for language in self.languages], np.uint64
        )
        vocabulary = np.unique(self._profiles.values)
        self._index = HashIndex(vocabulary)
        self._known = len(vocabulary)

    def guess(self, text: Column | str) -> Column:
        """Predict the language as a struct of ``lang_pred`` and ``score``.

        Scores range from 0 (no shared n-grams) to 1 (identical ranking). Ties are broken alphabetically.
        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        """
        return apply_text_kernel(
            self._nearest, "struct<lang_pred: string, score: double>", text
        )

    def _nearest(self, texts: RaggedArray) -> pa.StructArray:
        code_points = decode_code_points(texts)
        text_profiles = RaggedArray.of_rows(
            [_top_ngrams(text, self.size) for text in code_points], np.uint64
        )
        vocab_indices = self._index.find(text_profiles.values)
        text_ranks = concat_ranges(0, text_profiles.lengths)
        max_distances = text_profiles.lengths * self.size
        min_distances = max_distances + 1
        best_language_ids = np.zeros(len(texts), np.int64)
        for language_id, language_profile in enumerate(self._profiles, 1):
            language_ranks = np.full(self._known + 1, 2 * self.size)
            language_ranks[self._index.find(language_profile)] = np.arange(
                len(language_profile)
            )
            distances = text_profiles.holding(
                np.minimum(
                    np.abs(language_ranks[vocab_indices] - text_ranks), self.size
                )
            ).reduce()
            best_language_ids[distances < min_distances] = language_id
            min_distances = np.minimum(min_distances, distances)
        best_language_ids *= (
            code_points.holding(
                character_kinds().take(code_points.values) == LETTER
            ).reduce()
            > 0
        )
        scores = np.where(
            best_language_ids > 0, 1 - min_distances / np.maximum(max_distances, 1), 0.0
        )
        return make_struct_array(
            lang_pred=pa.array([UNDETERMINED, *self.languages]).take(best_language_ids),
            score=scores,
        )

    def _with_length(self, texts: RaggedArray) -> pa.StructArray:
        """Return each text's prediction and ``length`` bucket, the bit length of its letter count."""
        (languages, scores), code_points = self._nearest(
            texts
        ).flatten(), decode_code_points(texts)
        letter_counts = code_points.holding(
            character_kinds().take(code_points.values) == LETTER
        ).reduce()
        return make_struct_array(
            lang_pred=languages, score=scores, length=np.frexp(letter_counts)[1]
        )

    def _accepted(
        self, thresholds: dict[str, list[tuple[int, float]]], texts: RaggedArray
    ) -> pa.BooleanArray:
        languages, scores, lengths = map(np.asarray, self._with_length(texts).flatten())
        min_scores = np.zeros(len(texts))
        for language, points in thresholds.items():
            mask = languages == language
            min_scores[mask] = np.interp(lengths[mask], *zip(*points), left=0)
        return pa.array(scores >= np.maximum(min_scores, DEFAULT_MIN_SCORE))


def fit(documents: DataFrame, size: int = PROFILE_SIZE) -> LanguageProfiles:
    """Fit an n-gram profile for each ``lang`` value from all of its ``text``.

    Rows with a null language or text are ignored. Duplicate rows are counted each time.

    Raises:
        UsageError: If the profiles contain more than ``MOST_LANGUAGES * size`` n-grams in total.
    """
    prepare(documents.sparkSession)
    labelled_df = documents.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).where("lang IS NOT NULL")
    counts_df = labelled_df.mapInArrow(
        _count_ngrams_by_language, "lang string, gram bigint, times bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("times"), "gram")
    )
    # Spark applies the rank limit within each task before shuffling by language.
    ranked_df = (
        counts_df.groupBy("lang", "gram")
        .agg(F.sum("times").alias("times"))
        .select(rank.alias("rank"), "lang", "gram")
    )
    rows = (
        ranked_df.where(F.col("rank") <= size)
        .limit(MOST_LANGUAGES * size + 1)
        .collect()
    )
    if len(rows) > MOST_LANGUAGES * size:
        raise UsageError(f"The column lang has more than {MOST_LANGUAGES} values.")
    ranked_ngrams = defaultdict(list)
    for _, language, ngram in sorted(rows):
        ranked_ngrams[language].append(ngram)
    return LanguageProfiles(ranked_ngrams, size)


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` from ``LanguageProfiles.guess``, replacing any columns with those names."""
    return with_struct_fields(documents, profiles.guess("text"))


def filter_by_language_score(
    documents: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = DEFAULT_MIN_SCORE,
) -> DataFrame:
    """Keep rows that score at least ``min_score`` in a trained language, preserving the input schema.

    If the model has no languages to score against, only texts without letters are dropped.
    """
    if not profiles.languages:
        return documents.where(sanitize_text().rlike(r"\p{L}"))
    return documents.where(profiles.guess("text")["score"] >= min_score)


def fit_thresholds(
    documents: DataFrame, profiles: LanguageProfiles
) -> dict[str, list[tuple[int, float]]]:
    """Fit a minimum score per language and length bucket, using texts whose prediction matches ``lang``.

    Each text is scored both in full and as a prefix of 2 to 1024 characters, so long texts also provide
    short examples. Adjacent buckets with too few examples are merged and share their lowest threshold.
    """
    labelled_df = documents.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).where("lang IS NOT NULL")
    prefix = F.expr("nullif(left(text, shiftleft(2, pmod(hash(text), 10))), text)")
    examples_df = labelled_df.select(
        "lang", F.explode(F.array("text", prefix)).alias("text")
    )
    prediction = apply_text_kernel(
        profiles._with_length,
        "struct<lang_pred: string, score: double, length: int>",
        "text",
    )
    correct_df = with_struct_fields(examples_df, prediction).where("lang_pred = lang")
    # Rounding limits the number of distinct scores the exact percentile has to track.
    score_quantile = F.percentile(F.round("score", 3), _USUAL_QUANTILE)
    bucket_stats_df = correct_df.groupBy("lang", "length").agg(
        score_quantile, F.count("*")
    )
    thresholds = defaultdict(list)
    pending_buckets = defaultdict(list)
    for language, *bucket_stats in sorted(bucket_stats_df.collect()):
        pending_buckets[language].append(bucket_stats)
        lengths, scores, counts = zip(*pending_buckets[language])
        if sum(counts) >= _LEAST_EXAMPLES:
            thresholds[language] += [
                (length, TYPICAL_SCORE_RATIO * min(scores)) for length in lengths
            ]
            del pending_buckets[language]
    return dict(thresholds)


def filter_by_fitted_thresholds(
    documents: DataFrame, labelled_df: DataFrame
) -> DataFrame:
    """Keep documents written in the languages of ``labelled_df``.

    Unlike ``filter_by_language_score``, this also drops other languages that use the same scripts.
    A text must meet the threshold from ``fit_thresholds`` for its predicted language and length.
    If there are too few examples of that language, or of texts that short, only ``DEFAULT_MIN_SCORE`` applies.
    """
    profiles = fit(labelled_df)
    if not profiles.languages:
        return filter_by_language_score(documents, profiles)
    return documents.where(
        apply_text_kernel(
            partial(profiles._accepted, fit_thresholds(labelled_df, profiles)),
            "boolean",
            "text",
        )
    )


def _extract_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Encode the 1-, 2- and 3-gram at each position but the last two as integers, using 0 where there is none."""
    code_points = code_points.astype(np.uint64)
    in_word = code_points != SPACE_CODE_POINT
    bigrams = code_points[:-2] << _CHARACTER_BITS | code_points[1:-1]
    trigrams = bigrams << _CHARACTER_BITS | code_points[2:]
    first_in_word = in_word[:-2]
    second_in_word = in_word[1:-1]
    return np.concatenate(
        [
            code_points[:-2] * first_in_word,
            bigrams * (first_in_word | second_in_word),
            trigrams * second_in_word,
        ]
    )


def _count_distinct_ngrams(*texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in the code point arrays and their counts. Long input is processed in chunks."""
    code_points = _build_lowercase_table()[
        np.concatenate(
            [part for text in texts for part in (_TEXT_SEPARATOR, text)]
            + [_TEXT_SEPARATOR]
        )
    ]
    ngrams, counts = np.unique(
        _extract_ngrams(code_points[: _CHUNK_SIZE + 2]), return_counts=True
    )
    for start in range(_CHUNK_SIZE, len(code_points) - 2, _CHUNK_SIZE):
        chunk_ngrams, chunk_counts = np.unique(
            _extract_ngrams(code_points[start : start + _CHUNK_SIZE + 2]),
            return_counts=True,
        )
        ngrams, counts = sum_by_key(
            np.append(ngrams, chunk_ngrams), np.append(counts, chunk_counts)
        )
    return ngrams[1:], counts[1:]


def _top_ngrams(text: np.ndarray, size: int) -> np.ndarray:
    ngrams, counts = _count_distinct_ngrams(text)
    return ngrams[np.argsort(-counts, kind="stable")[:size]]


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for columns, texts in iter_text_slices(batches):
        texts_by_language = defaultdict(list)
        for language, text in zip(
            columns["lang"].to_pylist(), decode_code_points(texts)
        ):
            texts_by_language[language].append(text)
        for language, language_texts in texts_by_language.items():
            ngrams, counts = _count_distinct_ngrams(*language_texts)
            labels = pa.repeat(language, len(ngrams))
            yield pa.record_batch(
                {"lang": labels, "gram": ngrams.view(np.int64), "times": counts}
            )


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and combining marks and maps the rest to a space."""
    return np.where(
        (character_kinds() == LETTER) | combining_mark_mask(),
        lower_case(),
        np.uint32(SPACE_CODE_POINT),
    )
