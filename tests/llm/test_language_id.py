from collections import Counter

import pytest
import regex

from estatemirror.errors import UsageError
from estatemirror.llm import language_id
from tests.llm.samples import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support.compare import assert_same_rows

TRAINING_ROWS = [
    (
        1,
        "The house stands at the end of the street, and the owner lives there with the children.",
        "en",
    ),
    (
        2,
        "Das Haus steht am Ende der Straße, und der Eigentümer wohnt dort mit den Kindern.",
        "de",
    ),
    (
        2,
        "Das Haus steht am Ende der Straße, und der Eigentümer wohnt dort mit den Kindern.",
        "de",
    ),
    (3, "Дом стоит в конце улицы, и хозяин живёт там с детьми.", "ru"),
    (4, "Дом стоит в конце улицы, и хозяин живёт там с детьми.", "ru-twin"),
    (5, "Not labelled at all", None),
    (6, None, "fr"),
    (None, "123", "xx"),
]


def build_ngram_profile(text: str, size: int) -> list[str]:
    words = Counter(
        regex.findall(
            r"[\p{L}\p{M}]+", "".join(character.lower()[0] for character in text)
        )
    )
    counts = Counter()
    for padded, frequency in (
        (f" {word} ", frequency) for word, frequency in words.items()
    ):
        for ngram in (
            padded[pos : pos + n]
            for n in (1, 2, 3)
            for pos in range(len(padded) - n + 1)
        ):
            counts[ngram] += frequency
    return sorted(
        counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )[:size]


def nearest(text: str | None, size: int) -> tuple[str, float]:
    text_profile = build_ngram_profile(text or "", size)
    distances = []
    for language in ("de", "en", "ru", "ru-twin"):
        lang_profile = build_ngram_profile(
            " ".join(text for _, text, label in TRAINING_ROWS if label == language),
            size,
        )
        distance = sum(
            abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else size
            for rank, ngram in enumerate(text_profile)
        )
        distances.append((distance, language))
    distance, language = min(distances)
    return (
        (language, 1 - distance / (size * len(text_profile)))
        if text_profile
        else ("und", 0.0)
    )


@pytest.mark.parametrize("size", [20, 500])
def test_predictions_match_out_of_place_distance_reference(spark, size):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "der Garten und das Dach"),
        (2, "THE OTHER HOUSE"),
        (3, "улицы и дом"),
        (4, "12 + 3 = 15 😀"),
    ]
    profiles = language_id.fit(
        with_conflicting_columns(
            documents(spark, TRAINING_ROWS, "lang"), "gram", "rank"
        ),
        size,
    )
    result_df = language_id.identify_languages(
        with_conflicting_columns(documents(spark, rows), "score", "lang_pred"), profiles
    )
    expected = [(doc_id, *nearest(text, size)) for doc_id, text in rows]
    assert_same_rows(result_df.select("doc_id", "lang_pred", "score"), expected)


def test_filter_drops_texts_without_letters_or_in_unknown_script(spark):
    rows = [
        (1, "the owner and the street"),
        (2, "der Eigentümer"),
        (3, "家は通りの端にあります"),
        (4, "42"),
        (5, None),
    ]
    df = with_conflicting_columns(documents(spark, rows), "score")
    filtered_df = language_id.filter_by_language_score(
        df, language_id.fit(documents(spark, TRAINING_ROWS, "lang"))
    )
    assert filtered_df.collect() == df.collect()[:2]

    empty_profiles = language_id.fit(documents(spark, [], "lang"))
    assert (
        language_id.filter_by_language_score(df, empty_profiles).collect()
        == df.collect()[:3]
    )
    assert (
        language_id.identify_languages(df, empty_profiles)
        .select("lang_pred", "score")
        .collect()
        == [("und", 0)] * 5
    )


def test_fit_rejects_too_many_distinct_labels(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MOST_LANGUAGES", 2)
    with pytest.raises(UsageError):
        language_id.fit(documents(spark, TRAINING_ROWS, "lang"), size=5)
