import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from estatemirror.llm import class_lm
from estatemirror.llm.exchange import Clustering, compute_move_gains
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_same_rows

END = None
PARTS_OF_SPEECH = [
    [f"{part}{i}" for i in range(7)] for part in ("article", "noun", "verb")
]


def generate_sentences(seed: int, count: int) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    return [
        (doc_id, " ".join(map(rng.choice, PARTS_OF_SPEECH * rng.randint(1, 5))))
        for doc_id in range(count)
    ]


@pytest.fixture(scope="module")
def grammar_model(spark):
    return class_lm.fit(
        documents(spark, generate_sentences(1, 400)), classes=3, sweeps=3
    )


def test_move_gain_equals_change_in_log_likelihood():
    rng = np.random.default_rng(0)
    units = rng.integers(0, 9, 500)
    assignments = rng.integers(0, 4, 9)
    bigrams = np.zeros((9, 9))
    np.add.at(bigrams, (np.roll(units, 1), units), 1)

    def build_clustering(classes: np.ndarray) -> Clustering:
        return Clustering(classes, np.eye(4)[classes].T @ bigrams @ np.eye(4)[classes])

    initial = build_clustering(assignments)
    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    for unit in range(9):
        successor_counts, predecessor_counts = (
            np.bincount(assignments, counts, 4)
            for counts in (off_diagonal[unit], off_diagonal[:, unit])
        )
        log_likelihoods = [
            build_clustering(
                np.where(np.arange(9) == unit, target, assignments)
            ).log_likelihood
            for target in range(4)
        ]
        gains = compute_move_gains(
            initial.transitions,
            assignments[unit],
            successor_counts,
            predecessor_counts,
            bigrams[unit, unit],
        )
        assert gains == pytest.approx(
            np.array(log_likelihoods) - initial.log_likelihood
        )


def test_batched_move_gains_match_per_unit_gains():
    rng = np.random.default_rng(1)
    bigrams = rng.poisson(0.1, (30, 30))
    assignments = rng.integers(0, 5, 30)
    membership = np.eye(5)[assignments]
    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    transitions = membership.T @ bigrams @ membership
    batch_args = (
        assignments,
        off_diagonal @ membership,
        off_diagonal.T @ membership,
        bigrams.diagonal(),
    )
    per_unit_gains = np.array(
        [compute_move_gains(transitions, *unit_args) for unit_args in zip(*batch_args)]
    )
    assert compute_move_gains(transitions, *batch_args) == pytest.approx(per_unit_gains)


def test_scores_match_reference_computed_from_true_classes(spark, grammar_model):
    def get_class(token):
        return token and token[:-1]

    tokens = [
        token
        for _, text in generate_sentences(1, 400)
        for token in (*text.split(), END)
    ]
    word_counts = Counter(tokens)
    class_counts = Counter(map(get_class, tokens))
    bigram_counts = Counter(zip(map(get_class, [END, *tokens]), map(get_class, tokens)))

    def compute_probability(prev_token, token) -> float:
        prev_class = get_class(prev_token)
        token_class = get_class(token)
        num_successors = sum(first == prev_class for first, _ in bigram_counts)
        unigram_prob = (class_counts[token_class] + 1) / (
            len(tokens) + len(class_counts)
        )
        emission_prob = (
            (word_counts[token] - class_lm.DISCOUNT) / (class_counts[token_class] + 1)
            if token
            else 1
        )
        return (
            (bigram_counts[prev_class, token_class] + num_successors * unigram_prob)
            / (class_counts[prev_class] + num_successors)
            * emission_prob
        )

    held_out = [*generate_sentences(2, 30), (30, "verb1 noun2 article3"), (31, "")]
    expected = [
        sum(
            map(
                log10,
                map(compute_probability, [END, *text.split()], [*text.split(), END]),
            )
        )
        for _, text in held_out
    ]
    rows = sorted(grammar_model.score(documents(spark, held_out)).collect())
    assert [row.score for row in rows] == pytest.approx(expected)
    assert (
        all(row.score > row.base_score and row.perplexity < 9 for row in rows[:30])
        and rows[30].perplexity > 1000
    )


def test_counts_are_exact_and_scores_are_independent_of_head_vocabulary_size(spark):
    train_rows = [*generate_sentences(3, 50), *EDGE_CASE_ROWS]
    eval_rows = [*EDGE_CASE_ROWS, (1, "unseen w17 NOUN3 w17")]
    counts = Counter(
        token for _, text in train_rows for token in (*split_words(text), END)
    )
    expected = []
    for doc_id, text in eval_rows:
        token_counts = [counts[token] for token in (*split_words(text), END)]
        base_score = sum(
            log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                round(base_score, 3),
            )
        )

    dfs = [
        with_conflicting_columns(documents(spark, rows), "score", "row", "word")
        for rows in (train_rows, eval_rows)
    ]
    scores = []
    for head_words in (1000, 100_000):
        model = class_lm.fit(dfs[0], classes=4, sweeps=1, head_words=head_words)
        rows = model.score(dfs[1]).collect()
        assert (model.tokens, model.distinct) == (counts.total(), len(counts))
        assert_same_rows(
            [
                (row.doc_id, row.n_tokens, row.n_known, round(row.base_score, 3))
                for row in rows
            ],
            expected,
        )
        scores.append(sorted(row.score for row in rows))
    assert scores[0] == pytest.approx(scores[1]) and max(scores[0]) < 0


def test_many_words_sharing_a_suffix_are_classified_individually(spark):
    templates = ["the {}tion stands", "we {}tion it"]
    rows = [(doc_id, templates[doc_id % 2].format(doc_id)) for doc_id in range(70_000)]
    model = class_lm.fit(documents(spark, rows * 5), head_words=1000)
    swapped = [(doc_id, templates[1 - doc_id % 2].format(doc_id)) for doc_id, _ in rows]
    original_scores, swapped_scores = (
        model.score(documents(spark, texts)).toPandas().score
        for texts in (rows, swapped)
    )
    assert original_scores.min() > swapped_scores.max()


def test_model_trained_on_empty_corpus_can_score(spark):
    model = class_lm.fit(documents(spark, []), sweeps=1)
    row = model.score(documents(spark, [(1, "two words")])).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -10 < row.score < 0
    assert model.score(documents(spark, [])).collect() == []
