import os
import random

import pytest

from estatemirror.llm.decontamination import (
    ContaminationRule,
    find_contamination,
    longest_matches,
    remove_contaminated,
)
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_same_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def generate_random_text(rng: random.Random, max_words: int) -> str:
    return "".join(
        rng.choice(["a ", "A, ", "b-", "é\n"]) for _ in range(rng.randint(0, max_words))
    )


def findings(text: str | None, items: list[tuple], rule: ContaminationRule) -> tuple:
    words = split_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, split_words(item, WORD_PATTERN)) for item_id, item in items
    ):
        size = min(len(item), rule.window)
        windows = {
            tuple(item[pos : pos + size]) for pos in range(len(item) - size + 1)
        } - {()}
        for pos in (
            pos
            for pos in range(len(words))
            if tuple(words[pos : pos + size]) in windows
        ):
            hit_positions.update(range(pos, pos + size))
            matched_ids.add(item_id)
    contaminated = bool(hit_positions) and 100 * len(
        hit_positions
    ) >= rule.percent * len(words)
    return (
        len(words),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
        contaminated,
    )


def assert_contamination_results(spark, rows, items, rule):
    df = with_conflicting_columns(documents(spark, rows), "findings", "n_hit")
    benchmark_df = documents(spark, items, key="item_id")
    result = find_contamination(df, benchmark_df, rule).collect()
    assert_same_rows([(row.doc_id, row.text) for row in result], rows)
    for row in result:
        hit_positions = [
            pos for start, end in row.hit_spans for pos in range(start, end)
        ]
        assert (row.n_words, hit_positions, row.item_ids, row.contaminated) == findings(
            row.text, items, rule
        )
        assert row.n_hit == len(hit_positions)
    clean_df = remove_contaminated(df, benchmark_df, rule)
    assert clean_df.columns == df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [(row.doc_id, row.text) for row in result if not row.contaminated],
    )


@pytest.mark.parametrize(
    ("block_characters", "blocks_per_pass"), [(100, 1), (50, 3), (10_000, 8)]
)
def test_contamination_matches_sliding_window_reference(
    spark, block_characters, blocks_per_pass
):
    rng = random.Random(4)
    items = [
        (rng.choice([None, 2, 9, 10, 11]), "a b " + generate_random_text(rng, 14))
        for _ in range(12)
    ]
    rows = [(i, generate_random_text(rng, 40)) for i in range(200)]
    assert_contamination_results(
        spark, rows, items, ContaminationRule(6, 40, block_characters, blocks_per_pass)
    )


def test_single_pass_does_not_materialize_corpus(spark):
    items = [(i, generate_text(i, 20)) for i in range(8)]
    corpus_df = documents(spark, items)
    benchmark_df = documents(spark, items, key="item_id")
    result_df = find_contamination(
        corpus_df, benchmark_df, ContaminationRule(block_characters=1)
    )
    assert result_df.inputFiles() == []
    assert_same_rows(result_df.select("doc_id", "n_hit"), [(i, 20) for i, _ in items])


def test_large_benchmark_runs_in_one_pass_without_collecting_to_driver(
    spark, monkeypatch
):
    items = [(i, generate_text(i, 20)) for i in range(30)]
    corpus_df = documents(spark, items)
    benchmark_df = documents(spark, items, key="item_id")
    with monkeypatch.context() as patch:
        for name in ("toLocalIterator", "collect", "toArrow", "toPandas"):
            patch.setattr(
                type(benchmark_df), name, lambda *_: pytest.fail("Rows were collected.")
            )
        result_df = find_contamination(
            corpus_df, benchmark_df, ContaminationRule(block_characters=1)
        )
    assert result_df.inputFiles() == []
    assert sorted(result_df.select("doc_id", "n_hit", "item_ids").collect()) == [
        (n, 20, [str(n)]) for n, _ in items
    ]


def test_handles_edge_case_rows_and_benchmark_items(spark):
    items = [
        (1, None),
        (2, "?!"),
        (3, "SAME row"),
        (3, "SAME row"),
        (None, "no id"),
        (4, LONG_TEXT[5000:5400]),
    ]
    assert_contamination_results(spark, EDGE_CASE_ROWS, items, ContaminationRule())


def test_default_threshold_is_five_percent_inclusive(spark):
    item = generate_text(1, 13)
    rows = [
        (1, f"{item} {generate_text(2, 247)}"),
        (2, f"{item} {generate_text(2, 248)}"),
        (3, item.partition(" ")[2]),
    ]
    clean_df = remove_contaminated(
        documents(spark, rows), documents(spark, [(1, item)], key="item_id")
    )
    assert [row.doc_id for row in clean_df.collect()] == [2, 3]


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), ([(1, "a"), (2, None)], [])]
)
def test_empty_tables(spark, rows, items):
    assert_contamination_results(spark, rows, items, ContaminationRule())
    assert (
        longest_matches(
            documents(spark, rows), documents(spark, items, key="item_id")
        ).collect()
        == []
    )


def test_handles_single_word_repeated_in_corpus_and_benchmark(spark):
    text = "again " * 30_000
    result = find_contamination(
        documents(spark, [(1, text)]), documents(spark, [(7, text)], key="item_id")
    ).first()
    assert (result.n_hit, result.hit_spans, result.item_ids) == (
        30_000,
        [(0, 30_000)],
        ["7"],
    )


def test_returns_longest_match_and_first_occurrence_per_suffix(spark):
    rng = random.Random(5)
    items, rows = (
        [(-i, generate_random_text(rng, 25)) for i in range(count)] for count in (8, 40)
    )
    words_by_doc = {doc_id: split_words(text, WORD_PATTERN) for doc_id, text in rows}
    suffixes = [
        (doc_id, pos, words[pos:])
        for doc_id, words in words_by_doc.items()
        for pos in range(len(words))
    ]
    expected = []
    for item_id, item in (
        (item_id, split_words(text, WORD_PATTERN)) for item_id, text in items
    ):
        for start in range(len(item)):
            matches = (
                (-len(os.path.commonprefix([item[start:], suffix])), *location)
                for *location, suffix in suffixes
            )
            negated_length, *location = min(matches)
            expected.append((str(item_id), start, -negated_length, *location))
    rule = ContaminationRule(window=3, block_characters=60, blocks_per_pass=2)
    assert_same_rows(
        longest_matches(
            documents(spark, rows), documents(spark, items, key="item_id"), rule
        ),
        expected,
    )
