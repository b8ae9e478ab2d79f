import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from estatemirror.errors import UsageError
from estatemirror.llm import token_counts
from tests.llm.samples import (
    FRAGMENTS,
    EDGE_CASE_ROWS,
    documents,
    tokenizers,
    with_conflicting_columns,
)


def get_characters_per_token(text: str) -> list[list[int]]:
    """Return, for each token, the indices of the characters that its bytes overlap."""
    reference_tokenizer = tokenizers().library
    byte_to_char_index = [
        i for i, character in enumerate(text) for _ in character.encode()
    ]
    byte_offsets = accumulate(
        map(
            len,
            reference_tokenizer.decode_tokens_bytes(
                reference_tokenizer.encode_ordinary(text)
            ),
        ),
        initial=0,
    )
    return [
        sorted(set(byte_to_char_index[start:end]))
        for start, end in pairwise(byte_offsets)
    ]


@pytest.mark.parametrize("rule", ["first", "middle", "last"])
def test_span_counts_match_brute_force_reference(spark, rule):
    rng = random.Random(rule)
    fragments = [*FRAGMENTS, " international"]
    bounds = [None, *range(-2, 45)]
    rows = [
        (
            "".join(rng.choices(fragments, k=size % 15)),
            [rng.choices(bounds, k=2) for _ in range(6)],
        )
        for size in range(150)
    ]
    schema = "text string, spans array<struct<a: int, b: int>>"
    df = spark.createDataFrame([*rows, (None, [None]), ("x", None)], schema)
    counts_df = token_counts.count_by_span(df, tokenizers().own, F.col("spans"), rule)
    *result, null_text_row, null_spans_row = counts_df.collect()
    assert (null_text_row.sections, null_spans_row.sections) == ([(0, 0, 0, 0)], [])
    for row in result:
        tokens = get_characters_per_token(row.text)
        anchors = [
            token[{"first": 0, "middle": len(token) // 2, "last": -1}[rule]]
            for token in tokens
        ]
        assert row.n_tokens == len(tokens)
        for (start, end), section in zip(row.spans, row.sections, strict=True):
            span_indices = set(range(start or 0, len(row.text) if end is None else end))
            assert section.n_tokens == sum(anchor in span_indices for anchor in anchors)
            assert section.n_crossing == sum(
                0 < len(span_indices.intersection(token)) < len(token)
                for token in tokens
            )


def test_sentence_counts_sum_to_total_for_edge_case_rows(spark):
    tokenizer, reference_tokenizer = tokenizers()
    df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "n_tokens", "sections"
    )
    result = token_counts.count_by_section(df, tokenizer).collect()
    assert [(row.doc_id, row.text) for row in result] == EDGE_CASE_ROWS
    for row in result:
        assert row.n_tokens == len(reference_tokenizer.encode_ordinary(row.text or ""))
        assert row.n_tokens == sum(section.n_tokens for section in row.sections)
        assert "".join(
            row.text[section.start : section.end] for section in row.sections
        ) == (row.text or "")
    assert (
        token_counts.count_by_section(documents(spark, []), tokenizer).collect() == []
    )


@pytest.mark.parametrize(("rule", "expected"), [("first", [2, 1]), ("middle", [1, 2])])
def test_token_spanning_two_fields_is_assigned_by_rule(spark, rule, expected):
    df = spark.createDataFrame(
        [(1, "Hello", "wide world")], "id int, title string, text string"
    )
    counts_df = token_counts.count_by_field(
        df, tokenizers().own, ["id"], ["title", "text"], separator=" ", rule=rule
    )
    assert counts_df.collect() == [(1, "title", expected[0]), (1, "text", expected[1])]


def test_rejects_unknown_rule(spark):
    with pytest.raises(UsageError):
        token_counts.count_by_section(
            documents(spark, []), tokenizers().own, rule="nearest"
        )
