import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from estatemirror.llm.fingerprints import (
    DEFAULT_CELLS,
    diff_texts,
    fingerprint,
    paragraph_digests,
    diff_fingerprints,
)
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
)


def split_paragraphs(text: str | None) -> list[bytes]:
    return [line.strip() for line in (text or "").encode().split(b"\n") if line.strip()]


@pytest.fixture(scope="module")
def compared(spark):
    rng, pairs = random.Random(7), [(LONG_TEXT, LONG_TEXT.replace(".", "!", 1))]
    for size in (0, 1, 2, 5, 20, 100, 600):
        for edits in (0, 1, 2, 3, 10, 50, 400):
            lines = [f"line {rng.randrange(size)}" for _ in range(size)]
            edited = lines[edits:] + [
                f" line {rng.randrange(1000)}\r" for _ in range(rng.randint(0, edits))
            ]
            pairs.append(("\n".join(lines), "\n\n".join(edited)))
    pairs += [
        (old_text, new_text)
        for _, old_text in EDGE_CASE_ROWS
        for new_text in (None, "One", old_text)
    ]
    versions_df = with_conflicting_columns(
        documents(spark, [(0, *pair) for pair in pairs], "new"), "likeness"
    )
    return versions_df.select(
        "text",
        "new",
        diff_texts("text", "new").alias("difference"),
        diff_fingerprints(fingerprint("text"), fingerprint("new")).alias("from_stored"),
        F.array(fingerprint("text"), fingerprint("new")).alias("fingerprint"),
        F.array(paragraph_digests("text"), paragraph_digests("new")).alias(
            "paragraph_digests"
        ),
    ).collect()


def test_diff_recovers_exactly_the_changed_paragraphs(compared):
    for row in compared:
        old = split_paragraphs(row.text)
        new = split_paragraphs(row.new)
        paragraph_by_digest = dict(
            zip(sum(row.paragraph_digests, []), old + new, strict=True)
        )
        old, new = Counter(old), Counter(new)
        assert (
            Counter(map(paragraph_by_digest.get, row.difference.removed)) == old - new
        )
        assert Counter(map(paragraph_by_digest.get, row.difference.added)) == new - old
        assert row.difference.likeness == (
            (old & new).total() / (old | new).total() if old or new else 1
        )


def test_cell_count_scales_with_diff_size_not_text_size(compared):
    assert compared[0].difference.cells == DEFAULT_CELLS
    assert max(row.difference.cells for row in compared) > 1000
    for _, removed, added, cells in (row.difference for row in compared):
        assert cells <= DEFAULT_CELLS + 12 * len(removed + added)


def test_fingerprint_diff_matches_text_diff_unless_retry_was_needed(compared):
    assert len({len(value) for row in compared for value in row.fingerprint}) == 1
    for row in compared:
        assert row.from_stored == (
            row.difference if row.difference.cells == DEFAULT_CELLS else None
        )
        assert (row.fingerprint[0] == row.fingerprint[1]) == (
            row.difference.likeness == 1
        )


def test_invalid_fingerprint_returns_null_diff(spark):
    df = documents(
        spark, [(1, "a", None), (2, "a", ""), (3, "a", "*"), (4, "a", "AAAA")], "stored"
    )
    assert (
        df.select(diff_fingerprints(fingerprint("text"), "stored")).collect()
        == [(None,)] * 4
    )
    assert (
        documents(spark, [])
        .select(fingerprint("text"), diff_texts("text", "text"))
        .collect()
        == []
    )
