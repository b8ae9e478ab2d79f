"""The array routines that the operators run inside their tasks."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from estatemirror.llm.arrays import HashIndex, RaggedArray
from estatemirror.llm.feistel import FeistelPermutation
from estatemirror.llm.suffix_array import SuffixIndex, build_suffix_array
from estatemirror.llm.texts import Words, decode_code_points
from tests.llm.samples import make_ragged_array, split_words

no_deadline = settings(deadline=None)
TEXTS = st.lists(
    st.none() | st.text("aAbé日 \n\x00", max_size=30), min_size=1, max_size=6
)


@no_deadline
@given(TEXTS)
def test_words_are_split_per_text_and_hash_alike_only_if_equal(texts):
    words = Words.of(make_ragged_array(*texts))
    expected = [split_words(text) for text in texts]
    flat = [word.encode() for row in expected for word in row]
    assert words.spellings().to_pylist() == flat
    hashes = words.hashes()
    assert hashes.lengths.tolist() == [len(row) for row in expected]
    assert (
        len(set(zip(flat, hashes.values))) == len(set(flat)) == len(set(hashes.values))
    )


@no_deadline
@given(TEXTS, st.integers(1, 40))
def test_slices_of_a_sliced_column_keep_every_text_whole(texts, limit):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    rows = [
        row
        for _, part in RaggedArray.of_bytes(column).slices(limit)
        for row in decode_code_points(part)
    ]
    assert ["".join(map(chr, row)) for row in rows] == [text or "" for text in texts]


@no_deadline
@given(st.lists(st.lists(st.integers(0, 3), max_size=6), max_size=6))
def test_rows_are_tallied_apart(rows):
    distinct, counts = RaggedArray.of_rows(rows, np.int64).tallied()
    assert [dict(zip(*pair)) for pair in zip(distinct, distinct.holding(counts))] == [
        Counter(row) for row in rows
    ]


def test_a_hash_index_finds_its_keys_and_no_others():
    keys = (
        np.random.default_rng(0)
        .choice(1 << 62, 50_000, replace=False)
        .astype(np.uint64)
    )
    found = HashIndex(keys[:30_000]).find(np.append(keys, np.uint64(0)))
    assert found.tolist() == [*range(30_000), *[-1] * 20_001]


@no_deadline
@given(
    st.lists(st.integers(0, 1), max_size=60),
    st.lists(st.integers(0, 2), min_size=1, max_size=20),
)
def test_a_suffix_index_finds_longest_matches_and_their_places(text, probe):
    symbols = [*text, 3, *probe, 4]
    indexed = symbols[: len(text) + 1]
    assert build_suffix_array(np.array(indexed)).tolist() == sorted(
        range(len(indexed)), key=lambda at: indexed[at:]
    )

    def places(stretch):
        return [
            at
            for at in range(len(indexed))
            if indexed[at : at + len(stretch)] == stretch
        ]

    index = SuffixIndex(np.array(symbols), len(indexed), exact=2)
    starts = np.arange(len(probe))
    longest = index.longest_matches(starts + len(indexed), len(probe) - starts)
    for start, length, low, high in zip(
        starts, longest, *index.occurrences(starts + len(indexed), longest)
    ):
        assert length == max(
            size
            for size in range(len(probe) - start + 1)
            if places(probe[start : start + size])
        )
        assert sorted(index.order[low:high]) == places(probe[start : start + length])


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_a_feistel_network_permutes_any_range(size):
    order = FeistelPermutation(size, "a key")
    indices = np.arange(size)
    assert (
        sorted(order.forward(indices))
        == list(indices)
        == list(order.inverse(order.forward(indices)))
    )


def test_a_feistel_order_depends_on_its_key_and_not_on_the_index():
    indices = np.arange(20_000)
    one, other = (
        FeistelPermutation(len(indices), key).forward(indices) for key in "ab"
    )
    assert (
        np.abs(np.corrcoef([indices, one, other, np.roll(one, 1)]) - np.eye(4)).max()
        < 0.03
    )
    huge = FeistelPermutation(10**15, "a")
    assert list(huge.inverse(huge.forward(indices))) == list(indices)
