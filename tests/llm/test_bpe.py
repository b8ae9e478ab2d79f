import struct
import sys
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from estatemirror.errors import UsageError
from estatemirror.llm import bpe, queries
from tests.llm.samples import (
    FRAGMENTS,
    EDGE_CASE_ROWS,
    documents,
    build_tiktoken_encoding,
    make_ragged_array,
    tokenizers,
    with_conflicting_columns,
)


def assert_same_token_ids(
    tokenizer: bpe.Tokenizer, reference: tiktoken.Encoding, texts: list[str]
) -> None:
    ids = tokenizer.encode(make_ragged_array(*texts)).to_lists()
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("name", [bpe.DEFAULT_RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=20,
    )
)
def test_token_ids_match_tiktoken(name, texts):
    assert_same_token_ids(*tokenizers(name), texts)


def test_merges_match_tiktoken_across_piece_lengths():
    texts = [
        unit * count
        for unit in ("a", " ", "=", "ab", "日")
        for count in (*range(1, 70), 128, 129, 256, 257, 3000)
    ]
    assert_same_token_ids(*tokenizers(), [*texts, "<|endoftext|>"])


def test_unicode_splitting_matches_tiktoken():
    code_points = [
        code_point
        for code_point in range(0, sys.maxunicode, 7)
        if not 0xD800 <= code_point < 0xE000 and code_point < 0x34000
    ]
    assert_same_token_ids(
        *tokenizers(),
        [
            "".join(
                f"{chr(code_point)}'s {chr(code_point)}1" for code_point in code_points
            )
        ],
    )


def test_piece_in_vocabulary_encodes_as_one_token_without_merge_path():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256, b"cd": 300}
    assert_same_token_ids(
        bpe.Tokenizer(ranks), build_tiktoken_encoding(ranks), ["abc", "abcd", " abc"]
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(UsageError):
        bpe.Tokenizer({b"a": 0})


def test_invalid_token_ids_decode_to_null():
    token_ids = pa.array(
        [[64, 65], [], None, [64, None], [-1], [10**6]], pa.list_(pa.int32())
    )
    assert tokenizers().own.decode(token_ids).to_pylist() == [
        b"ab",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_edge_case_rows_round_trip(spark):
    tokenizer, reference = tokenizers()
    df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "TOKEN_IDS", "decoded"
    )
    result = bpe.decode(bpe.encode(df, tokenizer), tokenizer).collect()
    assert [(row.doc_id, row.text, row["with.dot"]) for row in result] == [
        (*row, "mine") for row in EDGE_CASE_ROWS
    ]
    assert all(
        row.token_ids == reference.encode_ordinary(row.text or "") for row in result
    )
    assert all(row.decoded == (row.text or "").encode() for row in result)
    assert bpe.encode(documents(spark, []), tokenizer).collect() == []


def get_python_output_types(df) -> list[list[str]]:
    """Return the output types of each ``ArrowEvalPython`` node in the physical plan."""

    def collect_output_types(node) -> list[list[str]]:
        output_types = [
            types
            for i in range(node.children().size())
            for types in collect_output_types(node.children().apply(i))
        ]
        if node.nodeName() == "ArrowEvalPython":
            result_attrs = node.resultAttrs()
            output_types.append(
                [
                    result_attrs.apply(i).dataType().simpleString()
                    for i in range(result_attrs.size())
                ]
            )
        return output_types

    return collect_output_types(df._jdf.queryExecution().sparkPlan())


def test_round_trip_uses_one_udf_returning_only_count_and_digests(spark, tmp_path):
    documents(spark, [(1, "One text")]).write.parquet(f"{tmp_path}/documents.parquet")
    output_types = get_python_output_types(queries.bpe_round_trip(spark, str(tmp_path)))
    assert output_types == [
        ["struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>"]
    ]


def test_token_ids_and_digests_are_computed_in_one_udf(spark):
    tokenizer, reference = tokenizers()
    result = queries.encode_with_digests(
        with_conflicting_columns(
            documents(spark, EDGE_CASE_ROWS), "N_TOKENS", "token_ids"
        ),
        tokenizer,
    )
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = reference.encode_ordinary(text or "")
        digests = [
            sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), (text or "").encode())
        ]
        expected.append((doc_id, len(ids), *digests, ids))
    assert result.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
    ]
    assert result.collect() == expected
    assert [len(types) for types in get_python_output_types(result)] == [1]


def test_invalid_utf8_is_read_as_replacement_character(spark):
    tokenizer = tokenizers().own
    # The bytes are intentionally invalid UTF-8.
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert (
        bpe.decode(bpe.encode(invalid_df, tokenizer), tokenizer)
        .select("decoded")
        .first()[0]
        == "a\ufffdb".encode()
    )
