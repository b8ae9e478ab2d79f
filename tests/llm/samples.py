"""Sample texts for the tests. All are synthetic, including the garbled ones."""

from __future__ import annotations

import base64
import os
import random
import re
from functools import cache
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemirror.llm import bpe
from estatemirror.llm.arrays import RaggedArray

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocab_size), k=num_words)
    )


# Longer than any slice passed to a kernel.
LONG_TEXT = ".\n".join(generate_text(seed, 400) for seed in range(1000))

# Null and duplicate IDs, duplicate rows, and null, empty, blank, unusual and long texts.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n "),
    (903, "One"),
    (904, "Twice the same row, word for word."),
    (904, "Twice the same row, word for word."),
    (905, "One id with a first text"),
    (905, "and with quite another one"),
    (None, "A text that has no id at all"),
    (None, None),
    (906, "ÄÖÜ ß İ 日本語 😀\u00a0x \x00 it's\r\n12,5%"),
    (907, LONG_TEXT),
]

# Text fragments that cover every branch of the tokenizer's split regex.
FRAGMENTS = [
    "'",
    "s",
    "t",
    "re",
    "ll",
    "S",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\u00a0",
    "the",
    "é",
    "日",
    "😀",
    "1",
    "½",
    "!",
]


def documents(
    spark: SparkSession, rows: list[tuple], *extra_columns: str, key: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame with an ID column, a text column and a string column for each of ``extra_columns``."""
    schema = pa.schema(
        [(key, pa.int64()), *[(name, pa.string()) for name in ("text", *extra_columns)]]
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's column names, plus a dotted name and a duplicate name."""
    names = (*names, *[f"_{name}" for name in names], "with.dot", "twin", "twin")
    return df.select("*", *[F.lit("mine").alias(name) for name in names])


def make_ragged_array(*texts: str | None) -> RaggedArray:
    return RaggedArray.of_bytes(pa.array(texts, pa.string()))


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


class Tokenizers(NamedTuple):
    own: bpe.Tokenizer
    library: tiktoken.Encoding


@cache
def tokenizers(name: str = bpe.DEFAULT_RANK_FILE) -> Tokenizers:
    path = Path(os.environ[bpe.TOKENIZER_DIR_ENV_VAR], name)
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return Tokenizers(bpe.load_tokenizer(str(path)), build_tiktoken_encoding(ranks))


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
