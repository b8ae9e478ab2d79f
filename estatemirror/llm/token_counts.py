"""Token counts for the sections or fields of documents.

Encoding each section separately gives wrong counts, because a token can span two sections. Instead,
the whole text is encoded once, each token is mapped back to its character span, and these spans are
joined with the section spans. Both are in the same row, so the interval join is a binary search
within the task and needs no shuffle.

A token that crosses a boundary is assigned to the section containing its anchor, as chosen by ``rule``:

- ``first``: its first character.
- ``last``: its last character.
- ``middle``: its middle character, or the later of two. Between two sections, this picks the one that
  holds more of the token, so a leading space attached by the tokenizer stays with its word.

The counts of sections that cover a text without overlapping therefore sum to exactly its total.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatemirror.errors import UsageError
from estatemirror.llm.arrays import RaggedArray, lengths_to_offsets, make_struct_array
from estatemirror.llm.bpe import ENCODE_BATCH_BYTES, Tokenizer
from estatemirror.llm.runtime import apply_text_kernel, with_struct_fields
from estatemirror.llm.texts import decode_code_points

# Section delimiter patterns. A new section starts after each match.
SENTENCE_END = r"[.!?]\s+|\n\s*"
LINE_END = r"\n+"

_ANCHORS = {
    "first": lambda starts, ends: starts,
    "last": lambda starts, ends: ends - 1,
    "middle": lambda starts, ends: (starts + ends) >> 1,
}
_SECTION_TYPE = "struct<start: int, end: int, n_tokens: bigint, n_crossing: bigint>"
_RESULT_TYPE = f"struct<n_tokens: bigint, sections: array<{_SECTION_TYPE}>>"


def count_by_span(
    documents: DataFrame, tokenizer: Tokenizer, spans: Column, rule: str = "middle"
) -> DataFrame:
    """Add ``n_tokens``, the total token count of ``text``, and ``sections``, with one entry per span.

    Each entry has ``start``, ``end``, ``n_tokens`` (tokens assigned to the span) and ``n_crossing``
    (tokens partly inside and partly outside it, regardless of where they were assigned).

    All rows are preserved, including duplicates, and existing columns with either name are replaced.
    Null text is treated as an empty string, and null ``spans`` as an empty array.

    Args:
        spans: An array of zero-based, end-exclusive ``(start, end)`` code point offsets. A null bound means
            unbounded, bounds are clipped to the text, and a reversed span is empty. Spans may leave gaps,
            and overlapping spans each count the tokens they share.
    """
    _validate_rule(rule)

    def kernel(texts: RaggedArray, span_lists: pa.ListArray) -> pa.StructArray:
        starts, ends = span_lists.flatten().flatten()
        starts_by_text = RaggedArray.of_lists(span_lists, starts.fill_null(0))
        return _assign_tokens_to_spans(
            texts,
            tokenizer,
            starts_by_text,
            ends.fill_null(len(texts.values)).to_numpy(),
            rule,
        )

    bounds = spans.cast("array<struct<start: bigint, end: bigint>>")
    return with_struct_fields(
        documents,
        apply_text_kernel(
            kernel, _RESULT_TYPE, "text", bounds, size=ENCODE_BATCH_BYTES
        ),
    )


def count_by_section(
    documents: DataFrame,
    tokenizer: Tokenizer,
    section_end: str = SENTENCE_END,
    rule: str = "middle",
) -> DataFrame:
    """Count tokens like ``count_by_span``, splitting each text after every match of the regex ``section_end``.

    The sections cover the whole text. A null or empty text has no sections.
    """
    _validate_rule(rule)
    pattern = re.compile(section_end)

    def kernel(texts: RaggedArray) -> pa.StructArray:
        decoded = (row.tobytes().decode() for row in texts)
        boundaries = [
            sorted({0, *[match.end() for match in pattern.finditer(text)], len(text)})
            for text in decoded
        ]
        starts, ends = (
            RaggedArray.of_rows([row[selector] for row in boundaries], np.int64)
            for selector in (slice(-1), slice(1, None))
        )
        return _assign_tokens_to_spans(texts, tokenizer, starts, ends.values, rule)

    return with_struct_fields(
        documents,
        apply_text_kernel(kernel, _RESULT_TYPE, "text", size=ENCODE_BATCH_BYTES),
    )


def count_by_field(
    df: DataFrame,
    tokenizer: Tokenizer,
    keys: Sequence[str],
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "middle",
) -> DataFrame:
    """Return ``keys``, ``field`` and ``n_tokens`` for each row and field, encoding the fields as one text.

    A null field is treated as empty, and each separator counts as part of the preceding field.
    """
    field_texts = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in fields]
    field_texts[:-1] = [
        F.concat(field_text, F.lit(separator)) for field_text in field_texts[:-1]
    ]
    boundaries = [
        sum(map(F.length, field_texts[:i]), F.lit(0))
        for i in range(len(field_texts) + 1)
    ]
    spans = F.array(
        *[
            F.struct(start.alias("start"), end.alias("end"))
            for start, end in zip(boundaries, boundaries[1:])
        ]
    )
    documents = df.select(
        F.struct(*keys).alias("key"),
        F.concat(*field_texts).alias("text"),
        spans.alias("spans"),
    )
    counts_by_field = F.map_from_arrays(F.lit(list(fields)), "sections.n_tokens")
    counts_df = count_by_span(documents, tokenizer, F.col("spans"), rule)
    return counts_df.select(
        "key.*", F.explode(counts_by_field).alias("field", "n_tokens")
    )


def _assign_tokens_to_spans(
    texts: RaggedArray,
    tokenizer: Tokenizer,
    starts: RaggedArray,
    ends: np.ndarray,
    rule: str,
) -> pa.StructArray:
    """Count the tokens in each span, using batch-wide character offsets so that one search covers all ``texts``."""
    token_ids = tokenizer.encode(texts)
    byte_offsets = lengths_to_offsets(tokenizer.byte_lengths[token_ids.values])
    cumulative_chars = np.cumsum(texts.values & 0xC0 != 0x80)
    token_starts = cumulative_chars[byte_offsets[:-1]] - 1
    token_ends = cumulative_chars[byte_offsets[1:] - 1]

    code_points = decode_code_points(texts)
    text_indices = starts.owners()
    start = np.clip(starts.values, 0, code_points.lengths[text_indices])
    end = np.clip(ends, start, code_points.lengths[text_indices])
    global_start = start + code_points.offsets[text_indices]
    global_end = end + code_points.offsets[text_indices]
    anchors = _ANCHORS[rule](token_starts, token_ends)
    num_overlapping = np.searchsorted(token_starts, global_end) - np.searchsorted(
        token_ends, global_start, "right"
    )
    num_contained = np.maximum(
        np.searchsorted(token_ends, global_end, "right")
        - np.searchsorted(token_starts, global_start),
        0,
    )
    sections = make_struct_array(
        start=start,
        end=end,
        n_tokens=np.searchsorted(anchors, global_end)
        - np.searchsorted(anchors, global_start),
        n_crossing=(num_overlapping - num_contained) * (end > start),
    )
    return make_struct_array(
        n_tokens=token_ids.lengths, sections=starts.to_lists(sections)
    )


def _validate_rule(rule: str) -> None:
    if rule not in _ANCHORS:
        raise UsageError(f"The rule must be one of {', '.join(_ANCHORS)}.")
