"""Score texts with a class-based bigram language model (Brown et al., 1992).

    P(word | previous word) = P(class of word | class of previous word) * P(word | its class)

Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended to each
text. Tokens are identified by 64-bit hashes, and ``exchange`` learns the classes. Every word that
reaches a small minimum count is clustered individually, with no cap on the number of such words.
Rarer words have too little context to cluster reliably, so they are bucketed by suffix and clustered
together, which also assigns a class to unseen words.

Transition probabilities are interpolated with the class frequencies (Witten-Bell). Emissions use
absolute discounting, and each class assigns the freed probability mass to its unseen words.

All words and bigrams in the training texts are counted. The vocabulary and its classes stay in a
DataFrame. A bounded set of the most frequent words (the head) is shipped to the tasks, and the
remaining words (the tail) are resolved by joining with the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatemirror.errors import UsageError
from estatemirror.llm import exchange
from estatemirror.llm.arrays import HashIndex, RaggedArray, mix64, make_struct_array
from estatemirror.llm.runtime import (
    make_arrow_udf,
    frugal,
    apply_text_kernel,
    iter_text_slices,
    sanitize_text,
)
from estatemirror.llm.texts import Words
from estatemirror.operators.joins import skew_safe_join
from estatemirror.storage.scratch import (
    materialize,
    new_scratch_path,
    write_and_read_back,
)

DISCOUNT = 0.75

# The high bits of a word's key hold its suffix bucket. Key 0 is reserved for the end-of-text token.
_ENDING_BYTES, _ENDING_BITS = 3, 11
_ENDINGS = 1 << _ENDING_BITS
_HASH_BITS = 64 - _ENDING_BITS
_COUNT_BATCH_SIZE = 3 << 20
_UNRESOLVED_TYPE = (
    "array<struct<word: bigint, by_ending: bigint, before: bigint, after: bigint>>"
)
_PARTIAL_SCORES_TYPE = f"struct<n_tokens: bigint, n_known: bigint, log_counts: double, score: double, unresolved: {_UNRESOLVED_TYPE}>"


class _HeadVocabulary:
    """Lookup table for the end-of-text token and the top words. Labels are units in training and classes in scoring."""

    def __init__(self, words: DataFrame, by_ending: np.ndarray):
        keys, counts, labels = map(
            np.asarray, words.select("word", "times", "label").toArrow().columns
        )
        if 0 not in keys:
            keys, counts, labels = (
                np.append(column, 0) for column in (keys, counts, labels)
            )
        self._index = HashIndex(keys.view(np.uint64))
        self._by_ending = by_ending
        self._counts = np.append(counts, 0)
        self._labels = np.append(labels, -1)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the label and count of each token, or -1 and 0 for tokens not in the head."""
        indices = self._index.find(keys)
        return self._labels[indices], self._counts[indices]

    def unresolved(self, tokens: RaggedArray, labels: np.ndarray) -> pa.ListArray:
        """Return the tail words of each text, with the labels of their suffix buckets and adjacent tokens."""
        tail_words = tokens.where(labels < 0)
        positions = np.flatnonzero(labels < 0)
        return tail_words.to_lists(
            make_struct_array(
                word=tail_words.values.view(np.int64),
                by_ending=self._by_ending[tail_words.values >> _HASH_BITS],
                before=labels[positions - 1],
                after=labels[positions + 1],
            )
        )


class _LogProbabilities:
    """Log10 transition and emission probabilities. Terms involving the unknown class -1 contribute 0."""

    def __init__(self, transitions: np.ndarray, words_by_class: np.ndarray):
        class_counts = transitions.sum(axis=1)
        num_successors = np.maximum(np.count_nonzero(transitions, axis=1), 1)
        frequencies = (class_counts + 1) / (class_counts + 1).sum()
        smoothed = (transitions + np.outer(num_successors, frequencies)) / (
            class_counts + num_successors
        )[:, None]
        self._log_transitions = np.pad(np.log10(smoothed), (0, 1))
        self._log_sizes = np.log10(class_counts + 1)
        self._unseen = 1 + DISCOUNT * words_by_class

    def of_tokens(
        self, prev_classes: np.ndarray, classes: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        log_weights = np.log10(
            np.where(counts > 0, counts - DISCOUNT, self._unseen[classes])
        )
        return self._log_transitions[prev_classes, classes] + (
            log_weights - self._log_sizes[classes]
        ) * (classes > 0)

    def of_resolved(self, *columns: pa.Array) -> pa.Array:
        """Return each tail word's log probability, plus its outgoing transition if the next token is in the head."""
        prev_classes, classes, next_classes, counts = map(np.asarray, columns)
        return pa.array(
            self.of_tokens(prev_classes, classes, counts)
            + self._log_transitions[classes, next_classes]
        )


@dataclass(frozen=True)
class _Scorer:
    """The part of the model that is shipped to the tasks."""

    head: _HeadVocabulary
    probabilities: _LogProbabilities

    def __call__(self, texts: RaggedArray) -> pa.StructArray:
        """Return partial scores that exclude tail words, along with those words for the vocabulary join."""
        tokens = _tokenize(texts)
        classes, counts = self.head.look_up(tokens.values)
        return make_struct_array(
            n_tokens=tokens.lengths,
            n_known=tokens.holding(counts > 0).reduce(),
            log_counts=tokens.holding(np.log10(counts + 1)).reduce(),
            score=tokens.holding(
                self.probabilities.of_tokens(np.roll(classes, 1), classes, counts)
            ).reduce(),
            unresolved=self.head.unresolved(tokens, classes),
        )


@dataclass(frozen=True)
class ClassBigramModel:
    """A fitted model. ``tokens`` and ``distinct`` are the total and distinct counts of training tokens."""

    vocabulary: DataFrame
    clustering: exchange.Clustering
    tokens: int
    distinct: int
    _scorer: _Scorer

    def score(self, documents: DataFrame) -> DataFrame:
        """Score every row of ``documents``, including duplicates. Null text is scored as just the end-of-text token.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the log10
        probability of the text), ``perplexity``, and ``base_score`` (the log10 probability under an
        add-one smoothed unigram baseline). Input columns other than ``doc_id`` and ``text`` are ignored.
        """
        partial_scores = F.inline(
            F.array(apply_text_kernel(self._scorer, _PARTIAL_SCORES_TYPE, "text"))
        )
        indexed_df = documents.select("doc_id", partial_scores).withColumn(
            "row", F.monotonically_increasing_id()
        )
        head_scores_df = materialize(indexed_df)
        tail_df = _resolved(
            head_scores_df, self.vocabulary.withColumnRenamed("class", "label")
        )
        tail_score = make_arrow_udf(self._scorer.probabilities.of_resolved, "double")(
            "before", "label", "after", "times"
        )
        tail_scores_df = (
            tail_df.withColumn("score", tail_score)
            .groupBy("row")
            .agg(
                F.count_if(F.col("times") > 0).alias("more_n_known"),
                F.sum(F.log10(F.col("times") + 1)).alias("more_log_counts"),
                F.sum("score").alias("more_score"),
            )
        )
        totals_df = head_scores_df.join(tail_scores_df, "row", "left").withColumns(
            {
                name: F.expr(f"{name} + coalesce(more_{name}, 0)")
                for name in ("n_known", "log_counts", "score")
            }
        )
        return totals_df.select(
            "doc_id",
            "n_tokens",
            "n_known",
            (
                F.col("log_counts")
                - F.col("n_tokens") * log10(self.tokens + self.distinct + 1)
            ).alias("base_score"),
            "score",
            F.pow(F.lit(10), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
        )


def fit(
    documents: DataFrame,
    classes: int = 32,
    sweeps: int = 4,
    min_count: int = 2,
    head_words: int = 1 << 19,
) -> ClassBigramModel:
    """Fit a model on the full ``text`` of every row. Nulls are treated as empty, duplicates count, and empty input is valid.

    Args:
        classes: Number of word classes.
        sweeps: Number of clustering passes. Each word can change class once per pass.
        min_count: Minimum number of occurrences for a word to be clustered individually.
        head_words: Maximum number of words shipped to the tasks. Affects performance only.
    """
    if min(classes, min_count) < 1:
        raise UsageError(
            "A model has at least one class, and the least count is at least one."
        )
    spark = documents.sparkSession
    texts = documents.select(sanitize_text().alias("text"))
    with frugal(spark):
        grouped_counts = texts.mapInArrow(
            _count_words, "word bigint, times bigint"
        ).groupBy("word")
        counts_df = materialize(grouped_counts.agg(F.sum("times").alias("times")))
        num_tokens, num_distinct = counts_df.selectExpr(
            "coalesce(sum(times), 0)", "count(*)"
        ).first()
        num_blocks = exchange.get_block_count(num_tokens)
        head_filter = _top_words_filter(counts_df, head_words)
        words_df = materialize(_assign_units(counts_df, min_count, num_blocks))
        num_units = 1 + max(words_df.agg(F.max("unit")).first()[0] or 0, _ENDINGS)
        bigrams_df = _build_bigram_counts(
            texts, words_df.withColumnRenamed("unit", "label"), head_filter, num_blocks
        )
        clustering = exchange.cluster_units(bigrams_df, num_units, classes, sweeps)
        vocabulary = write_and_read_back(
            skew_safe_join(words_df, clustering.class_of, "unit").drop("unit"),
            new_scratch_path(spark, "vocabulary"),
        )
    return ClassBigramModel(
        vocabulary,
        clustering,
        num_tokens,
        num_distinct,
        _scorer(vocabulary, head_filter, clustering),
    )


def _tokenize(texts: RaggedArray) -> RaggedArray:
    words = Words.of(texts)
    suffix_bits = mix64(words.endings(_ENDING_BYTES)) >> _HASH_BITS << _HASH_BITS
    keys = suffix_bits | words.hashes().values >> _ENDING_BITS | 1
    return RaggedArray(
        np.insert(keys, words.offsets[1:], 0), words.offsets + np.arange(len(texts) + 1)
    )


def _coalesce_arrays(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate arrays into larger batches, since pre-aggregating more at once reduces shuffle size."""
    buffer = []
    for array in arrays:
        buffer.append(array)
        if sum(map(len, buffer)) >= _COUNT_BATCH_SIZE:
            yield np.concatenate(buffer)
            buffer.clear()
    if buffer:
        yield np.concatenate(buffer)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for keys in _coalesce_arrays(
        _tokenize(texts).values for _, texts in iter_text_slices(batches)
    ):
        words, counts = np.unique(keys, return_counts=True)
        yield pa.record_batch({"word": words.view(np.int64), "times": counts})


def _top_words_filter(vocabulary: DataFrame, max_words: int) -> Column:
    """Build a filter for the end-of-text token and at most ``max_words`` top words, using a count histogram for the cutoff."""
    count_bucket = F.floor(8 * F.log2("times"))
    histogram = sorted(
        vocabulary.where("word != 0").groupBy(count_bucket).count().collect(),
        reverse=True,
    )
    over_limit = np.flatnonzero(
        np.cumsum([num_words for _, num_words in histogram]) > max_words
    )
    cutoff = histogram[over_limit[0]][0] if len(over_limit) else -1
    return (count_bucket > cutoff) | (F.col("word") == 0)


def _assign_units(counts_df: DataFrame, min_count: int, num_buckets: int) -> DataFrame:
    """Add the ``unit`` ID: 0 for end-of-text, then suffix buckets, then individual words by roughly descending count."""
    bucket = F.pmod(F.xxhash64("word"), F.lit(num_buckets))
    rank = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(F.desc("times"), "word"))
        .cast("bigint")
        - 1
    )
    suffix_unit = 1 + F.shiftrightunsigned("word", _HASH_BITS)
    word_unit = 1 + _ENDINGS + rank * num_buckets + bucket
    unit = (
        F.when(F.col("word") == 0, 0)
        .when(F.col("times") < min_count, suffix_unit)
        .otherwise(word_unit)
    )
    return counts_df.withColumn("unit", unit)


def _resolved(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Explode each row's ``unresolved`` words and look up their ``times``, ``label`` and adjacent labels.

    ``after`` stays -1 when the next word is also a tail word, so their bigram is not counted twice.
    """
    unresolved_df = texts.select("row", F.posexplode("unresolved")).select(
        "row", "pos", "col.*"
    )
    joined_df = skew_safe_join(unresolved_df, words, "word").selectExpr(
        "row",
        "pos",
        "before",
        "after",
        "coalesce(label, by_ending) AS label",
        "coalesce(times, 0) AS times",
    )
    prev_label = F.lag("label").over(Window.partitionBy("row").orderBy("pos"))
    return joined_df.withColumn(
        "before", F.when(F.col("before") < 0, prev_label).otherwise(F.col("before"))
    )


def _build_bigram_counts(
    texts: DataFrame, words: DataFrame, head_filter: Column, blocks: int
) -> DataFrame:
    """Return packed counts of all unit bigrams. Head-only bigrams are counted map-side; the rest need a join."""
    head = _HeadVocabulary(words.where(head_filter), 1 + np.arange(_ENDINGS))
    head_bigrams_df = texts.mapInArrow(
        partial(_count_head_bigrams, head, blocks), exchange.BLOCK_SCHEMA
    )
    if words.where(~head_filter).isEmpty():
        return head_bigrams_df
    unresolved = apply_text_kernel(
        partial(_find_tail_words, head), _UNRESOLVED_TYPE, "text"
    ).alias("unresolved")
    indexed_df = materialize(
        texts.select(unresolved).withColumn("row", F.monotonically_increasing_id())
    )
    tail_df = materialize(
        _resolved(indexed_df, words).select("before", "label", "after")
    )
    return head_bigrams_df.union(
        tail_df.mapInArrow(partial(_count_tail_bigrams, blocks), exchange.BLOCK_SCHEMA)
    )


def _find_tail_words(head: _HeadVocabulary, texts: RaggedArray) -> pa.ListArray:
    tokens = _tokenize(texts)
    return head.unresolved(tokens, head.look_up(tokens.values)[0])


def _count_head_bigrams(
    head: _HeadVocabulary, blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    unit_sequences = (
        head.look_up(_tokenize(texts).values)[0]
        for _, texts in iter_text_slices(batches)
    )
    return _count_bigrams(
        ((np.roll(units, 1), units) for units in unit_sequences), blocks
    )


def _count_tail_bigrams(
    blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _count_bigrams(
        (
            pair
            for batch in batches
            for pair in pairwise(map(np.asarray, batch.columns))
        ),
        blocks,
    )


def _count_bigrams(
    unit_pairs: Iterator[tuple[np.ndarray, np.ndarray]], blocks: int
) -> Iterator[pa.RecordBatch]:
    bigram_keys = (
        exchange.encode_bigrams(left, right)[(left >= 0) & (right >= 0)]
        for left, right in unit_pairs
    )
    return (
        exchange.pack_bigram_counts(chunk, blocks)
        for chunk in _coalesce_arrays(bigram_keys)
    )


def _scorer(
    vocabulary: DataFrame, head_filter: Column, clustering: exchange.Clustering
) -> _Scorer:
    num_labels = len(clustering.transitions)
    class_of = exchange.assign_initial_classes(1 + _ENDINGS, num_labels - 1)
    words_by_class = np.zeros(num_labels)
    for unit, label in clustering.class_of.where(F.col("unit") <= _ENDINGS).collect():
        class_of[unit] = label
    for label, num_words in vocabulary.groupBy("class").count().collect():
        words_by_class[label] = num_words
    head = _HeadVocabulary(
        vocabulary.where(head_filter).withColumnRenamed("class", "label"), class_of[1:]
    )
    return _Scorer(head, _LogProbabilities(clustering.transitions, words_by_class))
