"""Edit-distance similarity self-join that avoids all-pairs comparison within large blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatemirror.operators.frames import hash_repartition
from estatemirror.operators.joins import skew_safe_join, join_parent
from estatemirror.storage.scratch import materialize

# Up to this many distinct texts per block, pairwise comparison is cheaper than indexing.
DIRECT_COMPARISON_LIMIT = 32
# The cross product of the rows of two texts is split into tiles of about this many rows per side.
TILE_SIZE = 128


def find_pairs_within_edit_distance(
    df: DataFrame, max_edits: int, direct_limit: int = DIRECT_COMPARISON_LIMIT
) -> DataFrame:
    """Find all row pairs in the same ``block`` whose ``text`` values are at most ``max_edits`` edits apart.

    Returns ``id_a`` (the lower ``id``), ``id_b`` and ``edits``. The result is exact for any
    ``direct_limit``, which only selects the candidate generation strategy.

    Texts are deduplicated before the search. In a large block, two texts are compared only if they share
    a deletion variant (the text with up to ``max_edits`` characters deleted), as every matching pair does.
    The work is thus partitioned by variant and scales with the number of near matches, not the block size.
    """
    texts_df = df.groupBy("block", "text").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    block_sizes_df = df.groupBy("block").agg(
        F.count_distinct("text").alias("block_texts")
    )
    texts_df = materialize(
        skew_safe_join(texts_df, block_sizes_df, "block", "inner").where(
            "block_texts > 1 OR copies > 1"
        )
    )

    candidates_df = _find_candidates_by_deletion_variant(
        texts_df.where("block_texts > 1"), max_edits, direct_limit
    )
    candidates_df = join_parent(
        candidates_df,
        "id",
        texts_df,
        "inner",
        block="block",
        text="text",
        copies="copies",
    )
    candidates_df = join_parent(
        candidates_df,
        "other_id",
        texts_df,
        "inner",
        other_block="block",
        other="text",
        other_copies="copies",
    )
    edit_distance = F.levenshtein("text", "other", max_edits)
    fuzzy_matches_df = (
        candidates_df.where("block = other_block")
        .withColumn("edits", edit_distance)
        .where("edits >= 0")
    )
    exact_matches_df = texts_df.where("copies > 1").selectExpr(
        "block",
        "text",
        "copies",
        "text AS other",
        "copies AS other_copies",
        "0 AS edits",
    )
    matches_df = (
        fuzzy_matches_df.select(*exact_matches_df.columns)
        .union(exact_matches_df)
        .withColumn("match", F.monotonically_increasing_id())
    )
    return _expand_to_row_pairs(df, materialize(matches_df))


def _expand_to_row_pairs(df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Expand matched texts into all their row pairs. Tile coordinates salt the join key to spread large groups."""

    def build_join_side(
        text_col: str, count_col: str, other_count_col: str
    ) -> DataFrame:
        tile_count_exprs = (
            f"ceil({count_col} / {TILE_SIZE}) AS strips",
            f"ceil({other_count_col} / {TILE_SIZE}) AS partner_strips",
        )
        side_matches_df = matches_df.selectExpr(
            "match", "edits", "block", f"{text_col} AS text", *tile_count_exprs
        )
        return hash_repartition(
            skew_safe_join(df, side_matches_df, ["block", "text"], "inner"), "id"
        ).selectExpr(
            "match",
            "edits",
            "id",
            "pmod(xxhash64(id), strips)",
            "explode(sequence(0, partner_strips - 1))",
        )

    tile_keys = ["match", "edits", "row", "column"]
    left_df = build_join_side("text", "copies", "other_copies").toDF(
        "match", "edits", "id", "row", "column"
    )
    right_df = build_join_side("other", "other_copies", "copies").toDF(
        "match", "edits", "other_id", "column", "row"
    )
    return (
        hash_repartition(left_df, *tile_keys)
        .join(hash_repartition(right_df, *tile_keys).hint("merge"), tile_keys)
        .where("edits > 0 OR id < other_id")
        .selectExpr(
            "least(id, other_id) AS id_a", "greatest(id, other_id) AS id_b", "edits"
        )
    )


def _find_candidates_by_deletion_variant(
    texts_df: DataFrame, max_deletions: int, direct_limit: int
) -> DataFrame:
    """Return candidate pairs as ``id`` and ``other_id``. All texts in a small block share the empty variant."""
    variants_df = hash_repartition(texts_df, "id").selectExpr(
        "id",
        "xxhash64(block) AS block",
        f"IF(block_texts > {direct_limit}, text, '') AS rest",
        "1 AS place",
    )
    for _ in range(max_deletions):
        # Deleting at the position past the last character is a no-op, which covers variants with fewer deletions.
        variants_df = variants_df.withColumn(
            "place", F.expr("explode(sequence(place, length(rest) + 1))")
        )
        variants_df = variants_df.withColumn(
            "rest", F.expr("overlay(rest, '', place, 1)")
        )
    signatures_df = (
        variants_df.select("id", F.xxhash64("block", "rest").alias("signature"))
        .repartition("signature")
        .distinct()
    )
    # Force a sort-merge join: the planner cannot know that the variants are hundreds of times larger than the texts.
    other_signatures_df = signatures_df.withColumnRenamed("id", "other_id").hint(
        "merge"
    )
    return (
        signatures_df.join(other_signatures_df, "signature")
        .where("id < other_id")
        .select("id", "other_id")
        .distinct()
    )
