"""An exact, size-aware Jaccard self-join of sets (after Deng, Tao and Li, 2018).

Tokens are ordered from rare to common. Two sets that are similar enough share a token early in
both, and a second one soon after, so only a prefix of each set has to be looked at:

- A *light* set, one below the size boundary, enumerates the two-token subsets of its prefix. They
  are many but selective, and it meets the light sets that enumerate the same subset.
- A *heavy* set would have too many subsets. It meets the sets on the inverted lists of its prefix
  tokens, which include the light sets that are large enough to be similar to it.

The boundary is the size at which the estimated cost of both together is least.

A list may hold a third of all sets, so the sets that meet are never expanded into pairs. Each is
first compared with its list's *pivot*, a member of usual size and common tokens. What that leaves
open is counted in tiles of bounded size, which are spread over the cluster.

Sets of one size that differ only in tokens which no other set has, like pages filled in from one
template, are *twins*. They overlap alike with every set, so for components one stands in for all.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatemirror.llm.arrays import RaggedArray
from estatemirror.operators.frames import hash_repartition
from estatemirror.operators.joins import skew_safe_join, join_parent
from estatemirror.storage.scratch import materialize, materialize_with_counts

log = logging.getLogger(__name__)

# Subsets grow with the square of a set's size, so no larger boundary is considered.
MAX_BOUNDARY = 128
# Each side of a tile holds about this many sets or tokens, whichever is reached first.
TILE_SETS, TILE_TOKENS = 512, 1 << 19
_POSTING_LISTS_PER_BATCH = 4096
# Logarithms are summed as integers, so that a repeated task picks the same pivot.
_LOG_STEPS = 1024


def find_similar_pairs(
    sets: DataFrame,
    count: int,
    percent: int,
    boundary: int | None = None,
    spanning: bool = False,
) -> DataFrame:
    """The ids ``a < b`` of the sets whose intersection is at least ``percent`` % of their union.

    Args:
        sets: A stored table of ``count`` rows: a unique ``id``, distinct 64-bit ``tokens`` and their ``size``.
        boundary: The least size of a heavy set. It is chosen by cost if not given, and affects only speed.
        spanning: Leave out links between sets that are connected anyway. The components stay the same,
            and a large group of similar sets no longer gives a quadratic number of rows.
    """
    prefixes = materialize(_build_prefixes(sets, percent))
    entrants, has_twins = (
        _select_representatives(prefixes) if spanning else (prefixes, False)
    )
    if boundary is None:
        boundary = choose_boundary(entrants, count, percent)
    log.info(
        "Of %d sets, those with fewer than %d tokens enumerate subsets.",
        count,
        boundary,
    )

    found = _verify_candidates(
        _find_pivot_candidates(_signatures(entrants, boundary, percent), percent),
        sets,
        percent,
        spanning,
    )
    if has_twins:
        found = materialize(found)
        found = found.union(
            _link_duplicate_patterns(prefixes, entrants, found, percent)
        )
    return found.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def choose_boundary(prefixes: DataFrame, count: int, percent: int) -> int:
    """The boundary of least estimated cost, counted in list entries that are written or visited.

    A heavy set visits the whole list of each prefix token. A light set writes each subset and visits
    the sets that would share it if tokens were independent, and near the boundary it is listed too.
    """
    total = "aggregate({}, 0D, (total, length) -> total + {})".format
    costs = prefixes.where(F.col("size") < MAX_BOUNDARY).selectExpr(
        "size",
        "spare + 1 AS listing",
        f"{total('slice(prefix.listed, 1, spare + 1)', 'length')} AS scanning",
        f"""size(prefix) * (size(prefix) - 1) / 2
            + (pow({total("prefix.listed", "length")}, 2) - {total("prefix.listed", "pow(length, 2)")})
            / {2 * max(count, 1)} AS enumerating""",
    )
    by_size = costs.groupBy("size").sum("listing", "scanning", "enumerating").collect()

    def cost(boundary: int) -> float:
        return sum(
            (
                scanning
                if size >= boundary
                else enumerating + listing * (100 * size >= percent * boundary)
            )
            for size, listing, scanning, enumerating in by_size
        )

    return min(range(1, MAX_BOUNDARY + 1), key=cost)


def _meets_jaccard_threshold(overlap, size, other_size, percent: int):
    """The Jaccard test in integers, for columns and arrays alike."""
    return overlap * (100 + percent) >= (size + other_size) * percent


def _build_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest tokens that each set shares with any other. A partner can lack at most ``spare`` shared ones.

    Twins have the same ``pattern``, a 128-bit digest of their size and all their shared tokens.
    """
    postings = sets.select("id", "size", F.explode("tokens").alias("token"))
    lengths = (
        postings.groupBy("token").agg(F.count("*").alias("listed")).where("listed > 1")
    )
    by_set = (
        skew_safe_join(postings, lengths, "token", "inner")
        .repartition("id")
        .groupBy("id", "size")
    )
    ordered = by_set.agg(
        F.sort_array(F.collect_list(F.struct("listed", "token"))).alias("ordered"),
        F.count("*").alias("shared"),
        (F.sum(F.log2("listed")) / F.col("size")).alias("commonness"),
        F.expr(f"int(count(*) - (size * {percent} + 99) div 100)").alias("spare"),
    )
    summaries = {
        "prefix": F.expr("slice(ordered, 1, spare + 2)"),
        "pattern": F.expr(
            "struct(xxhash64(ordered.token, size) AS low, xxhash64(size, ordered.token) AS high)"
        ),
    }
    return ordered.where("spare >= 0").withColumns(summaries).drop("ordered")


def _select_representatives(prefixes: DataFrame) -> tuple[DataFrame, bool]:
    """The set of least id with each pattern, and whether any of them has ``twins``."""
    firsts = prefixes.groupBy("pattern", "size", "shared", "spare", "prefix").agg(
        F.min("id").alias("id"),
        F.max("commonness").alias("commonness"),
        (F.count("*") > 1).alias("twins"),
    )
    stored, counts = materialize_with_counts(firsts, twins=F.col("twins"))
    return stored, counts["twins"] > 0


def _link_duplicate_patterns(
    prefixes: DataFrame, stand_ins: DataFrame, found: DataFrame, percent: int
) -> DataFrame:
    """One link for each twin that has any: to its stand-in if the two are similar, else to a partner of that."""
    partners = (
        found.selectExpr("stack(2, a, b, b, a) AS (id, partner)")
        .groupBy("id")
        .agg(F.min("partner").alias("a"))
    )
    alike = _meets_jaccard_threshold(
        F.col("shared"), F.col("size"), F.col("size"), percent
    )
    partnered = stand_ins.where("twins").join(partners, "id", "left")
    anchors = partnered.select(
        "pattern", "id", F.when(alike, F.col("id")).otherwise(F.col("a")).alias("a")
    )
    twins = skew_safe_join(
        prefixes.selectExpr("pattern", "id AS b"),
        anchors.where("a IS NOT NULL"),
        "pattern",
        "inner",
    )
    return twins.where("b != id").select("a", "b")


def _signatures(prefixes: DataFrame, boundary: int, percent: int) -> DataFrame:
    """One row per set and list. ``reach`` bounds its overlap with a set that it first meets there."""
    subsets = """flatten(transform(prefix, (second, place) -> transform(slice(prefix, 1, place), first ->
        struct(xxhash64(first.token, second.token) AS list, shared - place + 1 AS reach))))"""
    tokens = """transform(slice(prefix, 1, spare + 1), (only, place) ->
        struct(only.token AS list, shared - place AS reach))"""
    # A tiny set under a low threshold can be linked by a single token, which no subset would show.
    listed = f"100 * size >= {percent * boundary} OR size * {percent} <= 100"
    both = f"concat(IF(size < {boundary}, {subsets}, array()), IF({listed}, {tokens}, array()))"
    return prefixes.selectExpr("id", "size", "commonness", f"inline({both})")


def _find_pivot_candidates(signatures: DataFrame, percent: int) -> DataFrame:
    """The sets that each ``pivot`` gathers from its lists, less those that no set there is within reach of.

    A list is summed up by classes of size, of which there are eight to each doubling. That keeps a short
    excerpt of a common text from becoming its pivot, or from making all its holders look within reach.
    """
    log_size = F.floor(_LOG_STEPS * F.log2("size"))
    classes = signatures.groupBy("list", F.floor(8 * F.log2("size"))).agg(
        F.count("*").alias("sets"),
        F.sum(log_size).alias("log_sizes"),
        F.expr(
            "struct(min(size) AS size, max(reach) AS reach, IF(count(*) = 1, min(id), NULL) AS only) AS bound"
        ),
        F.max(F.struct("commonness", "id", "size")).alias("commonest"),
    )
    lists = classes.groupBy("list").agg(
        F.sum("sets").alias("sets"),
        (F.sum("log_sizes") / F.sum("sets") / _LOG_STEPS).alias("usual"),
        F.collect_list("bound").alias("bounds"),
        F.collect_list("commonest").alias("nominees"),
    )
    typicality = "log2(one.commonness) - abs(log2(one.size) - usual)"
    pivot = f"array_max(transform(nominees, one -> struct({typicality}, one.id AS id))).id AS pivot"
    gathered = skew_safe_join(
        signatures,
        lists.where("sets > 1").selectExpr("list", "bounds", pivot),
        "list",
        "inner",
    )

    def within_reach(bound: Column) -> Column:
        has_others = ~bound["only"].eqNullSafe(F.col("id"))
        return has_others & _meets_jaccard_threshold(
            F.least("reach", bound["reach"]), F.col("size"), bound["size"], percent
        )

    return (
        gathered.where(F.exists("bounds", within_reach))
        .where("id != pivot")
        .select("pivot", "id")
        .distinct()
    )


def _verify_candidates(
    members: DataFrame, sets: DataFrame, percent: int, spanning: bool
) -> DataFrame:
    """The links ``a``, ``b`` of members to their pivots and to each other. Some may come more than once."""
    paired = join_parent(
        skew_safe_join(members, sets, "id", "inner"),
        "pivot",
        sets,
        "inner",
        others="tokens",
    )
    overlap = F.size(F.array_intersect("tokens", "others")).cast("bigint")
    near = _meets_jaccard_threshold(overlap, F.col("size"), F.size("others"), percent)
    compared = materialize(paired.select("pivot", "id", "size", near.alias("near")))

    to_pivots = compared.where("near").selectExpr("pivot AS a", "id AS b")
    is_open = ~F.col("near") if spanning else F.lit(True)
    return to_pivots.union(
        _tile_links(compared.withColumn("open", is_open), sets, percent, spanning)
    )


def _tile_links(
    members: DataFrame, sets: DataFrame, percent: int, spanning: bool
) -> DataFrame:
    """The links of the ``open`` members of each pivot, the rows of its tiles, to all its members, the columns."""
    weight = F.greatest("size", F.lit(TILE_TOKENS // TILE_SETS))
    grids = members.groupBy("pivot").agg(
        F.ceil(F.sum(F.when(F.col("open"), weight)) / TILE_TOKENS).alias("rows"),
        F.ceil(F.sum(weight) / TILE_TOKENS).alias("columns"),
        F.count("*").alias("members"),
    )
    placed = skew_safe_join(
        members, grids.where("rows > 0 AND members > 1"), "pivot", "inner"
    )
    as_row = "transform(sequence(0, columns - 1), c -> struct(pmod(xxhash64(id), rows) AS r, c, true AS is_row))"
    as_column = "transform(sequence(0, rows - 1), r -> struct(r, pmod(xxhash64(id), columns) AS c, false AS is_row))"
    tiles = skew_safe_join(
        placed, sets.select("id", "tokens"), "id", "inner"
    ).selectExpr(
        "pivot",
        "id",
        "tokens",
        f"inline(concat(IF(open, {as_row}, array()), {as_column}))",
    )

    def compare(tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        tokens = RaggedArray.of_lists(tile["tokens"].combine_chunks())
        by_id = np.argsort(ids)
        is_row = tile["is_row"].to_numpy()[by_id]
        rows, columns = by_id[is_row], by_id[~is_row]
        overlaps = _count_overlaps(tokens.take(rows), tokens.take(columns))
        linked = _meets_jaccard_threshold(
            overlaps, tokens.lengths[rows, None], tokens.lengths[columns], percent
        )
        linked &= ids[rows, None] != ids[columns]
        row, column = np.nonzero(_spanning_forest(linked) if spanning else linked)
        return pa.table({"a": ids[rows[row]], "b": ids[columns[column]]})

    return (
        hash_repartition(tiles, "pivot", "r", "c")
        .groupBy("pivot", "r", "c")
        .applyInArrow(compare, "a bigint, b bigint")
    )


def _count_overlaps(rows: RaggedArray, columns: RaggedArray) -> np.ndarray:
    """For each row and column, on how many inverted lists both stand. A product scans many lists at once."""
    tokens = np.intersect1d(rows.values, columns.values)
    postings = []
    for side in (rows, columns):
        shared = side.where(np.isin(side.values, tokens))
        turns, places = np.divmod(
            np.searchsorted(tokens, shared.values), _POSTING_LISTS_PER_BATCH
        )
        postings.append((len(side), shared.owners(), turns, places))
    counts = np.zeros((len(rows), len(columns)), np.int64)
    for turn in range(-(-len(tokens) // _POSTING_LISTS_PER_BATCH)):
        listed = []
        for height, owners, turns, places in postings:
            listed.append(
                np.zeros(
                    (height, min(len(tokens), _POSTING_LISTS_PER_BATCH)), np.float32
                )
            )
            listed[-1][owners[turns == turn], places[turns == turn]] = 1
        counts += (listed[0] @ listed[1].T).astype(np.int64)
    return counts


def _spanning_forest(linked: np.ndarray) -> np.ndarray:
    """Keep one link from each row to each group of columns that earlier rows have connected."""
    kept = np.zeros_like(linked)
    groups = np.arange(linked.shape[1])
    for row in np.flatnonzero(linked.any(axis=1)):
        columns = np.flatnonzero(linked[row])
        met, first = np.unique(groups[columns], return_index=True)
        kept[row, columns[first]] = True
        groups[np.isin(groups, met)] = met[0]
    return kept
