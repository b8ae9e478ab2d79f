"""Graph algorithms that traverse chains of any length in a logarithmic number of joins.

All of them use pointer jumping: each iteration replaces a row's pointer with its target's pointer,
doubling the distance covered. A row never holds more than one pointer, so space per row does not grow
with chain length. Every iteration is checkpointed to shared storage and survives executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatemirror.operators.frames import union_all
from estatemirror.operators.joins import skew_safe_join, join_parent
from estatemirror.storage.scratch import IterationCheckpointer, materialize


def find_chain_roots(edges_df: DataFrame) -> DataFrame:
    """Find the root of each node in ``edges_df`` (a unique ``id`` and its ``parent``).

    Returns ``id``, ``top`` (the root: the first ancestor with no outgoing edge), ``below_top`` (the
    node just before the root) and ``steps``. The last three are null for nodes in or leading into a cycle.
    """
    state_df = edges_df.selectExpr(
        "id", "parent AS top", "id AS below_top", "1L AS steps", "false AS arrived"
    )
    checkpointer = IterationCheckpointer()
    unresolved_count = None
    while unresolved_count != 0:
        next_hop_df = state_df.selectExpr(
            "id AS top", "struct(top, below_top, steps, arrived) AS ahead"
        )
        advanced_df = skew_safe_join(
            state_df.where("NOT arrived"), next_hop_df, "top"
        ).selectExpr(
            "id",
            "coalesce(ahead.top, top) AS top",
            "coalesce(ahead.below_top, below_top) AS below_top",
            "steps + coalesce(ahead.steps, 0) AS steps",
            "coalesce(ahead.arrived, true) AS arrived",
        )
        state_df, counts = checkpointer.advance(
            state_df.where("arrived").unionByName(advanced_df),
            walking=~F.col("arrived"),
        )
        # A chain has a node at every distance from its root, so if no node was resolved, only cycles remain.
        if counts["walking"] == unresolved_count:
            break
        unresolved_count = counts["walking"]
    return state_df.selectExpr(
        "id",
        *[
            f"IF(arrived, {name}, NULL) AS {name}"
            for name in ("top", "below_top", "steps")
        ],
    )


def compute_subtree_sums(nodes_df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Sum ``value_cols`` for each ``id`` over the node itself and all its descendants via ``parent``.

    Each node is counted once, even in a cycle. A null or unknown parent ends the path.
    """
    sum_exprs = [F.try_sum(name).alias(name) for name in value_cols]
    has_parent = F.coalesce(F.col("parent") != F.col("id"), F.lit(False))

    # After k iterations a row sums the nodes fewer than 2^k levels below it, ``up`` is its 2^k-th ancestor
    # and ``lowest`` is the minimum id on the path there. Root nodes are added as partial sums reach them.
    state_df = nodes_df.where(has_parent).selectExpr(
        "id", "parent AS up", "id AS lowest", *value_cols
    )
    checkpointer = IterationCheckpointer()
    prev_receiver_count = None
    while True:
        advanced_df = join_parent(
            state_df, "up", state_df, next_up="up", next_lowest="lowest"
        ).selectExpr(
            "id",
            "next_up AS up",
            "least(lowest, next_lowest) AS lowest",
            "next_lowest < lowest AS fell",
            *value_cols,
        )
        propagated_df = state_df.where("up IS NOT NULL").selectExpr(
            "up AS id", "true AS received", *value_cols
        )
        state_exprs = [
            F.max(name).alias(name) for name in ("up", "lowest", "fell", "received")
        ]
        state_df, counts = checkpointer.advance(
            union_all([advanced_df, propagated_df])
            .groupBy("id")
            .agg(*state_exprs, *sum_exprs),
            climbing=F.col("up").isNotNull(),
            receivers=F.col("received"),
            unsettled=F.col("received") & F.col("fell"),
        )
        # Once the receiver count stops decreasing, the receivers are exactly the nodes in cycles. Once
        # their ``lowest`` converges, it identifies their cycle.
        if counts["climbing"] == 0 or (
            counts["receivers"] == prev_receiver_count and counts["unsettled"] == 0
        ):
            break
        prev_receiver_count = counts["receivers"]

    in_cycle = F.col("received").isNotNull() & F.col("up").isNotNull()
    base_df = nodes_df.select(
        "id",
        F.lit(True).alias("known"),
        *[F.when(~has_parent, F.col(c)).alias(c) for c in value_cols],
    )
    partial_sum_dfs = [base_df, state_df.where(~in_cycle).select("id", *value_cols)]
    if counts["climbing"]:
        # Sums in cycles count nodes multiple times. Recompute them from each cycle and its descendants.
        members_df = join_parent(
            state_df.select("id", "up"), "up", state_df, "inner", cycle="lowest"
        )
        cycle_totals_df = (
            members_df.join(nodes_df, "id").groupBy("cycle").agg(*sum_exprs)
        )
        partial_sum_dfs.append(
            skew_safe_join(
                state_df.where(in_cycle).selectExpr("id", "lowest AS cycle"),
                cycle_totals_df,
                "cycle",
            ).drop("cycle")
        )
    return (
        union_all(partial_sum_dfs)
        .groupBy("id")
        .agg(F.max("known").alias("known"), *sum_exprs)
        .where("known")
        .drop("known")
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (the minimum connected id) for the nodes of the edges ``a``, ``b``.

    Each pass links every node to its minimum smaller neighbour, contracts the resulting trees to their
    roots, and repeats on the edges between trees. Two passes at least halve a component.
    """
    edges_df = _normalize_edges(edges_df)
    checkpointer = IterationCheckpointer()
    labels_df = None
    while True:
        parents_df = materialize(
            edges_df.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("parent"))
        )
        roots_df = find_chain_roots(parents_df).selectExpr("id", "top AS component")
        labels_df = (
            roots_df
            if labels_df is None
            else materialize(
                _relabel(labels_df, "component", roots_df).unionByName(roots_df)
            )
        )
        contracted_df = _normalize_edges(
            _relabel(_relabel(edges_df, "a", roots_df), "b", roots_df)
        )
        edges_df, counts = checkpointer.advance(contracted_df, edges=F.lit(True))
        if counts["edges"] == 0:
            return labels_df.unionByName(
                labels_df.selectExpr("component AS id", "component").distinct()
            )


def find_nodes_reaching_exit(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` of an acyclic graph that has a path to an edge with a null ``target``.

    Pointer jumping skips non-branching segments, so the iteration count is linear in the number of
    branches on a path but only logarithmic in its length.
    """
    checkpointer = IterationCheckpointer()
    is_unresolved = F.col("target").isNotNull()
    edges_df, counts = checkpointer.advance(edges_df, undecided=is_unresolved)
    while counts["undecided"]:
        successors_df = edges_df.groupBy(F.col("node").alias("via")).agg(
            F.bool_or(~is_unresolved).alias("exits"),
            F.min("target").alias("least"),
            F.max("target").alias("greatest"),
        )
        # The inner join drops edges whose target has no outgoing edges.
        advanced_df = skew_safe_join(
            edges_df.selectExpr("node", "target AS via"), successors_df, "via", "inner"
        ).selectExpr(
            "node",
            "CASE WHEN exits THEN NULL WHEN least = greatest THEN least ELSE via END AS target",
        )
        edges_df, counts = checkpointer.advance(
            edges_df.where(~is_unresolved).unionByName(advanced_df),
            undecided=is_unresolved,
        )
    return edges_df.select("node").distinct()


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    joined_df = join_parent(df, column, roots_df, _root="component")
    return joined_df.withColumn(column, F.coalesce("_root", column)).drop("_root")
