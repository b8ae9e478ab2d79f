"""Tests comparing operators with brute-force results on inputs with long chains and skewed keys."""

import itertools
import random
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from estatemirror.model.entities import UNITS
from estatemirror.operators import graph
from estatemirror.operators.joins import skew_safe_join
from estatemirror.operators.ordered import with_previous_value, with_preceding_sum
from estatemirror.operators.similarity import find_pairs_within_edit_distance
from estatemirror.operators.upsert import STAMP_TYPE, upsert
from estatemirror.storage.scratch import IterationCheckpointer
from tests.support.compare import assert_same_rows
from tests.support.row_by_row import edit_distance


@pytest.fixture
def steps(monkeypatch):
    """Record one entry per checkpointed iteration of a graph operator."""
    calls = []
    original_advance = IterationCheckpointer.advance
    monkeypatch.setattr(
        IterationCheckpointer,
        "advance",
        lambda *args, **kwargs: calls.append(1) or original_advance(*args, **kwargs),
    )
    return calls


def build_edge_case_hierarchy() -> dict[str, str | None]:
    """Build a parent map with a 300-node chain, cycles of 2, 8 and 37 with tails, a star, a self-loop and an orphan."""
    names = [f"n{number}" for number in random.Random(1).sample(range(1000), 600)]
    parents = dict(zip(names[:300], [None, *names]))
    for start, size in ((300, 2), (302, 8), (310, 37)):
        parents |= {
            names[start + i]: names[start + (i + 1) % size] for i in range(size)
        }
    parents |= {names[i]: names[i - 1] for i in range(347, 420)}
    parents |= {name: names[303] for name in names[420:]}
    return parents | {
        "self": "self",
        "below self": "self",
        "lost": "nowhere",
        "below lost": "lost",
    }


def get_ancestor_path(parents: dict, node: str) -> list[str]:
    path = [node]
    while parents.get(path[-1]) not in (None, *path):
        path.append(parents[path[-1]])
    return path


def test_find_chain_roots(spark, steps):
    edges = {
        node: parent
        for node, parent in build_edge_case_hierarchy().items()
        if parent not in (None, node)
    }
    paths = {node: get_ancestor_path(edges, node) for node in edges}
    expected = [
        (
            (node, None, None, None)
            if path[-1] in edges
            else (node, path[-1], path[-2], len(path) - 1)
        )
        for node, path in paths.items()
    ]
    assert_same_rows(
        graph.find_chain_roots(
            spark.createDataFrame(edges.items(), "id string, parent string")
        ),
        expected,
    )
    assert len(steps) <= 11


def test_subtree_sums_count_each_node_once(spark, steps):
    parents = build_edge_case_hierarchy()
    weights = {node: i**2 for i, node in enumerate(parents)}
    expected = dict.fromkeys([*parents, "nowhere"], 0)
    for node in parents:
        for ancestor in get_ancestor_path(parents, node):
            expected[ancestor] += weights[node]
    del expected["nowhere"]
    nodes_df = spark.createDataFrame(
        [(n, parents[n], weights[n]) for n in parents],
        "id string, parent string, w long",
    )
    assert_same_rows(graph.compute_subtree_sums(nodes_df, ["w"]), expected.items())
    assert len(steps) <= 12


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(1000), 200)
    edges = [
        *zip(path, path[1:]),
        *((2999, leaf) for leaf in range(2000, 2100)),
        (5000, 5000),
        (path[1], path[0]),
    ]
    expected = [(node, min(path)) for node in path] + [
        (node, 2000) for node in (2999, *range(2000, 2100))
    ]
    assert_same_rows(
        graph.connected_components(spark.createDataFrame(edges, "a int, b int")),
        expected,
    )


def test_find_nodes_reaching_exit(spark, steps):
    rng = random.Random(3)
    edges = [
        (0, None),
        (1000, None),
        *((node, node - 1) for node in range(1, 500) if node != 250),
    ]
    edges += [
        (node, rng.randrange(995, node))
        for node in range(1001, 1040)
        for _ in range(rng.randrange(3))
    ]
    nodes_reaching_exit = {None}
    for node, target in sorted(edges, key=lambda edge: edge[0]):
        if target in nodes_reaching_exit:
            nodes_reaching_exit.add(node)
    result_df = graph.find_nodes_reaching_exit(
        spark.createDataFrame(edges, "node int, target int")
    )
    assert_same_rows(result_df, [(node,) for node in nodes_reaching_exit - {None}])
    assert len(steps) <= 12


def test_preceding_sum_and_previous_value_span_partitions(spark, settings):
    settings({"spark.sql.shuffle.partitions": "13"})
    rng = random.Random(4)
    rows = [
        (
            rng.choice(["hot", "hot", "warm", f"cold{position % 50}"]),
            position,
            rng.choice([None, position]) if position % 400 < 90 else None,
        )
        for position in range(900)
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, at int, value int"
    )
    preceding_values = [
        [v for k, t, v in rows[:position] if k == key and v is not None]
        for key, position, _ in rows
    ]
    args = (df, ["key"], F.col("at"), F.col("value"), "result")
    assert_same_rows(
        with_preceding_sum(*args),
        [(*row, sum(values)) for row, values in zip(rows, preceding_values)],
    )
    assert_same_rows(
        with_previous_value(*args),
        [(*row, (values or [None])[-1]) for row, values in zip(rows, preceding_values)],
    )


@pytest.mark.parametrize(
    ("max_edits", "direct_limit"), [(2, 0), (2, 20), (1, 0), (3, 0)]
)
def test_finds_all_pairs_within_edit_distance(spark, max_edits, direct_limit):
    rng = random.Random(5)
    rows = [
        (
            f"r{i:03}",
            rng.choice("xxxxxxyz"),
            "".join(rng.choices("ab😀", k=rng.randint(1, 7))),
        )
        for i in range(150)
    ]
    expected = [
        (a[0], b[0], distance)
        for a, b in itertools.combinations(rows, 2)
        if a[1] == b[1] and (distance := edit_distance(a[2], b[2])) <= max_edits
    ]
    df = spark.createDataFrame(rows, "id string, block string, text string")
    assert_same_rows(
        find_pairs_within_edit_distance(df, max_edits, direct_limit), expected
    )


def test_pairs_from_large_block_are_balanced_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
        }
    )
    settings({"spark.sql.shuffle.partitions": "16"})
    df = spark.range(12_000).selectExpr(
        "id", "'one address' AS block", "'one name' AS text"
    )
    partition_sizes = [
        pair_count
        for _, pair_count in find_pairs_within_edit_distance(df, 2)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 12_000 * 11_999 // 2
        and max(partition_sizes) < 2 * sum(partition_sizes) / 16
    )


def test_skew_safe_join_does_not_match_null_keys(spark):
    df = spark.createDataFrame([(None, 1), ("a", 2), ("A", 3)], "key string, n int")
    lookup_df = spark.createDataFrame(
        [(None, "null"), ("a", "found")], "key string, value string"
    )
    assert_same_rows(
        skew_safe_join(df, lookup_df, "key"),
        [(None, 1, None), ("a", 2, "found"), ("A", 3, None)],
    )
    assert_same_rows(
        skew_safe_join(df, lookup_df, "key", "anti"), [(None, 1), ("A", 3)]
    )


def test_skew_safe_join_splits_skewed_partition_between_aggregations(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    result_df = (
        skew_safe_join(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max("payload"), F.max("count"))
    )
    result_df.collect()
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


class TestUpsert:
    spec = UNITS.narrowed_to(["name", "bauart__c", "last_modified_date"])
    old, new = datetime(2020, 1, 1), datetime(2025, 1, 1)

    def merge(self, spark, *batches, spec=None):
        existing_rows = [
            ("known", "stored", "brick", self.new),
            ("idle", "idle", None, self.old),
        ]
        target_df = spark.createDataFrame(existing_rows, self.spec.ddl)
        for batch in batches:
            changes = [(*row, (0, page_id, 0, 1)) for page_id, *row in batch]
            changes = spark.createDataFrame(
                changes, f"{self.spec.ddl}, stamp {STAMP_TYPE}"
            )
            target_df = upsert(target_df, changes, spec or self.spec)
        return target_df.select(*self.spec.names).where("id != 'idle'")

    def test_overwrites_only_updatable_columns_even_with_older_or_null_values(
        self, spark
    ):
        merged_df = self.merge(spark, [(1, "known", None, "wood", self.old)])
        assert_same_rows(merged_df, [("known", None, "brick", self.old)])

    def test_updatable_columns_can_be_extended(self, spark):
        extended_spec = replace(
            self.spec, updatable=("name", "bauart__c", "last_modified_date")
        )
        merged_df = self.merge(
            spark, [(1, "known", "B", "wood", self.old)], spec=extended_spec
        )
        assert_same_rows(merged_df, [("known", "B", "wood", self.old)])

    @pytest.mark.parametrize(
        "batches",
        [[[0, 1, 2]], [[0], [1, 2]], [[2], [0], [1]], [[1], [2, 0]], [[0, 2], [0, 2]]],
    )
    def test_is_idempotent_and_independent_of_batch_order_and_grouping(
        self, spark, batches
    ):
        records = [
            (1, "new", "A", None, self.new),
            (2, "new", "B", "wood", self.new),
            (3, "new", "C", "clay", self.old),
        ]
        merged_df = self.merge(
            spark, *[[records[i] for i in batch] for batch in batches]
        )
        assert_same_rows(
            merged_df,
            [("new", "C", None, self.old), ("known", "stored", "brick", self.new)],
        )
