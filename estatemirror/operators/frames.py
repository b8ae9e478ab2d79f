"""General-purpose DataFrame utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame in a form that lets the optimizer prune joins and unions with it."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Rebalance a scan of a few small files before expensive per-row work. Large inputs are not shuffled."""
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df
        if scan_df.rdd.getNumPartitions() >= parallelism
        else scan_df.hint("rebalance")
    )


def is_broadcastable(table_df: DataFrame) -> bool:
    """Return whether a stored table's total source size, with all columns, is within the broadcast threshold."""
    threshold = (
        table_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_source_bytes(table_df) <= threshold


def is_at_least_as_large(df: DataFrame, table_df: DataFrame) -> bool:
    """Return whether the source size of ``df`` is known and at least that of the stored table ``table_df``."""
    unknown_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return _estimate_source_bytes(table_df) <= _estimate_source_bytes(df) < unknown_size


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hash_repartition(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before a step that multiplies the row count.

    Without an explicit partition count, AQE would coalesce the partitions while they are still small.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def run_concurrently(
    job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark jobs concurrently, so one job's stragglers do not leave the cluster idle."""
    items = list(items)
    if len(items) < 2:
        return [job(item) for item in items]
    spark = SparkSession.active()
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def _estimate_source_bytes(df: DataFrame) -> int:
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    )
