"""Skew-resistant running aggregates and row numbering over ordered groups.

A window partitioned by a key sorts all rows of that key in one task. Here the rows are first
range-partitioned by key and sort order into evenly sized blocks, so a hot key spans many blocks. The
window runs within each block, and each key's carry-over from preceding blocks is joined on afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatemirror.storage.scratch import materialize


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the sum of ``amount`` over the preceding rows with the same keys, 0 for the first row.

    Keys must not be null, and ``order_by`` must be unique within each group. ``df`` is read twice
    because the range bounds are sampled, so materialize it first if it is expensive to compute.
    """
    running_df = _with_running_aggregate(
        df, keys, order_by, amount, F.sum, F.sum("_value")
    )
    preceding_sum = F.coalesce("_inside", F.lit(0)) + F.coalesce("_carried", F.lit(0))
    return running_df.select(*df.columns, preceding_sum.alias(output_col))


def with_previous_value(
    df: DataFrame, keys: Sequence[str], order_by: Column, value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``: the last non-null ``value`` among the preceding rows with the same keys.

    The preconditions of ``with_preceding_sum`` apply.
    """
    last_in_block = F.max_by(
        "_value", F.when(F.col("_value").isNotNull(), F.col("_order"))
    )
    running_df = _with_running_aggregate(
        df, keys, order_by, value, lambda column: F.last(column, True), last_in_block
    )
    return running_df.select(
        *df.columns, F.coalesce("_inside", "_carried").alias(output_col)
    )


def expand_with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    expand_fn: Callable[[DataFrame], DataFrame],
    output_col: str,
) -> DataFrame:
    """Apply ``expand_fn`` and add a 0-based row number per key as ``output_col``.

    Rows are numbered by ``order_by``, then in the order that ``expand_fn`` emits them.
    ``expand_fn`` must not shuffle. It runs once, after the only shuffle of the input rows.
    """
    expanded_df = expand_fn(
        df.repartitionByRange(*keys, order_by).sortWithinPartitions(*keys, order_by)
    )
    position_cols = {
        "_block": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    blocks_df = materialize(expanded_df.withColumns(position_cols))
    block_stats_df = blocks_df.groupBy("_block", *keys).agg(
        F.count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    offset = F.coalesce(
        F.sum("_rows").over(_preceding_rows_window(keys, "_block")), F.lit(0)
    ) - F.col("_first")
    with_offsets_df = blocks_df.join(
        materialize(block_stats_df.withColumn("_shift", offset)), ["_block", *keys]
    )
    return with_offsets_df.select(
        *expanded_df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    value: Column,
    window_fn: Callable[[str], Column],
    block_aggregate: Column,
) -> DataFrame:
    """Add the aggregates over preceding rows in the same block (``_inside``) and earlier blocks (``_carried``)."""
    partitioned_df = df.withColumns(
        {"_order": order_by, "_value": value}
    ).repartitionByRange(*keys, "_order")
    # Range bounds are sampled. Materialize the block ids so they are consistent across readers and retries.
    blocks_df = materialize(partitioned_df.withColumn("_block", F.spark_partition_id()))
    block_and_keys = ["_block", *keys]

    # Only the first and last key of a block can cross a block boundary, so each broadcast side has at
    # most two rows per shuffle partition.
    key_struct = F.struct(*keys)
    boundary_keys_df = blocks_df.groupBy("_block").agg(
        F.array(F.min(key_struct), F.max(key_struct)).alias("ends")
    )
    boundary_keys_df = boundary_keys_df.select("_block", F.inline("ends"))
    carry_over_df = (
        blocks_df.join(F.broadcast(boundary_keys_df), block_and_keys, "semi")
        .groupBy(*block_and_keys)
        .agg(block_aggregate.alias("_value"))
        .select(
            *block_and_keys,
            window_fn("_value")
            .over(_preceding_rows_window(keys, "_block"))
            .alias("_carried"),
        )
    )
    within_block = window_fn("_value").over(
        _preceding_rows_window(block_and_keys, "_order")
    )
    return blocks_df.withColumn("_inside", within_block).join(
        F.broadcast(carry_over_df), block_and_keys, "left"
    )


def _preceding_rows_window(keys: Sequence[str], order_by: str):
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
