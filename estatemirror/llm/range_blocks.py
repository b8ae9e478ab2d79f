"""Range partitioning with explicit bounds, so that a row can be replicated to several ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from estatemirror.operators.frames import get_shuffle_partitions

# Sampled blocks vary in size, so use many per partition to reduce skew.
_BLOCKS_PER_PARTITION = 20
MAX_BLOCKS = 200_000


class RangeBlocks:
    """Splits the value range of the single column of ``values_df`` into blocks, using sampled bounds.

    The sample only affects load balancing. Every value maps to a block, even if it is not in the input.

    Attributes:
        bounds: A constant array with the inclusive lower bound of each block after block 0.
        last: The index of the last block, at most ``MAX_BLOCKS``.
    """

    def __init__(self, values_df: DataFrame):
        values_df = values_df.toDF("position")
        target_blocks = min(
            _BLOCKS_PER_PARTITION * get_shuffle_partitions(values_df.sparkSession),
            MAX_BLOCKS // 2,
        )
        is_sampled = F.isnotnull("position") & (
            F.pmod(F.xxhash64("position"), F.lit(max(values_df.count(), 1)))
            < target_blocks
        )
        sample_df = values_df.where(is_sampled).distinct().limit(2 * target_blocks)
        self.last, bounds_json = sample_df.agg(
            F.count("*"), F.to_json(F.sort_array(F.collect_list("position")))
        ).first()
        self.bounds = F.from_json(
            F.lit(bounds_json), ArrayType(values_df.schema[0].dataType)
        )

    def of(self, value: Column) -> Column:
        """Return the block index of ``value`` using binary search. Nulls map to block 0."""
        steps = F.lit([1 << bit for bit in reversed(range(self.last.bit_length() + 1))])

        def advance(block: Column, step: Column) -> Column:
            return F.when(
                F.get(self.bounds, block + step - 1) <= value, block + step
            ).otherwise(block)

        return F.aggregate(steps, F.lit(0), advance)
