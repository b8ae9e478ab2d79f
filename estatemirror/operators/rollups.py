"""Aggregation of child rows onto their parent rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatemirror.model.spec import PRIMARY_KEY


def roll_up(
    parent_df: DataFrame,
    child_df: DataFrame,
    foreign_key: str,
    counts: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate child rows by ``foreign_key`` onto each parent, replacing existing columns of the same name.

    ``counts`` maps output columns to conditions and gives the number of matching children, 0 if none.
    ``maxima`` maps output columns to values and gives their maximum, null if none. Children are
    partially aggregated before the shuffle, so a parent with many children does not cause skew.
    """
    counts, maxima = counts or {}, maxima or {}
    aggregates_df = child_df.groupBy(F.col(foreign_key).alias(PRIMARY_KEY)).agg(
        *[
            F.count_if(condition).cast("int").alias(name)
            for name, condition in counts.items()
        ],
        *[F.max(value).alias(name) for name, value in maxima.items()],
    )
    joined_df = parent_df.drop(*counts, *maxima).join(
        aggregates_df, PRIMARY_KEY, "left"
    )
    return joined_df.fillna(0, list(counts)) if counts else joined_df


def count_children(child_df: DataFrame, foreign_key: str, output_col: str) -> DataFrame:
    """Return each parent ``id`` with its child count as ``output_col``, omitting parents without children."""
    return child_df.groupBy(F.col(foreign_key).alias(PRIMARY_KEY)).agg(
        F.count("*").alias(output_col)
    )
