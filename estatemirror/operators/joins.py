"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatemirror.operators.frames import is_at_least_as_large, is_broadcastable


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be arbitrarily skewed, to ``lookup_df`` on identically named columns.

    AQE splits a skewed partition only when both sides were shuffled just for the join and no
    downstream step relies on its partitioning. That does not hold for a plain equi-join next to
    an aggregation on the same key. A null-safe comparison hashes the keys differently from an
    aggregation, so the split stays possible. Null keys still never match, and Spark still
    broadcasts a side that it finds to be small.

    A side that comes directly from another ``skew_safe_join`` on the same key is not reshuffled, so it
    must be materialized first.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_looked_up_{key}" for key in join_keys}
    lookup_df = lookup_df.where(
        " AND ".join(f"{key} IS NOT NULL" for key in join_keys)
    ).withColumnsRenamed(key_aliases)
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    return df.join(lookup_df, F.expr(join_condition), how).drop(*key_aliases.values())


def prefilter_by_batch_keys(
    table_df: DataFrame, batch_df: DataFrame, join_key: str
) -> DataFrame:
    """Filter a stored table to the join keys in ``batch_df``, so other rows are scanned but not shuffled.

    Spark broadcasts the batch keys if there are few enough. The table is returned unfiltered if it is
    broadcastable itself or no larger than the batch, which saves two stages and a scan of the batch.
    """
    if is_broadcastable(table_df) or is_at_least_as_large(batch_df, table_df):
        return table_df
    return table_df.join(batch_df.select(join_key).distinct(), join_key, "semi")


def join_parent(
    df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    how: str = "left",
    **columns: str,
) -> DataFrame:
    """Join to ``parent_df`` on ``foreign_key`` and add the parent columns given as ``new_name="column"``.

    With no columns, ``how="semi"`` keeps the rows that have a parent and ``how="anti"`` keeps the
    orphan rows.
    """
    select_exprs = [f"{column} AS {alias}" for alias, column in columns.items()]
    return skew_safe_join(
        df,
        parent_df.selectExpr(f"id AS {foreign_key}", *select_exprs),
        foreign_key,
        how,
    )
