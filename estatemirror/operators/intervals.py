"""Interval merging, gap detection and point-in-interval range joins.

The periods of each key are first aggregated to one row per start day. A window partition therefore
holds at most one row per calendar day, regardless of how many input rows the key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatemirror.functions.columns import prevent_inlining
from estatemirror.functions.periods import Period
from estatemirror.operators.joins import skew_safe_join

# Bin (cell) widths for the range join, as powers of two in days. The last width covers all dates.
_CELL_BITS = (4, 8, 12, 31)
_MAX_CELLS = 8


def aggregate_by_start_day(
    df: DataFrame, keys: Sequence[str], period: Period
) -> DataFrame:
    """Aggregate periods to one row per key and start day (``first_day``), with dates as day numbers.

    ``periods`` is the row count, ``last_day`` is their latest end, ``covered_to`` is the latest end
    of the periods that started earlier and ``next_start`` is the next start day.
    """
    start_day_window = Window.partitionBy(*keys).orderBy("first_day")
    preceding_window = start_day_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.where(period.has_days())
        .groupBy(*keys, period.first_day.alias("first_day"))
        .agg(F.max(period.last_day).alias("last_day"), F.count("*").alias("periods"))
        .withColumns(
            {
                "covered_to": F.max("last_day").over(preceding_window),
                "next_start": F.lead("first_day").over(start_day_window),
            }
        )
    )


def find_gaps(df: DataFrame, keys: Sequence[str], period: Period) -> DataFrame:
    """Return ``gap_start``, ``gap_end`` and ``gap_days`` for each gap between the periods of a key."""
    return (
        aggregate_by_start_day(df, keys, period)
        .where("first_day > covered_to + 1")
        .selectExpr(
            *keys,
            "date_from_unix_date(covered_to + 1) AS gap_start",
            "date_from_unix_date(first_day - 1) AS gap_end",
            "first_day - covered_to - 1 AS gap_days",
        )
    )


def merge_intervals(df: DataFrame, keys: Sequence[str], period: Period) -> DataFrame:
    """Merge the overlapping or adjacent periods of each key, returning ``first_day`` and ``last_day``."""
    new_interval_start = F.expr("IF(first_day <= covered_to + 1, NULL, first_day)")
    interval_start = F.max(new_interval_start).over(
        Window.partitionBy(*keys).orderBy("first_day")
    )
    return (
        aggregate_by_start_day(df, keys, period)
        .withColumn("first_day", interval_start)
        .groupBy(*keys, "first_day")
        .agg(F.max("last_day").alias("last_day"))
    )


def range_join(
    points_df: DataFrame, day: Column, intervals_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join ``points_df`` to ``intervals_df`` on ``keys`` and ``first_day <= day <= last_day``.

    Joining on the keys alone would compare every point of a hot key with every interval. Instead, each
    interval is assigned to the few date bins it overlaps, using a bin width that suits its length, and
    each point probes its own bin at every width.
    """
    bin_width_cases = " ".join(
        f"WHEN last_day - first_day < {_MAX_CELLS << bits} THEN {bits}"
        for bits in _CELL_BITS[:-1]
    )
    binned_df = intervals_df.selectExpr(
        "*", f"CASE {bin_width_cases} ELSE {_CELL_BITS[-1]} END AS _bits"
    ).selectExpr(
        "*",
        "explode(sequence(shiftright(first_day, _bits), shiftright(last_day, _bits))) AS _cell",
    )
    probes_df = points_df.withColumn("_day", prevent_inlining(day)).withColumn(
        "_bits", F.explode(F.lit(list(_CELL_BITS)))
    )
    probes_df = probes_df.selectExpr("*", "shiftright(_day, _bits) AS _cell")
    joined_df = skew_safe_join(probes_df, binned_df, [*keys, "_bits", "_cell"], "inner")
    return joined_df.where("_day BETWEEN first_day AND last_day").drop(
        "_day", "_bits", "_cell"
    )
