"""Data profiles for sizing and sanity-checking a load. Estimates use fixed-size, mergeable sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemirror.model.entities import ALL_TABLES
from estatemirror.model.spec import TableSpec
from estatemirror.operators.conform import shared_column_exprs, get_valid_records
from estatemirror.operators.frames import union_all
from estatemirror.sources.dataset import Dataset
from estatemirror.sources.records import timestamp_ntz_literal

INDEXED_COLUMNS = {
    "accounts": ("name", "owner_id", "parent_id"),
    "objekts": ("name", "eigentumer__c", "hausmeister__c"),
    "units": ("name", "objekt__c", "type_of_unit__c"),
    "owner_relationships": ("owner__c", "unit__c", "parent_objekt__c"),
}
SKEW_PRONE_COLUMNS = {
    "owner_relationships": ("owner__c", "parent_objekt__c"),
    "units": ("objekt__c",),
    "objekts": ("messdienstleister__c",),
}
DEFAULT_STORED_AT = datetime(2025, 3, 1, 2)

# 2^14 HyperLogLog registers give a distinct count error of about 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
# The count error of a frequent value is at most 3.5 * total rows / _MAX_TRACKED_ITEMS.
_MAX_TRACKED_ITEMS = 8192


def column_fill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null count, blank count and max length per stored column to detect misaligned or unloaded fields."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        _profile_completeness(dataset[spec.name], spec) for spec in ALL_TABLES
    )


def approx_key_cardinality(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Mapping[str, Sequence[str]] = INDEXED_COLUMNS,
) -> DataFrame:
    """Return the non-null count and approximate distinct count of each column."""
    # Hash the values first because the sketch ignores empty strings.
    sketch_sql = f"hll_sketch_agg(IF({{column}} IS NULL, NULL, xxhash64({{column}})), {_HLL_PRECISION})"
    return _aggregate_per_column(
        Dataset(spark, data_dir),
        columns,
        f"hll_sketch_estimate({sketch_sql}) AS distinct_estimate",
    )


def approx_heavy_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Mapping[str, Sequence[str]] = SKEW_PRONE_COLUMNS,
    share: float = 0.01,
) -> DataFrame:
    """Find hot keys (owners, buildings, providers) that make up at least ``share`` of a column's non-null rows.

    There are no false negatives. Values slightly below ``share`` may be included, but none below half of it.
    """
    threshold = 0.75 * share
    max_heavy_keys = int(1 / threshold) + 1
    top_k_sql = f"approx_top_k({{column}}, {2 * max_heavy_keys}, {max(_MAX_TRACKED_ITEMS, 32 * max_heavy_keys)}) AS frequent"
    return (
        _aggregate_per_column(Dataset(spark, data_dir), columns, top_k_sql)
        .selectExpr("*", "inline(frequent) AS (key_value, row_estimate)")
        .where(f"key_value IS NOT NULL AND row_estimate >= filled_rows * {threshold}")
        .select("table_name", "column_name", "key_value", "filled_rows", "row_estimate")
    )


def approx_area_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Return approximate floor area percentiles per raw unit type value, as a plausibility check."""
    units = (
        Dataset(spark, data_dir)["units"]
        .selectExpr("type_of_unit__c", "wohnflache__c AS floor_area")
        .dropna()
    )
    return _compute_approx_quantiles(
        units, "type_of_unit__c", "floor_area", "unit_count", percentiles
    )


def approx_sync_lag_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = DEFAULT_STORED_AT,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Return approximate percentiles per table of the lag (ms) from a change after ``since`` to its first fetch."""
    changes = (
        get_valid_records(Dataset(spark, data_dir)["api_pages"])
        .where(F.col("modified_at") > timestamp_ntz_literal(since))
        .selectExpr(
            "table_name",
            *shared_column_exprs(ALL_TABLES, "id"),
            "modified_at",
            "fetched_at",
        )
        .groupBy("table_name", "id", "modified_at")
        .agg(
            F.expr(
                "(min(fetched_at) - modified_at) div INTERVAL '0.001' SECOND AS lag_ms"
            )
        )
    )
    return _compute_approx_quantiles(
        changes, "table_name", "lag_ms", "change_count", percentiles
    )


def _profile_completeness(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Unpivot the table and aggregate by column position, which avoids separate aggregates for each column."""
    values_sql = ", ".join(
        (
            column.name
            if column.data_type == "string"
            else f"IF({column.name} IS NULL, NULL, '')"
        )
        for column in spec.columns
    )
    names_sql = ", ".join(f"'{name}'" for name in spec.names)
    is_string_sql = (
        "array("
        + ", ".join(str(column.data_type == "string") for column in spec.columns)
        + ")[place]"
    )
    # Add one null per column so an empty table still lists its columns. It is subtracted from the counts below.
    placeholders = df.sparkSession.range(len(spec.columns), numPartitions=1).selectExpr(
        "int(id)", "NULL"
    )
    return (
        df.selectExpr(f"posexplode(array({values_sql})) AS (place, cell)")
        .union(placeholders)
        .groupBy("place")
        .agg(
            F.expr("count(*) - 1 AS row_count"),
            F.expr("count_if(cell IS NULL) - 1 AS null_count"),
            F.expr("count_if(rtrim(cell) = '') AS blanks"),
            F.expr("max(length(cell)) AS longest"),
        )
        .selectExpr(
            f"'{spec.name}' AS table_name",
            f"array({names_sql})[place] AS column_name",
            "row_count",
            "null_count",
            f"IF({is_string_sql}, blanks, NULL) AS blank_count",
            f"IF({is_string_sql}, longest, NULL) AS longest",
        )
    )


def _aggregate_per_column(
    dataset: Dataset, columns: Mapping[str, Sequence[str]], agg_template: str
) -> DataFrame:
    """Compute ``filled_rows`` and ``agg_template`` for each ``{column}``, in one pass per table."""

    def summarize_table(table_name: str) -> DataFrame:
        structs_sql = ", ".join(
            f"struct('{name}' AS column_name, count({name}) AS filled_rows, {agg_template.format(column=name)})"
            for name in columns[table_name]
        )
        summary = dataset[table_name].selectExpr(f"array({structs_sql}) AS lines")
        return summary.selectExpr(f"'{table_name}' AS table_name", "inline(lines)")

    return union_all(map(summarize_table, columns))


def _compute_approx_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    count_col: str,
    percentiles: Sequence[int],
) -> DataFrame:
    estimates = F.percentile_approx(
        value_col, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        df.groupBy(group_col)
        .agg(F.count("*").alias(count_col), estimates.alias("estimates"))
        .select(
            "*",
            F.inline(F.arrays_zip(F.lit(list(percentiles)), "estimates")).alias(
                "percentile", value_col
            ),
        )
        .select(group_col, "percentile", count_col, value_col)
    )
