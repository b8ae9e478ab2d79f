"""Detect drift between the stored tables and the source, and identify the sync behavior that causes it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatemirror.functions.periods import Period, to_epoch_day
from estatemirror.model.entities import ALL_TABLES, SYNCED_TABLES
from estatemirror.model.runs import FULL, INCREMENTAL, cutoff_column, earliest_runs
from estatemirror.model.spec import TableSpec
from estatemirror.operators.conform import (
    shared_column_exprs,
    typed_column_exprs,
    get_valid_records,
)
from estatemirror.operators.frames import union_all
from estatemirror.operators.intervals import range_join
from estatemirror.operators.joins import skew_safe_join
from estatemirror.operators.ordered import with_previous_value
from estatemirror.sources.dataset import Dataset
from estatemirror.storage.scratch import materialize


def replica_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that are ``missing``, ``extra``, ``behind`` or ``ahead`` relative to the first full run.

    The last valid record for each id is used as the source version. Rows with equal modification
    times are excluded.
    """
    data = Dataset(spark, data_dir)
    run_ids = [run.run_id for run in earliest_runs(data["sync_runs"], 1, FULL)]
    source = (
        get_valid_records(
            data["api_pages"].where(F.col("run_id").isin(run_ids)), SYNCED_TABLES
        )
        .selectExpr(
            "table_name",
            "page_id",
            "position",
            *shared_column_exprs(SYNCED_TABLES, "id", "last_modified_date"),
        )
        .groupBy("table_name", "id")
        .agg(
            F.expr(
                "max_by(last_modified_date, struct(page_id, position)) AS source_modified"
            )
        )
    )
    status_sql = """CASE
        WHEN stored_modified IS NULL THEN 'missing'
        WHEN source_modified IS NULL THEN 'extra'
        WHEN stored_modified < source_modified THEN 'behind'
        ELSE 'ahead'
    END AS status"""
    return (
        _union_stored_tables(data, "last_modified_date AS stored_modified")
        .join(source, ["table_name", "id"], "full")
        .where("NOT stored_modified <=> source_modified")
        .selectExpr(
            "table_name", "id", status_sql, "stored_modified", "source_modified"
        )
    )


def frozen_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored values in insert-only columns that differ from the last valid record for their id.

    An update overwrites only three columns, so no sync corrects these. Use ``repair_stored_rows`` to
    refresh them.
    """
    data = Dataset(spark, data_dir)
    return union_all(
        _diff_insert_only_columns(data[spec.name], data["api_pages"], spec)
        for spec in SYNCED_TABLES
    )


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-order records that would overwrite a newer version.

    The upsert uses arrival order rather than modification time, so each record replaces the previous
    valid record with the same id, or the stored row if there is none.
    """
    data = Dataset(spark, data_dir)
    records = get_valid_records(data["api_pages"], SYNCED_TABLES).selectExpr(
        "table_name",
        "page_id",
        "position",
        *shared_column_exprs(SYNCED_TABLES, "id", "name", "last_modified_date"),
    )
    # Stored rows have a null page_id, so they sort before all fetched records.
    versions = union_all(
        [materialize(records), _union_stored_tables(data, "name", "last_modified_date")]
    )
    arrival_order = F.struct("page_id", "position")
    payload = F.struct("name", "last_modified_date")
    return (
        with_previous_value(
            versions, ["table_name", "id"], arrival_order, payload, "replaced"
        )
        .where("last_modified_date < replaced.last_modified_date")
        .selectExpr(
            "page_id",
            "position",
            "table_name",
            "id",
            "last_modified_date AS incoming_modified",
            "replaced.last_modified_date AS replaced_modified",
            "name != replaced.name AS name_changes",
        )
    )


def missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes in full runs that fell outside every lookback window since incremental runs began.

    ``next_run_id`` is the first incremental run that started after the change, which would have
    needed a longer lookback to capture it.
    """
    data = Dataset(spark, data_dir)
    runs = data["sync_runs"]
    full_run_pages = skew_safe_join(
        data["api_pages"],
        runs.where(F.col("run_mode") == FULL).select("run_id"),
        "run_id",
        "semi",
    )
    changes = get_valid_records(full_run_pages).selectExpr(
        "table_name", *shared_column_exprs(ALL_TABLES, "id"), "modified_at"
    )
    gap_period = Period("after", "until")
    sync_gaps = _find_sync_gaps(runs.where(F.col("run_mode") == INCREMENTAL))
    sync_gaps = sync_gaps.withColumns(
        {"first_day": gap_period.first_day, "last_day": gap_period.last_day}
    )
    return (
        range_join(changes, to_epoch_day("modified_at"), sync_gaps, keys=[])
        .where("modified_at > after AND (until IS NULL OR modified_at <= until)")
        .select("table_name", "id", "modified_at", "next_run_id")
        .distinct()
    )


def _find_sync_gaps(runs: DataFrame) -> DataFrame:
    """Return the gaps between each run (``after``) and the earliest cutoff of all later runs (``until``).

    The gap after the last run is open-ended. The window functions process only one row per run,
    regardless of how much data was fetched.
    """
    newest_first_window = Window.partitionBy("run_mode").orderBy(
        F.desc("started_at"), F.desc("run_id")
    )
    later_runs_window = newest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    all_runs_window = Window.partitionBy("run_mode")
    # A run with a negative lookback covers no time range, but still bounds the preceding gap.
    coverage_start = F.least(cutoff_column(), "started_at")
    return runs.select(
        F.greatest("started_at", F.min(cutoff_column()).over(all_runs_window)).alias(
            "after"
        ),
        F.min(coverage_start).over(later_runs_window).alias("until"),
        F.lag("run_id").over(newest_first_window).alias("next_run_id"),
    ).where("until IS NULL OR after < until")


def _union_stored_tables(data: Dataset, *columns: str) -> DataFrame:
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "id", *columns)
        for name, df in data.tables(SYNCED_TABLES).items()
    )


def _diff_insert_only_columns(
    stored: DataFrame, pages: DataFrame, spec: TableSpec
) -> DataFrame:
    column_names = [name for name in spec.frozen if spec[name].source]
    string_array_sql = (
        "array(" + ", ".join(f"CAST({name} AS string)" for name in column_names) + ")"
    )
    source = (
        get_valid_records(pages, [spec])
        .selectExpr("page_id", "position", "texts", *typed_column_exprs(spec, ["id"]))
        .groupBy("id")
        .agg(F.expr("max_by(texts, struct(page_id, position)) AS texts"))
        .selectExpr("id", *typed_column_exprs(spec, column_names))
        .selectExpr("id", f"{string_array_sql} AS source_value")
    )
    # Force a sort-merge join: Spark estimates an array's size as one element and could broadcast a large table.
    return (
        stored.selectExpr("id", f"{string_array_sql} AS stored_value")
        .join(source.hint("merge"), "id")
        .where("stored_value != source_value")
        .withColumn("column_name", F.split(F.lit(" ".join(column_names)), " "))
        .selectExpr(
            f"'{spec.name}' AS table_name",
            "id",
            "inline(arrays_zip(column_name, stored_value, source_value))",
        )
        .where("NOT stored_value <=> source_value")
    )
