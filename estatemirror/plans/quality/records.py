"""Schema validation and schema drift detection for fetched records.

The four checks cover every non-deleted record across all runs. Each scans the API pages once.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemirror.functions.columns import ascii_lower
from estatemirror.model.site import apply_source_field_overrides
from estatemirror.model.spec import ColumnSpec
from estatemirror.operators.conform import (
    FIELD_MISSING,
    NOT_CASTABLE,
    NULL_VALUE,
    TOO_LONG,
    get_non_deleted_records,
    case_by_table,
)
from estatemirror.sources.dataset import Dataset
from estatemirror.sources.records import is_data_key, explode_records


def check_fields_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mapped source fields missing from a record. Keys are case-sensitive, and a null counts as present."""
    source_fields_sql = _build_column_map_sql(
        spark, lambda column: (column.name, column.source), "string"
    )
    return _get_validation_errors(
        spark,
        data_dir,
        FIELD_MISSING,
        f"({source_fields_sql})[column_name] AS source_field",
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find explicit nulls in required columns, even if the column has a default."""
    return _get_validation_errors(spark, data_dir, NULL_VALUE)


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that exceed their column's max length in code points, ignoring trailing spaces."""
    max_lengths_sql = _build_column_map_sql(
        spark, lambda column: (column.name, column.max_length), "int"
    )
    detail_exprs = (
        f"({max_lengths_sql})[column_name] AS max_length",
        "length(rtrim(value)) AS actual_length",
    )
    return _get_validation_errors(spark, data_dir, TOO_LONG, *detail_exprs)


def check_castable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that cannot be cast to their column's type because they are malformed or overflow after rounding."""
    return _get_validation_errors(spark, data_dir, NOT_CASTABLE, "value AS raw_value")


def source_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmapped source fields with their record count, first and last run, and any case-insensitive match.

    Records are grouped by key list first, so only the few distinct lists need to be
    exploded.
    """
    key_lists = (
        explode_records(Dataset(spark, data_dir)["api_pages"])
        .groupBy("table_name", F.map_keys("fields").alias("keys"))
        .agg(
            F.count("*").alias("records"),
            F.min("run_id").alias("first_run"),
            F.max("run_id").alias("last_run"),
        )
    )
    mapped_fields = F.expr(
        _build_column_map_sql(
            spark, lambda column: (column.source.lower(), column.source), "string"
        )
    )
    return (
        key_lists.withColumn("field_name", F.explode(F.array_distinct("keys")))
        .where(is_data_key(F.col("field_name")))
        .groupBy("table_name", "field_name")
        .agg(
            F.sum("records").alias("record_count"),
            F.min("first_run").alias("first_run_id"),
            F.max("last_run").alias("last_run_id"),
        )
        .withColumn(
            "resembles", F.try_element_at(mapped_fields, ascii_lower("field_name"))
        )
        .where("NOT resembles <=> field_name")
    )


def _get_validation_errors(
    spark: SparkSession, data_dir: str, error_type: str, *detail_exprs: str
) -> DataFrame:
    return (
        get_non_deleted_records(Dataset(spark, data_dir)["api_pages"])
        .selectExpr(
            "page_id", "position", "table_name", "source_id AS id", "inline(faults)"
        )
        .where(f"problem = '{error_type}'")
        .selectExpr(
            "page_id", "position", "column_name", "table_name", "id", *detail_exprs
        )
    )


def _build_column_map_sql(
    spark: SparkSession, entry_fn: Callable[[ColumnSpec], tuple], value_type: str
) -> str:
    """Build the SQL for a constant map with one entry per loaded column of the row's table."""
    return case_by_table(
        apply_source_field_overrides(spark),
        lambda spec: f"from_json('{json.dumps(dict(map(entry_fn, spec.loaded)))}', 'map<string, {value_type}>')",
    )
