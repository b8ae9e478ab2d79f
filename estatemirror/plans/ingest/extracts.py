"""Extraction of typed rows from landed records, with each intermediate step available as its own job.

``page_id`` and ``position`` identify the source record in every result. Duplicates and older versions
are retained, and foreign keys are not validated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemirror.functions import json_values
from estatemirror.model.entities import ACCOUNTS, LINKS, OBJEKTS, UNITS
from estatemirror.model.runs import INCREMENTAL, cutoff_column
from estatemirror.model.spec import TableSpec
from estatemirror.operators.conform import (
    get_non_deleted_records,
    typed_column_exprs,
    typed_value_sql,
    get_valid_records,
    source_text_sql,
)
from estatemirror.operators.joins import skew_safe_join
from estatemirror.sources.dataset import Dataset
from estatemirror.sources.records import (
    is_data_key,
    explode_records,
    build_source_field_exprs,
)

DEFAULT_FIELDS = (
    "Id",
    "Name",
    "OwnerId",
    "IsDeleted",
    "SystemModstamp",
    "BillingAddress",
)


def extract_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid account records from all runs, with the full ``accounts`` schema."""
    return _extract_typed_records(spark, data_dir, ACCOUNTS)


def extract_objekts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid building records from all runs, with the full ``objekts`` schema."""
    return _extract_typed_records(spark, data_dir, OBJEKTS)


def extract_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid unit records from all runs, with the full ``units`` schema."""
    return _extract_typed_records(spark, data_dir, UNITS)


def extract_owner_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid ownership links from all runs, with the full ``owner_relationships`` schema."""
    return _extract_typed_records(spark, data_dir, LINKS)


def extract_fields(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: Sequence[str] = DEFAULT_FIELDS,
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Extract the given source fields from every landed record, unfiltered and under their source names.

    A field that is missing or cannot be cast is null. See ``build_source_field_exprs`` for the types.
    """
    field_exprs = build_source_field_exprs(fields, types)
    records_df = explode_records(Dataset(spark, data_dir)["api_pages"], fields=fields)
    return records_df.selectExpr("page_id", "position", "object_name", *field_exprs)


def strip_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landed record as JSON, without the keys that start with ``attributes``."""
    records_df = explode_records(Dataset(spark, data_dir)["api_pages"])
    json_key_sql = "trim(BOTH '[]' FROM to_json(array(entry.key)))"
    json_member_sql = f"concat({json_key_sql}, ':', coalesce({json_values.as_json('entry.value')}, 'null'))"
    return records_df.withColumn(
        "fields", F.map_filter("fields", lambda key, _: is_data_key(key))
    ).selectExpr(
        "page_id",
        "position",
        "table_name",
        f"concat('{{', array_join(transform(map_entries(fields), entry -> {json_member_sql}), ','), '}}') AS record",
    )


def map_fields(
    spark: SparkSession, data_dir: str, *, spec: TableSpec = OBJEKTS
) -> DataFrame:
    """Map a table's non-deleted records to its column names, keeping the values as raw source text."""
    records_df = get_non_deleted_records(Dataset(spark, data_dir)["api_pages"], [spec])
    return records_df.selectExpr(
        "page_id",
        "position",
        *[
            f"{source_text_sql(spec, column.name)} AS {column.name}"
            for column in spec.loaded
        ],
    )


def coerce_types(
    spark: SparkSession, data_dir: str, *, spec: TableSpec = UNITS
) -> DataFrame:
    """Cast a table's non-deleted records to its column types, replacing invalid values with null.

    ``faulty_columns`` lists the columns that failed validation.
    """
    records_df = get_non_deleted_records(Dataset(spark, data_dir)["api_pages"], [spec])
    cast_exprs = [
        f"IF(array_contains(faulty, '{column.name}'), NULL, {typed_value_sql(spec, column.name)}) AS {column.name}"
        for column in spec.loaded
    ]
    return records_df.withColumn("faulty", F.col("faults.column_name")).selectExpr(
        "page_id", "position", *cast_exprs, "array_join(faulty, ',') AS faulty_columns"
    )


def fill_defaults(
    spark: SparkSession, data_dir: str, *, spec: TableSpec = ACCOUNTS
) -> DataFrame:
    """Return, for each valid record, the columns that have no source field or have a default.

    Defaults apply only to columns with no source field. An explicit null in a record stays null.
    """
    column_names = [
        column.name
        for column in spec.columns
        if column.source is None or column.default
    ]
    return _extract_typed_records(spark, data_dir, spec, ["id", *column_names])


def filter_not_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed records that are not flagged as deleted. Most records have no flag and are kept."""
    records_df = explode_records(
        Dataset(spark, data_dir)["api_pages"], fields=()
    ).where("NOT deleted")
    return records_df.selectExpr(
        "page_id", "position", "run_id", "table_name", "source_id AS id"
    )


def filter_modified_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-deleted records of each incremental run that were modified strictly after its cutoff.

    Records without a parseable timestamp are excluded, although a sync retains them in order to reject them.
    """
    dataset = Dataset(spark, data_dir)
    incremental_runs_df = dataset["sync_runs"].where(F.col("run_mode") == INCREMENTAL)
    cutoffs_df = incremental_runs_df.select("run_id", cutoff_column().alias("cutoff"))
    records_df = explode_records(
        skew_safe_join(dataset["api_pages"], cutoffs_df, "run_id", "inner"), fields=()
    )
    return records_df.where("NOT deleted AND modified_at > cutoff").selectExpr(
        "page_id",
        "position",
        "run_id",
        "table_name",
        "source_id AS id",
        "modified_at",
        "cutoff",
    )


def _extract_typed_records(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    column_names: Sequence[str] | None = None,
) -> DataFrame:
    records_df = get_valid_records(Dataset(spark, data_dir)["api_pages"], [spec])
    return records_df.selectExpr(
        "page_id", "position", *typed_column_exprs(spec, column_names)
    )
