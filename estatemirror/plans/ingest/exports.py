"""Exports of fetched records as directories of UTF-8 JSON Lines files.

An export is written to a new directory and then committed, which atomically replaces the previous
export of that name. A failed export therefore leaves the previous one in place.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from estatemirror.functions import json_values
from estatemirror.model.entities import ALL_TABLES, EXPORTED_FIELDS
from estatemirror.operators.frames import run_concurrently, union_all
from estatemirror.plans.ingest.paging import report_cursor_outcomes
from estatemirror.sources.cursors import (
    FAILED_CURSOR_OUTCOMES,
    get_cursor_outcomes,
    get_cursor_steps,
)
from estatemirror.sources.dataset import Dataset
from estatemirror.sources.pages import open_pages, filter_pages_by_table
from estatemirror.sources.records import (
    raw_field_sql,
    explode_record_json,
    build_source_field_exprs,
)
from estatemirror.storage.scratch import materialize, new_scratch_path
from estatemirror.storage.store import ALL_ROWS_PREDICATE, TableStore

logger = logging.getLogger(__name__)

ACCOUNT_EXPORT = "account_export"
ACCOUNT_EXPORT_SCHEMA = (
    "Id string, Name string, FirstName string, LastName string, IsPersonAccount boolean, "
    "attributes struct<type: string, url: string>"
)


def account_json_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the five-field account records, including nulls and metadata, and return the exported rows.

    Each cursor in ``export_pages`` is followed as long as a page links to a next page. A cursor that hits
    an invalid or missing page keeps the records read so far and is reported in ``cursor_problems``.
    """
    store = TableStore(spark, output_dir or new_scratch_path(spark, "export"))
    parsed_pages_df = open_pages(Dataset(spark, data_dir)["export_pages"])
    pages_df = materialize(
        parsed_pages_df.withColumn("record_count", F.size("records"))
    )
    cursor_steps_df = materialize(get_cursor_steps(pages_df, obey_done=False))
    attributes_expr = f"from_json({json_values.as_json(raw_field_sql('attributes'))}, 'map<string, string>') AS attributes"
    accounts_df = (
        pages_df.join(cursor_steps_df, "page_id", "semi")
        .selectExpr("explode(records) AS fields")
        .selectExpr(attributes_expr, *build_source_field_exprs(EXPORTED_FIELDS))
    )
    write_metrics = Observation()
    path = store.new_path(ACCOUNT_EXPORT)
    accounts_df.observe(write_metrics, F.count("*").alias("records")).write.json(
        path, ignoreNullFields=False
    )
    store.commit({ACCOUNT_EXPORT: {path: ALL_ROWS_PREDICATE}})
    logger.info("Exported %d records to %s", write_metrics.get["records"], path)
    report_cursor_outcomes(
        get_cursor_outcomes(cursor_steps_df).where(
            F.col("ending").isin(*FAILED_CURSOR_OUTCOMES)
        ),
        store,
    )
    exported_df = spark.read.schema(ACCOUNT_EXPORT_SCHEMA).json(
        get_export_path(store, ACCOUNT_EXPORT)
    )
    flattened_df = exported_df.selectExpr(
        "*", "attributes.type AS attributes_type", "attributes.url AS attributes_url"
    )
    return flattened_df.drop("attributes")


def json_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export every landed record in full to ``<table>_records`` and return the record counts per export."""
    store = TableStore(spark, output_dir or new_scratch_path(spark, "export"))
    pages_df = Dataset(spark, data_dir)["api_pages"]
    export_dfs = {
        f"{spec.name}_records": explode_record_json(
            filter_pages_by_table(pages_df, [spec])
        ).select("record")
        for spec in ALL_TABLES
    }
    paths = {name: store.new_path(name) for name in export_dfs}
    run_concurrently(lambda name: export_dfs[name].write.text(paths[name]), export_dfs)
    store.commit({name: {path: ALL_ROWS_PREDICATE} for name, path in paths.items()})
    return union_all(
        spark.read.text(get_export_path(store, name)).selectExpr(
            f"'{name}' AS export_name",
            "count(*) AS record_count",
            "count(get_json_object(value, '$.Id')) AS records_with_id",
        )
        for name in export_dfs
    )


def get_export_path(store: TableStore, name: str) -> str:
    """Return the directory of the currently committed export with the given name."""
    (path,) = store.parts(name)
    return path
