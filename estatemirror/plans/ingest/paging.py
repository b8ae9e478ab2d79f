"""Record scans and pagination audits over landed API pages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemirror.functions import json_values
from estatemirror.functions.columns import let
from estatemirror.model.entities import ALL_TABLES
from estatemirror.operators.conform import validate_records, shared_column_exprs
from estatemirror.operators.ordered import expand_with_row_numbers, with_preceding_sum
from estatemirror.sources.cursors import (
    FAILED_CURSOR_OUTCOMES,
    get_cursor_outcomes,
    get_cursor_steps,
)
from estatemirror.sources.dataset import Dataset
from estatemirror.sources.pages import (
    prune_record_fields,
    open_pages,
    page_summaries,
    filter_pages_by_table,
)
from estatemirror.sources.records import (
    is_data_key,
    explode_records,
    raw_field_sql,
    explode_record_json,
)
from estatemirror.storage.scratch import materialize, new_scratch_path
from estatemirror.storage.store import TableStore

logger = logging.getLogger(__name__)


def page_records_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per landed record with its raw JSON, including deleted, invalid and duplicate records.

    ``seq`` is the row number within each run and table, in arrival order.
    """
    json_object_sql = "IF(startswith(raw, '{'), raw, '{}')"
    field_names = F.filter(
        F.array_distinct(F.json_object_keys(F.expr(json_object_sql))), is_data_key
    )
    record_id = F.expr(
        let(
            "raw_id",
            f"from_json({json_object_sql}, 'Id string').Id",
            json_values.as_display_text("raw_id"),
        )
    )

    def extract_records(pages: DataFrame) -> DataFrame:
        records = explode_record_json(pages).withColumns(
            {"id": record_id, "field_count": F.size(field_names)}
        )
        return records.select(
            "page_id", "position", "run_id", "table_name", "id", "field_count", "record"
        )

    landed_pages = filter_pages_by_table(Dataset(spark, data_dir)["api_pages"])
    numbered_records = expand_with_row_numbers(
        landed_pages, ["run_id", "table_name"], "page_id", extract_records, "seq"
    )
    return numbered_records.select(
        "page_id",
        "position",
        "run_id",
        "table_name",
        "seq",
        "id",
        "field_count",
        "record",
    )


def api_paged_scan(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the records obtained by paginating through each cursor, numbered in read order.

    A cursor that hits a failed or missing page yields no records. These cursors, and those that
    report more results without a next-page link, are logged and written to the ``cursor_problems``
    table in ``output_dir``.
    """
    ids_sql = f"transform(records, fields -> {raw_field_sql('Id')})"
    parsed_pages = open_pages(
        prune_record_fields(
            filter_pages_by_table(Dataset(spark, data_dir)["api_pages"]), "Id"
        )
    )
    pages = materialize(
        parsed_pages.withColumns(
            {"record_count": F.size("records"), "records": F.expr(ids_sql)}
        )
    )
    steps = materialize(get_cursor_steps(pages))
    store = TableStore(spark, output_dir or new_scratch_path(spark, "scan"))
    report_cursor_outcomes(get_cursor_outcomes(steps).where("ending != 'done'"), store)

    valid_steps = steps.where(~F.col("ending").isin(*FAILED_CURSOR_OUTCOMES)).select(
        "cursor_id", "page_no", "page_id", "record_count"
    )
    offsets = with_preceding_sum(
        valid_steps, ["cursor_id"], F.col("page_no"), F.col("record_count"), "offset"
    )
    return (
        pages.join(offsets.select("page_id", "offset"), "page_id")
        .selectExpr("*", "posexplode(records) AS (position, raw)")
        .selectExpr(
            "cursor_id",
            "offset + position AS seq",
            "page_id",
            "object_name",
            f"{json_values.as_display_text('raw')} AS id",
        )
    )


def paging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cursor's outcome and its unread record count, based on the total on its first page.

    A cursor that stops early truncates a sync without failing it. See ``get_cursor_steps`` for the
    possible ``ending`` values.
    """
    pages = materialize(
        page_summaries(filter_pages_by_table(Dataset(spark, data_dir)["api_pages"]))
    )
    page_counts = pages.groupBy("cursor_id").agg(F.count("*").alias("pages_landed"))
    return (
        get_cursor_steps(pages)
        .groupBy("cursor_id", "ending")
        .agg(
            F.count_if("good").alias("pages_read"),
            F.sum("record_count").alias("records_read"),
            F.expr("max(IF(page_no = 0, total_size, NULL)) AS total_size"),
        )
        .join(page_counts, "cursor_id")
        .selectExpr(
            "cursor_id",
            "ending",
            "pages_landed",
            "pages_read",
            "records_read",
            "total_size",
            "total_size - records_read AS records_lost",
        )
    )


def sync_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fetched pages and records per run and table, broken down by validation state."""
    records = validate_records(
        explode_records(Dataset(spark, data_dir)["api_pages"], keep_empty_pages=True)
    )
    return (
        records.selectExpr(
            "run_id",
            "table_name",
            "good",
            "position",
            "IF(position IS NULL, NULL, state) AS state",
            *shared_column_exprs(ALL_TABLES, "id"),
        )
        .groupBy("run_id", "table_name")
        .agg(
            F.expr("count_if(coalesce(position, 0) = 0) AS page_count"),
            F.expr("count_if(NOT good) AS bad_pages"),
            F.expr("count(position) AS fetched"),
            *[
                F.expr(f"count_if(state = '{state}') AS {state}")
                for state in ("deleted", "invalid", "usable")
            ],
            F.expr("count(DISTINCT IF(state = 'usable', id, NULL)) AS distinct_ids"),
        )
    )


def report_cursor_outcomes(outcomes: DataFrame, store: TableStore) -> None:
    """Publish ``outcomes`` as the ``cursor_problems`` table and log the cursor count per outcome."""
    store.publish({"cursor_problems": outcomes})
    for outcome, cursor_count in (
        store.read("cursor_problems", "ending string")
        .groupBy("ending")
        .count()
        .collect()
    ):
        logger.warning(
            "%d cursors ended with %s; see cursor_problems in %s",
            cursor_count,
            outcome,
            store.root,
        )
