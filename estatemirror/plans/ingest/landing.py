"""Ingest API pages into the landing zone and report failed requests."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemirror.functions import json_values
from estatemirror.functions.columns import prevent_inlining, let, map_lookup
from estatemirror.model.entities import ACCOUNTS, EXPORTED_FIELDS
from estatemirror.operators.frames import union_all
from estatemirror.operators.joins import skew_safe_join
from estatemirror.plans.ingest.paging import report_cursor_outcomes
from estatemirror.sources.api import (
    URL_CONF_KEY,
    configured_api,
    fetch_pages,
    split_large_slices,
)
from estatemirror.sources.cursors import (
    FAILED_CURSOR_OUTCOMES,
    get_cursor_outcomes,
    get_cursor_steps,
)
from estatemirror.sources.dataset import Dataset
from estatemirror.sources.http_cursor import ApiClient
from estatemirror.sources.pages import bad_pages, page_summaries, filter_pages_by_table
from estatemirror.sources.requests import (
    DEFAULT_SLICES,
    Selection,
    asked_query,
    modified_after,
    object_requests,
    query_text,
    run_objects,
    sync_requests,
)
from estatemirror.storage.scratch import materialize, new_scratch_path
from estatemirror.storage.store import TableStore

logger = logging.getLogger(__name__)

# Failure reason by HTTP status of a failed page. Any other status maps to "http_error".
FAILURE_REASONS = {400: "bad_query", 401: "unauthorized", 200: "unreadable"}


def land_api_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    api: ApiClient | None = None,
    slices: int = DEFAULT_SLICES,
    selection: Selection = Selection(),
    output_dir: str | None = None,
) -> DataFrame:
    """Land the pages of every run in ``sync_runs`` in ``output_dir`` and return their stored metadata.

    Responses are fetched from ``api``, or from the API in the session config. If neither is set, the
    responses recorded in ``api_pages`` are replayed unchanged. Runs that already have pages in
    ``output_dir`` are skipped. Slices that ended on a failed or missing page are logged and written
    to the ``cursor_problems`` table in ``output_dir``.
    """
    source = Dataset(spark, data_dir)
    target = Dataset(spark, output_dir or new_scratch_path(spark, "landing"))
    runs = pending_runs = source["sync_runs"]
    if "api_pages" in target:
        pending_runs = runs.join(
            target["api_pages"].select("run_id").distinct(), "run_id", "anti"
        )
    if api or spark.conf.get(URL_CONF_KEY, None):
        fetch_and_land_runs(
            pending_runs, api or configured_api(spark), target, slices, selection
        )
    else:
        logger.warning(
            "No API is configured. Replaying the answers that are recorded in %s.",
            source.folder,
        )
        _append_runs(
            target,
            pending_runs,
            _replay_recorded_pages(source["api_pages"], pending_runs),
        )

    landed_pages = skew_safe_join(
        target["api_pages"], run_objects(runs), ["run_id", "object_name"], "inner"
    )
    pages = materialize(
        page_summaries(landed_pages.withColumn("body_sha256", F.sha2("body", 256)))
    )
    failed_cursors = get_cursor_outcomes(_get_cursor_steps_by_slice(pages)).where(
        F.col("ending").isin(*FAILED_CURSOR_OUTCOMES)
    )
    report_cursor_outcomes(
        failed_cursors.select("cursor_id.*", "page_no", "page_id", "ending"),
        TableStore(spark, target.folder),
    )
    return pages.select(
        "run_id",
        "object_name",
        "cursor_id",
        "page_no",
        "http_status",
        "body_sha256",
        "modified_after",
    )


def failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed sync or export page with its failure reason, full response body and query.

    ``error_code`` and ``message`` are parsed from the response if it is a JSON error or an array of errors.
    """
    data = Dataset(spark, data_dir)
    cutoffs = data["sync_runs"].select("run_id", modified_after())
    sync_failures = skew_safe_join(
        bad_pages(filter_pages_by_table(data["api_pages"])), cutoffs, "run_id"
    )
    failures = [
        sync_failures.withColumns(
            {"job": F.lit("sync"), "query": asked_query(spark, F.col("modified_after"))}
        )
    ]
    if "export_pages" in data:
        query = F.coalesce(
            "query",
            query_text(
                F.lit(", ".join(EXPORTED_FIELDS)), F.lit(ACCOUNTS.source_object)
            ),
        )
        export_columns = {
            "job": F.lit("export"),
            "table_name": F.lit(ACCOUNTS.name),
            "query": query,
        }
        failures.append(bad_pages(data["export_pages"]).withColumns(export_columns))

    first_error_sql = (
        "IF(startswith(raw, '['), get(from_json(raw, 'array<string>'), 0), raw)"
    )
    error_sql = f"from_json({let('raw', json_values.parse_single_value('body'), first_error_sql)}, 'errorCode string, message string')"
    error_code, message = (
        F.expr(
            f"IF({json_values.is_string(field)}, {json_values.as_text(field)}, NULL)"
        )
        for field in ("error.errorCode", "error.message")
    )
    parsed_failures = union_all(failures).withColumn(
        "error", prevent_inlining(F.expr(error_sql))
    )
    return parsed_failures.select(
        "job",
        "page_id",
        "run_id",
        "table_name",
        "http_status",
        F.coalesce(
            map_lookup(F.col("http_status"), FAILURE_REASONS), F.lit("http_error")
        ).alias("reason"),
        error_code.alias("error_code"),
        message.alias("message"),
        F.col("body").alias("answer"),
        "modified_after",
        "query",
    )


def fetch_and_land_runs(
    runs: DataFrame,
    api: ApiClient,
    target: Dataset,
    slices: int = DEFAULT_SLICES,
    selection: Selection = Selection(),
) -> DataFrame:
    """Fetch ``runs``, append them and their pages to ``target`` in one commit, and return the landed pages.

    Error responses are landed too, so that the sync fails the batch instead of loading part of it.
    """
    api = api.with_deleted() if selection.deleted else api
    return _append_runs(
        target,
        runs,
        fetch_pages(
            split_large_slices(sync_requests(runs, slices, selection), api), api
        ),
    )


def land_account_export(
    run: DataFrame, api: ApiClient, target: Dataset, slices: int = DEFAULT_SLICES
) -> None:
    """Fetch the exported fields of all accounts, unfiltered, and append them to ``export_pages`` in ``target``."""
    requests = split_large_slices(
        object_requests(run, ACCOUNTS.source_object, EXPORTED_FIELDS, slices), api
    )
    target.append({"export_pages": fetch_pages(requests, api, obey_done=False)})


def _replay_recorded_pages(recorded_pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the recorded pages that are reachable by paginating through each cursor of ``runs``."""
    pages = skew_safe_join(
        recorded_pages, run_objects(runs), ["run_id", "object_name"], "inner"
    )
    reachable_page_ids = materialize(
        _get_cursor_steps_by_slice(materialize(page_summaries(pages))).select("page_id")
    )
    query = asked_query(recorded_pages.sparkSession, F.col("modified_after"))
    return (
        pages.join(reachable_page_ids, "page_id", "semi")
        .withColumn("query", query)
        .select(*recorded_pages.columns)
    )


def _get_cursor_steps_by_slice(summaries: DataFrame) -> DataFrame:
    """Apply ``get_cursor_steps`` with a composite key, since cursor ids are only unique per run and object."""
    return get_cursor_steps(
        summaries.withColumn(
            "cursor_id", F.struct("run_id", "object_name", "cursor_id")
        )
    )


def _append_runs(target: Dataset, runs: DataFrame, pages: DataFrame) -> DataFrame:
    new_runs = (
        runs.join(target["sync_runs"].select("run_id"), "run_id", "anti")
        if "sync_runs" in target
        else runs
    )
    return target.append({"api_pages": pages, "sync_runs": new_runs})["api_pages"]
