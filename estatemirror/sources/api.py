"""Fetch from the live API in parallel by distributing cursors across Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from estatemirror.errors import UsageError
from estatemirror.sources import http_cursor
from estatemirror.sources.http_cursor import ApiClient
from estatemirror.sources.pages import PAGE_SCHEMA
from estatemirror.sources.requests import slice_query, slice_seconds, split
from estatemirror.storage.scratch import IterationCheckpointer

URL_CONF_KEY = "spark.estatemirror.api.url"
VERSION_CONF_KEY = "spark.estatemirror.api.version"
TOKEN_ENV_VAR = "ESTATEMIRROR_API_TOKEN"

MAX_RECORDS_PER_SLICE = 200_000
# Minimum number of splits per oversized slice, so that a burst of records is isolated in a few iterations.
_MIN_SPLITS = 16


def configured_api(spark: SparkSession, url: str | None = None) -> ApiClient:
    """Create an API client for ``url`` or the URL in the session config, using the token from the environment.

    The URL is the query endpoint or, if an API version is configured, the server's base URL.
    """
    url = url or spark.conf.get(URL_CONF_KEY, None)
    token = os.environ.get(TOKEN_ENV_VAR)
    if not (url and token):
        raise UsageError(
            f"Fetching needs the setting {URL_CONF_KEY} and the environment variable {TOKEN_ENV_VAR}."
        )
    if version := spark.conf.get(VERSION_CONF_KEY, None):
        url = f"{url.rstrip('/')}/services/data/v{version.removeprefix('v')}/query"
    return ApiClient(url, token)


def split_large_slices(
    requests: DataFrame, client: ApiClient, max_records: int = MAX_RECORDS_PER_SLICE
) -> DataFrame:
    """Split slices repeatedly until each reports at most ``max_records`` or spans a single second.

    Otherwise all records of a bulk import would be fetched sequentially through one cursor.
    """

    def fetch_record_counts(queries: pa.Array) -> pa.Array:
        return pa.array(
            [query and client.total_size(query) for query in queries.to_pylist()],
            pa.int64(),
        )

    cloudpickle.register_pickle_by_value(http_cursor)
    record_count = F.arrow_udf(fetch_record_counts, "bigint").asNondeterministic()(
        F.when(F.isnull("records"), slice_query(F.lit("Id")))
    )
    too_large = (F.col("records") > max_records) & (slice_seconds() > 1)
    requests = requests.withColumn("records", F.lit(None).cast("bigint"))
    checkpointer = IterationCheckpointer()
    while True:
        with_record_counts = _repartition_by_connections(requests).withColumn(
            "records", F.coalesce("records", record_count)
        )
        requests, counts = checkpointer.advance(with_record_counts, too_large=too_large)
        if not counts["too_large"]:
            return requests
        num_splits = F.when(
            too_large,
            F.greatest(F.ceil(2 * F.col("records") / max_records), F.lit(_MIN_SPLITS)),
        )
        with_split_counts = requests.withColumns(
            {"parts": num_splits, "records": F.when(~too_large, F.col("records"))}
        )
        requests = split(with_split_counts, F.coalesce("parts", F.lit(1)))


def fetch_pages(
    requests: DataFrame,
    client: ApiClient,
    max_connections: int | None = None,
    obey_done: bool = True,
) -> DataFrame:
    """Return every response to ``requests``, including errors, as a landed page with its query.

    At most ``max_connections`` cursors are open at a time, one per core by default. Each task holds
    one page in memory at a time, and a retried task refetches its cursors from the start. Write the
    result before using it, since every evaluation calls the API again.
    """
    schema = to_arrow_schema(StructType.fromDDL(PAGE_SCHEMA))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for request in (request for batch in batches for request in batch.to_pylist()):
            for page_no, (status, body) in enumerate(
                client.pages(request["query"], obey_done)
            ):
                if page_no == request["most_pages"]:
                    raise OverflowError(
                        f"A cursor has more than its share of {page_no} page ids."
                    )
                page = {
                    "page_id": request["cursor_id"] + page_no,
                    "page_no": page_no,
                    "fetched_at": datetime.now(timezone.utc).replace(tzinfo=None),
                    "http_status": status,
                    "body": body,
                }
                yield pa.RecordBatch.from_pylist([request | page], schema)

    cloudpickle.register_pickle_by_value(http_cursor)
    cursors = requests.select(
        "run_id", "object_name", "cursor_id", "most_pages", "query"
    )
    # Sorting clusters the pages by run and object, which enables data skipping in later scans.
    return (
        _repartition_by_connections(cursors, max_connections)
        .sortWithinPartitions("cursor_id")
        .mapInArrow(fetch_partition, PAGE_SCHEMA)
    )


def _repartition_by_connections(
    requests: DataFrame, max_connections: int | None = None
) -> DataFrame:
    return requests.repartition(
        max_connections or requests.sparkSession.sparkContext.defaultParallelism
    )
