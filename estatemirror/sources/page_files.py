"""Read pages from JSON files laid out as ``<run>/<object>/page-<number>.json``.

The run id is parsed from the digits in the run folder's name, so ``run-7`` is run 7 and ``2025-03-01``
is run 20250301. The pages of one run and object form one cursor and are numbered from 0.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from estatemirror.errors import UsageError
from estatemirror.functions.columns import map_lookup
from estatemirror.model.entities import ALL_TABLES
from estatemirror.operators.frames import create_empty_df, union_all
from estatemirror.sources.http_cursor import NO_RESPONSE_STATUS
from estatemirror.sources.pages import (
    PAGE_SCHEMA,
    PAGES_PER_RUN,
    RUN_ID_RULE,
    first_page_id,
    page_summaries,
)

_PAGE_PATH_PATTERN = r"(.*/([^/]+))/([^/]+)/page-(\d+)\.json$"
_PAGES_PER_OBJECT = PAGES_PER_RUN // len(ALL_TABLES)


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in ``folder`` as landed pages.

    A file that is empty, or missing although a next-page link or a later page number implies it,
    produces a bad page. This fails the batch instead of silently truncating it.

    Raises:
        UsageError: If an id cannot be derived from a path, or two paths map to the same id.
    """
    files = _read_text_files(spark.read, folder)
    # The scan skips zero-byte files, but its file listing includes them.
    listed_files = _numbered(
        spark.createDataFrame(
            pa.table({"path": pa.array(files.inputFiles(), pa.string())})
        )
    )
    _validate_file_names(listed_files)
    pages = _convert_files_to_pages(files)

    def shift_pages(df: DataFrame, offset: int) -> DataFrame:
        return df.selectExpr(
            f"page_id + {offset} AS page_id",
            "run_id",
            "object_name",
            "cursor_id",
            f"page_no + {offset} AS page_no",
        )

    pages_with_next = page_summaries(pages).where("has_more AND has_link")
    expected_pages = union_all(
        [
            shift_pages(listed_files, 0),
            shift_pages(listed_files.where("page_no > 0"), -1),
            shift_pages(pages_with_next, 1),
        ]
    )
    missing_pages = expected_pages.distinct().join(pages, "page_id", "anti")
    error_pages = missing_pages.withColumns(
        {
            "http_status": F.lit(NO_RESPONSE_STATUS),
            "body": F.lit("The page file is empty or absent."),
        }
    )
    return union_all([create_empty_df(spark, PAGE_SCHEMA), pages, error_pages])


def find_missing_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bad pages that represent empty or missing files. Streaming reads never emit these."""
    return read_page_files(spark, folder).where(
        F.col("http_status") == NO_RESPONSE_STATUS
    )


def stream_page_files(
    spark: SparkSession, reader: DataStreamReader, folder: str
) -> DataFrame:
    """Stream page files as they land. File names present at startup are validated as in a batch read."""
    read_page_files(spark, folder)
    return _convert_files_to_pages(_read_text_files(reader, folder))


def _read_text_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    return reader.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="page-*.json"
    )


def _convert_files_to_pages(files: DataFrame) -> DataFrame:
    mtime_interval_sql = (
        "unix_micros(_metadata.file_modification_time) * INTERVAL '0.000001' SECOND"
    )
    contents = files.selectExpr(
        "_metadata.file_path AS path", "value", f"{mtime_interval_sql} AS written"
    )
    return _numbered(contents).selectExpr(
        "coalesce(page_id, raise_error(concat('Cannot number the page ', path))) AS page_id",
        "run_id",
        "object_name",
        "cursor_id",
        "page_no",
        "TIMESTAMP_NTZ '1970-01-01' + written AS fetched_at",
        "200 AS http_status",
        "value AS body",
        "string(NULL) AS query",
    )


def _numbered(files: DataFrame) -> DataFrame:
    """Filter to files of known objects and parse ids from ``path``. ``page_id`` is null if it cannot be derived."""
    run_folder, run_name, object_name, page_no = (
        F.regexp_extract(F.url_decode("path"), _PAGE_PATH_PATTERN, n)
        for n in (1, 2, 3, 4)
    )
    offsets = {
        spec.source_object: index * _PAGES_PER_OBJECT
        for index, spec in enumerate(ALL_TABLES)
    }
    parsed = files.where(object_name.isin(*offsets)).withColumns(
        {
            "run_folder": run_folder,
            "run_id": F.regexp_replace(run_name, r"\D", "").try_cast("bigint"),
            "object_name": object_name,
            "page_no": page_no.try_cast("int"),
        }
    )
    with_cursor_id = parsed.withColumn(
        "cursor_id", first_page_id("run_id") + map_lookup(F.col("object_name"), offsets)
    )
    return with_cursor_id.withColumn(
        "page_id",
        F.expr(f"IF(page_no < {_PAGES_PER_OBJECT - 1}, cursor_id + page_no, NULL)"),
    )


def _validate_file_names(listed_files: DataFrame) -> None:
    if invalid_file := listed_files.where("page_id IS NULL").first():
        raise UsageError(f"Cannot number the page {invalid_file.path}. {RUN_ID_RULE}")
    names = listed_files.selectExpr(
        f"stack(2, 'run', page_id div {PAGES_PER_RUN}, run_folder, 'page', page_id, path)"
    )
    names_by_id = names.toDF("kind", "number", "name").groupBy("kind", "number")
    if (
        collision := names_by_id.agg(
            F.min("name").alias("one"), F.max("name").alias("other")
        )
        .where("one != other")
        .first()
    ):
        raise UsageError(
            f"{collision.one} and {collision.other} would be the same {collision.kind}. Rename one of them."
        )
