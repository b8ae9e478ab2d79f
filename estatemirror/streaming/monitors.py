"""Streams that monitor the source: a change log and a freshness monitor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from estatemirror.functions.columns import prevent_inlining, hour_start
from estatemirror.model.entities import ALL_TABLES
from estatemirror.operators.conform import shared_column_exprs, get_valid_records
from estatemirror.sources.records import explode_records
from estatemirror.storage.store import Parts
from estatemirror.streaming.job import TransactionalStream, MergeOnReadTable, PageStream

LATE_AFTER_HOURS = 24


class VersionLog(PageStream):
    """Appends each version of a record to a log the first time a poll returns it.

    Duplicates can arrive arbitrarily late, so the deduplication state keeps a key for every version.
    """

    name = "version_log"

    def writer(self, pages: DataFrame) -> DataStreamWriter:
        versions = get_valid_records(pages).selectExpr(
            "table_name",
            *shared_column_exprs(ALL_TABLES, "id", "last_modified_date"),
            "page_id",
        )
        unique_versions = versions.dropDuplicates(
            ["table_name", "id", "last_modified_date"]
        )
        return unique_versions.writeStream.format("parquet").option(
            "path", self._folder
        )

    def versions(self) -> DataFrame:
        schema = "table_name string, id string, last_modified_date timestamp_ntz, page_id bigint"
        return self.store.spark.read.schema(schema).parquet(self._folder)

    @property
    def _folder(self) -> str:
        return f"{self.store.root}/{self.name}"


def _get_latest_totals(log: DataFrame) -> DataFrame:
    """Return the latest totals per table and hour. Totals never decrease, so the maximum is the latest."""
    keys = ["table_name", "hour_start"]
    return log.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in log.columns if name not in keys]
    )


class HourlyChangeCounter(TransactionalStream):
    """Counts records by table and hour of modification, with one row of state for each hour."""

    name = "hourly_changes"
    _totals = MergeOnReadTable(
        name,
        "table_name string, hour_start timestamp_ntz, record_count bigint, deleted_count bigint, "
        "late_count bigint, last_fetched_at timestamp_ntz",
        _get_latest_totals,
    )

    def transform(self, pages: DataFrame) -> DataFrame:
        records = explode_records(pages, fields=()).withColumn(
            "modified_at", prevent_inlining(F.col("modified_at"))
        )
        return (
            records.where("modified_at IS NOT NULL")
            .groupBy("table_name", hour_start("modified_at").alias("hour_start"))
            .agg(
                F.count("*").alias("record_count"),
                F.count_if("deleted").alias("deleted_count"),
                F.expr(
                    f"count_if(fetched_at - modified_at > INTERVAL {LATE_AFTER_HOURS} HOURS) AS late_count"
                ),
                F.max("fetched_at").alias("last_fetched_at"),
            )
        )

    def apply(self, batch_df: DataFrame) -> dict[str, Parts]:
        return self._totals.extended(self.store, batch_df)

    def totals(self) -> DataFrame:
        return self._totals.read(self.store)
