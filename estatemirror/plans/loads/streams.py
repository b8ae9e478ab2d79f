"""Backfill each stream from the landed pages, in several micro-batches and across a restart.

State, checkpoints and results are stored in ``output_dir``, a new scratch directory by default. To
consume live pages instead, call ``start`` on the classes in ``estatemirror.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatemirror.model.entities import SYNCED_TABLES
from estatemirror.plans.loads.overview import compacted_overview
from estatemirror.sources.dataset import Dataset
from estatemirror.storage.scratch import new_scratch_path
from estatemirror.storage.store import TableStore
from estatemirror.streaming.job import backfill_stream
from estatemirror.streaming.monitors import HourlyChangeCounter, VersionLog
from estatemirror.streaming.replica_feed import ReplicaUpsertStream
from estatemirror.streaming.units import UnitRollup, PendingUnitMatcher


def sync_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert all valid records into accounts, buildings and units as a stream, and return the final rows."""
    data = Dataset(spark, data_dir)
    stream_dir = output_dir or new_scratch_path(spark, "stream")
    stream = backfill_stream(
        data["api_pages"],
        lambda: ReplicaUpsertStream(data.working_copy(stream_dir, SYNCED_TABLES)),
    )
    return compacted_overview(stream.replica)


def stream_distinct_versions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return a change log with one row per record version, deduplicated across overlapping polls."""
    data = Dataset(spark, data_dir)
    stream_dir = output_dir or new_scratch_path(spark, "stream")
    return backfill_stream(
        data["api_pages"], lambda: VersionLog(TableStore(spark, stream_dir))
    ).versions()


def stream_hourly_changes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count total, deleted and late (by over a day) records per table and UTC hour of modification."""
    data = Dataset(spark, data_dir)
    stream_dir = output_dir or new_scratch_path(spark, "stream")
    return backfill_stream(
        data["api_pages"], lambda: HourlyChangeCounter(TableStore(spark, stream_dir))
    ).totals()


def stream_unit_rollup(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return unit counts per building, from the stored units and the latest record of each streamed unit."""
    data = Dataset(spark, data_dir)
    stream_dir = output_dir or new_scratch_path(spark, "stream")
    return backfill_stream(
        data["api_pages"],
        lambda: UnitRollup(TableStore(spark, stream_dir), data["units"]),
    ).counts()


def stream_units_awaiting_building(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return streamed units whose building is not stored, and whether each arrived before its building."""
    data = Dataset(spark, data_dir)
    stream_dir = output_dir or new_scratch_path(spark, "stream")
    return backfill_stream(
        data["api_pages"],
        lambda: PendingUnitMatcher(TableStore(spark, stream_dir), data["objekts"]),
    ).waits()
