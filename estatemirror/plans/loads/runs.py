"""Sync landed runs in atomic batches. See ``estatemirror.sync.batches`` for the batch semantics.

Each job works on a replica of the stored tables in ``output_dir``, a new scratch directory by default.
The replica's ledger records what was fetched and synced for each table, and why any batch failed.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemirror.model.entities import SYNCED_TABLES
from estatemirror.model.runs import FULL, INCREMENTAL, Run, chosen_run, earliest_runs
from estatemirror.operators.upsert import action
from estatemirror.plans.loads.overview import compacted_overview
from estatemirror.sources.dataset import Dataset
from estatemirror.storage.replica import Replica
from estatemirror.sync.batches import read_ledger, sync_runs, sync_schedule

logger = logging.getLogger(__name__)


def sync_full(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Sync a full run (the earliest by default) into accounts, buildings and units.

    Returns every row after the sync, with the ``action`` that the run applied to it.
    """
    data = Dataset(spark, data_dir)
    return _sync_and_summarize(
        data, chosen_run(data["sync_runs"], FULL, run_id), output_dir
    )


def sync_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: int | None = None,
    hours: int | None = None,
    now: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Sync the records of an incremental run (the earliest by default) modified within its lookback window.

    The window is the ``hours`` before ``now``, in UTC. Both default to the run's own values, and the
    lookback is 24 hours if the run has none. Returns every row after the sync, with the ``action``
    applied to it.
    """
    data = Dataset(spark, data_dir)
    runs = [
        run.looking_back(hours, now)
        for run in chosen_run(data["sync_runs"], INCREMENTAL, run_id)
    ]
    return _sync_and_summarize(data, runs, output_dir)


def reset_and_reload(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Truncate the three synced tables and reload them from a full run (the earliest by default).

    Every record is then an insert, so this also refreshes the insert-only columns.
    """
    data = Dataset(spark, data_dir)
    replica = data.working_copy(output_dir, SYNCED_TABLES)
    tables_children_first = [spec.name for spec in reversed(SYNCED_TABLES)]
    for name in tables_children_first:
        replica.empty(name)
        logger.info("%s has %d rows after the reset", name, replica.count(name))
    for batch in sync_runs(
        replica, data["api_pages"], chosen_run(data["sync_runs"], FULL, run_id)
    ):
        logger.info(
            "%s has %d rows after the reload", batch.table_name, batch.rows_after
        )
    return compacted_overview(replica, "created_date")


def sync_run_ledger(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Sync all full and incremental runs in order, and return the outcome of each batch."""
    data = Dataset(spark, data_dir)
    replica = data.working_copy(output_dir, SYNCED_TABLES)
    sync_schedule(replica, data["api_pages"], data["sync_runs"])
    replica.compact()
    return read_ledger(replica).drop("fetched", "reasons")


def sync_restart(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Sync all runs, stopping after the first full run's accounts batch and resuming from persisted state.

    Returns every final row with the id of the last run that committed a record for it. The result
    matches that of an uninterrupted job.
    """
    data = Dataset(spark, data_dir)
    pages = data["api_pages"]
    schedule = data["sync_runs"]
    interrupted_replica = data.working_copy(output_dir, SYNCED_TABLES)
    for run in earliest_runs(schedule, 1, FULL):
        sync_schedule(
            interrupted_replica, pages, schedule, stop_after=(run.run_id, "accounts")
        )

    resumed_replica = Replica(spark, interrupted_replica.store.root, SYNCED_TABLES)
    sync_schedule(resumed_replica, pages, schedule)
    return compacted_overview(
        resumed_replica, F.col("last_stamp.run_id").alias("last_run_id")
    ).drop("amount")


def _sync_and_summarize(
    data: Dataset, runs: Sequence[Run], output_dir: str | None
) -> DataFrame:
    replica = data.working_copy(output_dir, SYNCED_TABLES)
    first_epoch = replica.epoch + 1
    sync_runs(replica, data["api_pages"], runs)
    return compacted_overview(replica, action(first_epoch))
