"""Tests that streams reach the same final state regardless of batching and that batch replay is idempotent."""

import random
from pathlib import Path

import pytest

from estatemirror.model.entities import SYNCED_TABLES
from estatemirror.plans.loads.streams import stream_distinct_versions
from estatemirror.session import ROCKSDB_STATE_STORE_CONF
from estatemirror.sources.dataset import Dataset
from estatemirror.storage.store import TableStore
from estatemirror.streaming import job, replica_feed
from estatemirror.streaming.monitors import HourlyChangeCounter, VersionLog
from estatemirror.streaming.units import UnitRollup, PendingUnitMatcher
from tests.support.builders import write_table
from tests.support.compare import assert_same_rows, assert_tables_match
from tests.support.row_by_row import envelope, model_of


@pytest.fixture
def model(messy_dir):
    return model_of(messy_dir)


@pytest.fixture
def folder(tmp_path) -> Path:
    return tmp_path / "store"


@pytest.fixture
def rough_ride(model, tmp_path, monkeypatch):
    """Run a stream on randomly ordered pages with frequent log compaction, replaying each batch after a restart."""
    monkeypatch.setattr(job, "MOST_PARTS", 2)
    monkeypatch.setattr(replica_feed, "MOST_CHANGE_SETS", 1)
    pages = random.Random(1).sample(model.pages, len(model.pages))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_with_restarts(stream_factory):
        for batch_id in range(3):
            write_table(
                input_dir / f"{batch_id}.parquet", "api_pages", pages[batch_id::3]
            )
            stream = stream_factory()
            stream.start(str(input_dir)).awaitTermination()
            # Delete the commit files to simulate a crash after the batch is written but before Spark commits it.
            for commit_file in (str(batch_id), f".{batch_id}.crc"):
                Path(
                    stream.checkpoint.removeprefix("file:"), "commits", commit_file
                ).unlink()
        restarted_stream = stream_factory()
        restarted_stream.start(str(input_dir)).awaitTermination()
        return restarted_stream

    return run_with_restarts


def assert_one_row_per_version(versions_df, model):
    deliveries = {
        (r.table, r.id, r.row["last_modified_date"], r.place[0]) for r in model.usable()
    }
    rows = [tuple(row) for row in versions_df.collect()]
    assert_same_rows(
        [row[:3] for row in rows], {delivery[:3] for delivery in deliveries}
    )
    assert deliveries.issuperset(rows)


def test_replica_upsert_stream(spark, messy_dir, model, folder, rough_ride):
    stream = rough_ride(
        lambda: replica_feed.ReplicaUpsertStream(
            Dataset(spark, messy_dir).working_copy(folder, SYNCED_TABLES)
        )
    )
    assert_tables_match(
        Dataset(spark, folder).tables(SYNCED_TABLES),
        model.merge(model.stored(), *SYNCED_TABLES),
    )

    objects = [spec.source_object for spec in SYNCED_TABLES]
    bad_pages = [
        (p["page_id"], None)
        for p in model.pages
        if p["object_name"] in objects and envelope(p) is None
    ]
    bad_records = [
        record.place for record in model.live(*SYNCED_TABLES) if record.problems
    ]
    assert_same_rows(
        stream.set_aside().select("page_id", "position"), bad_pages + bad_records
    )


def test_version_log(spark, model, folder, rough_ride):
    assert_one_row_per_version(
        rough_ride(lambda: VersionLog(TableStore(spark, folder))).versions(), model
    )


def test_version_log_backfill(spark, data_dir):
    assert_one_row_per_version(
        stream_distinct_versions(spark, data_dir), model_of(data_dir)
    )


def test_state_store_defaults_to_rocksdb(spark, messy_dir, folder, settings):
    settings(ROCKSDB_STATE_STORE_CONF)
    for conf_key in ROCKSDB_STATE_STORE_CONF:
        spark.conf.unset(conf_key)
    stream_distinct_versions(spark, messy_dir, output_dir=folder)
    assert (
        "RocksDBStateStoreProvider"
        in (folder / "streams" / VersionLog.name / "offsets" / "0").read_text()
    )


def test_second_backfill_raises(spark, messy_dir, folder):
    stream_distinct_versions(spark, messy_dir, output_dir=folder)
    with pytest.raises(FileExistsError):
        stream_distinct_versions(spark, messy_dir, output_dir=folder)


def test_hourly_change_counter(spark, model, folder, rough_ride):
    monitor = rough_ride(lambda: HourlyChangeCounter(TableStore(spark, folder)))
    assert_same_rows(monitor.totals(), model.stream_hourly_changes())


def test_unit_rollup(spark, messy_dir, model, folder, rough_ride):
    rollup = rough_ride(
        lambda: UnitRollup(
            TableStore(spark, folder), Dataset(spark, messy_dir)["units"]
        )
    )
    assert_same_rows(rollup.counts(), model.stream_unit_rollup())


def test_pending_unit_matcher(spark, messy_dir, model, folder, rough_ride):
    stream = rough_ride(
        lambda: PendingUnitMatcher(
            TableStore(spark, folder), Dataset(spark, messy_dir)["objekts"]
        )
    )
    assert_same_rows(stream.waits(), model.stream_units_awaiting_building())
