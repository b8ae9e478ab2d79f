"""Tests for the physical plan properties that determine whether a job scales to a large cluster."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from estatemirror.model.entities import LINKS, SYNCED_TABLES, UNITS
from estatemirror.operators.frames import is_broadcastable
from estatemirror.operators.joins import prefilter_by_batch_keys
from estatemirror.plans.catalog import jobs
from estatemirror.sources.dataset import Dataset
from estatemirror.sources.pages import PAGE_SCHEMA
from estatemirror.storage.scratch import materialize, new_scratch_path
from estatemirror.storage.store import TableStore
from estatemirror.streaming.replica_feed import ReplicaUpsertStream
from estatemirror.streaming.units import (
    PENDING_UNITS,
    LANDED_BUILDINGS,
    UnitRollup,
    PendingUnitMatcher,
)
from tests.support.builders import page, record, row
from tests.support.compare import assert_same_rows

# These jobs are fully lazy, so the plan of the returned DataFrame covers all of their work.
LAZY_MODULES = (
    "checklist",
    "records",
    "profiles",
    "picklists",
    "extracts",
    "formulas",
    "ownership",
    "buildings",
)
LAZY_JOBS = [
    name for name, job in jobs().items() if job.__module__.endswith(LAZY_MODULES)
]


@pytest.fixture
def plan(spark, sample_dir, settings):
    """Return a function that gets a job's physical plan with automatic broadcast joins disabled."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    return (
        lambda name: jobs()[name](spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize(
    "name",
    [*LAZY_JOBS, "check_ownership_links", "missed_changes", "frozen_column_drift"],
)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(plan, name):
    assert not re.search(
        "Python|InPandas|InArrow|CartesianProduct|Broadcast", plan(name)
    )


def test_drift_does_not_broadcast_table_with_underestimated_array_size(
    spark, tables, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    keys = [f"{i * 0x9E3779B97F4A7C15 % 2**64:x}" for i in range(2000)]
    pages = [page(1, UNITS, [record(UNITS, keys[0], bauart__c="wood")])]
    data_dir = tables(
        api_pages=pages, units=[row(UNITS, key, bauart__c="brick") for key in keys]
    )
    assert not is_broadcastable(Dataset(spark, data_dir)["units"])

    drift_df = jobs()["frozen_column_drift"](spark, data_dir)
    assert ("units", keys[0], "bauart__c", "brick", "wood") in drift_df.collect()
    assert "Broadcast" not in drift_df._jdf.queryExecution().executedPlan().toString()


def test_role_key_check_uses_single_join(plan):
    assert plan("check_role_keys").count("Join") == 1


def test_latest_accounts_avoids_global_sort(plan):
    assert "TakeOrderedAndProject" in plan("latest_accounts")


def test_predicate_pushdown_and_column_pruning(plan):
    assert "EqualTo(object_name,Hausunit__c)" in plan("extract_units")
    assert "IsNull(address_city)" in plan("objekts_missing_city")
    assert "ReadSchema: struct<id:string,name:string,person_email:string>" in plan(
        "building_legal_owner"
    )


@pytest.mark.parametrize(
    "name",
    ["check_castable", "sync_run_counts", "extract_units", "approx_sync_lag_quantiles"],
)
def test_pages_are_scanned_and_parsed_once(plan, name):
    plan_text = plan(name)
    assert (plan_text.count("FileScan"), plan_text.count("regexp_replace(body")) == (
        1,
        1,
    )


def count_shuffled_rows(df) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""

    def count_subtree(node) -> int:
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec" or name.endswith("QueryStageExec"):
            return count_subtree(
                node.executedPlan() if name.startswith("Adaptive") else node.plan()
            )
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "ShuffleExchangeExec"
            else 0
        )
        return written + sum(
            count_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return count_subtree(execution.executedPlan())


def test_tables_with_unique_ids_load_without_shuffle(spark, tables, monkeypatch):
    unique_rows = {
        spec.name: [row(spec, key) for key in ("a", "A", "b")] for spec in SYNCED_TABLES
    }
    shuffle_counts = {}
    original_write = TableStore.write

    def instrumented_write(store, name, df):
        shuffle_counts[name] = count_shuffled_rows(df)
        return original_write(store, name, df)

    monkeypatch.setattr(TableStore, "write", instrumented_write)
    jobs()["create_tables"](
        spark, tables(**unique_rows, owner_relationships=[row(LINKS, "l1")] * 2)
    )
    assert shuffle_counts == {
        "accounts": 0,
        "objekts": 0,
        "units": 0,
        "owner_relationships": 1,
    }


def test_overlap_check_only_compares_links_with_same_unit_and_owner(
    spark, tables, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    common_values = {"owner__c": "a1", "start_date__c": date(2025, 1, 1)}
    links = [
        row(LINKS, f"l{i}", unit__c=f"u{i % 1000}", **common_values)
        for i in range(1001)
    ]
    violations_df = jobs()["check_ownership_links"](
        spark, tables(owner_relationships=links)
    )

    # A link with a unique (unit, owner) pair is shuffled twice: once to be counted and once to be filtered out.
    assert count_shuffled_rows(violations_df) < 2 * len(links) + 20
    assert_same_rows(
        violations_df, [("l0", "same_owner_overlap"), ("l1000", "same_owner_overlap")]
    )


def test_prefilter_applies_only_to_tables_too_large_to_broadcast(spark, settings):
    table_df = materialize(spark.range(1000))
    batch_df = spark.range(998, 1002)
    assert prefilter_by_batch_keys(table_df, batch_df, "id") is table_df
    settings({"spark.sql.autoBroadcastJoinThreshold": "100"})
    assert_same_rows(
        prefilter_by_batch_keys(table_df, batch_df, "id"), [(998,), (999,)]
    )


def test_prefilter_is_skipped_only_when_batch_is_known_to_be_as_large_as_table(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "100"})
    table_df = materialize(spark.range(1000))
    assert (
        prefilter_by_batch_keys(table_df, materialize(spark.range(5000)), "id")
        is table_df
    )
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(7,)]), "id bigint"
    )
    assert_same_rows(prefilter_by_batch_keys(table_df, unknown_size_df, "id"), [(7,)])


def test_backfill_merges_without_extra_key_scan(spark, tables, tmp_path, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    stored = [
        row(UNITS, key, bauart__c="brick")
        for key in ("idle", "known", "twice", "twice", None, None)
    ]
    new_keys = [f"new {i}" for i in range(200)]
    records = [
        record(UNITS, key, bauart__c="wood")
        for key in ("known", "twice", None, *new_keys)
    ]
    pages = [
        page(1, UNITS, records),
        page(2, UNITS, [record(UNITS, new_keys[0], bauart__c=None)]),
        page(3, UNITS),
    ]
    dataset = Dataset(spark, tables(api_pages=pages, units=stored))
    stream = ReplicaUpsertStream(dataset.working_copy(tmp_path, [UNITS]))
    stream.process(dataset["api_pages"], 0)

    merged_df = stream.replica.read("units")
    assert (
        merged_df._jdf.queryExecution().executedPlan().toString().count("units_staged")
        == 2
    )
    unchanged = [(key, f"stored {key}", "brick") for key in ("idle", None, None)]
    updated = [(key, f"fetched {key}", "brick") for key in ("known", "twice", "twice")]
    inserted = [(key, f"fetched {key}", "wood") for key in new_keys]
    assert_same_rows(
        merged_df.select("id", "name", "bauart__c"), unchanged + updated + inserted
    )


@pytest.mark.parametrize("stream_type", [UnitRollup, PendingUnitMatcher])
def test_single_page_batch_avoids_state_shuffle_and_cleans_up_scratch_files(
    spark, tmp_path, monkeypatch, settings, stream_type
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    columns = (
        "hex(xxhash64(id)) AS id",
        "hex(xxhash64(-id)) AS objekt__c",
        "'' AS type_of_unit__c",
    )
    large_df = spark.range(20_000).selectExpr(*columns)
    store = TableStore(spark, tmp_path)
    stream = stream_type(store, materialize(large_df))
    timestamps = {
        name: F.lit(None).cast("timestamp_ntz")
        for name in ("unit_fetched_at", "building_fetched_at")
    }
    store.publish(
        {
            table.name: large_df.withColumns(timestamps)
            for table in (LANDED_BUILDINGS, PENDING_UNITS)
        }
    )
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def instrumented_write(writer, path):
        shuffle_counts.append(count_shuffled_rows(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", instrumented_write)
    scratch_dir = Path(new_scratch_path(spark, "step")).parent
    paths_before = set(scratch_dir.iterdir())
    stream.process(
        materialize(
            spark.createDataFrame([page(1, UNITS, [record(UNITS, "u1")])], PAGE_SCHEMA)
        ),
        0,
    )
    assert (
        0 < sum(shuffle_counts) < 20
        and len(set(scratch_dir.iterdir()) - paths_before) == 1
    )
