"""Tests for atomic commits, scratch files in the shared checkpoint directory, and table loads."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from estatemirror.model.entities import ACCOUNTS, ALL_TABLES, LINKS, OBJEKTS, UNITS
from estatemirror.plans.loads.tables import create_tables, write_validated
from estatemirror.sources.dataset import Dataset
from estatemirror.storage.replica import Replica
from estatemirror.storage.scratch import (
    IterationCheckpointer,
    materialize,
    new_scratch_path,
)
from estatemirror.storage.store import TableStore
from tests.support.builders import row
from tests.support.compare import assert_same_rows


def test_multi_table_publish_is_atomic(spark, tmp_path):
    TableStore(spark, tmp_path).publish({"a": spark.range(1), "b": spark.range(2)})
    failing_df = spark.range(5).where(F.assert_true(F.col("id") < 4).isNull())
    with pytest.raises(PySparkException):
        TableStore(spark, tmp_path).publish({"a": spark.range(9), "b": failing_df})

    store = TableStore(spark, tmp_path)
    assert (store.read("a").count(), store.read("b").count()) == (1, 2)
    assert len(store.unused_folders()) == 2


def test_stale_writer_cannot_commit(spark, tmp_path):
    first = TableStore(spark, tmp_path)
    second = TableStore(spark, tmp_path)
    first.commit({}, winner="first")
    with pytest.raises(FileExistsError):
        second.commit({}, winner="second")
    assert TableStore(spark, tmp_path).progress == {"winner": "first"}


def test_copied_store_reads_its_own_latest_commit(spark, tmp_path):
    for size in (1, 2, 3):
        TableStore(spark, tmp_path / "original").publish({"a": spark.range(size)})
    shutil.copytree(
        tmp_path / "original",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("*01.json*"),
    )
    df = TableStore(spark, tmp_path / "copy").read("a")
    assert df.count() == 3 and all("/copy/" in path for path in df.inputFiles())


def test_commit_log_spans_directories_and_tolerates_empty_last_directory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("estatemirror.storage.store.COMMITS_PER_FOLDER", 3)
    for version in range(1, 9):
        TableStore(spark, tmp_path).commit({}, {"number": version}, last=version)
    (tmp_path / "commits" / f"from-{9:012d}").mkdir()
    store = TableStore(spark, tmp_path)
    assert (store.version, store.progress) == (8, {"last": 8})
    assert len(list((tmp_path / "commits").glob("*.json"))) == 2
    store.commit({}, {"number": 9})
    assert_same_rows(
        TableStore(spark, tmp_path).events("number int"),
        [(version,) for version in range(1, 10)],
    )


def test_materialize_writes_to_session_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_iteration_checkpointer_retains_only_latest_state_and_preserves_input(spark):
    scratch_dir = Path(new_scratch_path(spark, "step")).parent
    initial_df = state_df = materialize(spark.range(4))
    paths_before = set(scratch_dir.iterdir())
    checkpointer = IterationCheckpointer()
    for _ in range(3):
        state_df, counts = checkpointer.advance(
            state_df.selectExpr("id - 1 AS id"), negative=F.col("id") < 0
        )
    assert counts == {"negative": 3} and state_df.count() == initial_df.count() == 4
    assert len(set(scratch_dir.iterdir()) - paths_before) == 1


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_create_tables_stores_schema_metadata_and_is_idempotent(
    spark, data_dir, tmp_path
):
    dataset = Dataset(spark, data_dir)
    row_counts = {
        spec.name: dataset[spec.name].distinct().count() for spec in ALL_TABLES
    }
    expected = [
        (
            spec.name,
            c.name,
            ordinal,
            c.data_type,
            c.max_length,
            c.required,
            c.parent,
            row_counts[spec.name],
        )
        for spec in ALL_TABLES
        for ordinal, c in enumerate(spec.columns, start=1)
    ]
    assert_same_rows(create_tables(spark, data_dir, output_dir=tmp_path), expected)

    replica = Replica(spark, tmp_path)
    assert replica.create_tables() == []
    schema = replica.store.read("units").schema
    assert (
        schema["id"].metadata["primary_key"] and schema["id"].metadata["table_comment"]
    )
    assert (
        schema["objekt__c"].metadata["on_delete"] == "cascade"
        and schema["objekt__c"].metadata["comment"]
    )
    assert schema["created_date"].metadata["default_value"] == "localtimestamp()"


def test_create_tables_drops_exact_duplicates_and_keeps_distinct_rows_with_same_id(
    spark, tables, tmp_path
):
    data_dir = tables(
        accounts=[
            row(ACCOUNTS, None),
            row(ACCOUNTS, None),
            row(ACCOUNTS, None, name=None),
            row(ACCOUNTS, "a1"),
        ],
        objekts=[row(OBJEKTS, key, name=None) for key in ("b1", "B1", "", None)],
        units=[row(UNITS, "u1"), row(UNITS, "u1"), row(UNITS, "u1", bauart__c="wood")],
        owner_relationships=[
            row(LINKS, "l1"),
            row(LINKS, "l1"),
            row(LINKS, "l1", owner__c="a1"),
        ],
    )
    metadata_df = create_tables(spark, data_dir, output_dir=tmp_path)

    row_counts = {"accounts": 3, "objekts": 4, "units": 2, "owner_relationships": 2}
    assert_same_rows(
        metadata_df.select("table_name", "row_count").distinct(), row_counts.items()
    )
    for name, df in Dataset(spark, data_dir).tables().items():
        assert_same_rows(Replica(spark, tmp_path).read(name), df.distinct())


def test_declared_schemas_match_parquet_files(spark, sample_dir):
    for spec in ALL_TABLES:
        stored_df = spark.read.parquet(str(Path(sample_dir) / f"{spec.name}.parquet"))
        assert stored_df.dtypes == [
            (column.name, column.data_type) for column in spec.columns
        ]


def test_invalid_or_empty_source_leaves_target_table_unchanged(spark, tables, tmp_path):
    valid_dir = tables(
        objekts=[row(OBJEKTS, "b1")],
        units=[row(UNITS, "u1")],
        owner_relationships=[row(LINKS, "l1")],
    )
    write_validated(spark, valid_dir, output_dir=tmp_path)
    units = [
        row(UNITS, "u2", name="x" * 81),
        row(UNITS, "u3", objekt__c=None),
        row(UNITS, "u4"),
        row(UNITS, "u4"),
    ]
    update_dir = tables(objekts=[row(OBJEKTS, "b2"), row(OBJEKTS, "B2")], units=units)
    result_df = write_validated(spark, update_dir, output_dir=tmp_path)

    assert_same_rows(
        result_df,
        [
            ("accounts", 0, True, 0),
            ("objekts", 0, True, 2),
            ("units", 3, False, 1),
            (LINKS.name, 0, True, 1),
        ],
    )
    assert_same_rows(
        TableStore(spark, tmp_path).read("violations").drop("table_name"),
        [
            ("u2", "name", "too_long"),
            ("u3", "objekt__c", "null_value"),
            ("u4", "id", "repeated_key"),
        ],
    )
