"""Tests for full and incremental syncs: lookback windows, idempotency and out-of-order runs."""

from datetime import datetime

import pytest

from estatemirror.model.entities import ACCOUNTS, SYNCED_TABLES
from estatemirror.plans.loads.runs import (
    reset_and_reload,
    sync_full,
    sync_incremental,
    sync_run_ledger,
)
from estatemirror.sources.dataset import Dataset
from tests.support.builders import JsonNumber, page, record, row, run
from tests.support.compare import assert_same_rows, assert_tables_match
from tests.support.row_by_row import model_of


def test_incremental_cutoff_is_exclusive_and_truncated_to_seconds_in_utc(spark, tables):
    timestamps = {
        "at cutoff": "2025-03-01T02:00:10.000+0000",
        "just after": "2025-03-01T02:00:10.001+0000",
        "east, before": "2025-03-01T02:30:00.000+0100",
        "west, after": "2025-03-01T01:30:00.000-0100",
    }
    data_dir = tables(
        sync_runs=[run(1, "incremental", datetime(2025, 3, 2, 2, 0, 10, 900_000))],
        api_pages=[
            page(
                1,
                ACCOUNTS,
                [
                    record(ACCOUNTS, key, last_modified_date=ts)
                    for key, ts in timestamps.items()
                ],
            )
        ],
    )
    assert_same_rows(
        sync_incremental(spark, data_dir).select("id"),
        [("just after",), ("west, after",)],
    )
    custom_window_df = sync_incremental(
        spark, data_dir, hours=0, now=datetime(2025, 3, 1, 2, 15)
    )
    assert_same_rows(custom_window_df.select("id"), [("west, after",)])


def test_full_sync_writes_all_columns_and_is_idempotent(spark, messy_dir, tmp_path):
    model = model_of(messy_dir)
    expected, _ = model.sync(model.runs("full")[:1])
    for _ in range(2):
        result_df = sync_full(spark, messy_dir, output_dir=tmp_path)
        assert_tables_match(Dataset(spark, tmp_path).tables(SYNCED_TABLES), expected)
    assert result_df.where("action = 'inserted'").isEmpty()


def test_older_run_synced_later_overwrites_newer_data(spark, tables, tmp_path):
    versions = {
        n: record(ACCOUNTS, "a", name=f"run {n}", account_balance=JsonNumber(n))
        for n in (1, 2)
    }
    pages = [page(n, ACCOUNTS, [version], run_id=n) for n, version in versions.items()]
    data_dir = tables(sync_runs=[run(1), run(2)], api_pages=pages)
    sync_full(spark, data_dir, run_id=2, output_dir=tmp_path)
    assert_same_rows(
        sync_full(spark, data_dir, run_id=1, output_dir=tmp_path).select(
            "name", "amount"
        ),
        [("run 1", 2)],
    )
    assert_same_rows(
        reset_and_reload(spark, data_dir, output_dir=tmp_path).select("name", "amount"),
        [("run 1", 1)],
    )
