"""Access the tables in a data folder.

A data folder contains ``<name>.parquet`` for each table. Additional pages may be stored as JSON files
in an ``api_pages`` subfolder. If the data folder is also the root of a replica, the committed tables
take precedence, so every report also runs on freshly synced data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from estatemirror.model.entities import ALL_TABLES
from estatemirror.model.spec import TableSpec
from estatemirror.operators.frames import repartition_small_scan
from estatemirror.sources.page_files import read_page_files
from estatemirror.sources.pages import PAGE_SCHEMA
from estatemirror.storage import folders
from estatemirror.storage.replica import Replica, get_changes_table_name
from estatemirror.storage.scratch import new_scratch_path
from estatemirror.storage.store import ALL_ROWS_PREDICATE, Parts

# Explicit schemas avoid a schema inference job on every read.
SCHEMAS = {spec.name: spec.ddl for spec in ALL_TABLES} | {
    "api_pages": PAGE_SCHEMA,
    "export_pages": (
        "page_id bigint, cursor_id bigint, page_no int, fetched_at timestamp_ntz, http_status int, body string, "
        "query string"
    ),
    "sync_runs": "run_id bigint, run_mode string, started_at timestamp_ntz, lookback_hours int",
    "customer_contracts": (
        "id string, objekt__c string, unit__c string, contract_kind string, start_date date, end_date date"
    ),
    "users": "id string, name string",
    "city_groups": "entry_id bigint, city string, city_group string",
}


class Dataset:
    """Provides access to tables by name: ``Dataset(spark, data_dir)["units"]``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._committed = Replica(spark, data_dir)
        self.folder = self._committed.store.root

    def __contains__(self, name: str) -> bool:
        return (
            name in self._committed.store
            or self._has_plain_table(name)
            or self._has_page_files(name)
        )

    def __getitem__(self, name: str) -> DataFrame:
        if not self._has_page_files(name):
            return self._from_parquet(name)
        json_pages = read_page_files(self.spark, f"{self.folder}/{name}")
        return (
            json_pages.unionByName(self._from_parquet(name))
            if self._parts(name)
            else json_pages
        )

    def tables(self, specs: Sequence[TableSpec] = ALL_TABLES) -> dict[str, DataFrame]:
        return {spec.name: self[spec.name] for spec in specs}

    def append(self, rows_by_table: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Add rows to append-only tables, such as pages and runs, in one commit. Return the rows as written."""
        store = self._committed.store
        parts_by_table = {}
        written = {}
        for name, df in rows_by_table.items():
            path = store.write(name, df)
            parts_by_table[name] = self._parts(name) | {path: ALL_ROWS_PREDICATE}
            written[name] = self.spark.read.schema(SCHEMAS[name]).parquet(path)
        store.commit(parts_by_table)
        return written

    def working_copy(
        self, root: str | None = None, specs: Sequence[TableSpec] = ALL_TABLES
    ) -> Replica:
        """Return a replica that is a shallow clone of the stored tables and can be modified independently.

        No rows are copied: its first commit references the existing files, and tables missing from the
        folder start empty. ``root`` defaults to a new scratch folder. A ``root`` that already contains
        the tables is reused as is. If ``root`` is the data folder itself, commits are visible to later
        readers of that folder.
        """
        replica = Replica(
            self.spark, root or new_scratch_path(self.spark, "replica"), specs
        )
        parts_by_table = {}
        for name in (name for name in replica.specs if name not in replica.store):
            parts_by_table[name] = self._parts(name)
            parts_by_table[get_changes_table_name(name)] = self._committed.store.parts(
                get_changes_table_name(name)
            )
        if parts_by_table:
            replica.store.commit(
                parts_by_table, epoch=max(replica.epoch, self._committed.epoch)
            )
        return replica

    def _from_parquet(self, name: str) -> DataFrame:
        store = self._committed.store
        if name in store:
            df = (
                self._committed.read(name)
                if name in self._committed.specs
                else store.read(name, SCHEMAS[name])
            )
        else:
            df = self.spark.read.schema(SCHEMAS[name]).parquet(self._plain_path(name))
        # JSON compresses well, so even a small file of pages is expensive to parse.
        return repartition_small_scan(df) if name.endswith("_pages") else df

    def _parts(self, name: str) -> Parts:
        if name in self._committed.store:
            return self._committed.store.parts(name)
        return (
            {self._plain_path(name): ALL_ROWS_PREDICATE}
            if self._has_plain_table(name)
            else {}
        )

    def _has_plain_table(self, name: str) -> bool:
        return folders.exists(self.spark, self._plain_path(name))

    def _has_page_files(self, name: str) -> bool:
        return name == "api_pages" and folders.exists(
            self.spark, f"{self.folder}/{name}"
        )

    def _plain_path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
