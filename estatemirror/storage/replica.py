"""Merge-on-read Parquet storage for the mirrored tables, updated through atomic commits.

A table consists of a snapshot and the change sets committed since, so the cost of a commit scales
with the batch size rather than the table size. Reads merge the two, and ``compact`` writes a new
snapshot.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from estatemirror.model.entities import ALL_TABLES
from estatemirror.model.spec import PRIMARY_KEY, TableSpec
from estatemirror.operators.frames import run_concurrently, create_empty_df
from estatemirror.operators.upsert import (
    LINEAGE_COLUMNS,
    LINEAGE_DDL,
    STAMP_TYPE,
    upsert,
)
from estatemirror.storage.store import Parts, TableStore

# Above this many pending change sets, faster reads outweigh the cost of compacting the table.
MOST_CHANGE_SETS = 32


class Replica:
    """Mirrored tables under one root directory. Reopening a replica loads its latest commit."""

    def __init__(
        self, spark: SparkSession, root: str, specs: Sequence[TableSpec] = ALL_TABLES
    ):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.specs = {spec.name: spec for spec in specs}

    @property
    def epoch(self) -> int:
        """An epoch later than all completed batch loads. Streaming jobs use it in their records' version stamps."""
        return self.store.progress.get("epoch", 0)

    def create_tables(self) -> list[str]:
        """Create any missing tables as empty tables with constraint metadata, and return their names."""
        missing_specs = [
            spec for spec in self.specs.values() if spec.name not in self.store
        ]
        self.replace(
            {spec.name: create_empty_df(self.spark, spec.ddl) for spec in missing_specs}
        )
        return [spec.name for spec in missing_specs]

    def read(self, name: str, *, lineage: bool = False) -> DataFrame:
        """Return a table's current rows. With ``lineage``, include the version stamps of each row's first and last record."""
        spec = self.specs[name]
        df = self.store.read(name, f"{spec.ddl}, {LINEAGE_DDL}")
        if self.pending(name):
            df = upsert(df, self._changes(spec), spec)
        return df if lineage else df.drop(*LINEAGE_COLUMNS)

    def keys(self, name: str) -> DataFrame:
        """Return a table's primary keys, possibly with duplicates. This suffices for key checks and avoids a merge."""
        ids_df = self.store.read(name, f"{PRIMARY_KEY} string")
        return (
            ids_df.union(self._changes(self.specs[name]).select(PRIMARY_KEY))
            if self.pending(name)
            else ids_df
        )

    def count(self, name: str) -> int:
        ids_df = self.store.read(name, f"{PRIMARY_KEY} string")
        if self.pending(name):
            changed_ids_df = (
                self._changes(self.specs[name]).select(PRIMARY_KEY).distinct()
            )
            ids_df = ids_df.join(changed_ids_df, PRIMARY_KEY, "anti").union(
                changed_ids_df
            )
        return ids_df.count()

    def pending(self, name: str) -> Parts:
        """Return the change sets not yet merged into the table's snapshot."""
        return self.store.parts(get_changes_table_name(name))

    def add_changes(
        self,
        changes: Mapping[str, Parts],
        event: Mapping | None = None,
        **progress: Any,
    ) -> None:
        """Commit staged records to their tables. Adding a path again replaces its filter predicate."""
        tables = {
            get_changes_table_name(name): self.pending(name) | parts
            for name, parts in changes.items()
        }
        self.store.commit(tables, event, **progress)

    def rewrites(self, name: str) -> int:
        """Return how many times a table was modified other than by upserts. Lineage does not track these changes."""
        return self.store.progress.get(f"{name}_rewrites", 0)

    def replace(
        self,
        tables: Mapping[str, DataFrame],
        appends: Mapping[str, DataFrame] | None = None,
        **progress: Any,
    ) -> None:
        """Write new snapshots and add ``appends`` to other tables in the store, in one atomic commit."""
        rewrite_counts = {
            f"{name}_rewrites": self.rewrites(name) + 1 for name in tables
        }
        self.write_merged(tables, appends, **rewrite_counts, **progress)

    def write_merged(
        self,
        tables: Mapping[str, DataFrame],
        appends: Mapping[str, DataFrame] | None = None,
        **progress: Any,
    ) -> None:
        """Like ``replace``, but for snapshots that differ from the current rows only by upserted records."""
        if tables:
            snapshots = {
                name: self._as_snapshot(name, df) for name, df in tables.items()
            }
            parts = self.store.prepare(replacing=snapshots, adding=appends)
            self.store.commit(
                parts | {get_changes_table_name(name): {} for name in tables},
                **progress,
            )

    def empty(self, name: str) -> None:
        """Truncate a table, keeping its schema. Foreign keys are not checked."""
        self.replace({name: create_empty_df(self.spark, self.specs[name].ddl)})

    def compact(self, more_than: int = 0) -> None:
        """Rewrite the tables that have more than the given number of pending change sets."""
        tables_to_compact = [
            name for name in self.specs if len(self.pending(name)) > more_than
        ]
        self.write_merged(
            dict(
                zip(
                    tables_to_compact,
                    run_concurrently(
                        lambda name: self.read(name, lineage=True), tables_to_compact
                    ),
                )
            )
        )

    def _changes(self, spec: TableSpec) -> DataFrame:
        return self.store.read(
            get_changes_table_name(spec.name),
            f"{spec.ddl}, stamp {STAMP_TYPE}, state string",
        )

    def _as_snapshot(self, name: str, df: DataFrame) -> DataFrame:
        schema = self.specs[name].schema
        schema[PRIMARY_KEY].metadata["table_comment"] = self.specs[name].comment
        lineage_fields = [field for field in df.schema if field.name in LINEAGE_COLUMNS]
        schema = StructType([*schema, *lineage_fields])
        # The optimizer drops metadata set by ``to``, so use a union, which inherits it from the left side.
        return self.spark.createDataFrame([], schema).limit(0).union(df.to(schema))


def get_changes_table_name(name: str) -> str:
    """Return the name of the store table that holds a table's pending change sets."""
    return f"{name}_changes"
