"""Atomic multi-table commits over Parquet directories.

Data is only ever written to new directories. A numbered commit file then lists the directories
that make up each table, together with the job's progress. Readers use the latest commit, so they
never see partial output from a failed job, and a restarted job knows exactly what has completed.

Paths under the root are stored as relative paths, so a store can be copied or moved.

A store supports one writer at a time. A commit fails if its version already exists.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping
from itertools import chain
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from estatemirror.operators.frames import run_concurrently, create_empty_df, union_all
from estatemirror.storage import folders

ALL_ROWS_PREDICATE = "true"

# Later commits are grouped into subdirectories of this size, so opening a store does not list a stream's full history.
COMMITS_PER_FOLDER = 1000

# Maps each data directory of a table to a SQL predicate that selects the rows to include.
Parts = dict[str, str]


class TableStore:
    """Named tables and job progress under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = folders.qualify_path(spark, root)
        self.version = self._newest_version()
        self._tables: dict[str, Parts] = {}
        self.progress: dict[str, Any] = {}
        if self.version:
            manifest = json.loads(
                folders.read_text(spark, self._commit_path(self.version))
            )
            self._tables = _map_part_paths(manifest["tables"], self._resolved)
            self.progress = manifest["progress"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def parts(self, name: str) -> Parts:
        return dict(self._tables.get(name, {}))

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Return a table's committed rows. If ``schema`` is given, a table with no parts reads as empty."""
        paths_by_predicate: dict[str, list[str]] = {}
        for path, predicate in self.parts(name).items():
            paths_by_predicate.setdefault(predicate, []).append(path)
        if not paths_by_predicate:
            if schema is None:
                raise KeyError(f"{self.root} holds no table {name}")
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return union_all(
            reader.parquet(*paths).where(predicate)
            for predicate, paths in paths_by_predicate.items()
        )

    def new_path(self, name: str) -> str:
        return f"{self.root}/parts/{name}-{uuid4().hex}"

    def write(self, name: str, df: DataFrame) -> str:
        """Write ``df`` to a new directory and return its path. Readers do not see it until it is committed."""
        path = self.new_path(name)
        df.write.parquet(path)
        return path

    def prepare(
        self,
        *,
        replacing: Mapping[str, DataFrame] | None = None,
        adding: Mapping[str, DataFrame] | None = None,
    ) -> dict[str, Parts]:
        """Write the given tables concurrently and return the parts to pass to ``commit``."""
        tables = {**(replacing or {}), **(adding or {})}
        existing_parts = {name: self.parts(name) for name in adding or ()}
        paths = run_concurrently(lambda name: self.write(name, tables[name]), tables)
        return {
            name: existing_parts.get(name, {}) | {path: ALL_ROWS_PREDICATE}
            for name, path in zip(tables, paths)
        }

    def commit(
        self, tables: Mapping[str, Parts], event: Mapping | None = None, **progress: Any
    ) -> None:
        """Atomically point ``tables`` at the given parts and save ``progress``.

        ``event`` is stored with this commit only; use ``events`` to read the full history.
        """
        tables = self._tables | dict(tables)
        progress = self.progress | progress
        relative_parts = _map_part_paths(
            tables, lambda path: path.removeprefix(f"{self.root}/")
        )
        manifest = {"tables": relative_parts, "progress": progress, "event": event}
        path = self._commit_path(self.version + 1)
        folders.create_file_atomically(
            self.spark, path, json.dumps(manifest).encode(), f"{self.root}/drafts"
        )
        self.version += 1
        self._tables, self.progress = tables, progress

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Write ``tables`` concurrently and atomically replace any existing tables with the same names."""
        self.commit(self.prepare(replacing=tables))

    def events(self, schema: str) -> DataFrame:
        """Return the events from all commits as a DataFrame with the given ``schema``."""
        if not self.version:
            return create_empty_df(self.spark, schema)
        commits_df = self.spark.read.json(
            f"{self.root}/commits", f"event struct<{schema}>", recursiveFileLookup=True
        )
        return commits_df.where("event IS NOT NULL").select("event.*")

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted directories for a retention job. The store itself never deletes data."""
        referenced_paths = {path for parts in self._tables.values() for path in parts}
        names = folders.list_entries(self.spark, f"{self.root}/parts")
        return [
            path
            for name in names
            if (path := f"{self.root}/parts/{name}") not in referenced_paths
        ]

    def _newest_version(self) -> int:
        """Return the latest commit version, or 0 if none. A failed writer may have left the last subdirectory empty."""
        commits_dir = f"{self.root}/commits"
        for subdir in chain(
            folders.iter_entries_descending(self.spark, commits_dir, "from-*"), [""]
        ):
            for name in folders.iter_entries_descending(
                self.spark, f"{commits_dir}/{subdir}", "[0-9]" * 12 + ".json"
            ):
                return int(name.removesuffix(".json"))
        return 0

    def _commit_path(self, version: int) -> str:
        start_version = version - version % COMMITS_PER_FOLDER
        subdir = f"from-{start_version:012d}/" if start_version else ""
        return f"{self.root}/commits/{subdir}{version:012d}.json"

    def _resolved(self, path: str) -> str:
        return path if re.match(r"[\w+.-]+:/", path) else f"{self.root}/{path}"


def _map_part_paths(
    tables: Mapping[str, Parts], transform: Callable[[str], str]
) -> dict[str, Parts]:
    return {
        name: {transform(path): predicate for path, predicate in parts.items()}
        for name, parts in tables.items()
    }
