"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written there as Parquet, so they survive executor loss. The files also
give the planner accurate size statistics, which it uses to decide on broadcast joins.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from estatemirror.errors import UsageError
from estatemirror.storage import folders

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

_scoped_temp_dirs: ContextVar[list[str]] = ContextVar("short_lived_folders")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is accessible to all executors."""
    return f"{_get_shared_scratch_root(spark)}/estatemirror/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Checkpoint ``rows`` to Parquet, truncating their lineage. ``options`` are passed to the writer."""
    return write_and_read_back(rows, _new_checkpoint_dir(rows.sparkSession), **options)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute each named aggregate over all rows in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return materialize(observed_df), observation.get


def materialize_with_counts(
    rows: DataFrame, /, **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``rows`` and count the rows matching each named condition in the same pass."""
    return IterationCheckpointer().advance(rows, **conditions)


class IterationCheckpointer:
    """Checkpoints each iteration of a loop, retaining only the latest checkpoint."""

    def __init__(self):
        self._own_folder: str | None = None

    def advance(
        self, rows: DataFrame, /, **conditions: Column
    ) -> tuple[DataFrame, dict[str, int]]:
        """Like ``materialize_with_counts``, but delete the previous checkpoint, making its DataFrame unreadable."""
        spark = rows.sparkSession
        observation = Observation()
        count_exprs = [
            F.count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        previous_dir, self._own_folder = self._own_folder, _new_checkpoint_dir(spark)
        checkpoint_df = write_and_read_back(
            rows.observe(observation, *count_exprs) if count_exprs else rows,
            self._own_folder,
        )
        if previous_dir:
            _remove_checkpoint_dir(spark, previous_dir)
        return checkpoint_df, observation.get if count_exprs else {}


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """On exit, delete data materialized inside the block. Use ``write_and_read_back`` for data that must outlive it."""
    temp_dirs: list[str] = []
    token = _scoped_temp_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_temp_dirs.reset(token)
        for temp_dir in temp_dirs:
            _remove_checkpoint_dir(spark, temp_dir)


def write_and_read_back(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and return a DataFrame that reads from it."""
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _new_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = new_scratch_path(spark, "step")
    _scoped_temp_dirs.get([]).append(checkpoint_dir)
    return checkpoint_dir


def _remove_checkpoint_dir(spark: SparkSession, checkpoint_dir: str) -> None:
    fs, hadoop_path = folders.get_fs_and_path(spark, checkpoint_dir)
    fs.delete(hadoop_path, True)


def _get_shared_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise UsageError(
            f"Set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share."
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="estatemirror-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
