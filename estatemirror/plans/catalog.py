"""Discovery of jobs and their reference SQL by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from estatemirror import plans


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function in ``estatemirror.plans`` that takes ``(spark, data_dir)``, keyed by name."""
    jobs_by_name = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            )[:2] == ["spark", "data_dir"]:
                jobs_by_name[name] = function
    return jobs_by_name


def load_reference_sql() -> dict[str, str]:
    """Load the reference queries for jobs, written in DuckDB SQL over views named after the tables.

    Each query is stored next to its job. It favours obvious correctness over speed, and is used to
    verify the job and to run a report on a small extract without Spark.
    """
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/*.sql"))
    }
