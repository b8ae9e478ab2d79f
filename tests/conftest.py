from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from estatemirror.plans.catalog import jobs
from estatemirror.session import build_session
from tests.support.builders import write_tables
from tests.support.messy import generate_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # DST starts in this zone on 2025-03-09, in the middle of the test data. Results must not be affected.
            "spark.sql.session.timeZone": "America/New_York",
            # Keep tiny inputs in multiple partitions, as large inputs would be.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "messy", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def job_results(request, spark):
    """Provide the columns and rows for each job ``name`` and ``data_dir`` used by the module's selected tests.

    Scheduling overhead dominates on tiny inputs, so the jobs run concurrently.
    """
    catalog = jobs()

    def run_job(name: str, input_dir: str):
        result = catalog[name](spark, input_dir)
        return result.columns, result.collect()

    futures = {}
    with ThreadPoolExecutor(4) as pool:
        for item in request.session.items:
            if item.module is request.module and "job_results" in item.fixturenames:
                case = item.callspec.params["name"], request.getfixturevalue(
                    f"{item.callspec.params['data_dir']}_dir"
                )
                futures[case] = pool.submit(run_job, *case)
        yield lambda name, input_dir: futures[name, input_dir].result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def tables(tmp_path_factory):
    """Return a function that writes the given rows to a data directory, leaving all other tables empty."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("data"), **rows)


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)
