"""Check that each job with a reference SQL query returns the same result as that query in DuckDB."""

import duckdb
import pytest

from estatemirror.plans.catalog import load_reference_sql
from estatemirror.sources.dataset import SCHEMAS
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("name", load_reference_sql())
def test_job_matches_reference_sql(job_results, data_dir, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(load_reference_sql()[name])
        columns, rows = job_results(name, data_dir)
        assert columns == expected.columns
        assert_same_rows(rows, expected.fetchall())
