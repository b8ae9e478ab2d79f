"""Tests for the row-by-row reference model, which defines expected output for jobs without reference SQL."""

import pytest

from tests.support.builders import to_json
from tests.support.row_by_row import MODELLED_JOBS, model_of

# The last column of these jobs is a JSON string, which can be escaped in more than one way.
JOBS_WITH_TRAILING_JSON_COLUMN = (
    "page_records_scan",
    "extract_fields",
    "strip_metadata",
)


@pytest.mark.parametrize("name", MODELLED_JOBS)
def test_reference_model_returns_rows_for_messy_data(messy_dir, name):
    assert list(getattr(model_of(messy_dir), name)())
