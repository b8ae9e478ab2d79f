"""Tests for API fetching, using a mock transport with dummy hosts and tokens."""

import io
import json
import re
from urllib.error import HTTPError

import pytest

from estatemirror.model.entities import ACCOUNTS, UNITS
from estatemirror.plans.ingest.extracts import extract_accounts
from estatemirror.plans.ingest.landing import failed_requests, land_api_pages
from estatemirror.plans.ingest.paging import paging_audit
from estatemirror.plans.loads.runs import sync_incremental
from estatemirror.sources import http_cursor
from estatemirror.sources.api import (
    TOKEN_ENV_VAR,
    URL_CONF_KEY,
    VERSION_CONF_KEY,
    configured_api,
)
from estatemirror.sources.dataset import Dataset
from estatemirror.sources.http_cursor import NO_RESPONSE_STATUS, ApiClient
from estatemirror.storage.store import TableStore
from tests.support.builders import page, record, run, to_json
from tests.support.compare import assert_same_rows

URL = "https://crm.invalid/data/query"


def run_mock_cursor(*responses, **options):
    """Paginate over the mock responses and return the page statuses and the requests sent."""
    pending_responses = list(responses)
    sent_requests = []

    def transport(url, headers, timeout):
        sent_requests.append((url, headers["Authorization"]))
        response = pending_responses.pop(0)
        if isinstance(response, Exception):
            raise response
        return (
            (response, "") if isinstance(response, int) else (200, json.dumps(response))
        )

    api = ApiClient(URL, "made-up", attempts=3, pause=0, transport=transport)
    return [status for status, _ in api.pages("SELECT Id", **options)], sent_requests


def more(next_url="/next"):
    return {"done": False, "nextRecordsUrl": next_url}


def test_pagination_follows_links_on_same_host_with_bearer_token():
    _, sent_requests = run_mock_cursor(more(), {"done": True})
    assert sent_requests == [
        (f"{URL}?q=SELECT+Id", "Bearer made-up"),
        ("https://crm.invalid/next", "Bearer made-up"),
    ]


@pytest.mark.parametrize(
    ("answers", "landed"),
    [
        ([{"nextRecordsUrl": "/next"}], [200]),
        ([{"done": False}], [200]),
        ([more(), 401], [200, 401]),
        ([503, TimeoutError(), {}], [200]),
        ([503, 503, 503], [503]),
        ([TimeoutError()] * 3, [NO_RESPONSE_STATUS]),
        ([more("@elsewhere.invalid/")], [200, NO_RESPONSE_STATUS]),
        ([more(), more()], [200, 200, NO_RESPONSE_STATUS]),
    ],
)
def test_cursor_termination_conditions(answers, landed):
    assert run_mock_cursor(*answers)[0] == landed


def test_export_pagination_ignores_done_flag():
    assert run_mock_cursor(
        {"done": True, "nextRecordsUrl": "/next"}, {}, obey_done=False
    )[0] == [200, 200]


def test_http_error_is_returned_as_response_and_token_is_not_forwarded_on_redirect(
    monkeypatch,
):
    def raise_http_error(request, timeout):
        assert (request.headers, request.unredirected_hdrs, timeout) == (
            {},
            {"Authorization": "made-up"},
            5,
        )
        raise HTTPError(
            request.full_url, 400, "Bad Request", {}, io.BytesIO("ungültig".encode())
        )

    monkeypatch.setattr(http_cursor, "urlopen", raise_http_error)
    assert http_cursor.http_get(URL, {"Authorization": "made-up"}, 5) == (
        400,
        "ungültig",
    )


def test_all_responses_are_landed_for_downstream_jobs(spark, tables, tmp_path):
    def transport(url, headers, timeout):
        if "?q=" in url:
            next_url = "/broken" if "FROM+Account" in url else "/last"
            return 200, json.dumps(
                {"done": False, "nextRecordsUrl": next_url, "records": [{}, {}]}
            )
        return (403, "[]") if url.endswith("/broken") else (200, '{"records":[{}]}')

    api = ApiClient(URL, "made-up", transport=transport)
    data_dir = tables(sync_runs=[run(20250301)])
    for _ in range(2):
        landed_df = land_api_pages(
            spark, data_dir, api=api, slices=3, output_dir=tmp_path
        )
        assert_same_rows(
            landed_df.groupBy("page_no", "http_status").count(),
            [(0, 200, 9), (1, 200, 6), (1, 403, 3)],
        )
    assert_same_rows(
        paging_audit(spark, tmp_path).groupBy("ending").count(),
        [("bad_page", 3), ("done", 6)],
    )
    assert Dataset(spark, tmp_path)["sync_runs"].count() == 1
    assert TableStore(spark, tmp_path).read("cursor_problems").count() == 3
    queries = {failure.query for failure in failed_requests(spark, tmp_path).collect()}
    assert len(queries) == 3 and all(
        "CreatedDate" in query and "made-up" not in query for query in queries
    )


def test_recorded_cursors_are_replayed_separately_per_run_and_object(spark, tables):
    slices = [(1, ACCOUNTS), (1, UNITS), (2, UNITS)]
    pages = [
        page(page_id, spec, run_id=run_id, cursor_id=0)
        for page_id, (run_id, spec) in enumerate(slices)
    ]
    landed_df = land_api_pages(
        spark, tables(sync_runs=[run(1), run(2)], api_pages=pages)
    )
    assert_same_rows(
        landed_df.select("run_id", "object_name"),
        [(run_id, spec.source_object) for run_id, spec in slices],
    )


def test_query_url_is_built_from_base_url_and_api_version(spark, settings, monkeypatch):
    settings({URL_CONF_KEY: "https://crm.invalid/", VERSION_CONF_KEY: "60.0"})
    monkeypatch.setenv(TOKEN_ENV_VAR, "made-up")
    assert (
        configured_api(spark).query_url
        == "https://crm.invalid/services/data/v60.0/query"
    )
