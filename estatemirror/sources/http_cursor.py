"""Executor-side HTTP client that paginates through a single cursor.

This module imports nothing else from the package and is serialized with the tasks, so the package
does not need to be installed on executors.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode, urlsplit
from urllib.request import Request, urlopen

# Sentinel status recorded for a request that received no response.
NO_RESPONSE_STATUS = 0
_RETRYABLE_STATUSES = (NO_RESPONSE_STATUS, 429, 500, 502, 503, 504)

Transport = Callable[[str, Mapping[str, str], float], tuple[int, str]]


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> tuple[int, str]:
    """Send a GET request and return its status and body. Headers are not forwarded on redirects."""
    request = Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        response = urlopen(request, timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class ApiClient:
    """Client for the CRM's query API.

    Attributes:
        query_url: The endpoint that accepts a query in its ``q`` parameter.
        token: The bearer token. It is sent only to the host of ``query_url``.
        attempts: Maximum attempts per request on connection errors or retryable statuses.
        pause: Seconds to wait before the first retry. The backoff doubles with each further retry.
    """

    query_url: str
    token: str = field(repr=False)
    timeout: float = 120
    attempts: int = 4
    pause: float = 1
    transport: Transport = http_get

    def pages(self, query: str, obey_done: bool = True) -> Iterator[tuple[int, str]]:
        """Yield the status and body of each page of a query, stopping after the first bad page.

        The next-page link is followed only if the page's ``done`` is false, unless ``obey_done`` is disabled.
        """
        endpoint = urlsplit(self.query_url)
        url = f"{self.query_url}?{urlencode({'q': query})}"
        visited = set()
        while True:
            status, body = self._get(url)
            yield status, body
            next_url = _get_next_url(body, obey_done) if status == 200 else None
            if not next_url:
                return
            if not next_url.startswith("/") or next_url in visited:
                yield NO_RESPONSE_STATUS, f"Refused to follow {next_url}"
                return
            visited.add(next_url)
            url = f"{endpoint.scheme}://{endpoint.netloc}{next_url}"

    def total_size(self, query: str) -> int:
        """Return the total record count reported by the first page of a query, or 0 if unavailable."""
        status, body = next(self.pages(query))
        total = _parse_envelope(body).get("totalSize") if status == 200 else None
        return total if type(total) is int else 0

    def with_deleted(self) -> ApiClient:
        """Return a client for the ``queryAll`` endpoint, which also returns deleted records."""
        url = self.query_url.rstrip("/")
        return replace(self, query_url=f"{url}All") if url.endswith("/query") else self

    def _get(self, url: str) -> tuple[int, str]:
        headers = {
            "Authorization": f"Bearer {self.token}",
            "Accept": "application/json",
        }
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.pause * 2 ** (attempt - 1))
            try:
                status, body = self.transport(url, headers, self.timeout)
            except (OSError, HTTPException) as error:
                status, body = NO_RESPONSE_STATUS, repr(error)
            if status not in _RETRYABLE_STATUSES:
                break
        return status, body


def _parse_envelope(body: str) -> dict:
    try:
        page = json.loads(body)
    except ValueError:
        return {}
    return page if isinstance(page, dict) else {}


def _get_next_url(body: str, obey_done: bool) -> str | None:
    page = _parse_envelope(body)
    next_url = page.get("nextRecordsUrl")
    return (
        next_url
        if isinstance(next_url, str) and (not obey_done or page.get("done") is False)
        else None
    )
