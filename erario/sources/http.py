"""HTTP client for the treasury's paginated JSON endpoints. Runs inside Spark tasks."""

from __future__ import annotations

import json
import sys
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Synthetic status recorded when no HTTP response is received.
STATUS_UNREACHABLE = 599


def is_transient(status):
    """Return whether a status is retryable (throttling, server error or no response). Accepts an int or a Column."""
    return (status == HTTPStatus.TOO_MANY_REQUESTS.value) | (
        status >= HTTPStatus.INTERNAL_SERVER_ERROR.value
    )


class FetchResult(NamedTuple):
    """An HTTP status and, on success, the fetched items and whether more are available."""

    status: int
    items: list | None = None
    has_more: bool = False

    def body(self) -> str | None:
        """Serialize the items as a JSON body, replacing non-objects with null. Return None for a failed fetch."""
        if self.items is None:
            return None
        return json.dumps(
            {"items": [item if isinstance(item, dict) else None for item in self.items]}
        )


def http_get(url: str, timeout: float) -> tuple[int, bytes]:
    """Send a GET request and return the status code and response body."""
    try:
        with urlopen(url, timeout=timeout) as response:
            return response.status, response.read()
    except HTTPError as error:
        return error.code, b""


@dataclass(frozen=True)
class PagedClient:
    """Client for endpoints that return ``{"items": [...], "hasMore": ...}``, paginated by ``offset`` and ``limit``.

    Throttling, server errors, connection failures and malformed pages are retried with exponential backoff,
    starting at ``backoff`` seconds. Persistent failures are returned as a status rather than raised.
    A page is malformed if its item list is missing, or is empty while it or the previous page sets ``hasMore``.
    """

    base_url: str
    page_size: int = 5000
    attempts: int = 5
    backoff: float = 1.0
    timeout: float = 60.0
    get: Callable[[str, float], tuple[int, bytes]] = http_get

    def read(
        self,
        endpoint: str,
        parameters: Mapping,
        offset: int = 0,
        count: int = sys.maxsize,
    ) -> FetchResult:
        """Fetch up to ``count`` items starting at ``offset``. If any page fails, return that failure."""
        items, has_more = [], True
        while has_more and len(items) < count:
            pagination = {
                "offset": offset + len(items),
                "limit": min(self.page_size, count - len(items)),
            }
            url = f"{self.base_url.rstrip('/')}/{endpoint}?{urlencode({**parameters, **pagination})}"
            page = self._with_retries(url, promised=bool(items))
            if page.status != HTTPStatus.OK:
                return page
            items += page.items
            has_more = page.has_more
        return FetchResult(HTTPStatus.OK.value, items, has_more)

    def _with_retries(self, url: str, promised: bool) -> FetchResult:
        page = self._page(url, promised)
        for retry in range(self.attempts - 1):
            if not is_transient(page.status):
                break
            time.sleep(self.backoff * 2**retry)
            page = self._page(url, promised)
        return page

    def _page(self, url: str, promised: bool) -> FetchResult:
        try:
            status, content = self.get(url, self.timeout)
        except (OSError, HTTPException):
            return FetchResult(STATUS_UNREACHABLE)
        if status != HTTPStatus.OK:
            return FetchResult(status)
        try:
            # Keep amounts as strings to avoid floating-point precision loss.
            page = json.loads(content, parse_float=str)
        except ValueError:
            page = None
        items = page.get("items") if isinstance(page, dict) else None
        if (
            not isinstance(items, list)
            or not items
            and (promised or page.get("hasMore"))
        ):
            return FetchResult(HTTPStatus.BAD_GATEWAY.value)
        return FetchResult(status, items, bool(page.get("hasMore")))
