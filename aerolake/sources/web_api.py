"""Poll a paginated web API from the executors, with retries and a shared rate limit."""

import http.client
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import islice
from typing import NamedTuple
from urllib.parse import parse_qsl, urlencode, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from aerolake.operators.frames import repeat_rows
from aerolake.schemas import INSTANT, INT, LONG, RESPONSE_SCHEMA, TEXT, build_struct
from aerolake.session import SMALL_ROW_GROUPS, stage

_ATTEMPT_SCHEMA = build_struct(
    poll_id=LONG,
    feed_url=TEXT,
    page_no=INT,
    attempt=INT,
    fetched_at=INSTANT,
    status_code=INT,
    body=TEXT,
    pages=INT,
)
_ATTEMPTS_PER_BATCH = 32
_CHARACTERS_PER_BATCH = 2**20
# Transient client errors: Request Timeout and Too Many Requests.
_RETRYABLE_CLIENT_ERRORS = (408, 429)


class ApiResponse(NamedTuple):
    """The result of one request. ``status_code`` is None after a connection error or timeout."""

    status_code: int | None
    body: str | None
    retry_after_seconds: float = 0


@dataclass(frozen=True)
class HttpTransport:
    """Plain HTTP GET transport. Put API keys in ``headers``, which are not forwarded on redirects."""

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30

    def __call__(self, url: str) -> ApiResponse:
        if urlsplit(url).scheme not in ("http", "https"):
            raise ValueError(f"not a web address: {url!r}")
        request = urllib.request.Request(url)
        for name, value in self.headers.items():
            request.add_unredirected_header(name, value)
        try:
            try:
                response = urllib.request.urlopen(request, timeout=self.timeout_seconds)
            except urllib.error.HTTPError as http_error:
                response = http_error
            with response:
                body = response.read().decode(errors="replace")
                delay = response.headers.get("Retry-After", "")
                return ApiResponse(
                    response.status, body, int(delay) if delay.isdecimal() else 0
                )
        except (OSError, http.client.HTTPException):
            return ApiResponse(None, None)


@dataclass(frozen=True)
class ApiClient:
    """Rate-limited API client. ``workers`` tasks fetch concurrently and split ``requests_per_second`` evenly."""

    transport: Callable[[str], ApiResponse] = HttpTransport()
    workers: int = 8
    requests_per_second: float = 10
    max_attempts: int = 5
    first_backoff_seconds: float = 1
    longest_wait_seconds: float = 300
    page_parameter: str = "page"

    def fetch_in_task(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Fetch one partition's pages sequentially and yield batches with one row per attempt."""
        attempts = self._attempts(
            page for batch in batches for page in batch.to_pylist()
        )
        while rows := _next_batch(attempts):
            yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(_ATTEMPT_SCHEMA))

    def _attempts(self, pages: Iterator[dict]) -> Iterator[dict]:
        request_interval = self.workers / self.requests_per_second
        not_before = time.monotonic() + request_interval
        for page in pages:
            for attempt in range(1, self.max_attempts + 1):
                time.sleep(max(0.0, not_before - time.monotonic()))
                not_before = time.monotonic() + request_interval
                status, body, retry_after = self.transport(
                    self._page_url(page["feed_url"], page["page_no"])
                )
                page_count = _parse_total_pages(body) if status == 200 else None
                result = {
                    "fetched_at": time.time_ns() // 1000,
                    "status_code": status,
                    "body": body,
                }
                yield {**page, **result, "attempt": attempt, "pages": page_count}
                if page_count or (
                    status in range(400, 500) and status not in _RETRYABLE_CLIENT_ERRORS
                ):
                    break
                wait = min(
                    max(retry_after, self.first_backoff_seconds * 2 ** (attempt - 1)),
                    self.longest_wait_seconds,
                )
                not_before = max(not_before, time.monotonic() + wait)

    def _page_url(self, feed_url: str, page_no: int) -> str:
        parts = urlsplit(feed_url)
        query = [
            pair
            for pair in parse_qsl(parts.query, keep_blank_values=True)
            if pair[0] != self.page_parameter
        ]
        return parts._replace(
            query=urlencode([*query, (self.page_parameter, page_no)])
        ).geturl()


def poll_feeds(feeds: DataFrame, client: ApiClient) -> DataFrame:
    """Fetch all pages of each ``(poll_id, feed_url)`` and return one response row per request.

    First pages are fetched to get the page counts. The remaining pages are then spread evenly across tasks, so one
    long feed does not become a straggler. Responses are staged eagerly, so reading the result never calls the API.
    """
    first_df = _fetch(
        feeds.selectExpr("poll_id", "feed_url", "1 AS page_no").distinct(), client
    )
    later_pages = repeat_rows(
        first_df.select("poll_id", "feed_url", "pages"), "pages", "page_no"
    ).where("page_no > 1")
    attempts = first_df.union(_fetch(later_pages.drop("pages"), client))
    request_id = xxhash64("poll_id", "feed_url", "page_no", "attempt")
    return attempts.withColumn("request_id", request_id).select(*RESPONSE_SCHEMA.names)


def _fetch(pages: DataFrame, client: ApiClient) -> DataFrame:
    partitioned = pages.repartitionByRange(
        client.workers, *pages.columns
    ).sortWithinPartitions(*pages.columns)
    return stage(
        partitioned.mapInArrow(client.fetch_in_task, _ATTEMPT_SCHEMA), SMALL_ROW_GROUPS
    )


def _next_batch(attempts: Iterator[dict]) -> list[dict]:
    """Return the next batch of attempts, limited by row count and total body length."""
    batch, char_count = [], 0
    for attempt in islice(attempts, _ATTEMPTS_PER_BATCH):
        batch.append(attempt)
        char_count += len(attempt["body"] or "")
        if char_count >= _CHARACTERS_PER_BATCH:
            break
    return batch


def _parse_total_pages(body: str | None) -> int | None:
    """Return ``totalPages`` (1 if missing or invalid), or None if the body is not a valid page."""
    try:
        page = json.loads(body or "")
    except ValueError:
        return None
    if not isinstance(page, dict) or not isinstance(page.get("items"), list):
        return None
    total_pages = page.get("totalPages")
    return total_pages if type(total_pages) is int and 0 < total_pages < 2**31 else 1
