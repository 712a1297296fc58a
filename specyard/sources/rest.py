"""REST API source that sends requests in parallel from the executors."""

import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Transient failures. None means that no response was received.
RETRYABLE_STATUSES = frozenset({None, 408, 429, 500, 502, 503, 504})

_RESPONSE_FIELDS = (
    StructField("status", IntegerType()),
    StructField("body", StringType()),
    StructField("attempts", IntegerType()),
    StructField("cut_short", BooleanType()),
)


class HttpResponse(NamedTuple):
    """The result of one request attempt. ``status`` is None if no response was received."""

    status: int | None = None
    body: str | None = None
    retry_after_s: float = 0.0


Transport = Callable[[str, Mapping[str, str], float], HttpResponse]


class _NoRedirectHandler(urllib.request.HTTPRedirectHandler):
    """Disable redirects, which would leak the API key to the target host."""

    def redirect_request(self, *args: object) -> None:
        return None


def http_get(url: str, headers: Mapping[str, str], timeout_s: float) -> HttpResponse:
    """Send one GET. HTTP errors are returned, not raised; a timeout or connection error returns an empty response."""
    opener = urllib.request.build_opener(_NoRedirectHandler)
    try:
        try:
            response = opener.open(
                urllib.request.Request(url, headers=dict(headers)), timeout=timeout_s
            )
        except urllib.error.HTTPError as error_response:
            response = error_response
        with response:
            retry_after = response.headers.get("Retry-After", "")
            body = response.read().decode(errors="replace")
            return HttpResponse(
                response.status,
                body,
                float(retry_after) if retry_after.isdecimal() else 0.0,
            )
    except (OSError, http.client.HTTPException):
        return HttpResponse()


class _RequestLimiter:
    """Enforce the request quota and rate limit for one connection."""

    def __init__(self, requests: float, interval_s: float):
        self._requests = requests
        self._interval_s = interval_s
        self._next_at = 0.0

    def take(self, min_delay_s: float) -> bool:
        """Acquire a request slot, waiting at least ``min_delay_s``. Return False if the quota is exhausted."""
        if self._requests < 1:
            return False
        time.sleep(max(min_delay_s, self._next_at - time.monotonic()))
        self._requests -= 1
        self._next_at = time.monotonic() + self._interval_s
        return True


@dataclass(frozen=True)
class HttpService:
    """JSON API client that sends each request's columns as query parameters and the API key as a header.

    The key reaches the executors only in the serialized task. It never appears in a column, query plan or log line.
    """

    url: str
    api_key: str = field(repr=False)
    key_header: str = "X-Api-Key"
    connections: int = 8
    requests_per_second: float = float("inf")
    timeout_s: float = 30.0
    max_attempts: int = 3
    first_pause_s: float = 1.0
    longest_pause_s: float = 60.0
    transport: Transport = http_get

    def fetch(self, requests: DataFrame, quota: int | None = None) -> DataFrame:
        """Return the requests with their responses. Every action resends them, so write the result exactly once.

        ``quota`` is split evenly across connections, so a request can be ``cut_short`` while another connection has
        quota left. Fetch those requests again with the remaining quota; each pass completes at least one of them.
        """
        schema = StructType([*requests.schema, *_RESPONSE_FIELDS])
        max_connections = (
            self.connections if quota is None else max(1, quota // self.max_attempts)
        )
        service = replace(self, connections=min(self.connections, max_connections))
        return requests.repartition(service.connections).mapInArrow(
            partial(service._fetch_share, quota), schema
        )

    def _fetch_share(
        self, quota: int | None, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Send one partition's requests sequentially."""
        limit = (
            float("inf")
            if quota is None
            else len(range(TaskContext.get().partitionId(), quota, self.connections))
        )
        limiter = _RequestLimiter(limit, self.connections / self.requests_per_second)
        for batch in batches:
            # Responses are much larger than requests, so yield them in smaller batches.
            for requests in pa.Table.from_batches([batch]).to_batches(
                max_chunksize=256
            ):
                responses, attempts = zip(
                    *(self._ask(params, limiter) for params in requests.to_pylist())
                )
                yield (
                    requests.append_column(
                        "status",
                        pa.array(
                            [response.status for response in responses], pa.int32()
                        ),
                    )
                    .append_column(
                        "body",
                        pa.array(
                            [response.body for response in responses], pa.string()
                        ),
                    )
                    .append_column("attempts", pa.array(attempts, pa.int32()))
                    .append_column(
                        "cut_short",
                        pa.array(
                            map(self._wants_attempt, responses, attempts), pa.bool_()
                        ),
                    )
                )

    def _wants_attempt(self, response: HttpResponse, attempts: int) -> bool:
        return response.status in RETRYABLE_STATUSES and attempts < self.max_attempts

    def _ask(
        self, params: Mapping[str, object], limiter: _RequestLimiter
    ) -> tuple[HttpResponse, int]:
        """Send a request, retrying with exponential backoff. Return the last response and the attempt count."""
        url = f"{self.url}{'&' if '?' in self.url else '?'}{urllib.parse.urlencode(params)}"
        response = HttpResponse()
        attempts = 0
        backoff_s = 0.0
        while self._wants_attempt(response, attempts) and limiter.take(backoff_s):
            response = self.transport(
                url, {self.key_header: self.api_key}, self.timeout_s
            )
            backoff_s = min(
                max(self.first_pause_s * 2**attempts, response.retry_after_s),
                self.longest_pause_s,
            )
            attempts += 1
        return response, attempts
