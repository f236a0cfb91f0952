"""API clients, retries and rate limiting.

This is the only sync module that runs on executors. It depends only on the standard library and
is serialized with each job, so the package does not need to be installed there.
"""

import base64
import email.utils
import http.client
import io
import math
import os
import time
import urllib.error
import urllib.parse
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple


class ApiResponse(NamedTuple):
    """The result of one API call. ``retry_after`` is the server-requested delay in seconds."""

    status: int
    payload: str | None = None
    error: str | None = None
    response_id: int | None = None
    retry_after: float = 0.0


# A client takes a request row and a 1-based attempt number. It returns a response or raises
# urllib's HTTPError, and may return None when it cannot retry.
Client = Callable[[Mapping[str, Any], int], ApiResponse | None]


@dataclass(frozen=True)
class RetryPolicy:
    """Retries 429 and 5xx responses with exponential backoff, up to ``max_calls`` total attempts.

    Backoff is capped at ``max_wait_seconds``, but a longer ``Retry-After`` is still honored.
    """

    max_calls: int = 1
    wait_seconds: float = 1.0
    max_wait_seconds: float = 120.0

    def __post_init__(self) -> None:
        if self.max_calls < 1 or self.wait_seconds < 0:
            raise ValueError(
                "max_calls must be at least 1 and wait_seconds not negative"
            )

    def ask(
        self, client: Client, request: Mapping[str, Any], throttle: Callable[[], None]
    ) -> tuple[ApiResponse, int]:
        """Send a request with retries and return the final response and the number of attempts."""
        response = _call_client(client, request, 1, throttle)
        attempts = 1
        while attempts < self.max_calls and (
            response.status == 429 or 500 <= response.status <= 599
        ):
            backoff = min(
                self.wait_seconds * 2 ** (attempts - 1), self.max_wait_seconds
            )
            time.sleep(max(response.retry_after, backoff))
            retry_response = _call_client(client, request, attempts + 1, throttle)
            if retry_response is None:
                break
            response, attempts = retry_response, attempts + 1
        return response, attempts


@dataclass(frozen=True)
class RateLimiter:
    """Enforces a cluster-wide rate limit without coordination between tasks.

    Wall-clock time is divided into slots of one call each, assigned to tasks round-robin. A retried
    task inherits the slots of the task it replaces, so the limit also holds across failures.
    """

    calls_per_second: float | None
    tasks: int

    def next_turn(self, partition_id: int, now: float) -> float:
        """Return the start time of the task's first slot after ``now``."""
        next_cycle = (
            math.floor((now * self.calls_per_second - partition_id) / self.tasks) + 1
        )
        return (next_cycle * self.tasks + partition_id) / self.calls_per_second

    def await_turn(self, partition_id: int) -> None:
        if self.calls_per_second:
            now = time.time()
            time.sleep(max(0.0, self.next_turn(partition_id, now) - now))


class HttpClient:
    """Calls the CRM with basic authentication over a persistent HTTPS connection.

    The ``user:key`` pair is read from the named environment variable on the executor, so it never
    appears in a query plan, a log or a stored request. Redirects are not followed and fail the job.
    """

    def __init__(
        self,
        base_url: str,
        credentials_variable: str,
        timeout_seconds: float = 30.0,
        connect: Callable = http.client.HTTPSConnection,
    ) -> None:
        if not base_url.startswith("https://"):
            raise ValueError("Credentials are only sent over https")
        token = base64.b64encode(os.environ[credentials_variable].encode()).decode()
        self._headers = {
            "Accept": "application/json",
            "Authorization": f"Basic {token}",
        }
        parsed_url = urllib.parse.urlsplit(base_url)
        self._base_path = parsed_url.path.rstrip("/")
        self._connection = connect(parsed_url.netloc, timeout=timeout_seconds)

    def __call__(self, request: Mapping[str, Any], attempt: int) -> ApiResponse:
        resource, _, person_id = request["path"].partition("/")
        person_id = urllib.parse.quote(person_id, safe=":")
        query = urllib.parse.urlencode({"$expand": request["expand"]}, safe="$,")
        url = f"{self._base_path}/{resource}/{person_id}?{query}"
        try:
            response = self._get(url)
        except ConnectionError:
            # The server may close an idle connection at any time. The next request reconnects.
            self._connection.close()
            response = self._get(url)
        status, body = response.status, response.read()
        if status >= 400:
            error_body = io.BytesIO(body)
            raise urllib.error.HTTPError(
                url, status, response.reason, response.headers, error_body
            )
        if status >= 300:
            raise RuntimeError(
                f"The API redirects to {response.headers.get('Location')}"
            )
        return ApiResponse(status, body.decode("utf-8", "replace"))

    def _get(self, url: str) -> http.client.HTTPResponse:
        self._connection.request("GET", url, headers=self._headers)
        return self._connection.getresponse()


class ReplayClient:
    """Replays the responses in the request's ``recorded`` column, without network access."""

    def __call__(self, request: Mapping[str, Any], attempt: int) -> ApiResponse | None:
        recorded = request["recorded"]
        return (
            ApiResponse(**recorded[attempt - 1]) if attempt <= len(recorded) else None
        )


def _call_client(
    client: Client,
    request: Mapping[str, Any],
    attempt: int,
    throttle: Callable[[], None],
) -> ApiResponse | None:
    throttle()
    try:
        return client(request, attempt)
    except urllib.error.HTTPError as exc:
        with exc:
            error_body = exc.read().decode("utf-8", "replace")
        message = f"{exc.code} {exc.reason}" + (f": {error_body}" if error_body else "")
        retry_after = _parse_retry_after((exc.headers or {}).get("Retry-After", ""))
        return ApiResponse(exc.code, error=message, retry_after=retry_after)


def _parse_retry_after(retry_after: str) -> float:
    """Parse a ``Retry-After`` header (seconds or an HTTP date) into a delay in seconds."""
    if retry_after.isdecimal():
        return int(retry_after)
    retry_at = email.utils.parsedate_tz(retry_after)
    return max(0.0, email.utils.mktime_tz(retry_at) - time.time()) if retry_at else 0.0
