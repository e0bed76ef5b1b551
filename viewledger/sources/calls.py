"""Executor-side catalog and activity API client with pagination, rate limiting and retries."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPException
from itertools import chain, islice
from pathlib import Path
from time import monotonic, sleep
from urllib import request as http
from urllib.error import HTTPError
from urllib.parse import quote, urlencode

import pandas as pd

from viewledger.functions.statuses import (
    STATUS_OK,
    STATUS_THROTTLED,
    STATUS_UNAVAILABLE,
)
from viewledger.sources.bodies import PLAYLIST, TRAFFIC_REPORT, VIDEO_REPORT, VIDEOS

# API endpoint for each request kind.
CATALOG_RESOURCES = {PLAYLIST: "playlistItems", VIDEOS: "videos"}
ACTIVITY_RESOURCES = {VIDEO_REPORT: "reports", TRAFFIC_REPORT: "reports"}

RESPONSES_PER_BATCH = 500


@dataclass(frozen=True)
class ApiResponse:
    """The result of one API call. ``status`` is None if no response was received."""

    status: int | None
    error: str | None = None
    body: str | None = None


# Sends one request, given its kind, channel ID and query parameters.
Transport = Callable[[str, str, Mapping[str, str]], ApiResponse]


@dataclass(frozen=True)
class FileTokenProvider:
    """Reads access tokens from ``<channel>.token`` files on every call to support rotation."""

    folder: str

    def __call__(self, channel_id: str) -> str:
        return (
            Path(self.folder, f"{quote(channel_id, safe='')}.token").read_text().strip()
        )


@dataclass(frozen=True)
class HttpTransport:
    """HTTP transport. Catalog calls use an API key; activity calls, the channel owner's token."""

    catalog_url: str
    activity_url: str
    api_key: str = field(repr=False)
    access_token: Callable[[str], str] = field(repr=False)
    timeout_seconds: float = 30

    def __call__(
        self, kind: str, channel_id: str, parameters: Mapping[str, str]
    ) -> ApiResponse:
        try:
            request = self._request(kind, channel_id, parameters)
            with http.urlopen(request, timeout=self.timeout_seconds) as response:
                return ApiResponse(
                    response.status, body=response.read().decode("utf-8", "replace")
                )
        except HTTPError as exc:
            return ApiResponse(exc.code, error=str(exc.reason))
        except (OSError, HTTPException) as exc:
            return ApiResponse(None, error=str(exc) or type(exc).__name__)

    def _request(
        self, kind: str, channel_id: str, parameters: Mapping[str, str]
    ) -> http.Request:
        if kind in CATALOG_RESOURCES:
            query = urlencode({**parameters, "key": self.api_key})
            return http.Request(f"{self.catalog_url}/{CATALOG_RESOURCES[kind]}?{query}")
        query = urlencode(parameters)
        request = http.Request(
            f"{self.activity_url}/{ACTIVITY_RESOURCES[kind]}?{query}"
        )
        request.add_unredirected_header(
            "Authorization", f"Bearer {self.access_token(channel_id)}"
        )
        return request


@dataclass(frozen=True)
class RetryPolicy:
    """Retryable statuses, maximum retries and the initial delay for exponential backoff."""

    statuses: tuple[int, ...]
    retries: int
    first_wait_seconds: float = 1.0


DAILY_RETRY_POLICY = RetryPolicy((STATUS_THROTTLED,), retries=3)
BACKFILL_RETRY_POLICY = RetryPolicy((STATUS_THROTTLED, STATUS_UNAVAILABLE), retries=5)


@dataclass
class RateLimiter:
    """Enforces a minimum interval of ``seconds`` between request starts within a task.

    Time spent in a request or in backoff counts toward the interval, but does not accumulate to
    allow bursts. The first request also waits, since the previous task may have just sent one.
    """

    seconds: float = 0.0
    _last_start: float | None = None

    def wait(self) -> None:
        if self.seconds:
            now = monotonic()
            elapsed = 0.0 if self._last_start is None else now - self._last_start
            if elapsed < self.seconds:
                sleep(self.seconds - elapsed)
            self._last_start = monotonic()


@dataclass(frozen=True)
class ApiClient:
    """Maps batches of requests to batches of responses, with one response row per attempt.

    Each response retains its request's columns. Each playlist page gets its own ``request_key``
    and a ``page_no``.
    """

    transport: Transport | None
    backoff: RetryPolicy
    pace: RateLimiter = field(default_factory=RateLimiter)

    def answer_all(self, batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        requests = (
            request for batch in batches for request in batch.to_dict("records")
        )
        responses = chain.from_iterable(map(self.answer, requests))
        while response_batch := list(islice(responses, RESPONSES_PER_BATCH)):
            yield pd.DataFrame(response_batch).drop(columns="parameters")

    def answer(self, request: dict) -> Iterable[dict]:
        request = {**request, "page_no": 0}
        return (
            self._pages(request)
            if request["kind"] == PLAYLIST
            else self._attempts(request)
        )

    def call(self, request: dict, attempt: int) -> ApiResponse:
        if attempt > 1:
            sleep(self.backoff.first_wait_seconds * 2 ** (attempt - 2))
        self.pace.wait()
        return self.transport(
            request["kind"], request["channel_id"], request["parameters"]
        )

    def _attempts(self, request: dict) -> list[dict]:
        responses = []
        for attempt in range(1, self.backoff.retries + 2):
            response = self.call(request, attempt)
            attempt_metadata = {
                "attempt": attempt,
                "fetched_at": datetime.now(timezone.utc),
            }
            responses.append({**request, **attempt_metadata, **vars(response)})
            if response.status not in self.backoff.statuses:
                break
        return responses

    def _pages(self, playlist: dict) -> Iterator[dict]:
        """Paginate a playlist until the last page, a failed or malformed page, or a token cycle."""
        token, seen_tokens = "", set()
        while token not in seen_tokens:
            seen_tokens.add(token)
            parameters = {
                **playlist["parameters"],
                **({"pageToken": token} if token else {}),
            }
            page_metadata = {
                "request_key": f"{playlist['request_key']}:{token}",
                "page_no": len(seen_tokens),
            }
            responses = self._attempts(
                {**playlist, **page_metadata, "parameters": parameters}
            )
            yield from responses
            last_response = responses[-1]
            token = (
                next_token(last_response["body"])
                if last_response["status"] == STATUS_OK
                else ""
            )


class ReplayApiClient(ApiClient):
    """Replays the responses recorded in each request's ``replies`` column, with no delays."""

    def answer(self, request: dict) -> Iterable[dict]:
        recorded_replies = json.loads(request.pop("replies"))
        replies_by_key = {
            (reply["asked"], reply["attempt"]): reply for reply in recorded_replies
        }
        return super().answer({**request, "parameters": {"replies": replies_by_key}})

    def call(self, request: dict, attempt: int) -> ApiResponse:
        lookup_key = request["request_key" if request["kind"] == PLAYLIST else "asked"]
        reply = request["parameters"]["replies"].get(
            (lookup_key, attempt), {"error": "timed out"}
        )
        return ApiResponse(reply.get("status"), reply.get("error"), reply.get("body"))


def next_token(body: str | None) -> str:
    """Return the next page token, or "" (the first page's token) for a final or malformed page.

    The task must decide immediately whether to keep paginating, so this mirrors the validation in
    the playlist body schema.
    """
    try:
        page = json.loads(body, parse_constant=_reject_json_constant)
        token = page["nextPageToken"]
        items = page.get("items")
        values = [token, *(item["contentDetails"]["videoId"] for item in items or ())]
    except (KeyError, RecursionError, TypeError, ValueError):
        return ""
    is_valid = isinstance(items, list | None) and all(
        isinstance(value, str) for value in values
    )
    return token if is_valid else ""


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
