"""HTTP client for bulk indexing. Runs on executors, with one client per task."""

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from typing import NamedTuple

# Sends a POST given (url, body, headers, timeout) and returns the response status and body.
Transport = Callable[[str, bytes, Mapping[str, str], float], tuple[int, bytes]]

INDEXED = "indexed"
SUPERSEDED = "superseded"
REJECTED = "refused"

_RETRYABLE_STATUSES = {
    HTTPStatus.TOO_MANY_REQUESTS,
    HTTPStatus.INTERNAL_SERVER_ERROR,
    HTTPStatus.BAD_GATEWAY,
    HTTPStatus.SERVICE_UNAVAILABLE,
    HTTPStatus.GATEWAY_TIMEOUT,
}


class BulkRequestError(RuntimeError):
    """Raised when the cluster rejects an entire request or retries are exhausted."""


class BulkItem(NamedTuple):
    """A document's action and source lines, with a ``tag`` that correlates it with its result."""

    tag: object
    lines: bytes


class BulkItemResult(NamedTuple):
    tag: object
    outcome: str
    reason: str | None = None


def http_post(
    url: str, body: bytes, headers: Mapping[str, str], timeout: float
) -> tuple[int, bytes]:
    request = urllib.request.Request(url, body, dict(headers), method="POST")
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read()
    except urllib.error.HTTPError as error:
        return error.code, error.read()


@dataclass(frozen=True)
class BulkClient:
    """Sends items in size-limited batches and checks the response for each item."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_items: int = 5_000
    max_bytes: int = 10 * 1024 * 1024
    timeout_seconds: float = 10.0
    attempts: int = 6
    first_pause_seconds: float = 0.5
    transport: Transport = http_post

    def send(self, items: Iterable[BulkItem]) -> Iterator[BulkItemResult]:
        """Send items and yield one result for each. Only one batch is held in memory at a time."""
        batch: list[BulkItem] = []
        batch_bytes = 0
        for item in items:
            if batch and (
                len(batch) == self.max_items
                or batch_bytes + len(item.lines) > self.max_bytes
            ):
                yield from self._settle(batch)
                batch, batch_bytes = [], 0
            batch.append(item)
            batch_bytes += len(item.lines)
        if batch:
            yield from self._settle(batch)

    def _settle(self, pending: list[BulkItem]) -> Iterator[BulkItemResult]:
        """Send a batch, retrying only the items with transient failures, using exponential backoff."""
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            responses = list(zip(pending, self._post(pending), strict=True))
            yield from (
                _parse_item_result(item, response)
                for item, response in responses
                if response["status"] not in _RETRYABLE_STATUSES
            )
            retryable = [
                (item, response)
                for item, response in responses
                if response["status"] in _RETRYABLE_STATUSES
            ]
            if not retryable:
                return
            pending = [item for item, _ in retryable]
        raise BulkRequestError(
            f"{len(pending)} documents were not taken in {self.attempts} attempts: {retryable[0][1]}"
        )

    def _post(self, items: list[BulkItem]) -> list[dict]:
        """Post a batch and return one response per item. A transient request failure is reported for every item."""
        body = b"".join(item.lines for item in items)
        headers = {"Content-Type": "application/x-ndjson", **self.headers}
        try:
            status, response_body = self.transport(
                f"{self.url.rstrip('/')}/_bulk", body, headers, self.timeout_seconds
            )
        except (OSError, HTTPException) as error:
            status, response_body = HTTPStatus.SERVICE_UNAVAILABLE, repr(error).encode()
        if status in _RETRYABLE_STATUSES:
            return [
                {"status": status, "error": response_body.decode(errors="replace")}
            ] * len(items)
        if status == HTTPStatus.OK:
            return [entry["index"] for entry in json.loads(response_body)["items"]]
        raise BulkRequestError(
            f"the cluster answered {status}: {response_body.decode(errors='replace')}"
        )


def _parse_item_result(item: BulkItem, answer: dict) -> BulkItemResult:
    if answer["status"] in (HTTPStatus.OK, HTTPStatus.CREATED):
        return BulkItemResult(item.tag, INDEXED)
    if answer["status"] == HTTPStatus.CONFLICT:
        return BulkItemResult(item.tag, SUPERSEDED)
    return BulkItemResult(
        item.tag, REJECTED, f"{answer['status']} {json.dumps(answer.get('error'))}"
    )
