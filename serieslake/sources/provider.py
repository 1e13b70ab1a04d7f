"""Response sources that replay recorded responses or call the provider's live API."""

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from http.client import HTTPException

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from serieslake import schemas
from serieslake.operators.answers import ResponseSource
from serieslake.session import checkpoint

# Takes a URL and a timeout in seconds; returns (status, body), or (None, None) if no response.
Transport = Callable[[str, float], tuple[int | None, str | None]]

TIMEOUT_SECONDS = 15.0
CONNECTIONS = 16
MAX_CONNECTIONS = 4096

_HEADERS = {"Accept": "application/json", "User-Agent": "serieslake"}
_URL_SAFE_CHARS = "%/:?=&#@+,;[]"
_RESPONSES_PER_BATCH = 256
_NANOSECONDS_PER_ID = 4000
_NUMBERED_REQUEST_SCHEMA = (
    "run_id bigint, series_code string, url string, response_id bigint"
)
_RESPONSE_SCHEMA = (
    "url string, fetched_at timestamp, http_status int, elapsed_ms int, body string"
)


def replay_source(responses: DataFrame) -> ResponseSource:
    """Return a source that replays previously recorded responses."""
    return lambda requests: responses


def with_response_log(source: ResponseSource, path: str) -> ResponseSource:
    """Wrap ``source`` to append every response to the Parquet table at ``path``.

    The log is read by replays, resumed runs and fetch health reports.
    """

    def fetch_and_log(requests: DataFrame) -> DataFrame:
        responses = checkpoint(source(requests))
        responses.write.parquet(path, mode="append")
        return responses

    return fetch_and_log


def http_get(url: str, timeout: float) -> tuple[int | None, str | None]:
    """Fetch ``url`` (default transport). Supports ``file:`` URLs to replay a provider mirror."""
    request = urllib.request.Request(
        urllib.parse.quote(url, _URL_SAFE_CHARS), headers=_HEADERS
    )
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            status = response.status or 200
            payload = response.read()
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None
    try:
        return status, payload.decode("utf-8-sig")
    except UnicodeDecodeError:
        return status, None


def http_source(
    transport: Transport = http_get,
    timeout: float = TIMEOUT_SECONDS,
    connections: int = CONNECTIONS,
) -> ResponseSource:
    """Return a source that fetches on executors with at most ``connections`` concurrent requests.

    URLs are deduplicated, and each response is joined back to every request for its URL. A failed
    fetch produces a row instead of raising. Responses are checkpointed, so later actions and
    executor loss do not trigger new calls to the provider.
    """
    if not 1 <= connections <= MAX_CONNECTIONS:
        raise ValueError(f"connections must be from 1 to {MAX_CONNECTIONS}")

    def fetch(url: str) -> tuple:
        start = time.monotonic()
        status, body = transport(url, timeout)
        return (
            url,
            datetime.now(timezone.utc),
            status,
            int((time.monotonic() - start) * 1000),
            body,
        )

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _RESPONSES_PER_BATCH):
                yield pd.DataFrame(
                    map(fetch, batch.url.iloc[start : start + _RESPONSES_PER_BATCH])
                )

    def fetch_responses(requests: DataFrame) -> DataFrame:
        request_urls = requests.select("run_id", "series_code", "url")
        repartitioned_df = request_urls.repartition(
            connections, "run_id", "series_code"
        )
        numbered_df = checkpoint(
            repartitioned_df.mapInPandas(_with_response_ids, _NUMBERED_REQUEST_SCHEMA)
        )
        distinct_urls = (
            numbered_df.select("url").distinct().repartition(connections, "url")
        )
        responses = checkpoint(
            distinct_urls.mapInPandas(fetch_partition, _RESPONSE_SCHEMA)
        )
        # Force a sort-merge join: Spark estimates response size from the URLs and would broadcast.
        return numbered_df.join(responses.hint("merge"), "url").select(
            *schemas.RESPONSE_COLUMNS
        )

    return fetch_responses


def _with_response_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add time-ordered response IDs that are unique across the tasks of a fetch."""
    partition_id = TaskContext.get().partitionId()
    tick = 0
    for batch in batches:
        tick = max(tick, time.time_ns() // _NANOSECONDS_PER_ID)
        yield batch.assign(
            response_id=(tick + np.arange(len(batch))) * MAX_CONNECTIONS + partition_id
        )
        tick += len(batch)
