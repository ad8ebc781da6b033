"""Page sources for the crawler: the live deal feed, or a replay of recorded responses."""

import sys
import time
from collections.abc import Callable, Iterator
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.request import urlopen

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from dealmill.operators.ranking import deduplicate_by_key
from dealmill.session import checkpoint

# Serialize the download helper with the tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_BUFFERED_PAGES = 64
_RETRYABLE_STATUSES = (None, 429, 500, 502, 503, 504)

Download = Callable[[str], tuple[int | None, str | None]]


class Feed(Protocol):
    """A source of feed pages."""

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Return at most one response per distinct ``url`` and crawl pass.

        Each response has ``response_id``, ``url``, ``fetched_at``, ``status`` and ``body`` columns.
        """


class RecordedFeed:
    """Replays the latest recorded response for each URL, regardless of its status.

    With ``all_passes``, it replays every recorded response to simulate repeated crawls.
    """

    def __init__(self, responses: DataFrame, all_passes: bool = False):
        latest_responses = deduplicate_by_key(
            responses, ["url"], ["-fetched_at", "-response_id"]
        )
        self._responses = responses if all_passes else latest_responses

    def fetch(self, urls: DataFrame) -> DataFrame:
        return self._responses.join(urls.select("url").distinct(), "url")


def http_get(url: str, timeout_seconds: float = 30) -> tuple[int | None, str | None]:
    """Return the HTTP status and body. Both are ``None`` on an invalid URL or connection error."""
    if not url.lower().startswith(("http://", "https://")):
        return None, None
    try:
        with urlopen(url, timeout=timeout_seconds) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException, ValueError):
        return None, None


class HttpFeed:
    """Downloads pages on the executors, with at most ``connections`` concurrent requests."""

    def __init__(
        self,
        connections: int = 32,
        attempts: int = 3,
        backoff_seconds: float = 1.0,
        download: Download = http_get,
    ):
        self.connections = connections
        self.attempts = attempts
        self.backoff_seconds = backoff_seconds
        self.download = download

    def fetch(self, urls: DataFrame) -> DataFrame:
        download = self.download
        delays = [0] + [
            self.backoff_seconds * 2**retry for retry in range(self.attempts - 1)
        ]

        def fetch_with_retries(url: str) -> tuple:
            for delay in delays:
                time.sleep(delay)
                status, body = download(url)
                if status not in _RETRYABLE_STATUSES:
                    break
            return url, pd.Timestamp.now("UTC"), status, body

        def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start in range(0, len(batch), _MAX_BUFFERED_PAGES):
                    pages = map(
                        fetch_with_retries,
                        batch["url"].iloc[start : start + _MAX_BUFFERED_PAGES],
                    )
                    yield pd.DataFrame(
                        pages, columns=["url", "fetched_at", "status", "body"]
                    )

        requests = urls.select("url").distinct().repartition(self.connections, "url")
        schema = "url string, fetched_at timestamp, status int, body string"
        responses = requests.mapInPandas(fetch_batches, schema)
        # A live feed is non-deterministic, so checkpoint to give downstream stages the same data.
        return checkpoint(
            responses.withColumn("response_id", monotonically_increasing_id())
        )
