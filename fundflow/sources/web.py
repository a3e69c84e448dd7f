"""Interchangeable URL fetchers backed by live HTTP requests or recorded responses.

A fetcher maps rows of ``(request_id, url)`` to rows of ``(request_id, outcome, status, content)``.
The outcome is ``landed`` for any final response, regardless of HTTP status. Otherwise it is ``no_response``
or ``too_many_redirects``, with null status and content. Failures are isolated per request.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException
from urllib.parse import urljoin, urlsplit
from urllib.request import HTTPErrorProcessor, build_opener

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.session import add_package_to_pythonpath, materialize

Fetcher = Callable[[DataFrame], DataFrame]

# HTTP status codes that are followed as redirects.
REDIRECT_STATUSES = (301, 302, 303, 307, 308)
MAX_REDIRECTS = 30

_RESPONSE_SCHEMA = "request_id long, outcome string, status int, content binary"
_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "outcome": pa.string(),
        "status": pa.int32(),
        "content": pa.binary(),
    }
)


@dataclass(frozen=True)
class RecordedFetcher:
    """Serves recorded responses from a table of ``(url, status, redirect_url, body)``, one row per URL."""

    responses: DataFrame
    max_redirects: int = MAX_REDIRECTS

    def __call__(self, requests: DataFrame) -> DataFrame:
        exceeds_redirect_limit = F.col("hops") > self.max_redirects
        resolved = requests.join(self._redirect_targets(), "url", "left").select(
            "request_id", "hops", F.coalesce("target", "url").alias("url")
        )
        outcome = (
            F.when(exceeds_redirect_limit, "too_many_redirects")
            .when(F.col("status").isNull(), "no_response")
            .otherwise("landed")
        )
        return resolved.join(self.responses, "url", "left").select(
            "request_id",
            outcome.alias("outcome"),
            F.when(outcome == "landed", F.col("status")).alias("status"),
            F.when(
                outcome == "landed", F.coalesce("body", F.lit("")).cast("binary")
            ).alias("content"),
        )

    def _redirect_targets(self) -> DataFrame:
        """Resolve each redirecting URL to its final target and hop count.

        Uses pointer jumping: each iteration doubles the hops covered, so 30 redirects take at most five
        self-joins, none of which includes response bodies. A redirect loop simply exceeds the limit.
        """
        is_redirect = (
            F.col("status").isin(*REDIRECT_STATUSES) & F.col("redirect_url").isNotNull()
        )
        redirects = self.responses.filter(is_redirect).selectExpr(
            "url", "redirect_url AS target", "1 AS hops"
        )
        for _ in range(self.max_redirects.bit_length()):
            next_redirects = redirects.toDF("target", "next_target", "next_hops").hint(
                "shuffle_hash"
            )
            joined = materialize(redirects.join(next_redirects, "target", "left"))
            redirects = joined.selectExpr(
                "url",
                "coalesce(next_target, target) AS target",
                "hops + coalesce(next_hops, 0) AS hops",
            )
            if joined.filter("next_hops IS NOT NULL").isEmpty():
                break
        return redirects


class _PassthroughErrorProcessor(HTTPErrorProcessor):
    """Returns responses unchanged instead of raising on errors or following redirects."""

    def http_response(self, request, response):
        return response

    https_response = http_response


def http_get(url: str, timeout: float) -> tuple[int, str | None, bytes]:
    """Send one GET request and return the status, ``Location`` header and body.

    Only HTTP and HTTPS are allowed, because URLs come from scraped pages and other schemes could read local files.
    """
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError(f"Not a web address: {url}")
    with build_opener(_PassthroughErrorProcessor).open(
        url, timeout=timeout
    ) as response:
        return response.status, response.headers.get("Location"), response.read()


@dataclass(frozen=True)
class HttpFetcher:
    """Sends requests from the executors, at most ``connections`` at a time."""

    connections: int = 16
    timeout: float = 60.0
    attempts: int = 3
    max_redirects: int = MAX_REDIRECTS
    get: Callable[[str, float], tuple[int, str | None, bytes]] = http_get

    def __call__(self, requests: DataFrame) -> DataFrame:
        add_package_to_pythonpath(requests.sparkSession)
        repartitioned = requests.select("request_id", "url").repartition(
            self.connections, "request_id"
        )
        return repartitioned.mapInArrow(self._fetch_all, _RESPONSE_SCHEMA)

    def _fetch_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one record batch per response, so a task holds only one body in memory at a time."""
        for batch in batches:
            for request in batch.to_pylist():
                response = (request["request_id"], *self._fetch(request["url"]))
                yield pa.record_batch(
                    [[value] for value in response], schema=_RESPONSE_ARROW_SCHEMA
                )

    def _fetch(self, url: str) -> tuple[str, int | None, bytes | None]:
        for _ in range(self.attempts):
            try:
                return self._follow(url)
            except (OSError, HTTPException, ValueError):
                continue
        return "no_response", None, None

    def _follow(self, url: str) -> tuple[str, int | None, bytes | None]:
        for _ in range(self.max_redirects + 1):
            status, location, body = self.get(url, self.timeout)
            if status not in REDIRECT_STATUSES or location is None:
                return "landed", status, body
            url = urljoin(url, location)
        return "too_many_redirects", None, None
