"""Paginated JSON price feed as a Spark Python data source (format ``pricefeed``).

Each currency's feed is a linked list of pages: the first URL carries the API
version and the currency, and every page names the next one in
``NextPageLink`` until it is empty. Following links is serial per currency,
so the source plans one input partition per currency and the currencies run
in parallel. Pages are landed as raw text; decoding happens later in Spark,
so a task retry never re-reads a feed that has moved on.

Requests that fail, and answers 429, 500, 502, 503 and 504, are retried after 2, 4,
8 and so on up to 60 seconds, five attempts by default. A page that still cannot be
fetched lands with an empty body: its chain is then recorded as failed, and the other
currencies go on. The fetcher is injectable (option
``fetcher`` = ``module:function`` returning a callable ``url -> (status,
body)``), so tests and replays need no network.

Options: ``endpoint``, ``api_version``, ``currencies`` (comma list),
``attempts``, ``timeout``, ``quoted`` (whether the currency in the first URL has quotes),
``wait_factor`` (what the waits are multiplied by, 1 by default) and ``fetcher``.
:func:`land_feed` adds ``snapshot``, the id that the pages are landed under.
"""

from __future__ import annotations

import importlib
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from datetime import datetime, timezone
from typing import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

DEFAULT_ENDPOINT = "https://prices.example.invalid/api/retail/prices"
DEFAULT_API_VERSION = "2023-01-01-preview"
DEFAULT_ATTEMPTS = 5
DEFAULT_TIMEOUT_S = 120
BACKOFF_CAP_S = 60
RETRY_STATUS = frozenset({429, 500, 502, 503, 504})

LANDED_PAGE_SCHEMA = StructType(
    [
        StructField("currencyCode", StringType()),
        StructField("pageIndex", LongType()),
        StructField("url", StringType()),
        StructField("fetchedUtc", TimestampNTZType()),
        StructField("body", StringType()),
    ]
)

Fetcher = Callable[[str], "tuple[int, str]"]


class FeedError(RuntimeError):
    """A page could not be fetched within the allowed attempts."""


def first_page_url(endpoint: str, api_version: str, currency: str, quoted: bool = True) -> str:
    """Where a currency's chain starts; some endpoints want the code without quotes."""
    code = f"'{currency}'" if quoted else currency
    return f"{endpoint}?{urllib.parse.urlencode({'api-version': api_version, 'currencyCode': code}, safe=chr(39))}"


def backoff_seconds(attempt: int) -> float:
    """Wait after failed attempt ``attempt`` (0-based): 2 seconds, doubling, capped at a minute."""
    return float(min(2 ** (attempt + 1), BACKOFF_CAP_S))


def fetch_with_retry(
    fetch: Fetcher, url: str, attempts: int = DEFAULT_ATTEMPTS, sleep: Callable[[float], None] = time.sleep
) -> str:
    """Fetch ``url``, retrying request errors and temporary error answers with back-off."""
    last: str = ""
    for attempt in range(attempts):
        try:
            status, body = fetch(url)
        except (OSError, urllib.error.URLError) as exc:
            last = f"{type(exc).__name__}: {exc}"
        else:
            if status in RETRY_STATUS:
                last = f"HTTP {status}"
            elif 200 <= status < 300:
                return body
            else:
                raise FeedError(f"{url}: HTTP {status}")
        if attempt + 1 < attempts:
            sleep(backoff_seconds(attempt))
    raise FeedError(f"{url}: gave up after {attempts} attempts ({last})")


def http_fetcher(options: dict) -> Fetcher:
    """The default fetcher: a plain HTTPS GET with the configured timeout."""
    timeout = float(options.get("timeout", DEFAULT_TIMEOUT_S))

    def fetch(url: str) -> tuple[int, str]:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, ""

    return fetch


def load_fetcher(options: dict) -> Fetcher:
    spec = options.get("fetcher")
    if not spec:
        return http_fetcher(options)
    module, _, attr = spec.partition(":")
    return getattr(importlib.import_module(module), attr)(options)


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def next_link(body: str) -> str | None:
    """The page's NextPageLink, or None when it has none or is unreadable."""
    try:
        page = json.loads(body, parse_constant=_no_constant)
    except ValueError:
        return None
    return page.get("NextPageLink") if isinstance(page, dict) else None


def walk_chain(fetch: Fetcher, first_url: str, attempts: int, sleep=time.sleep) -> Iterator[tuple[int, str, str]]:
    """(pageIndex, url, body) of each page of one chain, in link order.

    The walk stops at an empty link, an unreadable page or a link already
    visited, so a looping feed cannot run forever. A page that cannot be
    fetched has an empty body, which no reader takes for a page.
    """
    url, index, seen = first_url, 1, set()
    while url and url not in seen:
        seen.add(url)
        try:
            body = fetch_with_retry(fetch, url, attempts, sleep)
        except FeedError:
            body = ""
        yield index, url, body
        url = next_link(body)
        index += 1


class CurrencyPartition(InputPartition):
    def __init__(self, currency: str):
        super().__init__(currency)
        self.currency = currency


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)

    def partitions(self):
        currencies = [c.strip().upper() for c in self.options.get("currencies", "USD,EUR").split(",") if c.strip()]
        return [CurrencyPartition(c) for c in currencies]

    def read(self, partition: CurrencyPartition):
        fetch = load_fetcher(self.options)
        attempts = int(self.options.get("attempts", DEFAULT_ATTEMPTS))
        first = first_page_url(
            self.options.get("endpoint", DEFAULT_ENDPOINT),
            self.options.get("api_version", DEFAULT_API_VERSION),
            partition.currency,
            self.options.get("quoted", "true").lower() == "true",
        )
        factor = float(self.options.get("wait_factor", 1))
        for index, url, body in walk_chain(fetch, first, attempts, lambda seconds: time.sleep(factor * seconds)):
            yield (partition.currency, index, url, datetime.now(timezone.utc).replace(tzinfo=None), body)


class PagedFeedDataSource(DataSource):
    """``spark.read.format("pricefeed")``: raw pages of the paginated price feed."""

    @classmethod
    def name(cls) -> str:
        return "pricefeed"

    def schema(self):
        return LANDED_PAGE_SCHEMA

    def reader(self, schema):
        return PagedFeedReader(self.options)


def register(spark) -> None:
    """Make ``format("pricefeed")`` available in a session."""
    import pricebook
    from pricebook.session import ship_package

    ship_package(spark, pricebook)
    spark.dataSource.register(PagedFeedDataSource)


def land_feed(spark, snapshot_id: str, **options) -> DataFrame:
    """Read the feed and shape it like the landed-pages table of ``snapshot_id``."""
    from pyspark.sql import functions as F

    register(spark)
    options = {k: str(v) for k, v in options.items()} | {"snapshot": snapshot_id}
    pages = spark.read.format("pricefeed").options(**options).load()
    return pages.select(
        F.lit(snapshot_id).alias("snapshotId"), "currencyCode", "pageIndex", "fetchedUtc", "body"
    )
