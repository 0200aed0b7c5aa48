"""The paginated feed source: retry, back-off, link following and the data source."""

import json
import os
import sys

import pytest

from pricebook.sources.http_feed import (
    FeedError,
    backoff_seconds,
    first_page_url,
    fetch_with_retry,
    land_feed,
    walk_chain,
)


def test_first_url_and_next_link():
    url = first_page_url("https://feed.example.invalid/prices", "2023-01-01-preview", "EUR")
    assert url == "https://feed.example.invalid/prices?api-version=2023-01-01-preview&currencyCode='EUR'"
    assert first_page_url("e", "v", "EUR", quoted=False) == "e?api-version=v&currencyCode=EUR"


@pytest.mark.parametrize("status", [429, 500, 502, 503, 504])
def test_retry_after_temporary_error_waits_once(status):
    answers = iter([(status, ""), (200, "{}")])
    calls, waits = [], []

    def fetch(url):
        calls.append(url)
        return next(answers)

    assert fetch_with_retry(fetch, "u", sleep=waits.append) == "{}"
    assert len(calls) == 2 and waits == [2.0]


def test_gives_up_after_all_attempts():
    waits = []

    def fetch(url):
        raise OSError("connection reset")

    with pytest.raises(FeedError):
        fetch_with_retry(fetch, "u", attempts=5, sleep=waits.append)
    assert waits == [2.0, 4.0, 8.0, 16.0]
    assert backoff_seconds(10) == 60.0


def test_unfetched_page_lands_empty_and_ends_the_walk():
    bodies = {"p1": (200, '{"NextPageLink": "p2"}'), "p2": (404, "")}
    assert list(walk_chain(bodies.get, "p1", attempts=1)) == [(1, "p1", '{"NextPageLink": "p2"}'), (2, "p2", "")]


def test_walk_follows_links_and_stops_on_loops():
    bodies = {
        "p1": json.dumps({"Items": [{"meterId": "a"}], "NextPageLink": "p2"}),
        "p2": json.dumps({"Items": [], "NextPageLink": "p1"}),
    }
    walked = list(walk_chain(lambda u: (200, bodies[u]), "p1", attempts=1))
    assert [(i, u) for i, u, _ in walked] == [(1, "p1"), (2, "p2")]


def test_data_source_reads_one_chain_per_currency(spark):
    here = os.path.dirname(os.path.abspath(__file__))
    spark.sparkContext.addPyFile(os.path.join(here, "feed_fixture.py"))
    if here not in sys.path:
        sys.path.insert(0, here)
    df = land_feed(spark, "202612", currencies="usd, EUR", fetcher="feed_fixture:two_page_fetcher")
    rows = sorted((r.currencyCode, r.pageIndex) for r in df.collect())
    assert rows == [("EUR", 1), ("EUR", 2), ("USD", 1), ("USD", 2)]
    assert set(df.columns) == {"snapshotId", "currencyCode", "pageIndex", "fetchedUtc", "body"}
