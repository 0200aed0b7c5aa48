"""A made-up two-page feed for the data source test; no network is used."""

import json


def two_page_fetcher(options):
    def fetch(url):
        if "$skip=100" in url:
            return 200, json.dumps({"Items": [{"meterId": "m2"}], "NextPageLink": None})
        return 200, json.dumps({"Items": [{"meterId": "m1"}], "NextPageLink": url + "&$skip=100"})

    return fetch


def dated_fetcher(options):
    def fetch(url):
        if "$skip=100" in url:
            return 200, json.dumps({"Items": [{"meterId": "m2", "effectiveStartDate": "2027-01-01T00:00:00Z",
                                               "retailPrice": 2.5}], "NextPageLink": None})
        return 200, json.dumps({"Items": [{"meterId": "m1", "effectiveStartDate": "2026-12-01",
                                           "retailPrice": 1.0}], "NextPageLink": url + "&$skip=100"})

    return fetch
