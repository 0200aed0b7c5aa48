"""Expected rows worked out by hand: page validity, blank currencies, new meters, prices in force. All rows are made up."""

import json
from datetime import datetime

import builders as b
import pytest
from pricebook.plans import history
from pricebook.plans.monitoring import view_listings

GOOD = '{"Items": [{"meterId": "a", "isPrimaryMeterRegion": "true", "tierMinimumUnits": "abc", "retailPrice": 0.1}]}'
BAD = ['{"Items": []} trailing', "{'Items': []}", '{"Items": [{"retailPrice": NaN}]}', '[{"Items": []}]', '{"Items": [', "",
       '{"a": 1}]', "{},{}", "null"]


def test_new_meters_per_snapshot_and_service(spark):
    day = datetime(2026, 1, 1)
    seen = b.snapshot_map(spark, [
        {"meterId": m, "effectiveStartDate": day, "currencyCode": c, "snapshotId": s}
        for m, c, s in [("a", "USD", "202601"), ("a", "EUR", "202601"), ("a", "USD", "202602"), ("b", "USD", "202602"),
                        ("c", "USD", "202602"), ("d", "USD", "202602")]])
    stored = b.prices(spark, [
        {"meterId": m, "effectiveStartDate": day, "currencyCode": c, "serviceName": n}
        for m, c, n in [("a", "USD", "Disk "), ("a", "EUR", "Net"), ("b", "USD", "DISK"), ("c", "USD", None)]])
    got = {tuple(r) for r in history.service_catalog_growth(seen, stored).collect()}
    assert got == {("202601", "DISK", 1), ("202601", "Net", 1), ("202602", "DISK", 1), ("202602", None, 2)}


def test_price_in_force_and_announced_prices(spark):
    dates = [datetime(2025, 1, 1), datetime(2026, 1, 1), datetime(2026, 6, 1), datetime(2027, 1, 1)]
    stored = b.prices(spark, [{"meterId": "a", "effectiveStartDate": d, "retailPrice": i} for i, d in enumerate(dates)]
                      + [{"meterId": "late", "effectiveStartDate": dates[3], "retailPrice": 9}])
    assert [(r.meterId, r.retailPrice) for r in history.prices_as_of(stored, dates[1]).collect()] == [("a", 1)]
    coming = history.future_dated_prices(stored, dates[1]).collect()
    assert sorted((r.meterId, r.effectiveStartDate) for r in coming) == [("a", dates[2]), ("a", dates[3]), ("late", dates[3])]


def test_view_listings_by_hand(spark):
    day = [datetime(2026, 1, 1), datetime(2026, 2, 1)]
    stored = b.prices(spark, [{"meterId": "a", "effectiveStartDate": d, "retailPrice": 1, "serviceName": "Disk",
                               "serviceFamily": "Storage"} for d in day])
    runs = b.runs(spark, [{"snapshotId": "202601", "currencyCode": "USD", "startedUtc": day[0], "status": "RUNNING"}])
    got = [(r.listing, json.loads(r.record)) for r in view_listings(spark, stored, runs, "a").collect()]
    assert [(name, row.get("effectiveStartDate", "")[:10], row.get("meterCount"), row.get("status")) for name, row in got] == [
        ("meter_history", "2026-02-01", None, None), ("meter_history", "2026-01-01", None, None),
        ("service_summary", "", 1, None), ("runs_by_start", "", None, "RUNNING"), ("any_current_prices", "2026-02-01", None, None)]
