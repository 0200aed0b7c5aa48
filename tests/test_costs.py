"""Usage cost, price index and upsert preview on small tables with rows worked out by hand. All rows are made up."""

from datetime import date, datetime

import builders as b
import pytest

from pricebook.operators.dedup import survivors, valid_typed
from pricebook.plans import history


def version(meter, day, price, **more):
    return {"meterId": meter, "effectiveStartDate": datetime.fromisoformat(day), "retailPrice": price, **more}


def test_coverage_counts_keys_against_the_previous_snapshot(spark):
    seen = b.snapshot_map(spark, [
        {"meterId": m, "effectiveStartDate": datetime(2026, 1, 1), "currencyCode": "USD", "snapshotId": s}
        for s, meters in [("202601", "ab"), ("202602", "bc"), ("202604", "a")] for m in meters])
    got = {tuple(r) for r in history.snapshot_coverage_trend(seen).collect()}
    assert got == {("202601", "USD", None, 2, 0, 0), ("202602", "USD", "202601", 2, 1, 1), ("202604", "USD", "202602", 1, 1, 2)}


def test_reports_read_the_price_table_once(spark):
    prices = b.prices(spark, [version("a", "2026-01-01", 1)])
    for df in (history.price_change_alerts(prices), history.price_volatility(prices, datetime(2026, 6, 1))):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1
