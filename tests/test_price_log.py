"""Prices kept as appended rows: what each write adds, what counts on reading, and folding."""

from datetime import datetime

import builders as b
import pytest
from pyspark.sql import functions as F

from pricebook.operators.dedup import valid_typed
from pricebook.plans.analytics import like_to_regex, search_prices

NOW = datetime(2026, 12, 1, 4)


def item(meter, price, **more):
    return {"meterId": meter, "effectiveStartDate": "2026-01-01", "retailPrice": price, "itemIndex": 0, **more}


def priced(frame):
    return {(r.meterId, r.currencyCode): int(r.retailPrice) for r in frame.collect()}


def added(store):
    return store.spark.read.parquet(store.versions("price_log")[-1]).count()


@pytest.mark.parametrize(("pattern", "found"), [
    ("[z-a]", []), ("[^z-a]x", ["ax", "mx"]), ("[a-c]x", ["ax"]), ("[-m]", ["m-", "mx"]), ("[m-]x", ["mx"]), ("[z-am]", ["m-", "mx"]),
])
def test_search_sets(spark, pattern, found):
    table = b.prices(spark, [{"meterId": n, "effectiveStartDate": datetime(2026, 1, 1), "productName": n} for n in ("ax", "mx", "m-")])
    assert [r.meterId for r in search_prices(table, pattern).collect()] == found
    assert spark.range(1).select(F.lit("a").rlike(like_to_regex("[z-a]"))).first()[0] is False
