"""Stored dashboard tables, refused chains, and SQL that ignores the case of names."""

from datetime import datetime

import builders as b
import pytest

from pricebook.operators.dedup import valid_typed
from pricebook.plans import  views
from pricebook.plans.dashboard import Dashboard

DAY = datetime(2026, 1, 1)
NOW = datetime(2026, 12, 1, 4)


def stored(spark):
    rows = [("a", "Disk", "east", 2), ("b", "disk ", "west", 4), ("c", "Net", "west", 6), ("z", "Gone", None, 1)]
    return b.prices(spark, [{"meterId": m, "effectiveStartDate": DAY, "serviceName": s, "armRegionName": r, "retailPrice": p}
                            for m, s, r, p in rows])


def rows(frame):
    return {(r.panel, r.name): (r.meters, r.avgPrice) for r in frame.collect()}


@pytest.mark.parametrize(("where", "meters"), [
    ("serviceName = 'DISK '", "ab"), ("serviceName IN ('net', 'gone')", "cz"), ("serviceName LIKE '%IS_'", "ab"),
    ("serviceName <> 'disk'", "cz"), ("meterId = 'A'", ""), ("currencyCode = 'usd'", ""),
    ("serviceName IN (SELECT serviceName FROM v_price_history WHERE meterId = 'a')", "ab"),
])
def test_sql_ignores_the_case_of_names_only(spark, where, meters):
    got = views.sql_ignoring_case(spark, f"SELECT meterId FROM v_current_prices WHERE {where}", stored(spark), b.empty_runs(spark))
    assert "".join(sorted(r.meterId for r in got.collect())) == meters
