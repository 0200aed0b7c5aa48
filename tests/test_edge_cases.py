"""Edge cases of the catalogue semantics, on small tables built here."""

from datetime import datetime
from decimal import Decimal

import builders as b
from pricebook.functions import parse_feed_date
from pricebook.operators import dedup
from pricebook.plans import analytics, views

D = datetime


def test_batch_overwrite_and_counts(spark):
    # one page, one key, prices 1..4, write batches of two items
    items = b.items(spark, [
        {"itemIndex": i, "meterId": "m1", "effectiveStartDate": "2026-01-01", "retailPrice": p}
        for i, p in enumerate([1, 2, 3, 4])
    ])
    stored = dedup.dedup_across_batches(items, batch_size=2).collect()
    assert [r.retailPrice for r in stored] == [Decimal("3")]
    counts = dedup.ingest_counts(items, batch_size=2).first()
    assert counts.itemsProcessed == 2 and counts.duplicatesDropped == 2 and counts.distinctKeys == 1
    first = dedup.dedup_first_wins(items, batch_size=2).orderBy("batchIndex").collect()
    assert [(r.itemIndex, r.duplicates) for r in first] == [(0, 1), (2, 1)]


def test_current_price_chosen_before_price_filter(spark):
    p = b.prices(spark, [
        {"meterId": "m1", "effectiveStartDate": D(2026, 1, 1), "retailPrice": 5, "serviceName": "Svc"},
        {"meterId": "m1", "effectiveStartDate": D(2026, 4, 1), "retailPrice": 0, "serviceName": "Svc"},
        {"meterId": "m2", "effectiveStartDate": D(2026, 1, 1), "retailPrice": 2, "serviceName": "Other"},
    ])
    cur = {r.meterId: r.retailPrice for r in views.current_prices(p).collect()}
    assert cur["m1"] == 0
    assert [r.name for r in analytics.top_services(p).collect()] == ["Other"]
    assert analytics.meter_price_history(p, "m1").count() == 1
    assert analytics.meter_price_trend(p, "m1").count() == 2


def test_case_variants_group_together(spark):
    p = b.prices(spark, [
        {"meterId": "m1", "effectiveStartDate": D(2026, 1, 1), "retailPrice": 1, "serviceName": "Storage"},
        {"meterId": "m2", "effectiveStartDate": D(2026, 1, 1), "retailPrice": 3, "serviceName": "STORAGE "},
        {"meterId": "m3", "effectiveStartDate": D(2026, 1, 1), "retailPrice": 3, "serviceName": "Storage\u00a0"},
    ])
    rows = {r.name: r.meterCount for r in analytics.top_services(p).collect()}
    # the no-break space is a real character, so that spelling stays apart
    assert rows == {"STORAGE": 2, "Storage\u00a0": 1}


def test_duration_counts_second_boundaries(spark):
    r = b.runs(spark, [
        {"snapshotId": "1", "currencyCode": "A", "startedUtc": D(2026, 1, 1, 0, 0, 0, 900000),
         "finishedUtc": D(2026, 1, 1, 0, 0, 1, 100000), "status": "SUCCEEDED", "itemCount": 10},
        {"snapshotId": "1", "currencyCode": "B", "startedUtc": D(2026, 1, 1, 0, 0, 0, 100000),
         "finishedUtc": D(2026, 1, 1, 0, 0, 0, 900000), "status": "SUCCEEDED", "itemCount": 10},
    ])
    out = {x.currencyCode: (x.durationSeconds, x.itemsPerSecond) for x in views.run_summary(r).collect()}
    assert out == {"A": (1, 10.0), "B": (0, None)}


def test_search_patterns(spark):
    p = b.prices(spark, [
        {"meterId": "m1", "effectiveStartDate": D(2026, 1, 1), "retailPrice": 1, "meterName": "D2s v3"},
        {"meterId": "m2", "effectiveStartDate": D(2026, 1, 1), "retailPrice": 2, "skuName": "E4 v5"},
        {"meterId": "m3", "effectiveStartDate": D(2026, 1, 1), "retailPrice": None, "productName": "a\\b 50%"},
    ])
    ids = lambda q: [r.meterId for r in analytics.search_prices(p, q).collect()]
    assert ids("d2s_v3") == ["m1"]
    assert ids("") == []
    assert ids("[de][24]") == ["m2", "m1"]
    assert ids("a\\b") == ["m3"]
    assert analytics.search_prices(p, "a\\b").first().price == 0.0


def test_category_mean_is_plain_mean_of_sku_means(spark):
    p = b.prices(spark, [
        {"meterId": f"a{i}", "effectiveStartDate": D(2026, 1, 1), "retailPrice": 1, "serviceFamily": "F", "skuName": "A"}
        for i in range(3)
    ] + [{"meterId": "b1", "effectiveStartDate": D(2026, 1, 1), "retailPrice": 9, "serviceFamily": "F", "skuName": "B"}])
    row = analytics.hierarchical_pricing(p).first()
    assert (row.name, row.totalMeters, row.avgPrice) == ("F", 4, 5.0)
    assert [s.name for s in row.skuFamilies] == ["A", "B"]


def test_null_family_and_real_other_stay_apart(spark):
    p = b.prices(spark, [
        {"meterId": "m1", "effectiveStartDate": D(2026, 1, 1), "retailPrice": 1, "serviceFamily": None, "skuName": "S"},
        {"meterId": "m2", "effectiveStartDate": D(2026, 1, 1), "retailPrice": 3, "serviceFamily": "Other", "skuName": "S"},
    ])
    rows = analytics.sku_family_summary(p).collect()
    assert [(r.category, r.skuFamily, r.meterCount) for r in rows] == [("Other", "S", 1), ("Other", "S", 1)]
    tree = analytics.hierarchical_pricing(p).collect()
    assert len(tree) == 1 and tree[0].totalMeters == 2


def test_cheapest_region_ties_break_by_name(spark):
    p = b.prices(spark, [
        {"meterId": "m1", "effectiveStartDate": D(2026, 1, 1), "retailPrice": 2, "skuName": "K", "armRegionName": "west"},
        {"meterId": "m2", "effectiveStartDate": D(2026, 1, 1), "retailPrice": 2, "skuName": "k ", "armRegionName": "east"},
    ])
    assert [r.region for r in analytics.cheapest_region(p, "K").collect()] == ["east"]
    assert analytics.cheapest_region(p, "missing").count() == 0


def test_summary_without_runs(spark):
    p = b.prices(spark, [{"meterId": "m1", "effectiveStartDate": D(2026, 1, 1), "retailPrice": 1}])
    row = analytics.summary_stats(p, b.empty_runs(spark)).first()
    assert row.totalSnapshots == 0 and row.successfulSnapshots is None


def test_service_trend_averages_versions_starting_that_date(spark):
    p = b.prices(spark, [
        {"meterId": "A", "effectiveStartDate": D(2026, 1, 1), "retailPrice": 2, "serviceName": "Virtual Machines"},
        {"meterId": "B", "effectiveStartDate": D(2026, 4, 1), "retailPrice": 4, "serviceName": "virtual machines"},
    ])
    rows = {r.date: r.price for r in analytics.service_price_trend(p).collect()}
    assert rows == {D(2026, 4, 1): 4.0, D(2026, 1, 1): 2.0}


def test_tiny_prices_are_exact_and_priced(spark):
    p = b.prices(spark, [
        {"meterId": "m1", "effectiveStartDate": D(2026, 1, 1), "retailPrice": Decimal("0.0000000001"), "serviceName": "S"},
        {"meterId": "m2", "effectiveStartDate": D(2026, 1, 1), "retailPrice": Decimal("0.0000000003"), "serviceName": "S"},
    ])
    row = analytics.top_services(p).first()
    assert row.meterCount == 2 and row.minPrice == 1e-10
    assert views.service_pricing_summary(p).first().minPrice == Decimal("0.0000000001")


def test_feed_date_forms(spark):
    texts = ["2026-03-01T00:00:00Z", "2026-03-01", "2026-03-01T00:00:00", "2026-03-01T00:00:00.1234567Z",
             "2024-13-01", "N/A", "", None, "2024-02-30", "2026-3-1"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_feed_date("t").alias("d")).collect()]
    base = D(2026, 3, 1)
    assert got == [base, base, base, D(2026, 3, 1, 0, 0, 0, 123456), None, None, None, None, None, None]


def test_json_export_files(spark, tmp_path):
    import glob
    import json

    from pricebook.sources.export import export_current_prices_json

    p = b.prices(spark, [
        {"meterId": "m1", "effectiveStartDate": D(2026, 1, 1), "retailPrice": None, "location": "x",
         "productName": "Zürich Süd"},
        {"meterId": "m2", "effectiveStartDate": D(2026, 2, 1, 6, 30), "retailPrice": Decimal("1.25")},
    ])
    out = str(tmp_path / "export")
    back = export_current_prices_json(p, "USD", out)
    lines = [l for f in sorted(glob.glob(out + "/part-*")) for l in open(f, encoding="utf-8") if l.strip()]
    records = sorted((json.loads(l) for l in lines), key=lambda r: r["meterId"])
    assert [(r["meterId"], r["price"], r["effectiveDate"]) for r in records] == [
        ("m1", 0.0, "2026-01-01T00:00:00"), ("m2", 1.25, "2026-02-01T06:30:00")]
    assert "Zürich Süd" in "".join(lines)
    assert sorted(r.meterId for r in back.collect()) == ["m1", "m2"]


def test_recent_prices_count_copies_once(spark):
    from pricebook.plans.monitoring import recent_prices

    newest = {"meterId": "z", "effectiveStartDate": D(2026, 1, 1), "retailPrice": 1, "lastSeenUtc": D(2026, 6, 1)}
    rows = [newest] * 4 + [
        {"meterId": f"m{i}", "effectiveStartDate": D(2026, 1, 1), "retailPrice": 1, "lastSeenUtc": D(2026, 1, i + 1)}
        for i in range(6)
    ]
    got = [r.meterId for r in recent_prices(b.prices(spark, rows)).collect()]
    assert got == ["z", "m5", "m4", "m3", "m2"]


def test_sku_spelling_is_smallest_over_all_regions(spark):
    p = b.prices(spark, [
        {"meterId": "m1", "effectiveStartDate": D(2026, 1, 1), "retailPrice": 1, "skuName": "k4 V3", "armRegionName": "east"},
        {"meterId": "m2", "effectiveStartDate": D(2026, 1, 1), "retailPrice": 5, "skuName": "K4 v3", "armRegionName": "west"},
    ])
    row = analytics.cheapest_region_all_skus(p).first()
    assert (row.sku, row.region) == ("K4 v3", "east")
    spread = analytics.region_price_spread(p).first()
    assert (spread.sku, spread.cheapestRegion, spread.dearestRegion, spread.spreadRatio) == ("K4 v3", "east", "west", 5.0)


def test_family_label_is_one_spelling_per_family(spark):
    p = b.prices(spark, [
        {"meterId": "m1", "effectiveStartDate": D(2026, 1, 1), "retailPrice": 1, "serviceFamily": "compute", "skuName": "A"},
        {"meterId": "m2", "effectiveStartDate": D(2026, 1, 1), "retailPrice": 3, "serviceFamily": "Compute", "skuName": "B"},
    ])
    assert {r.category for r in analytics.sku_family_summary(p).collect()} == {"Compute"}
    tree = analytics.hierarchical_pricing(p).collect()
    assert [(t.name, t.totalMeters, t.avgPrice) for t in tree] == [("Compute", 2, 2.0)]
