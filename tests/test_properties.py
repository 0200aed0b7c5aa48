"""Laws the plans must keep on the shared tables."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from pricebook.operators import dedup
from pricebook.plans import history, views
from pricebook.sources.tables import Catalog

NOW = datetime(2027, 1, 10, 12)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _cat(spark, data_dir, folder="odd"):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        # the small odd tables are optional; the sf0.01 tables are not
        path = os.path.join(data_dir, "sf0.01")
    return Catalog(spark, path)


def test_survivors_ignore_input_order_and_partitioning(spark, data_dir):
    items = _cat(spark, data_dir).feed_items
    shuffled = items.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
    assert _rows(dedup.dedup_across_batches(items)) == _rows(dedup.dedup_across_batches(shuffled))


def test_version_one_is_the_current_price(spark, data_dir):
    prices = _cat(spark, data_dir).prices
    first = views.price_history(prices).where(F.col("priceVersion") == 1).drop("priceVersion")
    cur = views.current_prices(prices).select(*first.columns)
    assert _rows(first) == _rows(cur)


def test_prices_as_of_far_future_is_current(spark, data_dir):
    prices = _cat(spark, data_dir).prices
    as_of = history.prices_as_of(prices, datetime(2100, 1, 1))
    assert _rows(as_of) == _rows(views.current_prices(prices).select(*as_of.columns))


def test_approximate_counts_within_bounds(spark, data_dir):
    from pricebook.plans import analytics

    prices = _cat(spark, data_dir, "sf0.1").prices
    approx = analytics.approx_service_meter_counts(prices).collect()
    exact = {
        (r[0], r[1]): r[2]
        for r in prices.groupBy(F.lower(F.rtrim("serviceName")), "currencyCode")
        .agg(F.count_distinct("meterId")).collect()
    }
    for r in approx:
        true = exact[(r.serviceName.lower() if r.serviceName is not None else None, r.currencyCode)]
        assert r.meters == true if true < 100 else abs(r.meters - true) <= 0.05 * true


def test_sql_table_function_equals_dataframe_function(spark, data_dir):
    cat = _cat(spark, data_dir, "sf0.01")
    views.register_views(spark, cat.prices, cat.runs, cat.snapshot_map)
    for currency in [None, "EUR"]:
        by_sql = views.snapshot_prices_sql(spark, "202606", currency)
        by_df = views.snapshot_prices(cat.prices, cat.snapshot_map, "202606", currency)
        assert _rows(by_sql) == _rows(by_df.select(*by_sql.columns))
    current = spark.sql("SELECT count(*) FROM v_current_prices").first()[0]
    assert current == views.current_prices(cat.prices).count()


def test_approximate_quantiles_within_rank_bounds(spark, data_dir):
    import math

    from pricebook.functions import name_key
    from pricebook.plans import analytics

    prices = _cat(spark, data_dir, "sf0.1").prices
    got = {(r.currencyCode, r.serviceFamily.lower() if r.serviceFamily else None): r
           for r in analytics.approx_price_quantiles(prices).collect()}
    cur = views.current_prices(prices).where(F.col("retailPrice") > 0)
    groups = cur.groupBy("currencyCode", name_key("serviceFamily").alias("k")).agg(
        F.sort_array(F.collect_list(F.col("retailPrice").cast("double"))).alias("v")
    ).collect()
    assert len(groups) == len(got)
    for g in groups:
        r = got[(g.currencyCode, g.k)]
        n = len(g.v)
        assert r.rows == n
        for q, value in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            slack = max(0.01 * n, 1)
            ranks = [i + 1 for i, x in enumerate(g.v) if x == value]
            assert ranks and any(abs(k - q * n) <= slack for k in ranks), (g.currencyCode, g.k, q)
            assert math.isfinite(value)


def test_approximate_summary_within_bounds(spark, data_dir):
    from pricebook.plans import analytics

    for folder in ["odd", "sf0.1"]:
        prices = _cat(spark, data_dir, folder).prices
        approx = analytics.approx_summary_stats(prices).first()
        exact = analytics.summary_stats(prices, prices.limit(0).select(
            F.lit("x").alias("snapshotId"), F.lit("x").alias("currencyCode"),
            F.col("lastSeenUtc").alias("startedUtc"), F.lit("x").alias("status"))).first()
        for field in ["totalMeters", "totalServices", "totalRegions"]:
            a, e = approx[field], exact[field]
            assert a == e if e < 100 else abs(a - e) <= 0.05 * e
        assert approx.totalCurrencies == exact.totalCurrencies and approx.lastUpdate == exact.lastUpdate
