"""Dashboard analytics over the price and run tables.

Every function is a lazy ``DataFrame -> DataFrame`` plan. "Priced" means
``retailPrice > 0``, which also drops NULL prices. Current rows are chosen
before any price or name filter, so a meter whose newest price is zero drops
out instead of falling back to an older price; only meter and currency
filters run below the choice. Sorts end on a unique column so that top-k
results are deterministic.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebook.functions import (
    display_name,
    mean_as_double,
    name_equals,
    name_key,
    status_is,
    to_double,
)
from pricebook.plans.views import current_in, distinct_rows, with_run_metrics
from pricebook.schemas import PRICE_KEY

DEFAULT_CURRENCY = "USD"


def _priced(df: DataFrame) -> DataFrame:
    return df.where(F.col("retailPrice") > 0)


def _price_stats(meters: Column | None = None) -> list[Column]:
    # Current rows hold one row per meter and currency, so counting rows of a
    # group that lies within one currency counts distinct meters exactly.
    return [
        (meters if meters is not None else F.count("meterId")).alias("meterCount"),
        mean_as_double("retailPrice").alias("avgPrice"),
        to_double(F.min("retailPrice")).alias("minPrice"),
        to_double(F.max("retailPrice")).alias("maxPrice"),
    ]


def summary_stats(prices: DataFrame, runs: DataFrame) -> DataFrame:
    """One row of distinct counts over all versions plus run totals."""
    price_totals = prices.agg(
        F.count_distinct("meterId").alias("totalMeters"),
        F.count_distinct(name_key("serviceName")).alias("totalServices"),
        F.count_distinct(name_key("armRegionName")).alias("totalRegions"),
        F.count_distinct("currencyCode").alias("totalCurrencies"),
        F.max("lastSeenUtc").alias("lastUpdate"),
    )
    run_totals = runs.agg(
        F.count(F.lit(1)).alias("totalSnapshots"),
        # A sum, not a count: with no runs at all it stays NULL.
        F.sum(F.when(status_is("SUCCEEDED"), 1).otherwise(0)).cast("bigint").alias("successfulSnapshots"),
        F.max("startedUtc").alias("lastSnapshotDate"),
    )
    # Both sides are single-row global aggregates; the join pairs one row with one.
    return price_totals.withColumn("_one", F.lit(1)).join(
        run_totals.withColumn("_one", F.lit(1)), "_one"
    ).drop("_one")


def top_services(prices: DataFrame, currency: str = DEFAULT_CURRENCY, limit: int = 15) -> DataFrame:
    """Services with the most priced current meters in one currency."""
    rows = _priced(current_in(prices, currency)).where(F.col("serviceName").isNotNull())
    return (
        rows.groupBy(name_key("serviceName").alias("_k"))
        .agg(display_name("serviceName").alias("name"), *_price_stats())
        .orderBy(F.col("meterCount").desc(), F.col("name").asc(), F.col("_k").asc())
        .limit(limit)
        .select("name", "meterCount", "avgPrice", "minPrice", "maxPrice")
    )


def top_services_by_currency(prices: DataFrame, limit: int = 15) -> DataFrame:
    """Top services per currency, ranked within each currency in one pass."""
    rows = _priced(current_in(prices, None)).where(F.col("serviceName").isNotNull())
    grouped = rows.groupBy("currencyCode", name_key("serviceName").alias("_k")).agg(
        display_name("serviceName").alias("name"), *_price_stats()
    )
    w = Window.partitionBy("currencyCode").orderBy(
        F.col("meterCount").desc(), F.col("name").asc(), F.col("_k").asc()
    )
    return (
        grouped.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= limit)
        .select("currencyCode", "rank", "name", "meterCount", "avgPrice", "minPrice", "maxPrice")
    )


def region_pricing(
    prices: DataFrame, currency: str = DEFAULT_CURRENCY, service: str | None = None
) -> DataFrame:
    """Priced current meters per region, optionally of one service."""
    rows = _priced(current_in(prices, currency)).where(F.col("armRegionName").isNotNull())
    if service is not None:
        rows = rows.where(name_equals("serviceName", service))
    return (
        rows.groupBy(name_key("armRegionName").alias("_k"))
        .agg(
            display_name("armRegionName", trim=False).alias("region"),
            F.count("meterId").alias("meterCount"),
            mean_as_double("retailPrice").alias("avgPrice"),
        )
        .orderBy(F.col("meterCount").desc(), F.col("region").asc(), F.col("_k").asc())
        .select("region", "meterCount", "avgPrice")
    )


def _versions_of(prices: DataFrame, meter_id: str, currency: str, columns: list[str]) -> DataFrame:
    # Exact lookups on the series key reach the Parquet scan as pushed filters.
    rows = prices.where((F.col("meterId") == meter_id) & (F.col("currencyCode") == currency))
    return distinct_rows(rows.select(*PRICE_KEY, *[c for c in columns if c not in PRICE_KEY]))


def meter_price_trend(prices: DataFrame, meter_id: str, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Every version of one meter, newest first, zero and missing prices kept."""
    rows = _versions_of(prices, meter_id, currency, ["retailPrice", "productName"])
    return rows.orderBy(F.col("effectiveStartDate").desc()).select(
        F.col("effectiveStartDate").alias("date"),
        F.coalesce(to_double("retailPrice"), F.lit(0.0)).alias("price"),
        "productName",
    )


def meter_price_history(prices: DataFrame, meter_id: str, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Priced versions of one meter, oldest first."""
    rows = _priced(
        _versions_of(prices, meter_id, currency, ["retailPrice", "armRegionName", "unitOfMeasure"])
    )
    return rows.orderBy(F.col("effectiveStartDate").asc()).select(
        F.col("effectiveStartDate").alias("date"),
        to_double("retailPrice").alias("price"),
        F.col("armRegionName").alias("region"),
        F.col("unitOfMeasure").alias("unit"),
    )


def service_price_trend(
    prices: DataFrame, service: str = "Virtual Machines", currency: str = DEFAULT_CURRENCY
) -> DataFrame:
    """Mean price of one service per start date, over versions starting that date."""
    rows = distinct_rows(
        _priced(prices.where(F.col("currencyCode") == currency))
        .where(name_equals("serviceName", service))
        .select(*PRICE_KEY, "retailPrice", "serviceName")
    )
    return (
        rows.groupBy("effectiveStartDate")
        .agg(
            mean_as_double("retailPrice").alias("price"),
            display_name("serviceName").alias("productName"),
            F.count_distinct("meterId").alias("meterCount"),
        )
        .orderBy(F.col("effectiveStartDate").desc())
        .select(F.col("effectiveStartDate").alias("date"), "price", "productName", "meterCount")
    )


def snapshot_history(runs: DataFrame, limit: int = 20) -> DataFrame:
    """Latest runs with duration and rate, newest first; a missing rate shows as 0."""
    return (
        with_run_metrics(runs)
        .orderBy(F.col("startedUtc").desc(), F.col("snapshotId").asc(), F.col("currencyCode").asc())
        .limit(limit)
        .select(
            "snapshotId",
            F.col("currencyCode").alias("currency"),
            "startedUtc",
            "finishedUtc",
            "status",
            "itemCount",
            "durationSeconds",
            F.coalesce("itemsPerSecond", F.lit(0.0)).alias("itemsPerSecond"),
        )
    )


def like_to_regex(pattern: str) -> str:
    """A search pattern as a regular expression matching anywhere in the text.

    ``%`` matches any run of characters, ``_`` any one character and ``[...]``
    one character of a set (``[^...]`` one outside it), in which ``a-z`` is a range and
    a range that runs backwards is empty; every other character, backslash
    included, is literal.
    """
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        end = pattern.find("]", i + 1) if ch == "[" else -1
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif end > i + 1:
            body = pattern[i + 1:end]
            negate = body.startswith("^") and len(body) > 1
            if negate:
                body = body[1:]
            # single characters and ranges; a hyphen at either end is a character
            parts = [p for p in re.findall(r"(?s).-.|.", body) if len(p) == 1 or p[0] <= p[2]]
            members = "".join("-".join("\\" + c if c in "\\[]^&-" else c for c in (p[0], p[-1])[: len(p)]) for p in parts)
            # nothing is in an empty set, and anything outside it
            out.append("[" + ("^" if negate else "") + members + "]" if members else "." if negate else "(?!)")
            i = end
        else:
            out.append(re.escape(ch))
        i += 1
    return "(?s)" + "".join(out)


def search_prices(
    prices: DataFrame, query: str, currency: str = DEFAULT_CURRENCY, limit: int = 50
) -> DataFrame:
    """Current prices whose product, SKU, service or meter name matches ``query``."""
    rows = current_in(prices, currency)
    if not query:
        rows = rows.where(F.lit(False))
    else:
        needle = query.lower()
        if any(ch in needle for ch in "%_["):
            regex = like_to_regex(needle)
            match = lambda c: F.lower(c).rlike(regex)
        else:
            # plain text: a substring test, cheaper than a regular expression
            match = lambda c: F.lower(c).contains(needle)
        rows = rows.where(
            match("productName") | match("skuName") | match("serviceName") | match("meterName")
        )
    return (
        rows.orderBy(F.col("retailPrice").desc_nulls_last(), F.col("meterId").asc())
        .limit(limit)
        .select(
            "meterId", "productName", "skuName", "serviceName", "meterName",
            F.col("armRegionName").alias("region"),
            F.coalesce(to_double("retailPrice"), F.lit(0.0)).alias("price"),
            F.col("unitOfMeasure").alias("unit"),
            F.col("effectiveStartDate").alias("effectiveDate"),
        )
    )


def _sku_family_groups(prices: DataFrame, currency: str) -> DataFrame:
    rows = _priced(current_in(prices, currency))
    groups = rows.groupBy(
        name_key("serviceFamily").alias("_fk"), name_key("skuName").alias("_sk")
    ).agg(
        display_name("serviceFamily", trim=False).alias("_family"),
        F.coalesce(display_name("skuName", trim=False), F.lit("Unknown")).alias("skuFamily"),
        F.count("meterId").alias("meterCount"),
        mean_as_double("retailPrice").alias("avgPrice"),
        to_double(F.min("retailPrice")).alias("minPrice"),
        to_double(F.max("retailPrice")).alias("maxPrice"),
    )
    # one label per family: its smallest spelling over all of its SKU groups
    family = F.min("_family").over(Window.partitionBy("_fk"))
    return groups.withColumn("category", F.coalesce(family, F.lit("Other"))).drop("_family")


def sku_family_summary(prices: DataFrame, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Priced current meters per service family and SKU; NULL labelled after grouping."""
    return (
        _sku_family_groups(prices, currency)
        .orderBy("category", "skuFamily", F.col("_fk").asc_nulls_first(), F.col("_sk").asc_nulls_first())
        .select(
            "category", "skuFamily", "meterCount", "avgPrice", "minPrice", "maxPrice",
        )
    )


def hierarchical_pricing(prices: DataFrame, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Category tree: each family with its SKU summaries and the plain mean of SKU means.

    The nesting aggregates the already-grouped SKU rows, so each list holds one
    entry per SKU name of a family, never raw price rows.
    """
    groups = _sku_family_groups(prices, currency)
    return (
        groups.groupBy("category")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        F.col("skuFamily").alias("name"),
                        F.col("meterCount"),
                        F.col("avgPrice"),
                        F.col("minPrice"),
                        F.col("maxPrice"),
                    )
                )
            ).alias("skuFamilies"),
            F.sum("meterCount").cast("bigint").alias("totalMeters"),
            F.avg("avgPrice").alias("avgPrice"),
        )
        .orderBy("category")
        .select(F.col("category").alias("name"), "skuFamilies", "totalMeters", "avgPrice")
    )


def sku_meters(prices: DataFrame, sku: str, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Priced current meters of one SKU name, dearest first."""
    rows = _priced(current_in(prices, currency)).where(name_equals("skuName", sku))
    return rows.orderBy(F.col("retailPrice").desc(), F.col("meterId").asc()).select(
        "meterId", "meterName", "productName", "serviceName",
        F.col("armRegionName").alias("region"),
        to_double("retailPrice").alias("price"),
        F.col("unitOfMeasure").alias("unit"),
    )


def _region_means(rows: DataFrame, by: list) -> DataFrame:
    return rows.groupBy(*by, name_key("armRegionName").alias("_rk")).agg(
        display_name("armRegionName", trim=False).alias("region"),
        mean_as_double("retailPrice").alias("avgPrice"),
        F.count("meterId").alias("meterCount"),
    )


def cheapest_region(prices: DataFrame, sku: str, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """The region with the lowest mean current price of one SKU; no row if none qualifies."""
    rows = (
        _priced(current_in(prices, currency))
        .where(F.col("armRegionName").isNotNull())
        .where(name_equals("skuName", sku))
    )
    return (
        _region_means(rows, [])
        .orderBy(F.col("avgPrice").asc(), F.col("region").asc(), F.col("_rk").asc())
        .limit(1)
        .select("region", "avgPrice", "meterCount")
    )


def cheapest_region_all_skus(prices: DataFrame) -> DataFrame:
    """For every currency and SKU name, the region with the lowest mean current price."""
    rows = (
        _priced(current_in(prices, None))
        .where(F.col("armRegionName").isNotNull() & F.col("skuName").isNotNull())
    )
    means = rows.groupBy(
        "currencyCode", name_key("skuName").alias("_sk"), name_key("armRegionName").alias("_rk")
    ).agg(
        display_name("skuName").alias("sku"),
        display_name("armRegionName").alias("region"),
        mean_as_double("retailPrice").alias("avgPrice"),
        F.count("meterId").alias("meterCount"),
    )
    w = Window.partitionBy("currencyCode", "_sk").orderBy(
        F.col("avgPrice").asc(), F.col("region").asc(), F.col("_rk").asc()
    )
    # the SKU's spelling is the smallest over all its regions, not just the winner's
    whole_sku = Window.partitionBy("currencyCode", "_sk")
    return (
        means.withColumn("_rn", F.row_number().over(w))
        .withColumn("sku", F.min("sku").over(whole_sku))
        .where(F.col("_rn") == 1)
        .select("currencyCode", "sku", "region", "avgPrice", "meterCount")
    )


# DataSketches HLL at lgK 14: about 0.8% relative standard error, while small
# cardinalities are counted exactly in its list and set modes.
SKETCH_LG_K = 14


def _sketch_count(c) -> Column:
    # The sketch ignores empty strings, but the empty string is a real name
    # (a region can be ""); a fixed prefix keeps it countable, NULL stays NULL.
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("#"), c), SKETCH_LG_K))


def approx_summary_stats(prices: DataFrame) -> DataFrame:
    """Dashboard distinct counts by mergeable sketches, for very large tables."""
    return prices.agg(
        _sketch_count(F.col("meterId")).alias("totalMeters"),
        _sketch_count(name_key("serviceName")).alias("totalServices"),
        _sketch_count(name_key("armRegionName")).alias("totalRegions"),
        F.count_distinct("currencyCode").alias("totalCurrencies"),
        F.max("lastSeenUtc").alias("lastUpdate"),
    )


def approx_service_meter_counts(prices: DataFrame) -> DataFrame:
    """Approximate distinct meters per service and currency over all versions."""
    rows = distinct_rows(prices.select(*PRICE_KEY, "serviceName"))
    return rows.groupBy(name_key("serviceName").alias("_k"), "currencyCode").agg(
        display_name("serviceName").alias("serviceName"),
        _sketch_count(F.col("meterId")).alias("meters"),
        F.count(F.lit(1)).alias("versions"),
    ).select("serviceName", "currencyCode", "meters", "versions")


# Rank accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_price_quantiles(prices: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of priced current prices."""
    rows = _priced(current_in(prices, None))
    q = F.percentile_approx(to_double("retailPrice"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        rows.groupBy("currencyCode", name_key("serviceFamily").alias("_k"))
        .agg(
            display_name("serviceFamily", trim=False).alias("serviceFamily"),
            F.count(F.lit(1)).alias("rows"),
            q.alias("_q"),
        )
        .select(
            "currencyCode", "serviceFamily", "rows",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
        )
    )


def region_price_spread(prices: DataFrame) -> DataFrame:
    """Per currency and SKU name: cheapest and dearest region by mean current price, and their ratio."""
    rows = (
        _priced(current_in(prices, None))
        .where(F.col("armRegionName").isNotNull() & F.col("skuName").isNotNull())
    )
    means = rows.groupBy(
        "currencyCode", name_key("skuName").alias("_sk"), name_key("armRegionName").alias("_rk")
    ).agg(
        display_name("skuName").alias("sku"),
        display_name("armRegionName").alias("region"),
        mean_as_double("retailPrice").alias("avgPrice"),
    )
    spread = means.groupBy("currencyCode", "_sk").agg(
        F.min("sku").alias("sku"),
        F.count(F.lit(1)).alias("regions"),
        F.min_by("region", F.struct("avgPrice", "region")).alias("cheapestRegion"),
        F.min("avgPrice").alias("cheapestPrice"),
        F.max_by("region", F.struct("avgPrice", F.col("region"))).alias("dearestRegion"),
        F.max("avgPrice").alias("dearestPrice"),
    )
    return spread.select(
        "currencyCode", "sku", "regions", "cheapestRegion", "cheapestPrice", "dearestRegion", "dearestPrice",
        (F.col("dearestPrice") / F.col("cheapestPrice")).alias("spreadRatio"),
    )


def primary_region_prices(prices: DataFrame) -> DataFrame:
    """Per currency and service: priced current meters and mean price, all regions vs primary regions.

    A large gap between the two means flags services whose secondary-region
    meters are priced very differently from their primary region.
    """
    cols = ["meterId", "currencyCode", "effectiveStartDate", "retailPrice", "serviceName", "isPrimaryMeterRegion"]
    rows = _priced(current_in(prices, None, cols)).where(F.col("serviceName").isNotNull())
    primary = F.coalesce(F.col("isPrimaryMeterRegion"), F.lit(False))
    return rows.groupBy("currencyCode", name_key("serviceName").alias("_k")).agg(
        display_name("serviceName").alias("serviceName"),
        F.count("meterId").alias("meters"),
        F.count(F.when(primary, F.lit(1))).alias("primaryMeters"),
        mean_as_double("retailPrice").alias("avgPrice"),
        mean_as_double(F.when(primary, F.col("retailPrice"))).alias("primaryAvgPrice"),
    ).select("currencyCode", "serviceName", "meters", "primaryMeters", "avgPrice", "primaryAvgPrice")
