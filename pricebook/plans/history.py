"""Time-travel and change analysis over the versioned price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.plans.views import current_in, distinct_rows, latest_versions
from pricebook.functions import display_name, name_key
from pricebook.functions.dates import utc_literal
from pricebook.functions.money import price_difference
from pricebook.schemas import PRICE_KEY

_SERIES = ["meterId", "currencyCode"]

AS_OF_COLUMNS = [
    "meterId", "currencyCode", "effectiveStartDate", "retailPrice", "unitPrice",
    "unitOfMeasure", "armRegionName", "productName", "skuName", "serviceName",
    "serviceFamily", "meterName", "lastSeenUtc",
]


def prices_as_of(prices: DataFrame, as_of) -> DataFrame:
    """The version in force at ``as_of``: the latest one starting on or before it."""
    rows = prices.select(*AS_OF_COLUMNS).where(F.col("effectiveStartDate") <= utc_literal(as_of))
    return latest_versions(rows, AS_OF_COLUMNS)


def _moves(prices: DataFrame, *carried: str) -> DataFrame:
    """Each version with the one before it, whether it is the newest, and the ``carried`` columns.

    Copies are removed first (partial hash distinct before the shuffle); a
    series then holds at most one row per start date for the window.
    """
    w = Window.partitionBy(*_SERIES).orderBy("effectiveStartDate")
    rows = distinct_rows(prices.select(*_SERIES, "effectiveStartDate", "retailPrice", *carried))
    lagged = rows.select(
        "*",
        F.lag("effectiveStartDate").over(w).alias("previousDate"),
        F.lag("retailPrice").over(w).alias("previousPrice"),
        F.lead("effectiveStartDate").over(w).isNull().alias("newest"),
    )
    ratio = F.when(
        F.col("previousPrice") != 0,
        F.col("change").cast("double") / F.col("previousPrice").cast("double"),
    )
    return (
        lagged.where(F.col("previousDate").isNotNull())
        .select(
            "meterId", "currencyCode", "effectiveStartDate", "previousDate", "previousPrice",
            F.col("retailPrice").alias("newPrice"),
            price_difference("retailPrice", "previousPrice").alias("change"), "newest", *carried,
        )
        .withColumn("changeRatio", ratio)
    )


def price_changes(prices: DataFrame) -> DataFrame:
    """Version-to-version price changes per meter and currency."""
    return _moves(prices).select(
        "meterId", "currencyCode", "effectiveStartDate", "previousDate", "previousPrice", "newPrice",
        "change", "changeRatio",
    )


def snapshot_diff(
    snapshot_map: DataFrame, from_snapshot: str, to_snapshot: str, currency: str | None = None
) -> DataFrame:
    """Price keys added to or removed from ``to_snapshot`` compared with ``from_snapshot``."""
    rows = snapshot_map.where(F.col("snapshotId").isin(from_snapshot, to_snapshot))
    if currency is not None:
        rows = rows.where(F.col("currencyCode") == currency)
    sides = rows.groupBy(*PRICE_KEY).agg(
        F.max((F.col("snapshotId") == from_snapshot).cast("int")).alias("_from"),
        F.max((F.col("snapshotId") == to_snapshot).cast("int")).alias("_to"),
    )
    return sides.where(F.col("_from") != F.col("_to")).select(
        *PRICE_KEY, F.when(F.col("_to") == 1, "added").otherwise("removed").alias("change")
    )


def stale_prices(prices: DataFrame, since) -> DataFrame:
    """Current prices no ingest has seen since ``since``: retirement candidates."""
    cols = ["meterId", "currencyCode", "effectiveStartDate", "retailPrice", "serviceName", "lastSeenUtc"]
    cutoff = utc_literal(since)
    return (
        current_in(prices, None, cols)
        .where(F.col("lastSeenUtc") < cutoff)
        .withColumn("daysUnseen", F.timestamp_diff("DAY", F.col("lastSeenUtc"), cutoff).cast("bigint"))
    )


def future_dated_prices(prices: DataFrame, as_of) -> DataFrame:
    """Announced versions starting after ``as_of``, flagged when already current.

    The latest start per series is a partial aggregate; only the (few)
    future-dated rows are deduplicated and joined to it.
    """
    cols = ["meterId", "currencyCode", "effectiveStartDate", "retailPrice", "lastSeenUtc"]
    latest = prices.groupBy(*_SERIES).agg(F.max("effectiveStartDate").alias("_latest"))
    future = distinct_rows(
        prices.select(*cols).where(F.col("effectiveStartDate") > utc_literal(as_of))
    )
    return future.join(latest, _SERIES, "inner").select(
        *cols, (F.col("effectiveStartDate") == F.col("_latest")).alias("isCurrent")
    )


def currency_coverage(prices: DataFrame, base_currency: str = "USD") -> DataFrame:
    """Per currency: meters priced in it, meters only in it, and base-currency meters it lacks.

    Each meter's set of currencies is bounded by the currency domain, so one
    grouping by meter carries everything the per-currency counts need.
    """
    per_meter = prices.groupBy("meterId").agg(F.collect_set("currencyCode").alias("_cur"))
    per_meter = per_meter.select(
        F.explode("_cur").alias("currencyCode"),
        (F.size("_cur") == 1).alias("_only"),
        F.array_contains("_cur", base_currency).alias("_base"),
    )
    counts = per_meter.groupBy("currencyCode").agg(
        F.count(F.lit(1)).alias("meterCount"),
        F.sum(F.col("_only").cast("bigint")).alias("onlyHere"),
        F.sum(F.col("_base").cast("bigint")).alias("_withBase"),
    )
    # The ranking frame holds one row per currency, so a global window is tiny.
    base_total = F.coalesce(
        F.max(F.when(F.col("currencyCode") == base_currency, F.col("meterCount"))).over(Window.partitionBy()),
        F.lit(0),
    )
    return counts.select(
        "currencyCode", "meterCount", "onlyHere",
        (base_total - F.col("_withBase")).cast("bigint").alias("missingVsUsd"),
    )


def currency_price_ratio(prices: DataFrame, base_currency: str = "USD") -> DataFrame:
    """Ratio of each meter's current price in another currency to its base-currency price."""
    cols = ["meterId", "currencyCode", "effectiveStartDate", "retailPrice"]
    current = current_in(prices, None, cols).where(F.col("retailPrice") > 0)
    base = current.where(F.col("currencyCode") == base_currency).select(
        "meterId",
        F.col("retailPrice").cast("double").alias("usdPrice"),
        F.col("effectiveStartDate").alias("_baseStart"),
    )
    other = current.where(F.col("currencyCode") != base_currency)
    return other.join(base, "meterId", "inner").select(
        "meterId", "currencyCode", "usdPrice",
        F.col("retailPrice").cast("double").alias("price"),
        (F.col("retailPrice").cast("double") / F.col("usdPrice")).alias("ratio"),
        (F.col("effectiveStartDate") == F.col("_baseStart")).alias("sameStart"),
    )


def run_ledger_reconcile(runs: DataFrame, snapshot_map: DataFrame) -> DataFrame:
    """Each run's reported item count against the membership rows of its snapshot."""
    counts = snapshot_map.groupBy("snapshotId", "currencyCode").agg(F.count(F.lit(1)).alias("mapRows"))
    return (
        runs.join(counts, ["snapshotId", "currencyCode"], "left")
        .select(
            "snapshotId", "currencyCode", "startedUtc", "status", "itemCount",
            F.coalesce("mapRows", F.lit(0)).cast("bigint").alias("mapRows"),
        )
        .withColumn("difference", (F.col("itemCount") - F.col("mapRows")).cast("bigint"))
    )


def service_catalog_growth(snapshot_map: DataFrame, prices: DataFrame) -> DataFrame:
    """Per snapshot and service: meters seen for the first time in that snapshot.

    A meter with several service names there counts once under each; one
    without any counts under NULL.
    """
    first = snapshot_map.groupBy("meterId").agg(F.min("snapshotId").alias("snapshotId"))
    seen = snapshot_map.join(first, ["meterId", "snapshotId"], "left_semi")
    named = distinct_rows(prices.select(*PRICE_KEY, name_key("serviceName").alias("_k")))
    meters = seen.join(named, PRICE_KEY, "left").select("snapshotId", "meterId", "_k").distinct()
    # the marker row of a meter counts only where it has no named one
    marked = meters.groupBy("snapshotId", "meterId").agg(F.count("_k").alias("_n")).where(F.col("_n") == 0)
    rows = meters.where(F.col("_k").isNotNull()).unionByName(
        marked.select("snapshotId", "meterId", F.lit(None).cast("string").alias("_k")))
    counts = rows.groupBy("snapshotId", "_k").agg(F.count(F.lit(1)).alias("newMeters"))
    spelling = prices.where(F.col("serviceName").isNotNull()).groupBy(name_key("serviceName").alias("_k")).agg(
        display_name("serviceName").alias("serviceName"))
    return counts.join(spelling, "_k", "left").select("snapshotId", "serviceName", "newMeters")


__all__ = [
    "currency_coverage",
    "currency_price_ratio",
    "future_dated_prices",
    "price_changes",
    "prices_as_of",
    "run_ledger_reconcile",
    "service_catalog_growth",
    "snapshot_diff",
    "stale_prices",
]


def price_change_alerts(prices: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Current versions whose price moved by more than ``threshold`` (relative) from the previous one.

    Useful to spot conversion or data-entry errors right after an ingest:
    only each series' newest version is checked.
    """
    return (
        _moves(prices, "serviceName")
        .where(F.col("newest") & (F.abs(F.col("changeRatio")) > threshold))
        .select(
            "meterId", "currencyCode", "serviceName", "effectiveStartDate", "previousDate",
            "previousPrice", "newPrice", "changeRatio",
        )
    )


def snapshot_coverage_trend(snapshot_map: DataFrame) -> DataFrame:
    """Per snapshot and currency: keys seen, and keys added or dropped since the previous snapshot.

    The previous snapshot is the currency's latest earlier snapshot in the
    membership. Every key looks up the snapshot that saw it last before; counts by
    that snapshot (months x months per currency) then hold all that is asked.
    """
    last_seen = F.lag("snapshotId").over(Window.partitionBy(*PRICE_KEY).orderBy("snapshotId"))
    seen = snapshot_map.select(*PRICE_KEY, "snapshotId").distinct().withColumn("lastSeen", last_seen)
    counts = seen.groupBy("snapshotId", "currencyCode", "lastSeen").agg(F.count(F.lit(1)).alias("n"))
    by_last = F.collect_list(F.when(F.col("lastSeen").isNotNull(), F.struct("lastSeen", "n")))
    order = Window.partitionBy("currencyCode").orderBy("snapshotId")
    snapshots = counts.groupBy("snapshotId", "currencyCode").agg(
        F.sum("n").alias("keys"), F.map_from_entries(by_last).alias("_byLast")
    )
    kept = F.coalesce(F.try_element_at("_byLast", F.col("prevSnapshot")), F.lit(0))
    return snapshots.select(
        "*", F.lag("snapshotId").over(order).alias("prevSnapshot"), F.lag("keys", 1, 0).over(order).alias("_prevKeys")
    ).select(
        "snapshotId", "currencyCode", "prevSnapshot", "keys",
        F.when(F.col("prevSnapshot").isNull(), F.lit(0)).otherwise(F.col("keys") - kept).cast("bigint").alias("added"),
        (F.col("_prevKeys") - kept).cast("bigint").alias("dropped"),
    )


def price_volatility(prices: DataFrame, as_of, days: int = 365) -> DataFrame:
    """Per currency and service: how often and how far prices changed in the ``days`` before ``as_of``.

    Changes are version-to-version moves (see :func:`price_changes`) whose new
    version starts in the window; a move to an equal price is not a change.
    """
    end = utc_literal(as_of)
    start = F.timestamp_add("DAY", F.lit(-days), end)
    moves = _moves(prices, "serviceName").where(
        (F.col("effectiveStartDate") > start) & (F.col("effectiveStartDate") <= end)
    )
    changed = F.coalesce(F.col("change") != 0, F.lit(False))
    return (
        moves.where(F.col("serviceName").isNotNull())
        .groupBy("currencyCode", name_key("serviceName").alias("_k"))
        .agg(
            display_name("serviceName").alias("serviceName"),
            F.count(F.lit(1)).alias("newVersions"),
            F.count(F.when(changed, F.lit(1))).alias("priceChanges"),
            F.count_distinct(F.when(changed, F.col("meterId"))).alias("metersChanged"),
            F.avg(F.when(changed, F.abs("changeRatio"))).alias("meanAbsChangeRatio"),
        )
        .select("currencyCode", "serviceName", "newVersions", "priceChanges", "metersChanged", "meanAbsChangeRatio")
    )


def meter_lifecycle(prices: DataFrame, as_of) -> DataFrame:
    """Per meter and currency: first and newest start date, versions, and the newest price's state.

    ``futureDated`` marks a newest version that starts after ``as_of`` (an
    announced change); ``zeroOrMissing`` a newest price that is 0 or NULL,
    which drops the meter out of every priced view.
    """
    rows = distinct_rows(prices.select(*_SERIES, "effectiveStartDate", "retailPrice"))
    per_series = rows.groupBy(*_SERIES).agg(
        F.min("effectiveStartDate").alias("firstStart"),
        F.max("effectiveStartDate").alias("lastStart"),
        F.count(F.lit(1)).alias("versions"),
        F.max_by("retailPrice", "effectiveStartDate").alias("currentPrice"),
    )
    return per_series.select(
        *_SERIES, "firstStart", "lastStart", "versions", "currentPrice",
        (F.col("lastStart") > utc_literal(as_of)).alias("futureDated"),
        F.coalesce(F.col("currentPrice") == 0, F.lit(True)).alias("zeroOrMissing"),
    )
