"""Monitoring queries and documented ad-hoc listings over the tables and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.functions import name_equals
from pricebook.plans.views import current_prices, distinct_rows, register_views
from pricebook.schemas import PRICE_COLUMNS, PRICE_KEY


def run_progress(runs: DataFrame) -> DataFrame:
    """One row: run count, latest start and the alphabetically greatest status."""
    return runs.agg(
        F.count(F.lit(1)).alias("runCount"),
        F.max("startedUtc").alias("latestStart"),
        F.max(F.upper(F.rtrim("status"))).alias("maxStatus"),
    ).select(F.lit("Runs").alias("label"), "runCount", "latestStart", "maxStatus")


def price_progress(prices: DataFrame) -> DataFrame:
    """One row: distinct stored rows, distinct currencies and the latest sighting."""
    # Rows equal on the price key are copies of one row, so distinct rows are
    # distinct keys: three columns to deduplicate instead of every column. A
    # struct is never NULL, so a key with a NULL part still counts.
    return prices.agg(
        F.count_distinct(F.struct(*PRICE_KEY)).alias("rowCount"),
        F.count_distinct("currencyCode").alias("currencyCount"),
        F.max("lastSeenUtc").alias("lastSeen"),
    ).select(F.lit("Prices").alias("label"), "rowCount", "currencyCount", "lastSeen")


def recent_prices(prices: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recently seen stored prices."""
    cols = ["meterId", "currencyCode", "effectiveStartDate", "retailPrice", "productName", "lastSeenUtc"]
    # Every pair of sighting time and meter has at least one row, so the first n
    # pairs cover the answer. An ingest stamps all its rows with one time, so the
    # time alone would let nearly the whole table through.
    first = prices.select("lastSeenUtc", "meterId").distinct().orderBy(F.col("lastSeenUtc").desc(), "meterId").limit(n)
    candidates = prices.select(*cols).join(first, ["lastSeenUtc", "meterId"], "left_semi")
    return (
        distinct_rows(candidates.select(*cols))
        .orderBy(
            F.col("lastSeenUtc").desc(), F.col("meterId").asc(),
            F.col("effectiveStartDate").asc(), F.col("currencyCode").asc(),
        )
        .limit(n)
    )


def latest_run(runs: DataFrame) -> DataFrame:
    """The most recently started run; no row for an empty ledger."""
    return runs.orderBy(
        F.col("startedUtc").desc(), F.col("snapshotId").asc(), F.col("currencyCode").asc()
    ).limit(1)


def meter_lookup(prices: DataFrame, meter_id: str, currency: str) -> DataFrame:
    """All stored versions of one meter in one currency, every column."""
    rows = prices.where((F.col("meterId") == meter_id) & (F.col("currencyCode") == currency))
    return distinct_rows(rows.select(*PRICE_COLUMNS))


def family_current_prices(prices: DataFrame, service_family: str = "Compute") -> DataFrame:
    """Current prices of one service family in every currency, dearest first."""
    return (
        current_prices(prices)
        .where(name_equals("serviceFamily", service_family))
        .orderBy(F.col("retailPrice").desc_nulls_last(), F.col("meterId").asc(), F.col("currencyCode").asc())
    )


# Documented listings over the registered views, by name.
VIEW_LISTINGS = {
    "meter_history": (
        "SELECT * FROM v_price_history WHERE meterId = :meter AND currencyCode = :currency "
        "ORDER BY effectiveStartDate DESC"
    ),
    "service_summary": "SELECT * FROM v_service_pricing_summary ORDER BY meterCount DESC",
    "runs_by_start": "SELECT * FROM v_run_summary ORDER BY startedUtc DESC",
    "any_current_prices": "SELECT * FROM v_current_prices LIMIT 100",
}


def view_listings(
    spark: SparkSession,
    prices: DataFrame,
    runs: DataFrame,
    meter_id: str,
    currency: str = "USD",
) -> DataFrame:
    """All documented listings as one frame: listing name and each row as JSON."""
    register_views(spark, prices, runs)
    parts = []
    for name, sql in VIEW_LISTINGS.items():
        args = {"meter": meter_id, "currency": currency} if ":meter" in sql else None
        frame = spark.sql(sql, args=args) if args else spark.sql(sql)
        parts.append(
            frame.select(
                F.lit(name).alias("listing"),
                F.to_json(F.struct(*[F.col(c) for c in frame.columns])).alias("record"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "family_current_prices",
    "latest_run",
    "meter_lookup",
    "price_progress",
    "recent_prices",
    "run_progress",
    "view_listings",
]
