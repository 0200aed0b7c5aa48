"""The derived relations of the price tables.

``current_prices``, ``price_history``, ``service_pricing_summary``,
``run_summary`` and the snapshot table function ``snapshot_prices`` are plain
``DataFrame -> DataFrame`` functions; ``register_views`` also installs them as
temporary views for ad-hoc SQL.

Stored tables may hold exact copies of a row. Window-based views drop them in
the same shuffle that ranks the versions, so no separate distinct pass is paid.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebook.functions import (
    display_name,
    mean_as_double,
    name_key,
    second_boundaries,
    status_is,
)
from pricebook.schemas import CURRENT_PRICE_COLUMNS, PRICE_COLUMNS, PRICE_KEY, PRICES_SCHEMA

_SERIES = ["meterId", "currencyCode"]

#: A table with this column holds current prices only, so no versions need ranking.
IS_CURRENT = "isCurrent"

#: Columns that hold names, which SQL over the views compares ignoring case and trailing spaces.
NAME_COLUMNS = [
    "unitOfMeasure", "armRegionName", "location", "productName", "skuName", "serviceName", "serviceFamily",
    "meterName", "armSkuName", "reservationTerm", "type", "status",
]
#: String collations for them. LIKE only works with the second, under which the views trim their names.
IGNORING_CASE = ("UTF8_LCASE_RTRIM", "UTF8_LCASE")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact copies once: a hash aggregate that also dedups before the shuffle."""
    return df.distinct()


def latest_versions(prices: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per (meterId, currencyCode), the stored row with the greatest start date.

    The filter on the row number lets Spark insert a partial per-partition
    top-1 before the shuffle, so a meter with very many versions costs one row
    per map task, not all of its versions. Copies of a row are identical, so
    whichever copy is chosen the result is the same.
    """
    if IS_CURRENT in prices.columns:
        return prices.select(*(columns or prices.columns))
    w = Window.partitionBy(*_SERIES).orderBy(F.col("effectiveStartDate").desc())
    ranked = prices.withColumn("_rn", F.row_number().over(w))
    out = ranked.where(F.col("_rn") == 1).drop("_rn")
    return out.select(*(columns or prices.columns))


def _mark(prices: DataFrame) -> list[str]:
    return [IS_CURRENT] if IS_CURRENT in prices.columns else []


def current_prices(prices: DataFrame) -> DataFrame:
    """Current price of every meter and currency: its latest start date wins.

    Future-dated, zero and NULL prices count; filter afterwards, never before,
    except on meterId and currencyCode, which Spark pushes below the window.
    """
    return latest_versions(prices.select(*CURRENT_PRICE_COLUMNS, *_mark(prices)), CURRENT_PRICE_COLUMNS)


def current_in(prices: DataFrame, currency: str | None, columns: list[str] | None = None) -> DataFrame:
    """Current rows of one currency (all currencies for NULL)."""
    cols = columns or CURRENT_PRICE_COLUMNS
    base = prices.select(*sorted(set(cols) | set(PRICE_KEY), key=PRICE_COLUMNS.index), *_mark(prices))
    if currency is not None:
        base = base.where(F.col("currencyCode") == currency)
    return latest_versions(base, cols)


PRICE_HISTORY_COLUMNS = [
    "meterId", "currencyCode", "effectiveStartDate", "retailPrice", "unitPrice",
    "productName", "skuName", "serviceName", "serviceFamily", "armRegionName",
    "location", "meterName", "lastSeenUtc",
]


def price_history(prices: DataFrame) -> DataFrame:
    """Every version with ``priceVersion`` 1 for the newest, without gaps.

    Copies are removed first by a hash distinct whose partial aggregation runs
    before the shuffle, so even a huge group of copies of one row costs one
    row per map task; the ranking window then sees each version once. A
    series holds at most one row per start date, which bounds its window.
    """
    series = Window.partitionBy(*_SERIES).orderBy(F.col("effectiveStartDate").desc())
    return distinct_rows(prices.select(*PRICE_HISTORY_COLUMNS)).withColumn(
        "priceVersion", F.row_number().over(series)
    )


def service_pricing_summary(prices: DataFrame) -> DataFrame:
    """Per family, service, currency and region: meters and price range over priced versions."""
    rows = distinct_rows(
        prices.where(F.col("retailPrice") > 0).select(
            *PRICE_KEY, "serviceFamily", "serviceName", "armRegionName", "retailPrice", "lastSeenUtc"
        )
    )
    return (
        rows.groupBy(
            name_key("serviceFamily").alias("_f"),
            name_key("serviceName").alias("_s"),
            F.col("currencyCode"),
            name_key("armRegionName").alias("_r"),
        )
        .agg(
            display_name("serviceFamily").alias("serviceFamily"),
            display_name("serviceName").alias("serviceName"),
            display_name("armRegionName").alias("armRegionName"),
            F.count_distinct("meterId").alias("meterCount"),
            F.min("retailPrice").alias("minPrice"),
            F.max("retailPrice").alias("maxPrice"),
            mean_as_double("retailPrice").alias("avgPrice"),
            F.max("lastSeenUtc").alias("lastUpdated"),
        )
        .select(
            "serviceFamily", "serviceName", "currencyCode", "armRegionName",
            "meterCount", "minPrice", "maxPrice", "avgPrice", "lastUpdated",
        )
    )


def with_run_metrics(runs: DataFrame) -> DataFrame:
    """Adds ``durationSeconds`` (second boundaries crossed) and ``itemsPerSecond``."""
    duration = F.when(
        F.col("finishedUtc").isNotNull(), second_boundaries("startedUtc", "finishedUtc")
    )
    rate = F.when(
        status_is("SUCCEEDED") & (F.col("itemCount") > 0) & (F.col("durationSeconds") != 0),
        F.col("itemCount").cast("double") / F.col("durationSeconds").cast("double"),
    )
    return runs.withColumn("durationSeconds", duration.cast("bigint")).withColumn("itemsPerSecond", rate)


def run_summary(runs: DataFrame) -> DataFrame:
    """Run ledger with duration and processing rate of successful runs."""
    return with_run_metrics(runs).select(
        "snapshotId", "currencyCode", "startedUtc", "finishedUtc", "status",
        "itemCount", "durationSeconds", "itemsPerSecond",
    )


def snapshot_prices(
    prices: DataFrame, snapshot_map: DataFrame, snapshot_id: str, currency: str | None = None
) -> DataFrame:
    """Prices a snapshot saw, with today's stored attributes; NULL currency means all.

    One row per price key is kept before the semi join (partly map-side), so the
    join never sees a hot group of copies and reuses the shuffle by key; the
    membership filter reaches its scan.
    """
    members = snapshot_map.where(F.col("snapshotId") == snapshot_id)
    stored = prices
    if currency is not None:
        members = members.where(F.col("currencyCode") == currency)
        stored = stored.where(F.col("currencyCode") == currency)
    copy = F.row_number().over(Window.partitionBy(*PRICE_KEY).orderBy("lastSeenUtc"))
    once = stored.withColumn("_copy", copy).where(F.col("_copy") == 1).drop("_copy")
    seen = once.join(members.select(*PRICE_KEY), PRICE_KEY, "left_semi")
    return seen.withColumn("snapshotId", F.lit(snapshot_id))


def _snapshot_function_sql() -> str:
    columns = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in PRICES_SCHEMA.fields)
    return (
        "CREATE OR REPLACE TEMPORARY FUNCTION snapshot_prices(sid STRING, cur STRING DEFAULT NULL) "
        f"RETURNS TABLE ({columns}, snapshotId STRING) RETURN "
        "SELECT p.*, sid AS snapshotId FROM (SELECT DISTINCT * FROM prices) p "
        "LEFT SEMI JOIN snapshot_map m ON p.meterId = m.meterId "
        "AND p.effectiveStartDate = m.effectiveStartDate AND p.currencyCode = m.currencyCode "
        "AND m.snapshotId = sid AND (cur IS NULL OR m.currencyCode = cur)"
    )


def _ignoring_case(frame: DataFrame, collation: str) -> DataFrame:
    def name(column: str) -> Column:
        return F.col(column) if collation.endswith("RTRIM") else F.rtrim(column)

    return frame.select(*[F.collate(name(c), collation).alias(c) if c in NAME_COLUMNS else F.col(c) for c in frame.columns])


def register_views(
    spark: SparkSession,
    prices: DataFrame,
    runs: DataFrame,
    snapshot_map: DataFrame | None = None,
    collation: str = IGNORING_CASE[0],
) -> None:
    """Install the tables and views as temporary views for ad-hoc SQL.

    In SQL over them names compare ignoring case and trailing spaces; ids and currencies compare exactly.
    With the membership table, ``snapshot_prices(snapshotId[, currency])``
    becomes a SQL table function: ``SELECT * FROM snapshot_prices('202606')``.
    """
    tables = {
        "prices": prices,
        "runs": runs,
        "v_current_prices": current_prices(prices),
        "v_price_history": price_history(prices),
        "v_service_pricing_summary": service_pricing_summary(prices),
        "v_run_summary": run_summary(runs),
    }
    for name, frame in tables.items():
        _ignoring_case(frame, collation).createOrReplaceTempView(name)
    if snapshot_map is not None:
        snapshot_map.createOrReplaceTempView("snapshot_map")
        spark.sql(_snapshot_function_sql())


def sql_ignoring_case(
    spark: SparkSession, sql: str, prices: DataFrame, runs: DataFrame, snapshot_map: DataFrame | None = None
) -> DataFrame:
    """Any SELECT over the registered views, in which names match whatever their case.

    That holds for comparisons, IN, joins, grouping and DISTINCT, which also ignore
    trailing spaces, and for LIKE. In a statement with LIKE, spaces at the end of its own texts count.
    """
    register_views(spark, prices, runs, snapshot_map, IGNORING_CASE[0])
    try:
        return spark.sql(sql)
    except AnalysisException as error:
        if not (error.getCondition() or "").startswith("DATATYPE_MISMATCH"):
            raise
    register_views(spark, prices, runs, snapshot_map, IGNORING_CASE[1])
    return spark.sql(sql)


def snapshot_prices_sql(spark: SparkSession, snapshot_id: str, currency: str | None = None) -> DataFrame:
    """The snapshot table function called through SQL with named parameters."""
    return spark.sql("SELECT * FROM snapshot_prices(:sid, :cur)", args={"sid": snapshot_id, "cur": currency})


__all__ = [
    "current_in",
    "current_prices",
    "distinct_rows",
    "latest_versions",
    "price_history",
    "register_views",
    "run_summary",
    "service_pricing_summary",
    "snapshot_prices",
    "snapshot_prices_sql",
    "sql_ignoring_case",
    "with_run_metrics",
]
