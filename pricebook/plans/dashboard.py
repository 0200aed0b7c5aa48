"""Stored answers for the dashboard: current prices, and their summaries by name.

After an ingest only what it fed is worked out again: the current rows of the fed
meters, and the summaries of the names that a changed meter had or has. A request is
then a lookup in a small sorted table. The dashboard's other queries take
:meth:`Dashboard.current` in place of the price table and rank no versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions import display_name, mean_as_double, name_key, to_double
from pricebook.plans.views import IS_CURRENT, latest_versions
from pricebook.schemas import PRICE_COLUMNS
from pricebook.sources.store import TableStore

#: Each panel groups current prices by one name.
PANELS = {"service": "serviceName", "region": "armRegionName", "sku": "skuName"}
SERIES = ["meterId", "currencyCode"]
GROUP = ["currencyCode", "panel", "key"]
SUMMARY_COLUMNS = ["currencyCode", "panel", "name", "meters", "avgPrice", "minPrice", "maxPrice"]


def by_panel(current: DataFrame) -> DataFrame:
    """Priced current rows once for each panel in which they have a name."""
    names = F.explode(F.array(*[F.struct(F.lit(p).alias("panel"), F.col(c).alias("name")) for p, c in PANELS.items()]))
    rows = current.where(F.col("retailPrice") > 0).select(*SERIES, "retailPrice", names.alias("_p")).select("*", "_p.*").drop("_p")
    return rows.where(F.col("name").isNotNull()).withColumn("key", name_key("name"))


def summaries(named: DataFrame) -> DataFrame:
    """Meters and prices of each name; ``named`` as :func:`by_panel` gives it, one row per meter and currency."""
    return named.groupBy(*GROUP).agg(
        display_name("name").alias("name"), F.count("*").alias("meters"), mean_as_double("retailPrice").alias("avgPrice"),
        to_double(F.min("retailPrice")).alias("minPrice"), to_double(F.max("retailPrice")).alias("maxPrice"))


class Dashboard:
    """The dashboard's tables in a store."""

    def __init__(self, store: TableStore):
        self.store = store

    def current(self) -> DataFrame:
        """The current price of every meter and currency, marked as such for the queries that take prices."""
        return self.store.read("current_prices")

    def summaries(self) -> DataFrame:
        return self.store.read("summaries").select(*SUMMARY_COLUMNS)

    def lookup(self, panel: str, name: str, currency: str = "USD") -> DataFrame:
        """The summary of one name; only files of its panel, and there its part of the names, are read."""
        here = (F.col("panel") == panel) & (F.col("currencyCode") == currency) & (F.col("key") == name.rstrip(" ").lower())
        return self.store.read("summaries").where(here).select(*SUMMARY_COLUMNS)

    def refresh(self, prices: DataFrame, fed: DataFrame | None = None) -> None:
        """Bring both tables up to date with ``prices``.

        ``fed`` names the meters (meterId, currencyCode) that may have changed since
        the last refresh. The first refresh, or one without ``fed``, works out everything.
        """
        if fed is None or not self.store.exists("summaries"):
            self._write_current(latest_versions(prices, PRICE_COLUMNS))
            return self._write_summaries(summaries(by_panel(self.current())))
        fed = fed.select(*SERIES).distinct()
        before, known = self.current(), self.store.read("summaries")
        newest = latest_versions(prices.join(fed, SERIES, "left_semi"), PRICE_COLUMNS)
        self._write_current(before.drop(IS_CURRENT).join(fed, SERIES, "left_anti").unionByName(newest))
        old, new = (by_panel(table.join(fed, SERIES, "left_semi")) for table in (before, self.current()))
        changed = old.exceptAll(new).unionByName(new.exceptAll(old)).select(*GROUP).distinct()
        again = summaries(by_panel(self.current()).join(changed, GROUP, "left_semi"))
        self._write_summaries(known.join(changed, GROUP, "left_anti").unionByName(again))

    def _write_current(self, rows: DataFrame) -> None:
        ranged = rows.select(*PRICE_COLUMNS, F.lit(True).alias(IS_CURRENT)).repartitionByRange("currencyCode", "meterId")
        self.store.write_version(ranged, "current_prices", sort_by=["currencyCode", "meterId"])

    def _write_summaries(self, rows: DataFrame) -> None:
        self.store.write_version(rows.repartitionByRange(*GROUP), "summaries", partition_by=["panel"], sort_by=GROUP)
