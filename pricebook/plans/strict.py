"""A snapshot ingest that refuses whole chains.

A chain with anything in it that cannot be stored, be it one item, stores nothing.
The report names its first offender. Other chains go on, and the prices of before
stay as they are: accepted chains make a new version of the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebook.functions import currency_code
from pricebook.operators.dedup import chain_counts, positions_once, survivors
from pricebook.operators.ledger import RUN_COLUMNS, chain_outcomes, open_runs, record_chain_runs, run_expire_hung
from pricebook.operators.membership import new_memberships
from pricebook.operators.normalize import typed_items
from pricebook.operators.upsert import upsert_prices
from pricebook.plans.ingest import IngestResult, write_prices
from pricebook.schemas import DEFAULT_BATCH_SIZE, DEFAULT_LENGTH_LIMIT, ITEM_STRUCT, LENGTH_LIMITS, RUN_KEY
from pricebook.sources.pages import page_items, page_rows
from pricebook.sources.store import TableStore


def last_fetched(pages: DataFrame) -> DataFrame:
    """Each page of a chain once, as last fetched, under its chain's currency."""
    chained = pages.withColumn("_raw", F.col("currencyCode")).withColumn("currencyCode", currency_code("currencyCode"))
    latest = Window.partitionBy(*RUN_KEY, "pageIndex").orderBy(F.desc("fetchedUtc"), "_raw")
    return chained.withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") == 1).drop("_rank", "_raw")


def is_too_long() -> Column:
    """Whether any text of an item exceeds its column's limit in characters."""
    texts = [f.name for f in ITEM_STRUCT.fields if f.dataType.typeName() == "string" and f.name != "effectiveStartDate"]
    over = [F.coalesce(F.char_length(c) > LENGTH_LIMITS.get(c, DEFAULT_LENGTH_LIMIT), F.lit(False)) for c in texts]
    return reduce(lambda a, b: a | b, over)


def judged_items(rows: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Typed items of readable pages, with the ``reason`` why one cannot be stored."""
    return typed_items(page_items(rows), batch_size).withColumn(
        "reason", F.coalesce("reason", F.when(is_too_long(), F.lit("too_long"))))


def chain_report(rows: DataFrame, items: DataFrame) -> DataFrame:
    """One row per chain: its status, items, bad items, and the place and reason of its first offender."""
    nowhere = F.lit(None).cast("bigint")
    bad_page = F.struct("pageIndex", nowhere.alias("itemIndex"), F.lit("bad_body").alias("reason"))
    pages = rows.groupBy(*RUN_KEY).agg(F.min(F.when(~F.col("readable"), bad_page)).alias("page"))
    bad_item = F.col("reason").isNotNull()
    counts = items.groupBy(*RUN_KEY).agg(
        F.count("*").alias("items"), F.count_if(bad_item).alias("badItems"),
        F.min(F.when(bad_item, F.struct("pageIndex", "itemIndex", "reason"))).alias("item"))
    first = F.least("page", "item")
    return pages.join(counts, RUN_KEY, "left").select(
        *RUN_KEY, F.when(first.isNull(), F.lit("SUCCEEDED")).otherwise(F.lit("FAILED")).alias("status"),
        F.coalesce("items", F.lit(0)).alias("items"), F.coalesce("badItems", F.lit(0)).alias("badItems"),
        first["pageIndex"].alias("firstBadPage"), first["itemIndex"].alias("firstBadItem"), first["reason"].alias("reason"))


def strict_ingest(
    store: TableStore,
    pages: DataFrame,
    prices: DataFrame,
    runs: DataFrame,
    snapshot_map: DataFrame,
    now,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> tuple[DataFrame, IngestResult]:
    """Ingest the chains in which everything can be stored; returns the report and what was written.

    Without any accepted chain no price version is written, and the result's
    ``prices_path`` is None.
    """
    spark = store.spark

    def kept(frame: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(frame.schema).parquet(store.write_version(frame, name))

    rows = kept(page_rows(last_fetched(pages)), "page_rows")
    items = kept(judged_items(rows, batch_size), "judged_items")
    report = kept(chain_report(rows, items), "chain_report")
    opened = kept(open_runs(run_expire_hung(runs, now), report.select(*RUN_KEY), now).select(*RUN_COLUMNS), "runs")

    accepted = report.where("status = 'SUCCEEDED'")
    valid = items.join(accepted.select(*RUN_KEY), RUN_KEY, "left_semi")
    path = None
    if accepted.limit(1).count():
        path = write_prices(store, upsert_prices(prices, survivors(valid, per_snapshot=False), now))
        store.add(new_memberships(snapshot_map, valid), "snapshot_map")
    counts = chain_counts(positions_once(valid)).select(*RUN_KEY, "itemsProcessed")
    outcomes = chain_outcomes(report.select(*RUN_KEY, (F.col("status") == "FAILED").alias("failed")).join(counts, RUN_KEY, "left"))
    runs_path = store.write_version(record_chain_runs(opened, outcomes, now, now).select(*RUN_COLUMNS), "runs")
    return report, IngestResult(path, runs_path, store)
