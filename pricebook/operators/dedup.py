"""Order-dependent deduplication of landed items and the ledger's item counts.

The batched upsert writes each page in slices of ``batch_size`` items. Inside
a slice the first item of a price key wins; a later slice overwrites an earlier
one, and a later snapshot overwrites an earlier snapshot. The survivor of a key
is therefore the item on the greatest snapshotId, then the greatest pageIndex,
then the greatest slice, then the smallest itemIndex. Positions are data
columns, so neither file order nor task scheduling can change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.operators.normalize import typed_items
from pricebook.schemas import DEFAULT_BATCH_SIZE

ITEM_KEY = ["meterId", "effectiveStartDate"]
#: What the counts need of a typed item.
POSITION_COLUMNS = ["snapshotId", "currencyCode", "rawCurrency", "pageIndex", "itemIndex", "batchIndex", *ITEM_KEY, "reason"]


def chain_order() -> list:
    """Survivor order inside one chain: later page, later batch, first item."""
    return [
        F.col("pageIndex").desc(),
        F.col("batchIndex").desc(),
        F.col("itemIndex").asc(),
        F.col("rawCurrency").asc(),
    ]


def across_snapshots_order() -> list:
    """Survivor order across chains: a later snapshot wins."""
    return [F.col("snapshotId").desc()] + chain_order()


def valid_typed(items: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    return typed_items(items, batch_size).where(F.col("reason").isNull())


def survivors(typed: DataFrame, per_snapshot: bool) -> DataFrame:
    """The one valid item per key that the batched upsert leaves stored.

    ``per_snapshot`` keys by (snapshotId, currency, key); otherwise the latest
    snapshot wins per (currency, key). The row-number filter becomes a partial
    per-partition top-1 before the shuffle, so a hot key (many tiers of one
    meter, re-landed copies) ships one row per map task.
    """
    # Across snapshots the partition is the price key in stored column order,
    # so the merge that follows can reuse this shuffle's partitioning.
    parts = ["snapshotId", "currencyCode"] + ITEM_KEY if per_snapshot else ITEM_KEY + ["currencyCode"]
    order = chain_order() if per_snapshot else across_snapshots_order()
    w = Window.partitionBy(*parts).orderBy(*order)
    return typed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_across_batches(items: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Per snapshot, currency and key: the item the batched upsert would store."""
    return survivors(valid_typed(items, batch_size), per_snapshot=True).select(
        "snapshotId", "currencyCode", "meterId", "effectiveStartDate", "pageIndex", "itemIndex",
        "retailPrice", "unitPrice", "tierMinimumUnits",
    )


def dedup_first_wins(items: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Per write batch and key: the first item and the number of other items dropped."""
    # copies are whole-row identical, so deduplicating the needed columns suffices
    rows = valid_typed(items, batch_size).select(
        "snapshotId", "currencyCode", "rawCurrency", "pageIndex", "batchIndex", "itemIndex",
        *ITEM_KEY, "retailPrice",
    ).distinct()
    return rows.groupBy("snapshotId", "currencyCode", "pageIndex", "batchIndex", *ITEM_KEY).agg(
        F.min("itemIndex").alias("itemIndex"),
        F.min_by("retailPrice", F.struct("itemIndex", "rawCurrency")).alias("retailPrice"),
        (F.count(F.lit(1)) - 1).alias("duplicates"),
    )


def positions_once(typed: DataFrame) -> DataFrame:
    """Each landed item position once, with just the columns the counts need.

    Copies of an item are identical, so a hash distinct over these columns
    removes them, partly before the shuffle.
    """
    return typed.select(*POSITION_COLUMNS).distinct()


def chain_counts(typed: DataFrame) -> DataFrame:
    """Per chain (snapshotId, currency): received, quarantined, processed and distinct keys.

    ``typed`` holds each landed position once. Processed is the ledger's item
    count: the sum over write batches of the distinct valid keys in the batch,
    which can exceed the keys finally stored. Three aggregation levels of
    shrinking size replace several distinct counts over the raw rows.
    """
    valid = F.col("reason").isNull()
    per_batch_key = typed.groupBy(
        "snapshotId", "currencyCode", valid.alias("_valid"), "pageIndex", "batchIndex", *ITEM_KEY
    ).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_batch_key.groupBy("snapshotId", "currencyCode", "_valid", *ITEM_KEY).agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_batches")
    )
    totals = per_key.groupBy("snapshotId", "currencyCode").agg(
        F.sum("_n").cast("bigint").alias("itemsReceived"),
        F.coalesce(F.sum(F.when(~F.col("_valid"), F.col("_n"))), F.lit(0)).cast("bigint").alias("itemsQuarantined"),
        F.coalesce(F.sum(F.when(F.col("_valid"), F.col("_batches"))), F.lit(0)).cast("bigint").alias("itemsProcessed"),
        F.coalesce(F.sum(F.when(F.col("_valid"), F.col("_n"))), F.lit(0)).cast("bigint").alias("_validItems"),
        F.count(F.when(F.col("_valid"), F.lit(1))).cast("bigint").alias("distinctKeys"),
    )
    return totals.select(
        "snapshotId", "currencyCode", "itemsReceived", "itemsQuarantined", "itemsProcessed",
        (F.col("_validItems") - F.col("itemsProcessed")).alias("duplicatesDropped"),
        "distinctKeys",
    )


def ingest_counts(items: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Per landed snapshot and currency, the counts the run ledger reports."""
    return chain_counts(positions_once(typed_items(items, batch_size)))


def tier_price_ladder(items: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Price per tier of each tiered price key, as the latest snapshot landed it.

    Tiers of one meter share a price key, so the stored table keeps only one
    of them; the landed items still hold every tier. For each (currency, key)
    the latest snapshot that saw it is taken, and per tier the item the
    batched upsert order prefers. Keys with a single tier are left out.
    Per-tier and per-key groups are bounded by the tiers of one meter.
    """
    valid = valid_typed(items, batch_size)
    key = ["currencyCode", *ITEM_KEY]
    latest = valid.groupBy(*key).agg(F.max("snapshotId").alias("snapshotId"))
    in_latest = valid.join(latest, key + ["snapshotId"], "left_semi")
    w = Window.partitionBy(*key, "tierMinimumUnits").orderBy(*chain_order())
    tiers = in_latest.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    per_key = Window.partitionBy(*key)
    return (
        tiers.withColumn("tiers", F.count(F.lit(1)).over(per_key))
        .where(F.col("tiers") >= 2)
        .select(
            "currencyCode", "meterId", "effectiveStartDate", "snapshotId", "tierMinimumUnits",
            "unitPrice", "retailPrice", "tiers",
        )
    )


def retroactive_price_changes(items: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Prices that a later snapshot changed after they had taken effect.

    A price line is a price key with its type, term and tier. Each snapshot's item of a
    line is compared with the latest earlier snapshot that holds the line; changes
    from the month on in which the price starts are corrections to the past.
    """
    line = ["meterId", "effectiveStartDate", "currencyCode", "type", "reservationTerm", "tierMinimumUnits"]
    valid = valid_typed(items, batch_size).withColumn("tierMinimumUnits", F.coalesce("tierMinimumUnits", F.lit(0).cast("decimal(38,10)")))
    rank = F.row_number().over(Window.partitionBy(*line, "snapshotId").orderBy(*chain_order()))
    once = valid.withColumn("_rank", rank).where(F.col("_rank") == 1).select(*line, "snapshotId", "retailPrice")
    before = Window.partitionBy(*line).orderBy("snapshotId")
    changes = once.select(
        *line, "snapshotId", F.lag("snapshotId").over(before).alias("previousSnapshot"),
        F.lag("retailPrice").over(before).alias("oldPrice"), F.col("retailPrice").alias("newPrice"))
    in_effect = F.date_format("effectiveStartDate", "yyyyMM") < F.col("snapshotId")
    return changes.where(F.col("previousSnapshot").isNotNull() & ~F.col("oldPrice").eqNullSafe(F.col("newPrice")) & in_effect)
