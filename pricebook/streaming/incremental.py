"""Incremental ingest of landed pages or items as they arrive.

A file stream of landed pages (or items) feeds ``foreachBatch``. A batch only
adds rows, so its cost follows the batch and not the tables:

* its items go to the :class:`~pricebook.sources.price_log.PriceLog`, where the row
  of a key that counts is chosen on reading: a late page or a replayed batch can
  never displace a row the order prefers;
* a chain that turns out to hold an unreadable body is named there as failed: its
  keys fall back to other chains' items or to the stored base row;
* the membership it saw and its quarantined pages and items are added likewise, and
  read without repeats;
* the ledger rows of its chains are closed anew, from those chains' items alone.

Run ``job.log.compact()`` from time to time, as a job of its own, to fold the added files.

Replays are harmless: the same file delivered twice appends identical items,
and every computation is insensitive to copies. Progress lives in the stream
checkpoint, so a stopped job resumes where it left off. Late pages are
applied, never dropped by age: there is no watermark.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricebook.operators.dedup import ITEM_KEY
from pricebook.operators.ledger import RUN_COLUMNS, chain_outcomes, record_chain_runs, run_expire_hung
from pricebook.operators.membership import MEMBERSHIP_COLUMNS
from pricebook.operators.normalize import typed_items
from pricebook.operators.quality import item_quarantine
from pricebook.schemas import FEED_ITEMS_SCHEMA, FEED_PAGES_SCHEMA, RUN_KEY, RUNS_SCHEMA, SNAPSHOT_MAP_SCHEMA
from pricebook.sources.pages import chain_health, feed_page_quarantine, items_for_ingest, page_rows
from pricebook.sources.price_log import PriceLog
from pricebook.sources.store import TableStore


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass
class IncrementalIngest:
    """Keeps a versioned price table converged with a stream of landed data."""

    store: TableStore
    pages: bool = True
    clock: Callable[[], datetime] = utc_now

    def __post_init__(self) -> None:
        self._cached: list[DataFrame] = []

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    @property
    def log(self) -> PriceLog:
        return PriceLog(self.store)

    def seed(self, prices: DataFrame, runs: DataFrame | None, snapshot_map: DataFrame | None) -> None:
        """Store the starting tables: the base prices (copies once), ledger and membership."""
        self.log.seed(prices)
        if runs is not None:
            self.store.write_version(runs.select(*RUN_COLUMNS), "runs")
        if snapshot_map is not None:
            self.store.append(snapshot_map, "snapshot_map")

    def _typed_batch(self, batch: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Typed items, chain health and raw items of one micro-batch."""
        if self.pages:
            # decoded once per micro-batch; every output below reads this copy
            rows = page_rows(batch).persist()
            self._cached.append(rows)
            raw = items_for_ingest(rows)
            health = chain_health(rows)
            self.store.append(feed_page_quarantine(batch, rows), "page_quarantine")
        else:
            raw = batch
            health = typed_items(batch).select(*RUN_KEY).distinct().withColumn("failed", F.lit(False))
        return typed_items(raw), health, raw

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""
        self._cached = []
        if self.pages:
            batch = batch.persist()
            self._cached.append(batch)
        try:
            self._apply(batch)
        finally:
            for frame in self._cached:
                frame.unpersist()

    def _apply(self, batch: DataFrame) -> None:
        now = self.clock()
        typed, health, raw = self._typed_batch(batch)
        self.store.append(item_quarantine(raw), "item_quarantine")
        valid = typed.where(F.col("reason").isNull())
        self.log.append(valid, now)
        # One row for each chain of the batch: months and currencies, never items.
        # Only pages can fail a chain; landed items need their chains for the ledger alone.
        has_runs = self.store.exists("runs")
        chains = health.collect() if self.pages or has_runs else []
        failed = [(r.snapshotId, r.currencyCode) for r in chains if r.failed]
        if failed:
            self.log.fail(self.spark.createDataFrame(failed, "snapshotId string, currencyCode string"))
        if self.store.exists("snapshot_map"):
            self.store.append(valid.select(*MEMBERSHIP_COLUMNS).distinct(), "landed_membership")
        if chains and has_runs:
            self._close_runs(valid, [(r.snapshotId, r.currencyCode) for r in chains], now)

    def _close_runs(self, valid: DataFrame, chains: list[tuple[str, str]], now) -> None:
        """Close the ledger rows of ``chains``, counting the keys of each of their write batches."""
        keys = valid.select(*RUN_KEY, "pageIndex", "batchIndex", *ITEM_KEY).distinct()
        self.store.append(keys.sortWithinPartitions(*RUN_KEY), "landed_keys")
        # literal filters, so that other chains' row groups are skipped
        these = F.col("snapshotId").isin([s for s, _ in chains]) & F.col("currencyCode").isin([c for _, c in chains])
        landed = self.store.read("landed_keys", keys.schema).where(these).distinct()
        counts = landed.groupBy(*RUN_KEY).agg(F.count("*").alias("itemsProcessed"))
        status = self.spark.createDataFrame(chains, "snapshotId string, currencyCode string").join(
            self.log.failed().withColumn("failed", F.lit(True)), RUN_KEY, "left").withColumn("failed", F.coalesce("failed", F.lit(False)))
        outcomes = chain_outcomes(status.join(counts, RUN_KEY, "left"))
        runs = run_expire_hung(self.store.read("runs", RUNS_SCHEMA), now)
        self.store.write_version(record_chain_runs(runs, outcomes, now, now).select(*RUN_COLUMNS), "runs")

    def membership(self) -> DataFrame:
        """The seeded membership and what the stream added, without chains that failed since."""
        seeded = self.store.read("snapshot_map", SNAPSHOT_MAP_SCHEMA)
        if not self.store.exists("landed_membership"):
            return seeded
        landed = self.store.read("landed_membership", SNAPSHOT_MAP_SCHEMA).join(self.log.failed(), RUN_KEY, "left_anti")
        return seeded.unionByName(landed).distinct()

    def quarantine(self, table: str) -> DataFrame:
        """Quarantined rows of ``page_quarantine`` or ``item_quarantine``; replayed batches add nothing."""
        return self.store.read(table).distinct()

    def prices(self) -> DataFrame:
        return self.log.prices()

    def start(
        self,
        source_path: str,
        checkpoint: str,
        max_files_per_trigger: int | None = None,
        available_now: bool = True,
    ) -> StreamingQuery:
        """Start the stream over the folder of landed files with a declared schema."""
        schema = FEED_PAGES_SCHEMA if self.pages else FEED_ITEMS_SCHEMA
        reader = self.spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(source_path)
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()


def run_to_completion(
    job: IncrementalIngest, source_path: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process everything landed so far, then return the price table."""
    query = job.start(source_path, checkpoint, max_files_per_trigger, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return job.prices()
