"""Ready-to-run jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler or notebook calls. Each reads the
tables it needs with their declared schemas, applies the plan with its
documented default parameters and returns a DataFrame. Jobs that change
tables write new versions below the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pricebook.operators import dedup, ledger, normalize, quality
from pricebook.operators.chains import page_chain_check as _page_chain_check
from pricebook.operators.membership import snapshot_membership as _snapshot_membership
from pricebook.operators.upsert import upsert_preview
from pricebook.plans import analytics, costs, dashboard, history, ingest, monitoring, strict, views
from pricebook.schemas import PRICE_COLUMNS, PRICES_SCHEMA, SNAPSHOT_MAP_SCHEMA
from pricebook.session import new_run_dir
from pricebook.sources import pages as page_source
from pricebook.sources.export import export_current_prices_json
from pricebook.sources.store import TableStore
from pricebook.sources.tables import Catalog

# Defaults of the dashboard and monitoring calls.
HOT_METER = "5b2d9c61-8e04-4f7a-b3c2-e19d0a6f4c28"
DEFAULT_SKU = "K4 v3"
DEFAULT_SEARCH = "k4 v3"
DEFAULT_SERVICE = "Elastic Compute Nodes"
DEFAULT_FAMILY = "Compute"
COMPUTE_BY_CURRENCY = """
SELECT currencyCode, count(*) AS meters, count(DISTINCT serviceName) AS services, count(DISTINCT skuName) AS skus,
       count(DISTINCT armRegionName) AS regions, max(retailPrice) AS maxPrice
FROM v_current_prices WHERE serviceFamily = 'compute' GROUP BY currencyCode
"""
# The clock of ledger and ingest jobs, fixed so that reruns give the same rows.
DEFAULT_NOW = datetime(2027, 1, 10, 12, 0, 0)
DEFAULT_STARTED = datetime(2027, 1, 10, 11, 45, 0)
DEFAULT_AS_OF = datetime(2026, 1, 1, 0, 0, 0)
DEFAULT_FUTURE_AS_OF = datetime(2027, 1, 10, 0, 0, 0)


def _cat(spark: SparkSession, tables_dir: str) -> Catalog:
    return Catalog(spark, tables_dir)


def _store(spark: SparkSession, job: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, job))


# Storage -------------------------------------------------------------------

def table_scan_job(spark, tables_dir):
    """Scan every stored table with its declared schema: rows and columns per table."""
    from functools import reduce

    from pyspark.sql import functions as F

    c = _cat(spark, tables_dir)
    parts = [
        c.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("tableName"), "rows", F.lit(len(c.table(name).columns)).alias("columns")
        )
        for name in ["prices", "runs", "snapshot_map", "feed_items", "feed_pages"]
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def table_sink_job(spark, tables_dir):
    """Write the stored prices as a new partitioned version and read that version back.

    A version counts only once its folder holds the success marker, so a
    write that fails part-way is never read: that is the rollback.
    """
    store = _store(spark, "table_sink")
    path = ingest.write_prices(store, views.distinct_rows(_cat(spark, tables_dir).prices))
    if store.latest("prices") != path:
        raise RuntimeError(f"price version {path} was not committed")
    return _read_prices(spark, path)


# Views ---------------------------------------------------------------------

def current_prices_job(spark, tables_dir):
    return views.current_prices(_cat(spark, tables_dir).prices)


def price_history_job(spark, tables_dir):
    return views.price_history(_cat(spark, tables_dir).prices)


def service_pricing_summary_job(spark, tables_dir):
    return views.service_pricing_summary(_cat(spark, tables_dir).prices)


def run_summary_job(spark, tables_dir):
    return views.run_summary(_cat(spark, tables_dir).runs)


def snapshot_prices_job(spark, tables_dir, snapshot_id="202606", currency=None):
    c = _cat(spark, tables_dir)
    return views.snapshot_prices(c.prices, c.snapshot_map, snapshot_id, currency)


def sql_ignoring_case_job(spark, tables_dir, sql=COMPUTE_BY_CURRENCY):
    c = _cat(spark, tables_dir)
    return views.sql_ignoring_case(spark, sql, c.prices, c.runs, c.snapshot_map)


def region_comparison_job(spark, tables_dir):
    return costs.region_comparison(_cat(spark, tables_dir).prices)


def reservation_break_even_job(spark, tables_dir):
    return costs.reservation_break_even(_cat(spark, tables_dir).prices)


def price_index_job(spark, tables_dir):
    return costs.price_index(_cat(spark, tables_dir).prices)


# Dashboard analytics -------------------------------------------------------

def summary_stats_job(spark, tables_dir):
    c = _cat(spark, tables_dir)
    return analytics.summary_stats(c.prices, c.runs)


def top_services_job(spark, tables_dir, currency="USD", limit=15):
    return analytics.top_services(_cat(spark, tables_dir).prices, currency, limit)


def region_pricing_job(spark, tables_dir, currency="USD", service=None):
    return analytics.region_pricing(_cat(spark, tables_dir).prices, currency, service)


def meter_price_trend_job(spark, tables_dir, meter_id=HOT_METER, currency="USD"):
    return analytics.meter_price_trend(_cat(spark, tables_dir).prices, meter_id, currency)


def service_price_trend_job(spark, tables_dir, service=DEFAULT_SERVICE, currency="USD"):
    return analytics.service_price_trend(_cat(spark, tables_dir).prices, service, currency)


def snapshot_history_job(spark, tables_dir, limit=20):
    return analytics.snapshot_history(_cat(spark, tables_dir).runs, limit)


def search_prices_job(spark, tables_dir, query=DEFAULT_SEARCH, currency="USD", limit=50):
    return analytics.search_prices(_cat(spark, tables_dir).prices, query, currency, limit)


def sku_family_summary_job(spark, tables_dir, currency="USD"):
    return analytics.sku_family_summary(_cat(spark, tables_dir).prices, currency)


def hierarchical_pricing_job(spark, tables_dir, currency="USD"):
    return analytics.hierarchical_pricing(_cat(spark, tables_dir).prices, currency)


def sku_meters_job(spark, tables_dir, sku=DEFAULT_SKU, currency="USD"):
    return analytics.sku_meters(_cat(spark, tables_dir).prices, sku, currency)


def meter_price_history_job(spark, tables_dir, meter_id=HOT_METER, currency="USD"):
    return analytics.meter_price_history(_cat(spark, tables_dir).prices, meter_id, currency)


def cheapest_region_job(spark, tables_dir, sku=DEFAULT_SKU, currency="USD"):
    return analytics.cheapest_region(_cat(spark, tables_dir).prices, sku, currency)


def top_services_by_currency_job(spark, tables_dir, limit=15):
    return analytics.top_services_by_currency(_cat(spark, tables_dir).prices, limit)


def cheapest_region_all_skus_job(spark, tables_dir):
    return analytics.cheapest_region_all_skus(_cat(spark, tables_dir).prices)


def approx_summary_stats_job(spark, tables_dir):
    return analytics.approx_summary_stats(_cat(spark, tables_dir).prices)


def approx_price_quantiles_job(spark, tables_dir):
    return analytics.approx_price_quantiles(_cat(spark, tables_dir).prices)


def approx_service_meter_counts_job(spark, tables_dir):
    return analytics.approx_service_meter_counts(_cat(spark, tables_dir).prices)


# History -------------------------------------------------------------------

def prices_as_of_job(spark, tables_dir, as_of=DEFAULT_AS_OF):
    return history.prices_as_of(_cat(spark, tables_dir).prices, as_of)


def price_changes_job(spark, tables_dir):
    return history.price_changes(_cat(spark, tables_dir).prices)


def snapshot_diff_job(spark, tables_dir, from_snapshot="202605", to_snapshot="202606", currency=None):
    return history.snapshot_diff(_cat(spark, tables_dir).snapshot_map, from_snapshot, to_snapshot, currency)


def stale_prices_job(spark, tables_dir, since=DEFAULT_AS_OF):
    return history.stale_prices(_cat(spark, tables_dir).prices, since)


def future_dated_prices_job(spark, tables_dir, as_of=DEFAULT_FUTURE_AS_OF):
    return history.future_dated_prices(_cat(spark, tables_dir).prices, as_of)


def service_catalog_growth_job(spark, tables_dir):
    c = _cat(spark, tables_dir)
    return history.service_catalog_growth(c.snapshot_map, c.prices)


def currency_coverage_job(spark, tables_dir):
    return history.currency_coverage(_cat(spark, tables_dir).prices)


def currency_price_ratio_job(spark, tables_dir):
    return history.currency_price_ratio(_cat(spark, tables_dir).prices)


def run_ledger_reconcile_job(spark, tables_dir):
    c = _cat(spark, tables_dir)
    return history.run_ledger_reconcile(c.runs, c.snapshot_map)


def price_change_alerts_job(spark, tables_dir, threshold=0.5):
    return history.price_change_alerts(_cat(spark, tables_dir).prices, threshold)


def price_volatility_job(spark, tables_dir, as_of=DEFAULT_AS_OF, days=365):
    return history.price_volatility(_cat(spark, tables_dir).prices, as_of, days)


def meter_lifecycle_job(spark, tables_dir, as_of=DEFAULT_FUTURE_AS_OF):
    return history.meter_lifecycle(_cat(spark, tables_dir).prices, as_of)


def snapshot_coverage_trend_job(spark, tables_dir):
    return history.snapshot_coverage_trend(_cat(spark, tables_dir).snapshot_map)


def primary_region_prices_job(spark, tables_dir):
    return analytics.primary_region_prices(_cat(spark, tables_dir).prices)


def region_price_spread_job(spark, tables_dir):
    return analytics.region_price_spread(_cat(spark, tables_dir).prices)


# Monitoring ----------------------------------------------------------------

def run_progress_job(spark, tables_dir):
    return monitoring.run_progress(_cat(spark, tables_dir).runs)


def price_progress_job(spark, tables_dir):
    return monitoring.price_progress(_cat(spark, tables_dir).prices)


def recent_prices_job(spark, tables_dir):
    return monitoring.recent_prices(_cat(spark, tables_dir).prices)


def latest_run_job(spark, tables_dir):
    return monitoring.latest_run(_cat(spark, tables_dir).runs)


def meter_lookup_job(spark, tables_dir, meter_id=HOT_METER, currency="USD"):
    return monitoring.meter_lookup(_cat(spark, tables_dir).prices, meter_id, currency)


def family_current_prices_job(spark, tables_dir, service_family=DEFAULT_FAMILY):
    return monitoring.family_current_prices(_cat(spark, tables_dir).prices, service_family)


def view_listings_job(spark, tables_dir, meter_id=HOT_METER, currency="USD"):
    c = _cat(spark, tables_dir)
    return monitoring.view_listings(spark, c.prices, c.runs, meter_id, currency)


def result_json_export_job(spark, tables_dir, currency="USD"):
    out = new_run_dir(spark, "result_json_export")
    return export_current_prices_json(_cat(spark, tables_dir).prices, currency, out)


# Landed data checks --------------------------------------------------------

def feed_page_items_job(spark, tables_dir):
    return page_source.feed_page_items(_cat(spark, tables_dir).feed_pages)


def feed_page_quarantine_job(spark, tables_dir):
    store = _store(spark, "feed_page_quarantine")
    store.append(page_source.feed_page_quarantine(_cat(spark, tables_dir).feed_pages), "page_quarantine")
    return store.read("page_quarantine")


def page_chain_check_job(spark, tables_dir):
    return _page_chain_check(_cat(spark, tables_dir).feed_pages)


def normalize_items_job(spark, tables_dir):
    return normalize.normalize_items(_cat(spark, tables_dir).feed_items)


def item_quarantine_job(spark, tables_dir):
    store = _store(spark, "item_quarantine")
    store.append(quality.item_quarantine(_cat(spark, tables_dir).feed_items), "item_quarantine")
    return store.read("item_quarantine")


def dedup_first_wins_job(spark, tables_dir, batch_size=90):
    return dedup.dedup_first_wins(_cat(spark, tables_dir).feed_items, batch_size)


def dedup_across_batches_job(spark, tables_dir, batch_size=90):
    return dedup.dedup_across_batches(_cat(spark, tables_dir).feed_items, batch_size)


def tier_price_ladder_job(spark, tables_dir):
    return dedup.tier_price_ladder(_cat(spark, tables_dir).feed_items)


def retroactive_price_changes_job(spark, tables_dir):
    return dedup.retroactive_price_changes(_cat(spark, tables_dir).feed_items)


def ingest_counts_job(spark, tables_dir):
    return dedup.ingest_counts(_cat(spark, tables_dir).feed_items)


def duplicate_landings_job(spark, tables_dir):
    return quality.duplicate_landings(_cat(spark, tables_dir).feed_items)


def late_landed_items_job(spark, tables_dir):
    return quality.late_landed_items(_cat(spark, tables_dir).feed_items)


def service_name_variants_job(spark, tables_dir):
    c = _cat(spark, tables_dir)
    return quality.service_name_variants(c.prices, c.feed_items)


def constraint_violations_job(spark, tables_dir):
    c = _cat(spark, tables_dir)
    return quality.constraint_violations(c.prices, c.runs, c.snapshot_map)


def snapshot_orphans_job(spark, tables_dir):
    c = _cat(spark, tables_dir)
    return quality.snapshot_orphans(c.snapshot_map, c.prices, c.runs)


# Run ledger ----------------------------------------------------------------

def run_start_job(spark, tables_dir, snapshot_id="202612", currencies=("USD", "EUR"), now=DEFAULT_NOW):
    return ledger.run_start(_cat(spark, tables_dir).runs, snapshot_id, list(currencies), now)


def run_finish_job(
    spark, tables_dir, snapshot_id="202612",
    outcomes=(("USD", "SUCCEEDED", 1000), ("JPY", "FAILED", 0)), now=DEFAULT_NOW,
):
    return ledger.run_finish(_cat(spark, tables_dir).runs, snapshot_id, list(outcomes), now)


def run_mark_failed_job(spark, tables_dir, snapshot_id="202612", currency=None, now=DEFAULT_NOW):
    return ledger.run_mark_failed(_cat(spark, tables_dir).runs, snapshot_id, currency, now)


def run_expire_hung_job(spark, tables_dir, now=DEFAULT_NOW):
    return ledger.run_expire_hung(_cat(spark, tables_dir).runs, now)


def ingest_run_outcomes_job(spark, tables_dir, started=DEFAULT_STARTED, now=DEFAULT_NOW):
    c = _cat(spark, tables_dir)
    return ingest.ingest_run_outcomes(c.feed_pages, c.runs, started, now)


# Ingest --------------------------------------------------------------------

def snapshot_membership_job(spark, tables_dir):
    c = _cat(spark, tables_dir)
    valid = dedup.valid_typed(c.feed_items)
    store = _store(spark, "snapshot_membership")
    store.append(c.snapshot_map.distinct(), "snapshot_map")
    from pricebook.operators.membership import new_memberships

    existing = store.read("snapshot_map", SNAPSHOT_MAP_SCHEMA)
    store.append(new_memberships(existing, valid), "snapshot_map")
    return store.read("snapshot_map", SNAPSHOT_MAP_SCHEMA)


def upsert_prices_job(spark, tables_dir, snapshot_id="202609", now=DEFAULT_NOW):
    from pyspark.sql import functions as F

    c = _cat(spark, tables_dir)
    items = c.feed_items.where(F.col("snapshotId") == snapshot_id)
    new_prices, _ = ingest.plan_item_upsert(items, c.prices, now)
    store = _store(spark, "upsert_prices")
    path = ingest.write_prices(store, new_prices)
    return _read_prices(spark, path)


def ingest_preview_job(spark, tables_dir):
    """Which stored prices an ingest of all landed items would insert or alter."""
    c = _cat(spark, tables_dir)
    return upsert_preview(c.prices, dedup.survivors(dedup.valid_typed(c.feed_items), per_snapshot=False))


def ingest_landed_items_job(spark, tables_dir, now=DEFAULT_NOW):
    c = _cat(spark, tables_dir)
    store = _store(spark, "ingest_landed_items")
    path = ingest.ingest_landed_items(store, c.feed_items, c.prices, c.snapshot_map, now)
    return _read_prices(spark, path)


def ingest_snapshot_job(spark, tables_dir, now=DEFAULT_NOW):
    c = _cat(spark, tables_dir)
    store = _store(spark, "ingest_snapshot")
    result = ingest.ingest_snapshot(store, c.feed_pages, c.prices, c.runs, c.snapshot_map, now)
    return result.prices()


def strict_ingest_job(spark, tables_dir, now=DEFAULT_NOW):
    """Ingest the landed pages, refusing chains with anything bad in them; returns how each chain fared."""
    c = _cat(spark, tables_dir)
    report, _ = strict.strict_ingest(_store(spark, "strict_ingest"), c.feed_pages, c.prices, c.runs, c.snapshot_map, now)
    return report


def dashboard_refresh_job(spark, tables_dir, now=DEFAULT_NOW):
    """Ingest the landed items over the stored prices, and bring the dashboard built on them up to date."""
    c = _cat(spark, tables_dir)
    store = _store(spark, "dashboard_refresh")
    board = dashboard.Dashboard(store)
    board.refresh(c.prices)
    path = ingest.ingest_landed_items(store, c.feed_items, c.prices, c.snapshot_map, now)
    board.refresh(_read_prices(spark, path), dedup.valid_typed(c.feed_items))
    return board.summaries()


def retry_failed_chains_job(spark, tables_dir, now=DEFAULT_NOW):
    c = _cat(spark, tables_dir)
    store = _store(spark, "retry_failed_chains")
    result = ingest.retry_failed_chains(store, c.feed_pages, c.prices, c.runs, c.snapshot_map, now)
    return result.prices()


def _read_prices(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PRICES_SCHEMA).parquet(path).select(*PRICE_COLUMNS)


# Streaming -----------------------------------------------------------------
# ``source_path`` is the folder (or file pattern) where landed files arrive;
# by default the stored table itself, streamed as one batch.

def ingest_incremental_job(spark, tables_dir, source_path=None, max_files_per_trigger=1):
    """Stream the landed pages into the stored tables, then return the price table."""
    from pricebook.sources.tables import stream_path
    from pricebook.streaming.incremental import IncrementalIngest, run_to_completion

    c = _cat(spark, tables_dir)
    run_dir = new_run_dir(spark, "ingest_incremental")
    job = IncrementalIngest(TableStore(spark, f"{run_dir}/tables"), pages=True)
    job.seed(c.prices, c.runs, c.snapshot_map)
    source = source_path or stream_path(tables_dir, "feed_pages")
    return run_to_completion(job, source, f"{run_dir}/checkpoint", max_files_per_trigger)


def streaming_current_prices_job(spark, tables_dir, source_path=None, max_files_per_trigger=1):
    """Stream the landed items over the stored prices, then return the current prices."""
    from pricebook.sources.tables import stream_path
    from pricebook.streaming.incremental import IncrementalIngest, run_to_completion

    c = _cat(spark, tables_dir)
    run_dir = new_run_dir(spark, "streaming_current_prices")
    job = IncrementalIngest(TableStore(spark, f"{run_dir}/tables"), pages=False)
    job.seed(c.prices, None, None)
    source = source_path or stream_path(tables_dir, "feed_items")
    prices = run_to_completion(job, source, f"{run_dir}/checkpoint", max_files_per_trigger)
    return views.current_prices(prices)


def streaming_ingest_counts_job(spark, tables_dir, source_path=None, max_files_per_trigger=1):
    """Stream the landed items into the running counts, then return the final counts."""
    from pricebook.sources.tables import stream_path
    from pricebook.streaming.counts import StreamingIngestCounts

    run_dir = new_run_dir(spark, "streaming_ingest_counts")
    job = StreamingIngestCounts(TableStore(spark, f"{run_dir}/tables"))
    source = source_path or stream_path(tables_dir, "feed_items")
    query = job.start(spark, source, f"{run_dir}/checkpoint", max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return job.counts()
