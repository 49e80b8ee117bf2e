"""Run the streaming jobs by replaying stored tables.

Each job streams its input table in several micro-batches, stops after the first, restarts from its
checkpoint and returns the table written under `target`. To process live data, pass your own stream
to the jobs in `racklens.streaming`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from racklens.schemas import CATALOG, CRAWL_PAGES, CRAWL_RUNS
from racklens.scratch import output_folder
from racklens.session import small_batches
from racklens.shop import DEFAULT_SHOP, Shop
from racklens.sources import inputs
from racklens.streaming import ingest, monitoring
from racklens.streaming.fabrics import FabricChangeTracker
from racklens.streaming.prices import SEEN_ROWS, MedianPriceTracker, PriceChangeTracker
from racklens.streaming.replay import BATCH_BYTES, run_with_restart, stream_table

BATCH_BYTES_SETTING = "spark.racklens.stream.batchBytes"


def _read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType,
    target: str,
    **options,
) -> DataFrame:
    batch_bytes = int(spark.conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES)))
    path = inputs.table_path(data_dir, name)
    return stream_table(spark, path, schema, target, batch_bytes, **options)


def _run_stream(writer: DataStreamWriter, target: str) -> None:
    run_with_restart(writer, f"{target}/checkpoint")


def stream_ingest_crawls(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    shop: Shop = DEFAULT_SHOP,
    shares_by_name: bool = False,
    min_coverage: float = 0.0,
) -> DataFrame:
    """Run the full pipeline as a stream, loading each completed crawl's snapshot exactly once."""
    target = target or output_folder(spark, "ingest")
    history = ingest.open_run_history(spark, f"{target}/history")
    crawl_runs = _read_stream(spark, data_dir, "crawl_runs", CRAWL_RUNS, target)
    read_urls = partial(inputs.read_table, spark, data_dir, "start_urls")
    read_fetches = partial(inputs.read_fetches, spark, data_dir)
    settings = shop, shares_by_name, min_coverage
    _run_stream(
        ingest.ingest_crawls(crawl_runs, read_urls, read_fetches, history, *settings),
        target,
    )
    return history.read()


def stream_clean_details(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    shares_by_name: bool = False,
) -> DataFrame:
    """Maintain a cleaned catalog table from detail rows that may arrive out of order."""
    target = target or output_folder(spark, "live-catalog")
    catalog = ingest.open_live_catalog(spark, f"{target}/catalog", shares_by_name)
    quarantine = ingest.open_detail_quarantine(spark, f"{target}/quarantine")
    details = _read_stream(
        spark, data_dir, "raw_details", inputs.RAW_DETAILS_WITH_LEGACY_COLUMNS, target
    )
    _run_stream(
        ingest.clean_details(
            inputs.coalesce_legacy_columns(details), catalog, quarantine
        ),
        target,
    )
    return catalog.read().select(*CATALOG.names)


def stream_fabric_changes(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Detect articles whose outer fabric changed between crawls as detail rows arrive."""
    target = target or output_folder(spark, "fabric-changes")
    tracker = FabricChangeTracker(spark, target)
    details = _read_stream(
        spark, data_dir, "raw_details", inputs.RAW_DETAILS_WITH_LEGACY_COLUMNS, target
    )
    _run_stream(tracker.follow(inputs.coalesce_legacy_columns(details)), target)
    return tracker.read()


def stream_price_board(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Update the median price per snapshot and fit as catalog rows are appended."""
    target = target or output_folder(spark, "price-board")
    tracker = MedianPriceTracker(spark, target)
    _run_stream(
        tracker.follow(
            _read_stream(spark, data_dir, "catalog_history", SEEN_ROWS, target)
        ),
        target,
    )
    return tracker.medians.read()


def stream_price_watch(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Track each article's price as snapshots arrive, and flag new lows."""
    target = target or output_folder(spark, "price-watch")
    tracker = PriceChangeTracker(spark, target)
    _run_stream(
        tracker.follow(
            _read_stream(spark, data_dir, "catalog_history", SEEN_ROWS, target)
        ),
        target,
    )
    return tracker.articles.read().drop("previous_datetime")


def stream_fetch_health(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Count a running crawl's total, throttled and failed requests per 15-minute window."""
    target = target or output_folder(spark, "fetch-health")
    monitor = monitoring.FetchHealthMonitor(spark, target)
    requests = _read_stream(
        spark, data_dir, "crawl_pages", CRAWL_PAGES, target, emptied=["html"]
    )
    _run_stream(monitor.follow(requests), target)
    return monitor.windows.read()


def stream_crawl_frontier(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Track which colour variants a running crawl has discovered and which it has yet to fetch."""
    target = target or output_folder(spark, "frontier")
    frontier = monitoring.open_frontier(spark, f"{target}/variants")
    fetches = _read_stream(spark, data_dir, "crawl_pages", CRAWL_PAGES, target)
    with small_batches(spark):
        _run_stream(monitoring.track_crawl_frontier(fetches, frontier, shop), target)
    return monitoring.get_discovered_variants(frontier)
