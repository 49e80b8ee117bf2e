"""Streaming ingestion of completed crawls or detail rows into the catalog."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, StructType

from racklens.catalog import cleaning
from racklens.crawl.runs import Crawls, open_crawl_ledger
from racklens.functions import materials
from racklens.schemas import CATALOG, CRAWL_RUNS, LONG, RAW_DETAILS, TEXT, extend_schema
from racklens.scratch import materialize, workspace
from racklens.shop import DEFAULT_SHOP, Shop
from racklens.sources.merge_table import MergeTable
from racklens.sources.tables import ParquetTable, open_table

RUN_HISTORY = StructType([CRAWL_RUNS["run_id"], *CATALOG])

# `row_no` is persisted so that later arrivals can be compared with the stored row.
LIVE_CATALOG = extend_schema(CATALOG, row_no=LONG)

# When shares are parsed by name, outer fabric rows take precedence over lining rows.
LIVE_CATALOG_BY_NAME = extend_schema(LIVE_CATALOG, is_outer=BooleanType())

DETAIL_QUARANTINE = extend_schema(RAW_DETAILS, reason=TEXT, batch_id=LONG)


def open_run_history(spark: SparkSession, path: str) -> ParquetTable:
    """Open the target table of `ingest_crawls`, partitioned by crawl."""
    return open_table(spark, path, RUN_HISTORY, "run_id")


def open_live_catalog(
    spark: SparkSession, path: str, shares_by_name: bool = False
) -> MergeTable:
    """Open the target table of `clean_details`, with material shares parsed by name or position."""
    if shares_by_name:
        combine = partial(cleaning.last_rows, order=["is_outer", "row_no"])
        return MergeTable(spark, path, LIVE_CATALOG_BY_NAME, combine)
    return MergeTable(spark, path, LIVE_CATALOG, cleaning.last_rows)


def open_detail_quarantine(spark: SparkSession, path: str) -> ParquetTable:
    """Open the quarantine table for rows rejected by `clean_details`, partitioned by batch."""
    return open_table(spark, path, DETAIL_QUARANTINE, "batch_id")


def ingest_crawls(
    notifications: DataFrame,
    read_start_urls: Callable[[], DataFrame],
    read_fetches: Callable[[], DataFrame],
    history: ParquetTable,
    shop: Shop = DEFAULT_SHOP,
    shares_by_name: bool = False,
    min_coverage: float = 0.0,
) -> DataStreamWriter:
    """Load the snapshot of each crawl in `notifications` into the history table exactly once.

    The stream carries notifications rather than pages, because a crawl can be joined only once all
    its pages are available. Both readers are called per batch to pick up pages stored since the job
    started. Crawls recorded as complete are skipped; all others overwrite any partial output from
    earlier attempts. Intermediate tables are cleaned up after each batch.

    A crawl whose shop coverage is below `min_coverage` is deferred until its next notification.
    Every batch with pages writes its stage counts to the history table's `_loads` directory.
    """
    crawl_ledger = open_crawl_ledger(history)

    def ingest_batch(runs: DataFrame, batch_id: int) -> None:
        with workspace(history.spark):
            pending_runs = materialize(runs.join(crawl_ledger.read(), "run_id", "anti"))
            crawls = Crawls(read_start_urls(), pending_runs, read_fetches(), shop)
            if not crawls.fetches.isEmpty():
                crawls.admitted_to(history, min_coverage).load_per_run(
                    history, shares_by_name
                )

    return notifications.writeStream.foreachBatch(ingest_batch)


def clean_details(
    details: DataFrame, catalog: MergeTable, quarantine: ParquetTable
) -> DataStreamWriter:
    """Clean and upsert detail rows, keeping the highest `row_no` regardless of arrival order."""
    return details.writeStream.foreachBatch(
        partial(upsert_details, catalog, quarantine)
    )


def upsert_details(
    catalog: MergeTable, quarantine: ParquetTable, batch: DataFrame, batch_id: int
) -> DataFrame:
    """Upsert a batch of detail rows into a live catalog and return the batch's cleaned rows."""
    rejected_df = cleaning.get_rejected_details(batch).withColumn(
        "batch_id", lit(batch_id)
    )
    quarantine.replace_partitions(rejected_df)
    if catalog.schema == LIVE_CATALOG_BY_NAME:
        cleaned_df = cleaning.select_outer_fabric_rows(batch)
        parse_shares = materials.shares_by_name
    else:
        cleaned_df = cleaning.last_rows(cleaning.get_candidate_rows(batch))
        parse_shares = materials.shares_by_position
    catalog.merge(cleaned_df.withColumns(parse_shares(col("composition"))))
    return cleaned_df
