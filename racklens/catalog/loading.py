"""Backfill, summary statistics and compaction for the append-only catalog table."""

import logging
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from racklens.functions.parsing import parse_timestamp
from racklens.schemas import SNAPSHOT, TEXT
from racklens.sources.tables import ParquetTable

log = logging.getLogger(__name__)

CleanFunction = Callable[[DataFrame], DataFrame]


def backfill(
    source_df: DataFrame, table: ParquetTable, clean: CleanFunction | None = None
) -> list[str]:
    """Load missing or partially loaded snapshots and return their timestamps."""
    return [
        timestamp
        for step, timestamp in iter_backfill_steps(source_df, table, clean)
        if step == "completed"
    ]


def iter_backfill_steps(
    source_df: DataFrame, table: ParquetTable, clean: CleanFunction | None = None
) -> Iterator[tuple[str, str]]:
    """Run a backfill step by step, oldest snapshot first. Safe to interrupt at any point.

    `source_df` holds catalog rows, or raw rows that `clean` converts to catalog rows. Finding the
    pending snapshots reads only the timestamp column. Each snapshot is then selected by predicate
    pushdown, cleaned and written once.

    Yields `("written", timestamp)` and then `("completed", timestamp)` for each snapshot. A
    snapshot that a backfill started but did not record as complete is fully overwritten.
    Snapshots loaded by other means are left unchanged.
    """
    started_ledger = table.ledger("started")
    completed_ledger = table.ledger("completed")
    stored_df = table.read().select(SNAPSHOT).distinct()
    loaded_df = completed_ledger.read().union(
        stored_df.join(started_ledger.read(), SNAPSHOT, "anti")
    )
    timestamps_df = source_df.select(SNAPSHOT).distinct()
    snapshot_type = source_df.schema[SNAPSHOT].dataType
    if snapshot_type == TEXT:
        timestamps_df = timestamps_df.withColumn(
            SNAPSHOT, parse_timestamp(col(SNAPSHOT))
        )
    pending_df = (
        timestamps_df.dropna()
        .join(loaded_df, SNAPSHOT, "anti")
        .select(col(SNAPSHOT).cast("string"))
    )
    for (timestamp,) in sorted(pending_df.collect()):
        snapshot_df = source_df.filter(
            col(SNAPSHOT) == lit(timestamp).cast(snapshot_type)
        )
        started_ledger.record(timestamp)
        table.replace_partitions(clean(snapshot_df) if clean else snapshot_df)
        yield "written", timestamp
        completed_ledger.record(timestamp)
        log.info("snapshot %s is complete in %s", timestamp, table.path)
        yield "completed", timestamp


def summarize_table(catalog_df: DataFrame) -> DataFrame:
    """Count rows, distinct rows, articles and priced rows, and sum the prices, per snapshot."""
    return (
        catalog_df.groupBy(*catalog_df.columns)
        .agg(count("*").alias("n_copies"))
        .groupBy(SNAPSHOT)
        .agg(
            F.sum("n_copies").alias("n_rows"),
            count("*").alias("n_distinct_rows"),
            count_distinct("product_id").alias("n_articles"),
            expr("sum(if(product_price IS NULL, 0, n_copies)) AS n_priced"),
            expr("sum(product_price * n_copies) AS price_sum"),
        )
    )


def compact_history(history_df: DataFrame, target: ParquetTable) -> DataFrame:
    """Write the history without exact duplicates to an empty table; return per-snapshot counts."""
    if target.read().inputFiles():
        raise ValueError(f"{target.path} already holds rows; compact into a new table")
    target.append(history_df.distinct())
    before_df = history_df.groupBy(SNAPSHOT).agg(count("*").alias("rows_before"))
    after_df = (
        target.read()
        .groupBy(SNAPSHOT)
        .agg(
            count("*").alias("rows_after"),
            count_distinct("product_id").alias("n_articles"),
        )
    )
    return before_df.join(after_df, SNAPSHOT, "left").selectExpr(
        SNAPSHOT,
        "rows_before",
        "rows_after",
        "rows_before - rows_after AS rows_removed",
        "n_articles",
    )
