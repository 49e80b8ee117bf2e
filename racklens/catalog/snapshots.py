"""Views of the catalog history shared across reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, lead, lit, row_number, when

from racklens.operators.bounded import broadcast_if_small
from racklens.operators.rows import keep_first
from racklens.schemas import CATALOG_KEY, DEDUP_ORDER, SNAPSHOT, TIME
from racklens.scratch import materialize


def deduplicate_history(history_df: DataFrame, *columns: str) -> DataFrame:
    """Select the catalog key and `columns`, dropping duplicates left by repeated loads.

    Rows with the same `CATALOG_KEY` are duplicates, so the other columns can be pruned.
    """
    return history_df.select(*CATALOG_KEY, *columns).distinct()


def get_current_rows(history_df: DataFrame) -> DataFrame:
    """Return the latest row for each article, breaking ties by `DEDUP_ORDER`."""
    order = [desc(SNAPSHOT), *map(asc_nulls_last, DEDUP_ORDER)]
    return keep_first(history_df, ["product_id"], order)


def get_article_prices(history_df: DataFrame, above_zero: bool = False) -> DataFrame:
    """Return each article's minimum `price` per snapshot it appears in, or null if unpriced.

    Use this as the input to per-article windows, as it has at most one row per article and crawl.
    """
    price = col("product_price")
    min_price = F.min(when(price > 0, price) if above_zero else price)
    return history_df.groupBy("product_id", SNAPSHOT).agg(min_price.alias("price"))


def article_window() -> WindowSpec:
    """Return a window partitioned by article and ordered by snapshot time."""
    return Window.partitionBy("product_id").orderBy(SNAPSHOT)


def snapshot_window() -> WindowSpec:
    """Return an unpartitioned window ordered by snapshot time.

    It runs in a single task, so only use it on data with one row per crawl.
    """
    return Window.orderBy(SNAPSHOT)


def get_latest_snapshot_times(history_df: DataFrame, n: int) -> list[str]:
    """Return the latest `n` snapshot times, newest first, as strings to avoid time zone shifts."""
    latest_df = history_df.select(SNAPSHOT).distinct().orderBy(desc(SNAPSHOT)).limit(n)
    return [
        timestamp
        for (timestamp,) in latest_df.select(col(SNAPSHOT).cast("string")).collect()
    ]


def in_snapshots(timestamps: Sequence[str]) -> Column:
    """Build a predicate on the given snapshot timestamps that Spark pushes down to the scan."""
    return col(SNAPSHOT).isin([lit(timestamp).cast(TIME) for timestamp in timestamps])


def get_latest_snapshot(history_df: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshot."""
    return history_df.filter(in_snapshots(get_latest_snapshot_times(history_df, 1)))


def build_snapshot_calendar(history_df: DataFrame) -> DataFrame:
    """Build a per-snapshot lookup table of `snapshot_no` and `is_newest`, broadcast if small."""
    calendar_df = (
        history_df.select(SNAPSHOT)
        .distinct()
        .withColumns(
            {
                "snapshot_no": row_number().over(snapshot_window()),
                "is_newest": lead(SNAPSHOT).over(snapshot_window()).isNull(),
            }
        )
    )
    return broadcast_if_small(materialize(calendar_df))
