"""Price dashboards over a stream of catalog rows.

Neither job uses a watermark, because entire snapshots can arrive weeks late and must still count.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, desc_nulls_last, expr, lit, row_number
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from racklens.analytics.pricing import compute_median_prices
from racklens.catalog.snapshots import get_article_prices
from racklens.operators.bounded import semi_join
from racklens.operators.rows import keep_first
from racklens.schemas import (
    BOOLEAN,
    CATALOG,
    CATALOG_KEY,
    DOUBLE,
    LONG,
    SNAPSHOT,
    TEXT,
    TIME,
    extend_schema,
    schema,
)
from racklens.scratch import materialize, workspace
from racklens.sources.merge_table import MergeTable, keep_latest_by_key
from racklens.sources.tables import open_table

SEEN_ROWS = StructType([CATALOG[name] for name in CATALOG_KEY])

MEDIAN_PRICE_KEY = [SNAPSHOT, "fit"]

MEDIAN_PRICES = schema(scrapy_datetime=TIME, fit=TEXT, n_rows=LONG, median_price=DOUBLE)

PRICE_STATE = schema(
    product_id=LONG,
    latest_datetime=TIME,
    latest_price=DOUBLE,
    previous_datetime=TIME,
    previous_price=DOUBLE,
    earlier_low=DOUBLE,
    is_new_low=BOOLEAN,
)

PRICE_STATE_CHANGES = extend_schema(PRICE_STATE, batch_id=LONG)


class MedianPriceTracker:
    """Maintains the exact median price per snapshot and fit in the `medians` table under `path`.

    Deduplicated rows are kept in a table partitioned by snapshot rather than in the state store, so
    the cost of a batch depends only on the affected snapshots, not on the length of the history.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.medians = MergeTable(
            spark,
            f"{path}/medians",
            MEDIAN_PRICES,
            keep_latest_by_key(MEDIAN_PRICE_KEY),
        )
        self._seen = open_table(spark, f"{path}/seen", SEEN_ROWS, SNAPSHOT)

    def follow(self, catalog: DataFrame) -> DataStreamWriter:
        """Return a writer that deduplicates rows and recomputes medians for affected snapshots."""
        return catalog.select(*CATALOG_KEY).writeStream.foreachBatch(self._refresh)

    def _refresh(self, batch: DataFrame, batch_id: int) -> None:
        with workspace(batch.sparkSession):
            distinct_df = materialize(batch.distinct())
            self._seen.append_new(distinct_df, CATALOG_KEY)
            self.medians.merge(
                compute_median_prices(
                    semi_join(self._seen.read(), distinct_df, SNAPSHOT),
                    MEDIAN_PRICE_KEY,
                )
            )


class PriceChangeTracker:
    """Compares each product's latest and earlier prices in the `articles` table under `path`.

    Products updated by a batch are also written to that batch's partition of `changes`. The state
    of each product is a single fixed-size row, regardless of the length of its history.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.articles = MergeTable(
            spark, f"{path}/articles", PRICE_STATE, _get_latest_states
        )
        self.changes = open_table(
            spark, f"{path}/changes", PRICE_STATE_CHANGES, "batch_id"
        )

    def follow(self, catalog: DataFrame) -> DataStreamWriter:
        """Return a writer that merges positive prices into the per-product state."""
        prices = catalog.filter("product_price > 0").select(
            "product_id", SNAPSHOT, "product_price"
        )
        return prices.writeStream.foreachBatch(self._update)

    def _update(self, prices: DataFrame, batch_id: int) -> None:
        previous_states = semi_join(self.articles.read(), prices, "product_id")
        updated_states = _aggregate_price_states(
            _states_to_prices(previous_states).unionByName(prices)
        )
        # A replayed batch produces no state changes, so its existing partition is left intact.
        self.changes.replace_partitions(
            updated_states.subtract(previous_states).withColumn(
                "batch_id", lit(batch_id)
            )
        )
        self.articles.merge(self.changes.read().filter(col("batch_id") == batch_id))


def _get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state per product. A newer state has later timestamps or lower prices."""
    order = [desc("latest_datetime"), "latest_price", desc("previous_datetime")]
    return keep_first(states, ["product_id"], [*order, "previous_price", "earlier_low"])


def _states_to_prices(states: DataFrame) -> DataFrame:
    """Unpivot states into price rows. `earlier_low` gets a null timestamp and sorts as oldest."""
    return states.selectExpr(
        "product_id",
        f"""stack(3, latest_datetime, latest_price,
                     previous_datetime, previous_price,
                     NULL, earlier_low) AS ({SNAPSHOT}, product_price)""",
    ).filter("product_price IS NOT NULL")


def _aggregate_price_states(prices: DataFrame) -> DataFrame:
    recency_window = Window.partitionBy("product_id").orderBy(desc_nulls_last(SNAPSHOT))
    return (
        get_article_prices(prices)
        .withColumn("age", row_number().over(recency_window))
        .groupBy("product_id")
        .agg(
            expr(f"max({SNAPSHOT}) AS latest_datetime"),
            expr("min(price) FILTER (WHERE age = 1) AS latest_price"),
            expr(f"max({SNAPSHOT}) FILTER (WHERE age = 2) AS previous_datetime"),
            expr("min(price) FILTER (WHERE age = 2) AS previous_price"),
            expr("min(price) FILTER (WHERE age > 1) AS earlier_low"),
        )
        .selectExpr("*", "(latest_price < earlier_low) IS TRUE AS is_new_low")
    )
