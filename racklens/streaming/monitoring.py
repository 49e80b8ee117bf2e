"""Streaming jobs that monitor a running crawl from its request log.

Neither job uses a watermark, because requests can arrive over a week late and must still count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    expr,
    isnull,
    posexplode,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from racklens.crawl.pages import is_usable
from racklens.crawl.products import SWATCH_ELEMENTS, swatches_column
from racklens.operators.bounded import semi_join
from racklens.operators.elements import select_elements
from racklens.schemas import LONG, TEXT, TIME, schema
from racklens.scratch import materialize, workspace
from racklens.shop import DEFAULT_SHOP, Shop
from racklens.sources.merge_table import MergeTable, keep_latest_by_key
from racklens.sources.tables import open_table

THROTTLED = 429

FETCH_HEALTH = schema(
    run_id=LONG,
    window_start=TIME,
    n_fetches=LONG,
    n_usable=LONG,
    n_throttled=LONG,
    n_timeouts=LONG,
    n_other_failures=LONG,
)

OUTCOMES = ("usable", "throttled", "timeouts", "other_failures")
WINDOW_KEY = ["run_id", "window_start"]

SEEN_REQUESTS = schema(fetch_id=LONG, run_id=LONG, fetched_at=TIME, outcome=TEXT)

FRONTIER = schema(
    run_id=LONG, product_id=TEXT, discovered_at=TIME, first_fetched_at=TIME
)


class FetchHealthMonitor:
    """Counts requests by crawl, time `window` and outcome in the `windows` table under `path`.

    Processed requests are kept in a table partitioned by crawl rather than in the state store, so
    a batch reads only the affected crawls. Response bodies are never stored.
    """

    def __init__(self, spark: SparkSession, path: str, window: str = "15 minutes"):
        self.windows = MergeTable(
            spark, f"{path}/windows", FETCH_HEALTH, keep_latest_by_key(WINDOW_KEY)
        )
        self._seen = open_table(spark, f"{path}/seen", SEEN_REQUESTS, "run_id")
        self._window = window

    def follow(self, fetches: DataFrame) -> DataStreamWriter:
        """Return a writer that deduplicates requests and recomputes counts for affected crawls."""
        outcome = (
            when(is_usable(), "usable")
            .when(col("http_status") == THROTTLED, "throttled")
            .when(isnull("http_status"), "timeouts")
            .otherwise("other_failures")
        )
        requests = fetches.withColumn("outcome", outcome).select(*SEEN_REQUESTS.names)
        return requests.writeStream.foreachBatch(self._refresh)

    def _refresh(self, batch: DataFrame, batch_id: int) -> None:
        with workspace(batch.sparkSession):
            requests = materialize(batch.distinct())
            self._seen.append_new(requests, ["fetch_id"])
            counts = (
                semi_join(self._seen.read(), requests, "run_id")
                .groupBy("run_id", F.window("fetched_at", self._window))
                .agg(
                    count("*").alias("n_fetches"),
                    *(
                        expr(f"count_if(outcome = '{name}') AS n_{name}")
                        for name in OUTCOMES
                    ),
                )
            )
            self.windows.merge(counts.withColumn("window_start", col("window.start")))


def open_frontier(spark: SparkSession, path: str) -> MergeTable:
    """Open the target table of `track_crawl_frontier`."""
    return MergeTable(spark, path, FRONTIER, _aggregate_earliest_events)


def track_crawl_frontier(
    fetches: DataFrame, frontier: MergeTable, shop: Shop = DEFAULT_SHOP
) -> DataStreamWriter:
    """Track when each product was first seen on a swatch and when its page was first fetched.

    Both are minimum event times per product, so arrival order does not matter. A page that arrives
    before any swatch links to it is stored with a null `discovered_at` until one does.
    """
    usable_fetches = fetches.filter(is_usable()).select(
        "run_id", "url", "fetched_at", "html"
    )
    page_and_swatch_ids = concat(
        array(shop.product_code(col("url"))), swatches_column()["product_id"]
    )
    events = (
        select_elements(usable_fetches, shop.selectors(*SWATCH_ELEMENTS))
        .select("*", posexplode(page_and_swatch_ids).alias("place", "product_id"))
        .filter("product_id IS NOT NULL")
        .selectExpr(
            "run_id",
            "product_id",
            "if(place > 0, fetched_at, NULL) AS discovered_at",
            "if(place = 0, fetched_at, NULL) AS first_fetched_at",
        )
    )
    return events.writeStream.foreachBatch(lambda batch, _: frontier.merge(batch))


def get_discovered_variants(frontier: MergeTable) -> DataFrame:
    """Return products discovered via swatches; `first_fetched_at` is null if not yet fetched."""
    return frontier.read().filter("discovered_at IS NOT NULL")


def _aggregate_earliest_events(events: DataFrame) -> DataFrame:
    time_columns = ("discovered_at", "first_fetched_at")
    return events.groupBy("run_id", "product_id").agg(
        *(F.min(name).alias(name) for name in time_columns)
    )
