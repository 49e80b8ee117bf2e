"""Price periods (SCD Type 2): one row per article and run of snapshots with the same price."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lead, lit

from racklens.catalog.snapshots import get_article_prices
from racklens.operators.bounded import semi_join
from racklens.schemas import DOUBLE, LONG, SNAPSHOT, TIME, schema
from racklens.scratch import materialize, workspace
from racklens.sources.merge_table import MergeTable, keep_latest_by_key

PERIOD_SCHEMA = schema(
    product_id=LONG,
    valid_from=TIME,
    valid_to=TIME,
    price=DOUBLE,
    n_snapshots=LONG,
    last_seen=TIME,
)
PERIOD_KEY = ["product_id", "valid_from"]

_SNAPSHOT_COUNT_SCHEMA = schema(scrapy_datetime=TIME, count=LONG)


def build_price_periods(history_df: DataFrame) -> DataFrame:
    """Build all price periods from the history. A missing price does not close a period."""
    return _merge_adjacent_periods(_to_single_snapshot_periods(history_df))


class PeriodTable:
    """Price period table at `path` that tracks the merged snapshots and their row counts."""

    def __init__(self, spark: SparkSession, path: str):
        self._periods = MergeTable(
            spark, f"{path}/periods", PERIOD_SCHEMA, keep_latest_by_key(PERIOD_KEY)
        )
        self._merged = MergeTable(
            spark,
            f"{path}/merged",
            _SNAPSHOT_COUNT_SCHEMA,
            keep_latest_by_key([SNAPSHOT]),
        )

    def read(self) -> DataFrame:
        """Read all periods except those soft-deleted (`n_snapshots = 0`) by late-arriving data."""
        return self._periods.read().filter("n_snapshots > 0")

    def build(self, history_df: DataFrame) -> None:
        """Rebuild the table from the full history."""
        self._merged.replace_all(_count_snapshot_rows(history_df).limit(0))
        self._periods.replace_all(build_price_periods(history_df))
        self._merged.replace_all(_count_snapshot_rows(history_df))

    def update(self, history_df: DataFrame) -> None:
        """Merge the snapshots that are new or have gained rows since they were last merged.

        `history_df` must be the full history. Prices newer than an article's latest one close,
        extend or open periods without rewriting closed ones. An article is rebuilt from its
        history only if it has a late-arriving price or its previous update was interrupted before
        being recorded, which makes this safe to retry.
        """
        with workspace(history_df.sparkSession):
            pending_df = materialize(
                _count_snapshot_rows(history_df).subtract(self._merged.read())
            )
            if pending_df.isEmpty():
                return
            incoming_df = materialize(
                _to_single_snapshot_periods(semi_join(history_df, pending_df, SNAPSHOT))
            )
            existing_df = materialize(semi_join(self.read(), incoming_df, "product_id"))
            open_df = existing_df.filter("valid_to IS NULL").drop("valid_to")
            last_seen_df = open_df.selectExpr("product_id", "last_seen AS known_until")
            late_df = materialize(
                incoming_df.join(last_seen_df, "product_id").filter(
                    "valid_from <= known_until"
                )
            )
            on_time_df = open_df.unionByName(incoming_df).join(
                late_df, "product_id", "anti"
            )
            rebuilt_df = build_price_periods(
                semi_join(history_df, late_df, "product_id")
            )
            obsolete_df = semi_join(existing_df, late_df, "product_id").join(
                rebuilt_df, PERIOD_KEY, "anti"
            )
            changes_df = rebuilt_df.unionByName(
                obsolete_df.withColumn("n_snapshots", lit(0))
            )
            self._periods.merge(
                changes_df.unionByName(_merge_adjacent_periods(on_time_df))
            )
            self._merged.merge(pending_df)


def _count_snapshot_rows(history_df: DataFrame) -> DataFrame:
    return history_df.groupBy(SNAPSHOT).count()


def _to_single_snapshot_periods(history_df: DataFrame) -> DataFrame:
    """Convert each article's price in each snapshot to a single-snapshot period."""
    return get_article_prices(
        history_df.filter("product_price IS NOT NULL")
    ).selectExpr(
        "product_id",
        f"{SNAPSHOT} AS valid_from",
        "price",
        "1L AS n_snapshots",
        f"{SNAPSHOT} AS last_seen",
    )


def _merge_adjacent_periods(periods_df: DataFrame) -> DataFrame:
    """Merge adjacent periods with the same price and set `valid_to` to the next period's start."""
    window = Window.partitionBy("product_id").orderBy("valid_from")
    return (
        periods_df.withColumn("changed", col("price") != lag("price").over(window))
        .withColumn("period", count_if("changed").over(window))
        .groupBy("product_id", "period", "price")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("n_snapshots").alias("n_snapshots"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("valid_to", lead("valid_from").over(window))
        .select(*PERIOD_SCHEMA.names)
    )
