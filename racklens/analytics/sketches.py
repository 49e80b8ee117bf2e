"""Approximate aggregates using mergeable sketches, for histories too large for exact queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from racklens.schemas import BINARY, SNAPSHOT, TEXT, TIME, schema
from racklens.sources.tables import ParquetTable, open_table

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# 2 ** 14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

ARTICLE_SKETCH_SCHEMA = schema(fit=TEXT, sketch=BINARY, scrapy_datetime=TIME)


def approx_price_quantiles(
    history: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Compute approximate price quantiles per snapshot, fit and `pct` in a single pass."""
    prices = percentile_approx(
        "product_price", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    price_by_percentile = map_from_arrays(lit(list(percentiles)), "prices")
    return (
        history.filter("product_price IS NOT NULL")
        .groupBy(SNAPSHOT, "fit")
        .agg(count("*").alias("n_priced"), prices.alias("prices"))
        .select("*", explode(price_by_percentile).alias("pct", "price"))
        .select(SNAPSHOT, "fit", "pct", "n_priced", "price")
    )


def open_article_sketches(spark: SparkSession, path: str) -> ParquetTable:
    """Open or create the sketch table at `path`, partitioned by snapshot."""
    return open_table(spark, path, ARTICLE_SKETCH_SCHEMA, SNAPSHOT)


def build_article_sketches(history: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of product ids per snapshot and fit."""
    return history.groupBy(SNAPSHOT, "fit").agg(
        hll_sketch_agg("product_id", SKETCH_BITS).alias("sketch")
    )


def estimate_distinct_articles(sketches: DataFrame) -> DataFrame:
    """Estimate each fit's per-snapshot and cumulative distinct article counts from sketches."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("fit").orderBy(SNAPSHOT)
    )
    return sketches.select(
        SNAPSHOT,
        "fit",
        hll_sketch_estimate("sketch").alias("n_articles"),
        hll_sketch_estimate(cumulative_sketch).alias("n_articles_so_far"),
    )
