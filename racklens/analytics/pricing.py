"""Pricing analysis: medians, quartiles and histograms of the competitor's prices.

All aggregations treat a null fit or category as a separate group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, try_divide, when, zeroifnull

from racklens.catalog.snapshots import deduplicate_history
from racklens.operators.quantiles import exact_quantiles
from racklens.schemas import SNAPSHOT

QUARTILES = {
    "min_price": 0,
    "q1_price": 0.25,
    "median_price": 0.5,
    "q3_price": 0.75,
    "max_price": 1,
}


def compute_median_prices(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute `n_rows`, `n_priced` and the exact `median_price` (null if unpriced) per group."""
    medians = exact_quantiles(df, keys, "product_price", {"median_price": 0.5}, weight)
    return medians.withColumnRenamed("n_values", "n_priced")


def price_quartile_cube(df: DataFrame) -> DataFrame:
    """Compute exact price quartiles per snapshot by category and fit, by each alone and overall.

    Rows are pre-aggregated by price, so only the counts are replicated into the four grouping sets.
    """
    grouping_sets = """
        stack(4, 'category_fit', product_category, fit,
                 'category', product_category, NULL,
                 'fit', NULL, fit,
                 'all', NULL, NULL) AS (grouped_by, product_category, fit)"""
    price_counts = (
        df.filter("product_price IS NOT NULL")
        .groupBy(SNAPSHOT, "product_category", "fit", "product_price")
        .count()
        .selectExpr(SNAPSHOT, "product_price", "count", grouping_sets)
    )
    keys = [SNAPSHOT, "grouped_by", "product_category", "fit"]
    return (
        exact_quantiles(price_counts, keys, "product_price", QUARTILES, weight="count")
        .drop("n_rows")
        .withColumnRenamed("n_values", "n_priced")
    )


def compute_price_bands(history: DataFrame, width: int = 10) -> DataFrame:
    """Compute each price band's row count, share and cumulative share per snapshot and fit."""
    window = Window.partitionBy(SNAPSHOT, "fit")
    total = F.sum("n_rows").over(window)
    running_total = F.sum("n_rows").over(window.orderBy("band_from"))
    band_from = floor(col("product_price") / width) * width
    return (
        deduplicate_history(history.filter("product_price IS NOT NULL"))
        .groupBy(SNAPSHOT, "fit", band_from.alias("band_from"))
        .agg(count("*").alias("n_rows"))
        .withColumns(
            {"share": col("n_rows") / total, "cumulative_share": running_total / total}
        )
    )


def compute_sustainable_premium(history: DataFrame) -> DataFrame:
    """Per snapshot and fit: the median price of rows with and without sustainable materials."""
    labeled_prices = deduplicate_history(
        history.filter("product_price IS NOT NULL"), "sustainable"
    ).withColumn("kind", expr("if(sustainable != '', 'sustainable', 'other')"))
    return pivot_median_prices(labeled_prices, ["sustainable", "other"]).withColumn(
        "price_ratio", try_divide("sustainable_median", "other_median")
    )


def pivot_median_prices(
    df: DataFrame, kinds: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Pivot on `kind` to produce `n_<kind>` and `<kind>_median` columns per snapshot and fit."""

    def pivot_value(kind: str, column: str) -> Column:
        return F.max(when(col("kind") == kind, col(column)))

    return (
        compute_median_prices(df, [SNAPSHOT, "fit", "kind"], weight)
        .groupBy(SNAPSHOT, "fit")
        .agg(
            *(
                zeroifnull(pivot_value(kind, "n_rows")).alias(f"n_{kind}")
                for kind in kinds
            ),
            *(
                pivot_value(kind, "median_price").alias(f"{kind}_median")
                for kind in kinds
            ),
        )
    )
