"""Data quality checks: table profiles, catalog invariants and likely price parsing errors."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    least,
    lit,
    when,
    zeroifnull,
)

from racklens.analytics.pricing import compute_median_prices
from racklens.catalog.snapshots import deduplicate_history
from racklens.functions.materials import is_complete_blend
from racklens.functions.parsing import COLOR_DIGITS, parse_id, parse_listing_price
from racklens.operators.joins import salted_join
from racklens.schemas import MATERIALS, SNAPSHOT


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows, columns, distinct rows and empty rows (all null except `row_no`)."""

    def profile_table(name: str, table: DataFrame) -> DataFrame:
        is_empty = reduce(and_, map(isnull, table.drop("row_no").columns))
        return (
            table.groupBy(*table.columns)
            .agg(count("*").alias("_copies"))
            .select(
                lit(name).alias("table_name"),
                zeroifnull(F.sum("_copies")).alias("n_rows"),
                lit(len(table.columns)).alias("n_columns"),
                count("*").alias("n_distinct_rows"),
                zeroifnull(F.sum(when(is_empty, col("_copies")))).alias("n_empty_rows"),
            )
        )

    return reduce(
        DataFrame.union, (profile_table(name, table) for name, table in tables.items())
    )


def count_distinct_products(details: DataFrame) -> DataFrame:
    """Count rows and distinct product ids per raw crawl timestamp, treating null as one id."""
    return (
        details.groupBy(SNAPSHOT, "product_id")
        .count()
        .groupBy(SNAPSHOT)
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_products"))
    )


def check_snapshot_quality(history: DataFrame) -> DataFrame:
    """Count articles with multiple rows and violations of each invariant per snapshot."""
    expected_id = f"try_add(try_multiply(style_id, {10**COLOR_DIGITS}), color_id)"
    violations = {
        "n_bad_ids": expr(f"product_id IS DISTINCT FROM {expected_id}"),
        "n_bad_prices": expr("(product_price > 0) IS NOT TRUE"),
        "n_missing_text": expr(
            "('' NOT IN (product_name, color_name, fit)) IS NOT TRUE"
        ),
        "n_bad_shares": ~is_complete_blend(),
    }
    return (
        deduplicate_history(history, *MATERIALS)
        .groupBy(SNAPSHOT, "product_id")
        .agg(
            count("*").alias("n"),
            *(count_if(cond).alias(name) for name, cond in violations.items()),
        )
        .groupBy(SNAPSHOT)
        .agg(
            F.sum("n").alias("n_rows"),
            expr("count_if(n > 1) AS n_repeated_articles"),
            *(F.sum(name).alias(name) for name in violations),
        )
    )


def find_price_outliers(
    history: DataFrame, factor: float = 4, min_observations: int = 5
) -> DataFrame:
    """Find prices more than `factor` times above or below their style's all-time median."""
    observations = (
        history.filter("style_id IS NOT NULL AND product_price IS NOT NULL")
        .select("style_id", "product_id", SNAPSHOT, "product_price")
        .distinct()
    )
    medians = (
        compute_median_prices(observations, ["style_id"])
        .filter(col("n_priced") >= min_observations)
        .selectExpr("style_id", "median_price AS style_median")
    )
    price = col("product_price")
    median = col("style_median")
    direction = when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return (
        salted_join(observations, medians, ["style_id"])
        .withColumn("direction", direction)
        .filter("direction IS NOT NULL")
    )


def find_listing_price_mismatches(
    listings: DataFrame, history: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Find listing prices that match none of the article's detail page prices in the same crawl.

    An article's distinct listing and page prices are sorted together, and each listing price is
    compared with the nearest page price on either side. This avoids a many-to-many join between
    listing rows and page rows.
    """
    article_keys = [SNAPSHOT, "product_id"]
    listing_prices = (
        listings.select(
            SNAPSHOT,
            "start_id",
            "listing_pos",
            parse_id(col("product_id")).alias("product_id"),
            parse_listing_price(col("product_price")).alias("listing_price"),
        )
        .dropna()
        .distinct()
    )
    page_prices = history.filter("product_price IS NOT NULL").selectExpr(
        *article_keys, "product_price AS listing_price", "product_price"
    )
    all_prices = (
        listing_prices.unionByName(page_prices, allowMissingColumns=True)
        .groupBy(*article_keys, "listing_price")
        .agg(F.min("product_price").alias("on_page"))
    )
    window = Window.partitionBy(*article_keys)
    price = col("listing_price")
    nearest_below = F.max("on_page").over(window.orderBy(price))
    nearest_above = F.min("on_page").over(window.orderBy(price.desc()))
    mismatches = all_prices.select(
        *article_keys,
        "listing_price",
        F.min("on_page").over(window).alias("page_price"),
        least(price - nearest_below, nearest_above - price).alias("distance"),
    ).filter(col("distance") > tolerance)
    return salted_join(
        listing_prices, mismatches, [*article_keys, "listing_price"]
    ).select(*listing_prices.columns, "page_price")
