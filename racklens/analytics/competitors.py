"""Cross-competitor analysis: combined listings, market prices and product name matching."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from racklens.analytics.pricing import pivot_median_prices
from racklens.catalog.snapshots import deduplicate_history
from racklens.functions.parsing import parse_leading_price
from racklens.functions.text import normalize_fit, word_set
from racklens.operators.joins import salted_join
from racklens.operators.similarity import approx_similarity_join
from racklens.schemas import SNAPSHOT
from racklens.scratch import materialize


def union_shops(main: DataFrame, rival: DataFrame) -> DataFrame:
    """Union both shops' rows by column name, filling missing columns with null."""
    return main.selectExpr("'main' AS shop", "*").unionByName(
        rival.selectExpr("'rival' AS shop", "*"), allowMissingColumns=True
    )


def competitor_median_prices(
    history: DataFrame, rival_listings: DataFrame
) -> DataFrame:
    """Compute each shop's median price and the pooled market median per snapshot and fit."""
    rival_prices = rival_listings.distinct().select(
        SNAPSHOT,
        normalize_fit(col("fit")).alias("fit"),
        parse_leading_price(col("product_price")).alias("product_price"),
    )
    combined_prices = (
        union_shops(
            deduplicate_history(history).select(*rival_prices.columns), rival_prices
        )
        .filter("product_price IS NOT NULL")
        .selectExpr("*", "explode(array(shop, 'market')) AS kind")
    )
    return pivot_median_prices(combined_prices, ["main", "rival", "market"]).drop(
        "n_market"
    )


def match_names(main: DataFrame, rival: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Match product names across shops on a word Jaccard similarity of at least `threshold`."""
    main_names, rival_names = (
        materialize(
            shop.select("product_name")
            .dropna()
            .distinct()
            .withColumn("words", word_set(col("product_name")))
        )
        for shop in (main, rival)
    )
    pairs = materialize(approx_similarity_join(main_names, rival_names, threshold))
    pairs = salted_join(
        pairs, main_names.toDF("main_name", "left_words"), ["left_words"]
    )
    pairs = salted_join(
        pairs, rival_names.toDF("rival_name", "right_words"), ["right_words"]
    )
    return pairs.select("main_name", "rival_name", "similarity")
