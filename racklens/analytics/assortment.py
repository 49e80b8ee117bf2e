"""Assortment analysis of the competitor's catalog by fit, colour and style."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    sort_array,
)

from racklens.analytics.pricing import compute_median_prices
from racklens.catalog.snapshots import deduplicate_history, get_latest_snapshot
from racklens.operators.joins import salted_join
from racklens.operators.rows import top_n_per_group
from racklens.schemas import MATERIALS, SNAPSHOT
from racklens.scratch import materialize


def summarize_assortment(history: DataFrame) -> DataFrame:
    """Return exact distinct counts of articles and styles per snapshot, fit and colour."""
    return history.groupBy(SNAPSHOT, "fit", "color_name").agg(
        count_distinct("product_id").alias("n_articles"),
        count_distinct("style_id").alias("n_styles"),
    )


def recommend_launch_range(
    history: DataFrame, n_fits: int = 3, n_colors: int = 5
) -> DataFrame:
    """Return the latest snapshot's top fits and their top colours, with price and material mix."""
    latest = get_latest_snapshot(history).filter(
        "fit IS NOT NULL AND color_name IS NOT NULL"
    )
    n_articles = count_distinct("product_id").alias("n_articles")
    count_desc = desc("n_articles")
    top_fit_rows = (
        latest.groupBy("fit").agg(n_articles).orderBy(count_desc, "fit").take(n_fits)
    )
    top_fits = [row.fit for row in top_fit_rows]
    articles = deduplicate_history(latest.filter(col("fit").isin(top_fits)), *MATERIALS)
    color_stats = articles.groupBy("fit", "color_name").agg(
        n_articles, *(avg(name).alias(name) for name in MATERIALS)
    )
    fit_rank = array_position(lit(top_fits).cast("array<string>"), col("fit")).cast(
        "int"
    )
    return (
        top_n_per_group(
            color_stats, ["fit"], [count_desc, "color_name"], n_colors, "color_rank"
        )
        .join(
            compute_median_prices(articles, ["fit", "color_name"]),
            ["fit", "color_name"],
        )
        .withColumn("fit_rank", fit_rank)
        .select(
            "fit_rank",
            "color_rank",
            "fit",
            "color_name",
            "n_articles",
            "median_price",
            *MATERIALS
        )
    )


def summarize_styles(history: DataFrame) -> DataFrame:
    """Return colours, price range, and total and discounted articles per snapshot and style."""
    style_keys = [SNAPSHOT, "style_id"]
    colors = history.groupBy(*style_keys).agg(
        sort_array(collect_set("color_name")).alias("color_names")
    )
    price_stats = (
        history.groupBy(*style_keys, "product_id")
        .agg(F.min("product_price").alias("price"))
        .groupBy(*style_keys, "price")
        .agg(count("*").alias("n"), count("price").alias("n_priced"))
        .groupBy(*style_keys)
        .agg(
            F.sum("n").alias("n_articles"),
            F.min("price").alias("low_price"),
            F.max("price").alias("top_price"),
            expr("sum(n_priced) - coalesce(max_by(n, price), 0) AS n_reduced"),
        )
    )
    return price_stats.join(colors, style_keys).select(
        *style_keys, "n_articles", "color_names", "low_price", "top_price", "n_reduced"
    )


def find_frequent_color_sets(
    history: DataFrame, min_styles: int = 3, min_support: float = 0.01
) -> DataFrame:
    """Mine frequent colour sets across styles with parallel FP-growth.

    Infrequent colours are dropped before each style's palette is collected, so palette size is
    bounded by the number of frequent colours regardless of the style's row count.
    """
    style_colors = materialize(
        history.select("style_id", "color_name").dropna().distinct()
    )
    n_styles = style_colors.select("style_id").distinct().count()
    min_count = max(min_styles, math.ceil(n_styles * Fraction(str(min_support))))
    frequent_colors = (
        style_colors.groupBy("color_name").count().filter(col("count") >= min_count)
    )
    palettes = materialize(
        salted_join(style_colors, frequent_colors, ["color_name"])
        .groupBy("style_id")
        .agg(collect_list("color_name").alias("items"))
    )
    # Subtract 0.5 so that rounding cannot drop an itemset that is exactly at the threshold.
    adjusted_support = (min_count - 0.5) / max(palettes.count(), min_count)
    return (
        FPGrowth(minSupport=adjusted_support)
        .fit(palettes)
        .freqItemsets.select(
            sort_array("items").alias("color_names"),
            col("freq").alias("n_styles"),
            (col("freq") / max(n_styles, 1)).alias("support"),
        )
    )
