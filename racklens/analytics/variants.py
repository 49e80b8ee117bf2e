"""Colour swatch analysis: conflicting colour names, unlisted variants and variant families."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    sort_array,
)

from racklens.functions.parsing import style_code
from racklens.functions.text import normalize_color
from racklens.operators.graphs import connected_components
from racklens.operators.joins import salted_join
from racklens.schemas import SNAPSHOT


def find_swatch_color_conflicts(swatches: DataFrame) -> DataFrame:
    """Find articles with multiple colour names in one crawl, and the name used by most pages."""
    return (
        swatches.filter("product_id IS NOT NULL AND color_name IS NOT NULL")
        .groupBy(
            SNAPSHOT, "product_id", normalize_color(col("color_name")).alias("color")
        )
        .agg(count_distinct("parent_id").alias("n_parents"))
        .groupBy(SNAPSHOT, "product_id")
        .agg(
            sort_array(collect_list("color")).alias("color_names"),
            expr("min_by(color, struct(-n_parents, color)) AS usual_color"),
            F.max("n_parents").alias("n_usual"),
        )
        .filter("size(color_names) > 1")
    )


def find_unlisted_variants(swatches: DataFrame, listings: DataFrame) -> DataFrame:
    """Find articles referenced by swatches but missing from the same crawl's listings."""
    article_keys = [SNAPSHOT, "product_id"]
    return (
        swatches.filter("product_id IS NOT NULL")
        .select(*article_keys, "parent_id")
        .distinct()
        .groupBy(*article_keys)
        .agg(count("*").alias("n_parents"), F.min("parent_id").alias("first_parent_id"))
        .join(listings.select(*article_keys).distinct(), article_keys, "left_anti")
    )


def find_variant_families(swatches: DataFrame) -> DataFrame:
    """Assign each article to a family: its connected component in the undirected swatch graph."""
    edges = swatches.selectExpr(
        "parent_id AS a", "coalesce(product_id, parent_id) AS b"
    )
    components = connected_components(edges)
    families = (
        components.groupBy("component", style_code(col("node")))
        .agg(F.min("node").alias("lowest_code"), count("*").alias("n_articles"))
        .groupBy("component")
        .agg(
            F.min("lowest_code").alias("family_id"),
            F.sum("n_articles").alias("n_articles"),
            count("*").alias("n_styles"),
        )
    )
    return salted_join(components, families, ["component"]).selectExpr(
        "node AS product_id", "family_id", "n_articles", "n_styles"
    )
