"""Join listed articles to their colour variants, then to each variant's page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from racklens.crawl.pages import PAGE_KEY
from racklens.crawl.products import extract_color_variants, extract_product_rows
from racklens.functions.parsing import color_code, style_code
from racklens.operators.joins import salted_join
from racklens.shop import DEFAULT_SHOP, Shop

# Identifies a listed article within a crawl: the parent of the variants its swatches link to.
PARENT_KEY = ("run_id", "parent_id")


def get_listed_articles(listing_df: DataFrame) -> DataFrame:
    """Return one row per crawl and listed article, with its occurrence count and last position.

    Deduplicating first means a promoted article costs no more to expand than any other.
    """
    return (
        listing_df.filter("product_id IS NOT NULL")
        .groupBy("run_id", col("product_id").alias("parent_id"))
        .agg(
            count("*").alias("n_visits"),
            F.max(struct("start_id", "listing_pos")).alias("last_visit"),
        )
    )


def extract_page_swatches(pages_df: DataFrame, shop: Shop = DEFAULT_SHOP) -> DataFrame:
    """Extract the swatches of every article, listed or not, with its code as `parent_id`."""
    parent_id = shop.product_code(col("url")).alias("parent_id")
    return extract_color_variants(pages_df).select(
        "run_id", parent_id, "swatch_pos", "product_id", "color_name"
    )


def expand_variants(
    articles_df: DataFrame, pages_df: DataFrame, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Expand each article from `get_listed_articles` to one row per swatch on its page."""
    return articles_df.join(extract_page_swatches(pages_df, shop), list(PARENT_KEY))


def extract_variant_details(
    variants_df: DataFrame, pages_df: DataFrame, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Expand each variant from `expand_variants` to one row per description line on its page.

    In the output, `product_id` is the article number shown on that page, which may be wrong.
    """
    links_df = variants_df.withColumn("url", shop.product_url(col("product_id")))
    lines_df = salted_join(
        links_df.drop("product_id", "color_name"),
        extract_product_rows(pages_df, shop),
        PAGE_KEY,
    )
    page_product_id = col("product_id")
    return attach_color(lines_df.drop("url"), variants_df).withColumns(
        {
            "style_id": style_code(page_product_id),
            "color_id": color_code(page_product_id),
        }
    )


def attach_color(lines_df: DataFrame, variants_df: DataFrame) -> DataFrame:
    """Add `color_name` from the parent page's swatches: one row per match, null if unmatched."""
    join_keys = [*PARENT_KEY, "product_id"]
    return lines_df.join(
        variants_df.select(*join_keys, "color_name"), join_keys, "left"
    )
