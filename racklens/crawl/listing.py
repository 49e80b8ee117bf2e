"""Resolve start URLs to listing pages and extract the listed articles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, posexplode

from racklens.crawl.pages import PAGE_KEY
from racklens.operators.rows import zip_lists
from racklens.shop import DEFAULT_SHOP, Shop

# Parsed page elements required by each of the steps below.
TOTAL_ELEMENTS = ("item_count",)
TILE_ELEMENTS = ("product_list", "tiles", "tile_names", "tile_prices")
LINK_ELEMENTS = ("image_links",)
LISTING_ELEMENTS = (*TOTAL_ELEMENTS, *TILE_ELEMENTS)

TILE_COLUMNS = ("product_id", "product_category", "product_name", "product_price")


def _declared_total() -> Column:
    return get("item_count.total", 0)


def extract_listing_totals(pages_df: DataFrame, shop: Shop = DEFAULT_SHOP) -> DataFrame:
    """Return the item count (a string) and full listing URL of each page that declares a count."""
    return (
        pages_df.select(*PAGE_KEY, _declared_total().alias("declared_total"))
        .filter("declared_total IS NOT NULL")
        .withColumn("listing_url", shop.listing_url(col("url"), col("declared_total")))
    )


def extract_listing_products(pages_df: DataFrame) -> DataFrame:
    """Extract the raw tile values from each page's first product list.

    Codes, names and prices are zipped by position, so a tile without a regular price shifts the
    subsequent prices up. `racklens.crawl.audits.audit_listings` detects such listings.
    """
    sources = (
        "tiles.product_id",
        "tiles.product_category",
        "tile_names.text",
        "tile_prices.text",
    )
    return zip_lists(
        pages_df, PAGE_KEY, dict(zip(TILE_COLUMNS, map(col, sources))), "listing_pos"
    )


def extract_listing_links(pages_df: DataFrame) -> DataFrame:
    """Extract the raw `href` of each image container, or null if it has no link."""
    return pages_df.select(
        *PAGE_KEY, posexplode("image_links.href").alias("link_pos", "href")
    )


def collect_listing(
    start_urls_df: DataFrame, pages_df: DataFrame, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Return the full listing's tiles per crawl and start URL. Missing pages produce no rows."""
    tiles_df = extract_listing_products(pages_df).withColumnRenamed(
        "url", "listing_url"
    )
    start_page_tiles_df = extract_listing_totals(pages_df, shop).join(
        tiles_df, ["run_id", "listing_url"]
    )
    return start_urls_df.join(start_page_tiles_df, "url").select(
        "run_id", "start_id", "listing_pos", *TILE_COLUMNS
    )
