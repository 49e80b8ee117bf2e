"""Jobs that read the stored pages of all crawls, including unfinished ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from racklens.crawl import audits, listing, pages, products
from racklens.functions.markup import TEXT
from racklens.shop import DEFAULT_SHOP, Shop
from racklens.sources.inputs import read_fetches, read_table


def _read_parsed_pages(
    spark: SparkSession, data_dir: str, shop: Shop, elements: Sequence[str]
) -> DataFrame:
    return pages.checkpoint_parsed_pages(
        read_fetches(spark, data_dir), shop.selectors(*elements)
    )


def resolve_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve retries, errors and refetches to one usable fetch per crawl and URL."""
    return pages.resolve_pages(read_table(spark, data_dir, "crawl_pages"))


def select_elements(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Extract the navigation links, headline and description blocks from every page."""
    selectors = shop.selectors("links", "headline", "blocks")
    fields = {"text": TEXT, "href": "href"}
    return pages.extract_element_rows(read_fetches(spark, data_dir), selectors, fields)


def listing_total(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Return each listing page's reported item count and the URL that shows all items."""
    return listing.extract_listing_totals(
        _read_parsed_pages(spark, data_dir, shop, listing.TOTAL_ELEMENTS), shop
    )


def listing_products(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Extract product tiles from all listing pages, even those not reached from a start URL."""
    return listing.extract_listing_products(
        _read_parsed_pages(spark, data_dir, shop, listing.TILE_ELEMENTS)
    )


def listing_links(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Extract the link target of every product image."""
    return listing.extract_listing_links(
        _read_parsed_pages(spark, data_dir, shop, listing.LINK_ELEMENTS)
    )


def color_variants(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Extract the target article and colour of each swatch on every page."""
    return products.extract_color_variants(
        _read_parsed_pages(spark, data_dir, shop, products.SWATCH_ELEMENTS)
    )


def product_headers(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Extract the name and price text from every product page."""
    return products.extract_product_headers(
        _read_parsed_pages(spark, data_dir, shop, products.HEADER_ELEMENTS)
    )


def description_attributes(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Extract the description labels and their values from every page."""
    parsed = _read_parsed_pages(spark, data_dir, shop, products.DESCRIPTION_ELEMENTS)
    return products.description_attributes(parsed)


def description_rows(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Map each page's description to the catalog's fixed columns, one row per line."""
    parsed = _read_parsed_pages(spark, data_dir, shop, products.DESCRIPTION_ELEMENTS)
    return products.extract_description_rows(parsed, shop)


def attribute_usage(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Profile the description labels in use to detect when the shop adds a new one."""
    parsed = _read_parsed_pages(spark, data_dir, shop, products.DESCRIPTION_ELEMENTS)
    return audits.profile_attributes(parsed, shop)


def page_defects(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """List the product pages that are missing required catalog data, along with their defects."""
    is_product_page = col("url").contains(shop.product_path)
    fetches = read_fetches(spark, data_dir).filter(is_product_page)
    selectors = shop.selectors(*products.PRODUCT_ELEMENTS)
    return audits.find_page_defects(
        pages.checkpoint_parsed_pages(fetches, selectors), shop
    )
