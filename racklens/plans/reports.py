"""Pricing, assortment and material sourcing reports."""

from pyspark.sql import DataFrame, SparkSession

from racklens.analytics import assortment as ranges
from racklens.analytics import comparables, competitors, materials, pricing, sketches
from racklens.catalog import categories, rival
from racklens.catalog.snapshots import deduplicate_history
from racklens.crawl.fabrics import attach_fabrics
from racklens.schemas import SNAPSHOT
from racklens.scratch import output_folder
from racklens.shop import RIVAL_SHOP, Shop
from racklens.sources.inputs import read_fetches, read_history, read_table


def _with_category(df: DataFrame, data_dir: str) -> DataFrame:
    return categories.attach_category(
        df, read_table(df.sparkSession, data_dir, "raw_listings")
    )


def attach_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each catalog row with the category under which its style is first listed."""
    return _with_category(read_history(spark, data_dir).distinct(), data_dir)


def median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the competitor's median price per snapshot."""
    return pricing.compute_median_prices(
        deduplicate_history(read_history(spark, data_dir)), [SNAPSHOT]
    )


def median_price_by_category_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median price by snapshot, category and fit for the main dashboard table."""
    catalog = _with_category(
        deduplicate_history(read_history(spark, data_dir)), data_dir
    )
    return pricing.compute_median_prices(
        catalog, [SNAPSHOT, "product_category", "fit"]
    ).drop("n_priced")


def price_quartile_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price quartiles for each combination of the dashboard's category and fit filters."""
    priced = read_history(spark, data_dir).filter("product_price IS NOT NULL")
    return pricing.price_quartile_cube(
        _with_category(deduplicate_history(priced), data_dir)
    )


def price_bands(spark: SparkSession, data_dir: str, *, width: int = 10) -> DataFrame:
    """Compute a price histogram per fit, in bands of `width` dollars."""
    return pricing.compute_price_bands(read_history(spark, data_dir), width)


def sustainable_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more articles with sustainable materials cost than others of their fit."""
    return pricing.compute_sustainable_premium(read_history(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per snapshot and fit in a single pass."""
    return sketches.approx_price_quantiles(read_history(spark, data_dir))


def assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the competitor's articles and styles by fit and colour."""
    return ranges.summarize_assortment(read_history(spark, data_dir))


def approx_distinct_articles(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Estimate distinct articles per snapshot and fit, and cumulatively, from stored sketches."""
    table = sketches.open_article_sketches(
        spark, target or output_folder(spark, "sketches")
    )
    table.replace_partitions(
        sketches.build_article_sketches(read_history(spark, data_dir))
    )
    return sketches.estimate_distinct_articles(table.read())


def launch_range(
    spark: SparkSession, data_dir: str, *, n_fits: int = 3, n_colors: int = 5
) -> DataFrame:
    """Recommend a launch range of the top fits and colours, with their price and material mix."""
    return ranges.recommend_launch_range(
        read_history(spark, data_dir), n_fits, n_colors
    )


def style_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each style's colours, price range and number of discounted colours."""
    return ranges.summarize_styles(read_history(spark, data_dir))


def color_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of colours that are frequently offered together within a style."""
    return ranges.find_frequent_color_sets(read_history(spark, data_dir))


def material_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize article counts and composition shares for each of the four materials."""
    return materials.summarize_material_usage(read_history(spark, data_dir))


def common_blends(
    spark: SparkSession, data_dir: str, *, n_blends: int = 5
) -> DataFrame:
    """Find each fit's most common fabric blends and their median price, to guide sourcing."""
    return materials.find_common_blends(read_history(spark, data_dir), n_blends)


def union_competitor_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw listing tiles of both competitors."""
    return competitors.union_shops(
        read_table(spark, data_dir, "raw_listings"),
        read_table(spark, data_dir, "rival_listings"),
    )


def competitor_median_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median price per fit for each competitor and for both combined."""
    return competitors.competitor_median_prices(
        read_history(spark, data_dir), read_table(spark, data_dir, "rival_listings")
    )


def rival_material_usage(
    spark: SparkSession, data_dir: str, *, shop: Shop = RIVAL_SHOP
) -> DataFrame:
    """Compute the second competitor's material mix per fit, for products with a known fabric."""
    catalog = rival.clean_rival_listings(read_table(spark, data_dir, "rival_listings"))
    fetches = read_fetches(spark, data_dir, "rival_pages")
    return materials.compute_material_mix(attach_fabrics(catalog, fetches, shop))


def match_rival_names(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Match comparable products across the two competitors by name token similarity."""
    return competitors.match_names(
        read_history(spark, data_dir),
        read_table(spark, data_dir, "rival_listings"),
        threshold,
    )


def compare_rival_prices(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Compare each rival product to the median price of its best matches at the first competitor."""
    catalog = rival.clean_rival_listings(read_table(spark, data_dir, "rival_listings"))
    return comparables.compare_prices(read_history(spark, data_dir), catalog, threshold)
