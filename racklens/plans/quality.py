"""Data quality checks for the stored listings, swatches and catalog."""

from pyspark.sql import DataFrame, SparkSession

from racklens.analytics import quality, variants
from racklens.sources.inputs import read_as_stored, read_history, read_table

STAGE_TABLES = ("raw_listings", "raw_swatches", "raw_details", "catalog_history")


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns, distinct rows and empty rows in each stage's table."""
    tables = {name: read_as_stored(spark, data_dir, name) for name in STAGE_TABLES}
    return quality.profile_tables(tables)


def snapshot_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each snapshot for duplicate articles and invalid IDs, prices, text or shares."""
    return quality.check_snapshot_quality(read_history(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers within each style that are likely parsing errors."""
    return quality.find_price_outliers(read_history(spark, data_dir))


def listing_price_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale, misaligned or misparsed listing prices that do not match the product page."""
    return quality.find_listing_price_mismatches(
        read_table(spark, data_dir, "raw_listings"), read_history(spark, data_dir)
    )


def swatch_color_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles with conflicting colour names, each of which produces a catalog row."""
    return variants.find_swatch_color_conflicts(
        read_table(spark, data_dir, "raw_swatches")
    )


def unlisted_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find colour variants that appear in swatches but not in listings."""
    return variants.find_unlisted_variants(
        read_table(spark, data_dir, "raw_swatches"),
        read_table(spark, data_dir, "raw_listings"),
    )


def variant_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group articles connected by swatches into families, linking reissued styles to originals."""
    return variants.find_variant_families(read_table(spark, data_dir, "raw_swatches"))
