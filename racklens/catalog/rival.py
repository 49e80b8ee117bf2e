"""Catalog of the second competitor, whose listing tiles contain every field except the fabric."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_extract_all,
)

from racklens.functions import text
from racklens.functions.parsing import NUMBER_PATTERN, parse_leading_price
from racklens.operators.rows import keep_first
from racklens.schemas import DOUBLE, SNAPSHOT, TEXT, TIME, schema
from racklens.sources.tables import ParquetTable, open_table

RIVAL_CATALOG_SCHEMA = schema(
    product_id=TEXT,
    brand=TEXT,
    product_name=TEXT,
    color_name=TEXT,
    fit=TEXT,
    product_price=DOUBLE,
    high_price=DOUBLE,
    regular_price=DOUBLE,
    scrapy_datetime=TIME,
)

# Patterns that precede the second amount in `$20.00 - $25.00` and `Now $20.00 Was $25.00`.
_RANGE_END_PREFIX = r"[0-9]\s*(?:-|–|to)"
_FORMER_PRICE_PREFIX = r"\bwas\b"


def open_rival_catalog(spark: SparkSession, path: str) -> ParquetTable:
    """Open or create the rival catalog table at `path`, partitioned by snapshot."""
    return open_table(spark, path, RIVAL_CATALOG_SCHEMA, SNAPSHOT)


def clean_rival_listings(tiles_df: DataFrame) -> DataFrame:
    """Return one typed row per product and snapshot, with text normalised as in the main catalog.

    `product_price` is the current price or the low end of a range, `high_price` the high end of a
    range and `regular_price` the price before a markdown. Tiles are unordered, so deduplication
    prefers the most complete tile, then the cheapest.
    """
    cleaned_columns = {
        "product_price": parse_leading_price(col("product_price")),
        "high_price": _extract_amount_after(_RANGE_END_PREFIX),
        "regular_price": _extract_amount_after(_FORMER_PRICE_PREFIX),
        "brand": text.normalize_name(col("brand")),
        "product_name": text.normalize_name(col("product_name")),
        "color_name": text.normalize_color(col("color_name")),
        "fit": text.normalize_fit(col("fit")),
    }
    typed_df = tiles_df.filter(_has_product_code()).withColumns(
        {"product_id": _product_code(), **cleaned_columns}
    )
    null_count = sum(isnull(name).cast("int") for name in cleaned_columns)
    order = [isnull("product_price"), null_count, *map(asc_nulls_last, cleaned_columns)]
    return keep_first(typed_df, [SNAPSHOT, "product_id"], order).select(
        *RIVAL_CATALOG_SCHEMA.names
    )


def get_rejected_rival_listings(tiles_df: DataFrame) -> DataFrame:
    """Return the raw tiles that have no product code, with a rejection `reason` added."""
    return tiles_df.filter(~_has_product_code()).withColumn(
        "reason", lit("bad_product_id")
    )


def _product_code() -> Column:
    return text.trim_whitespace(col("product_id"))


def _has_product_code() -> Column:
    return isnotnull("product_id") & (_product_code() != "")


def _extract_amount_after(prefix: str) -> Column:
    price = text.replace_text(col("product_price"), ",", "")
    amounts = regexp_extract_all(
        price, lit(rf"(?i){prefix}[^0-9]*({NUMBER_PATTERN})"), 1
    )
    return get(amounts, 0).cast("double")
