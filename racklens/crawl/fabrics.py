"""Extract fabric compositions from the second competitor's product pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    get,
    lit,
    lower,
    regexp_extract,
    transform,
    when,
)

from racklens.catalog.rival import RIVAL_CATALOG_SCHEMA
from racklens.crawl.pages import checkpoint_parsed_pages
from racklens.functions.materials import OUTER_LAYER, shares_by_name
from racklens.functions.text import collapse_whitespace
from racklens.schemas import DOUBLE, MATERIALS, SNAPSHOT, TEXT, extend_schema
from racklens.shop import RIVAL_SHOP, Shop
from racklens.sources.tables import ParquetTable, open_table

RIVAL_FABRIC_SCHEMA = extend_schema(
    RIVAL_CATALOG_SCHEMA,
    fabric_status=TEXT,
    composition=TEXT,
    **dict.fromkeys(MATERIALS, DOUBLE)
)

_PRODUCT_KEY = [SNAPSHOT, "product_id"]


def open_rival_fabrics(spark: SparkSession, path: str) -> ParquetTable:
    """Open the table of rival products and their fabrics, partitioned by snapshot."""
    return open_table(spark, path, RIVAL_FABRIC_SCHEMA, SNAPSHOT)


def extract_outer_fabrics(fetches_df: DataFrame, shop: Shop = RIVAL_SHOP) -> DataFrame:
    """Extract the outer fabric `composition`, or null, per snapshot and product with a page.

    Uses the latest usable fetch of the product URL, ignoring any query string or fragment. The
    outer fabric is the first non-blank line that is labelled as the shell or has no layer label.
    """
    base_url = regexp_extract("url", "^[^?#]*", 0)
    products_df = fetches_df.withColumn("product_id", shop.product_code(base_url))
    selectors = shop.selectors("fabric_lines")
    pages_df = checkpoint_parsed_pages(
        products_df.filter("product_id IS NOT NULL"), selectors, _PRODUCT_KEY
    )
    outer_lines = F.filter("fabric_lines", _is_outer_layer)
    compositions = array_remove(
        transform(outer_lines, lambda line: collapse_whitespace(line["text"])), ""
    )
    return pages_df.select(*_PRODUCT_KEY, get(compositions, 0).alias("composition"))


def attach_fabrics(
    catalog_df: DataFrame, fetches_df: DataFrame, shop: Shop = RIVAL_SHOP
) -> DataFrame:
    """Enrich each rival catalog row with the outer fabric from its page in the same snapshot.

    `fabric_status` is `read`, `no_outer_fabric` or `no_page`. Shares are assigned by material name
    and are null, not 0, when the fabric is unknown. Pages of unlisted products are ignored. Both
    sides of the join have one row per key, so promoted products do not cause skew.
    """
    composition = col("composition")
    status = when(composition.isNull(), "no_outer_fabric").otherwise("read")
    fabrics_df = extract_outer_fabrics(fetches_df, shop).withColumn(
        "fabric_status", status
    )
    shares = {
        material: when(composition.isNotNull(), share)
        for material, share in shares_by_name(composition).items()
    }
    enriched_df = catalog_df.join(fabrics_df, _PRODUCT_KEY, "left").fillna(
        {"fabric_status": "no_page"}
    )
    return enriched_df.withColumns(shares).select(*RIVAL_FABRIC_SCHEMA.names)


def _is_outer_layer(line: Column) -> Column:
    layer = lower(collapse_whitespace(coalesce(line["layer"], lit(""))))
    return layer.isin("", OUTER_LAYER.lower())
