"""Enrich catalog rows with their listing category."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, struct

from racklens.functions.parsing import style_number
from racklens.operators.joins import salted_join
from racklens.schemas import SNAPSHOT


def attach_category(
    catalog: DataFrame, listings: DataFrame, crawl: str = SNAPSHOT
) -> DataFrame:
    """Add the `product_category` of the style's first-listed article in the same crawl.

    Listings include only some colours of a style, so the join is on style. Unlisted styles get a
    null category, and no rows are dropped or duplicated. `crawl` is the column that identifies the
    crawl in both DataFrames.
    """
    categories = (
        listings.withColumn("style_id", style_number(col("product_id")))
        .groupBy(crawl, "style_id")
        .agg(
            min_by("product_category", struct("start_id", "listing_pos")).alias(
                "product_category"
            )
        )
    )
    return salted_join(catalog, categories, [crawl, "style_id"], "left").select(
        *catalog.columns, "product_category"
    )
