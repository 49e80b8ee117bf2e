"""Extract swatches, names, prices and descriptions from product pages without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    explode,
    get,
    lit,
    posexplode,
    size,
    transform,
    try_element_at,
)

from racklens.crawl.pages import PAGE_KEY
from racklens.functions.materials import layer_label, strip_layer_labels
from racklens.functions.parsing import extract_price_token
from racklens.functions.text import text_lines
from racklens.operators.rows import zip_lists
from racklens.shop import DEFAULT_SHOP, Shop

# Parsed page elements required by each of the steps below.
SWATCH_ELEMENTS = ("active_swatches", "other_swatches")
HEADER_ELEMENTS = ("headline", "price_block")
DESCRIPTION_ELEMENTS = ("blocks",)
PRODUCT_ELEMENTS = (*SWATCH_ELEMENTS, *HEADER_ELEMENTS, *DESCRIPTION_ELEMENTS)


def swatches_column() -> Column:
    """Return a page's swatches, active ones first. Duplicates are preserved."""
    return concat(*SWATCH_ELEMENTS)


def header_columns() -> dict[str, Column]:
    """Return columns for a page's untrimmed headline and price string, each null if missing."""
    return {
        "product_name": get("headline.text", 0),
        "product_price": extract_price_token(get("price_block.text", 0)),
    }


def with_description(pages_df: DataFrame) -> DataFrame:
    """Add a `description` column with one array per non-empty block: its label, then its values."""
    blocks = transform("blocks.text", text_lines)
    return pages_df.withColumn(
        "description", F.filter(blocks, lambda lines: size(lines) > 0)
    )


def labels() -> Column:
    """Return the distinct labels in `description`."""
    return array_distinct(transform("description", lambda lines: lines[0]))


def label_values(label: Column | str) -> Column:
    """Return the values of the last `description` block with `label`, or null if there is none."""
    block = try_element_at(
        F.filter("description", lambda lines: lines[0] == label), lit(-1)
    )
    return F.filter(block, lambda line, index: index > 0)


def extract_color_variants(pages_df: DataFrame) -> DataFrame:
    """Return one row per swatch, with the article it links to and its colour name."""
    swatch = posexplode(swatches_column()).alias("swatch_pos", "swatch")
    return (
        pages_df.withColumn("n_active", size("active_swatches"))
        .select(*PAGE_KEY, "n_active", swatch)
        .selectExpr(
            *PAGE_KEY, "swatch_pos", "swatch_pos < n_active AS is_active", "swatch.*"
        )
    )


def extract_product_headers(pages_df: DataFrame) -> DataFrame:
    """Extract the product name and price from each page that has a headline."""
    return _with_header(pages_df).select(*PAGE_KEY, "product_name", "product_price")


def description_attributes(pages_df: DataFrame) -> DataFrame:
    """Return one row per page and description label, known or not, with an array of its values."""
    return (
        with_description(pages_df)
        .withColumn("label", explode(labels()))
        .select(*PAGE_KEY, "label", label_values(col("label")).alias("label_values"))
    )


def extract_description_rows(
    pages_df: DataFrame,
    shop: Shop = DEFAULT_SHOP,
    keep_columns: Sequence[str] = PAGE_KEY,
) -> DataFrame:
    """Return one row per description line and a column per known label.

    Shorter value lists are forward-filled. The garment layer label is moved from `composition`
    into `layer_label`.
    """
    values_by_column = {
        column: label_values(label) for label, column in shop.labels.items()
    }
    lines_df = zip_lists(
        with_description(pages_df),
        keep_columns,
        values_by_column,
        "line_pos",
        fill_forward=True,
    )
    composition = col("composition")
    return lines_df.withColumns(
        {
            "composition": strip_layer_labels(composition),
            "layer_label": layer_label(composition),
        }
    )


def extract_product_rows(pages_df: DataFrame, shop: Shop = DEFAULT_SHOP) -> DataFrame:
    """Extract description rows with the product name and price from each page with a headline."""
    return extract_description_rows(
        _with_header(pages_df), shop, [*PAGE_KEY, "product_name", "product_price"]
    )


def _with_header(pages_df: DataFrame) -> DataFrame:
    return pages_df.withColumns(header_columns()).filter("product_name IS NOT NULL")
