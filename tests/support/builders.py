"""Builders for small synthetic test rows, HTML pages and tables."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from racklens.schemas import INPUT_TABLES
from racklens.sources.inputs import table_path

SITE = "https://shop.example.com/en_us"


def week(number: int) -> datetime:
    """Return a weekly crawl timestamp. Week 1 falls in New York's daylight saving time gap."""
    return datetime(2024, 3, 3, 2, 30) + timedelta(weeks=number)


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with an explicit schema; columns missing from a row are null."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def table(spark: SparkSession, columns: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(columns)
    return make_df(
        spark, schema, [dict(zip(schema.names, row, strict=True)) for row in rows]
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` and return its path. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), table_path(folder, name)
        )
    return str(folder)


def article(
    product_id: int, snapshot: int = 0, price: float | None = 20.0, **columns
) -> dict:
    """Build a catalog row with valid defaults, overridden by `columns`."""
    return {
        "product_id": product_id,
        "style_id": product_id // 1000,
        "color_id": product_id % 1000,
        "product_name": "slim_jeans",
        "color_name": "ink",
        "fit": "slim_fit",
        "product_price": price,
        "size_number": None,
        "size_model": None,
        "cotton": 1.0,
        "polyester": 0.0,
        "elastane": 0.0,
        "elasterell": 0.0,
        "sustainable": None,
        "scrapy_datetime": week(snapshot),
    } | columns


def make_detail(
    row_no: int, code: str = "0000001001", snapshot: int = 0, **columns
) -> dict:
    """Build a raw detail row with valid defaults, overridden by `columns`."""
    return {
        "row_no": row_no,
        "product_id": code,
        "style_id": code[:-3],
        "color_id": code[-3:],
        "composition": "Cotton 100%",
        "fit": "Slim Fit",
        "product_name": "Slim Jeans",
        "product_price": "20.00",
        "color_name": "Ink",
        "scrapy_datetime": str(week(snapshot)),
    } | columns


def product_url(code: str) -> str:
    return f"{SITE}/productpage.{code}.html"


def _attribute(name: str, value: str | None) -> str:
    return "" if value is None else f' {name}="{value}"'


def start_page(total: str | None) -> str:
    return (
        f'<h2 class="load-more-heading"{_attribute("data-total", total)}>Showing</h2>'
    )


def tile(
    code: str | None, category: str | None = "jeans", price: str | None = "$ 20.00"
) -> str:
    attributes = _attribute("data-articlecode", code) + _attribute(
        "data-category", category
    )
    price_tag = "" if price is None else f'<span class="price regular">{price}</span>'
    return (
        f'<li><article class="hm-product-item"{attributes}>'
        f'<div class="image-container"><a href="/{code}?a=1&amp;b=2"><img></a></div>'
        f'<a class="link">Jeans {code}</a>{price_tag}</article></li>'
    )


def listing_page(*tiles: str) -> str:
    return f'<ul class="products-listing small">{"".join(tiles)}</ul>'


def swatch(code: str | None, color: str | None = "Ink", classes: str = "") -> str:
    attributes = _attribute("data-articlecode", code) + _attribute("data-color", color)
    return f'<a class="filter-option miniature {classes}"{attributes}><img></a>'


def block(*lines: str) -> str:
    items = "".join(f"<dd>{line}</dd>\n" for line in lines)
    return f'<div class="pdp-description-list-item">\n{items}</div>'


def product_page(
    *parts: str, name: str | None = "Slim Jeans", price: str | None = "$ 20.00"
) -> str:
    headline = (
        "" if name is None else f'<h1 class="primary product-item-headline">{name}</h1>'
    )
    price_tag = (
        ""
        if price is None
        else f'<div class="primary-row product-item-price">{price}</div>'
    )
    return f'<nav><a class="link" href="/">Home</a></nav>{headline}{price_tag}{"".join(parts)}'
