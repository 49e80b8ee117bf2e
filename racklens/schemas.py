"""Schema definitions for the input tables and the catalog."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(base: StructType, **columns: DataType) -> StructType:
    """Return a new schema with `columns` appended to the fields of `base`."""
    return StructType(base.fields + schema(**columns).fields)


# The crawl's end timestamp. All rows with the same value form one snapshot.
SNAPSHOT = "scrapy_datetime"

# The materials that have a share column in the catalog.
MATERIALS = ("cotton", "polyester", "elastane", "elasterell")

# Composite key of a catalog row. Stored rows with the same key are duplicates from repeated loads.
CATALOG_KEY = (
    "product_id",
    "style_id",
    "color_id",
    "product_name",
    "color_name",
    "fit",
    "product_price",
    SNAPSHOT,
)

# Sort order for deduplicating an article's conflicting rows in a snapshot (ascending, nulls last).
DEDUP_ORDER = (
    "product_price",
    "color_name",
    "product_name",
    "fit",
    "style_id",
    "color_id",
)

CATALOG = schema(
    product_id=LONG,
    style_id=LONG,
    color_id=LONG,
    product_name=TEXT,
    color_name=TEXT,
    fit=TEXT,
    product_price=DOUBLE,
    size_number=TEXT,
    size_model=TEXT,
    cotton=DOUBLE,
    polyester=DOUBLE,
    elastane=DOUBLE,
    elasterell=DOUBLE,
    sustainable=TEXT,
    scrapy_datetime=TIME,
)

CRAWL_RUNS = schema(run_id=LONG, run_ts=TIME)

START_URLS = schema(start_id=LONG, url=TEXT)

CRAWL_PAGES = schema(
    fetch_id=LONG, run_id=LONG, url=TEXT, fetched_at=TIME, http_status=INT, html=TEXT
)

RAW_LISTINGS = schema(
    scrapy_datetime=TIME,
    start_id=LONG,
    listing_pos=INT,
    product_id=TEXT,
    product_category=TEXT,
    product_name=TEXT,
    product_price=TEXT,
)

RAW_SWATCHES = schema(
    scrapy_datetime=TIME,
    parent_id=TEXT,
    swatch_pos=INT,
    product_id=TEXT,
    color_name=TEXT,
)

RAW_DETAILS = schema(
    row_no=LONG,
    product_id=TEXT,
    composition=TEXT,
    fit=TEXT,
    product_safety=TEXT,
    size=TEXT,
    sustainable=TEXT,
    product_name=TEXT,
    product_price=TEXT,
    color_name=TEXT,
    style_id=TEXT,
    color_id=TEXT,
    scrapy_datetime=TEXT,
    layer_label=TEXT,
)

EXPORT_LINES = schema(file_name=TEXT, line_no=INT, line_text=TEXT)

RIVAL_LISTINGS = schema(
    product_id=TEXT,
    brand=TEXT,
    product_name=TEXT,
    product_price=TEXT,
    fit=TEXT,
    color_name=TEXT,
    scrapy_datetime=TIME,
)

RIVAL_PAGES = schema(
    fetch_id=LONG,
    scrapy_datetime=TIME,
    url=TEXT,
    fetched_at=TIME,
    http_status=INT,
    html=TEXT,
)

INPUT_TABLES = {
    "crawl_runs": CRAWL_RUNS,
    "start_urls": START_URLS,
    "crawl_pages": CRAWL_PAGES,
    "raw_listings": RAW_LISTINGS,
    "raw_swatches": RAW_SWATCHES,
    "raw_details": RAW_DETAILS,
    "catalog_history": CATALOG,
    "export_lines": EXPORT_LINES,
    "rival_listings": RIVAL_LISTINGS,
    "rival_pages": RIVAL_PAGES,
}
