"""Readers for the input tables, each a Parquet file or directory at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from racklens.operators.rows import repartition_if_small
from racklens.schemas import INPUT_TABLES, RAW_DETAILS, SNAPSHOT, TEXT, extend_schema
from racklens.sources.tables import conform_to_schema

# Maps the column names written by older collectors to their current names.
LEGACY_COLUMN_NAMES = {
    "scrapy_datetime_base": SNAPSHOT,
    "Fit": "fit",
    "Composition": "composition",
    "Size": "size",
    "Product safety": "product_safety",
}

# Streaming reads need an explicit schema, so include both names unless they differ only in case.
_RENAMED_COLUMNS = {
    old: new for old, new in LEGACY_COLUMN_NAMES.items() if old.lower() != new
}
RAW_DETAILS_WITH_LEGACY_COLUMNS = extend_schema(
    RAW_DETAILS, **dict.fromkeys(_RENAMED_COLUMNS, TEXT)
)

# Columns that are missing from a detail table if no page in its crawl had them.
OPTIONAL_COLUMNS = (
    "composition",
    "fit",
    "product_safety",
    "size",
    "sustainable",
    "layer_label",
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with the schema inferred from its files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all snapshots of the catalog."""
    return read_table(spark, data_dir, "catalog_history")


def conform_details(details: DataFrame) -> DataFrame:
    """Conform a legacy or current detail table to `RAW_DETAILS`, dropping any index column."""
    renamed_df = details.withColumnsRenamed(LEGACY_COLUMN_NAMES)
    missing_columns = [
        name for name in OPTIONAL_COLUMNS if name not in renamed_df.columns
    ]
    return conform_to_schema(
        renamed_df.withColumns(dict.fromkeys(missing_columns, lit(None))), RAW_DETAILS
    )


def coalesce_legacy_columns(details: DataFrame) -> DataFrame:
    """Coalesce the legacy columns of `RAW_DETAILS_WITH_LEGACY_COLUMNS` into the current ones."""
    coalesced_df = details.withColumns(
        {new: coalesce(new, old) for old, new in _RENAMED_COLUMNS.items()}
    )
    return coalesced_df.select(*RAW_DETAILS.names)


def read_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw detail rows and conform them to the current schema."""
    return conform_details(read_as_stored(spark, data_dir, "raw_details"))


def read_fetches(
    spark: SparkSession, data_dir: str, name: str = "crawl_pages"
) -> DataFrame:
    """Read a request log with enough partitions to parse its pages on every core.

    The log is repartitioned only if it has fewer input splits than cores. A large log is parsed
    where it is read, which avoids shuffling its HTML over the network.
    """
    return repartition_if_small(
        read_table(spark, data_dir, name), by="_metadata.row_index"
    )
