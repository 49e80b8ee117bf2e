"""CSV export of catalog snapshots, in the layout that downstream consumers expect."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, translate, when
from pyspark.sql.types import StructField, StructType

from racklens.functions.parsing import TIMESTAMP_FORMAT
from racklens.operators.numbering import number_rows
from racklens.schemas import CATALOG, DOUBLE, LONG, DEDUP_ORDER, SNAPSHOT
from racklens.sources.tables import conform_to_schema

# Exported columns, in file order. An unnamed row index column may precede them.
CSV_COLUMNS = (
    "product_id",
    "fit",
    "sustainable",
    "product_name",
    "product_price",
    "color_name",
    "style_id",
    "color_id",
    "scrapy_datetime",
    "size_number",
    "size_model",
    "cotton",
    "polyester",
    "elastane",
    "elasterell",
)
CSV_SCHEMA = StructType([CATALOG[name] for name in CSV_COLUMNS])

_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}


def write_catalog_csv(catalog: DataFrame, path: str, index: bool = True) -> None:
    """Write the catalog as CSV, partitioned by snapshot. `path` must not already exist.

    The zero-based index is ordered by article and runs across all files in a snapshot's partition.
    Nulls and empty strings are both written as empty fields.
    """
    df = conform_to_schema(catalog, CSV_SCHEMA)
    columns = [
        (
            _format_plain_decimal(field.name)
            if field.dataType == DOUBLE
            else col(field.name)
        )
        for field in CSV_SCHEMA
    ]
    if index:
        order_by = ["product_id", *map(asc_nulls_last, DEDUP_ORDER)]
        df = number_rows(df, [SNAPSHOT], order_by, "row_index")
        columns.insert(0, col("row_index").alias(""))
    partition_col = translate(col(SNAPSHOT).cast("string"), " :", "T-").alias(
        "snapshot"
    )
    writer = (
        df.select(*columns, partition_col)
        .write.partitionBy("snapshot")
        .options(**_FORMAT)
    )
    writer.csv(
        path,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_catalog_csv(spark: SparkSession, path: str, index: bool = True) -> DataFrame:
    """Read a `write_catalog_csv` export or one of its partitions, failing on malformed records.

    Use `racklens.sources.csv_import` for files that may be malformed.
    """
    index_field = [StructField("", LONG)] if index else []
    reader = spark.read.schema(StructType(index_field + CSV_SCHEMA.fields)).options(
        **_FORMAT
    )
    df = reader.csv(path, multiLine=True, recursiveFileLookup=True, mode="FAILFAST")
    return df.toDF("row_index", *CSV_COLUMNS) if index else df


def _format_plain_decimal(col_name: str) -> Column:
    """Format a number without scientific notation (`1.0E7`) if it casts to decimal losslessly."""
    number = col(col_name)
    text = number.cast("string")
    decimal = number.try_cast("decimal(38, 6)")
    use_decimal = text.contains("E") & (decimal.cast("double") == number)
    return when(use_decimal, decimal.cast("string")).otherwise(text).alias(col_name)
