"""Jobs that inspect, validate and clean the raw detail rows."""

import logging

from pyspark.sql import DataFrame, SparkSession

from racklens.analytics import materials, quality
from racklens.catalog import cleaning
from racklens.scratch import output_folder
from racklens.sources.inputs import read_details
from racklens.sources.tables import add_to_quarantine

log = logging.getLogger(__name__)


def preview_details(
    spark: SparkSession, data_dir: str, *, n_rows: int = 5
) -> DataFrame:
    """Return the first `n_rows` detail rows in crawl order."""
    return read_details(spark, data_dir).orderBy("row_no").limit(n_rows)


def count_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct articles in the raw details of each crawl."""
    return quality.count_distinct_products(read_details(spark, data_dir))


def normalize_details(
    spark: SparkSession, data_dir: str, *, quarantine: str | None = None
) -> DataFrame:
    """Cast and normalize the detail rows, quarantining those with an invalid ID or timestamp."""
    details = read_details(spark, data_dir)
    rejected = cleaning.get_rejected_details(details)
    add_to_quarantine(rejected, quarantine or output_folder(spark, "quarantine"))
    return (
        cleaning.normalize_details(details)
        .select(*cleaning.NORMALIZED_COLUMNS)
        .distinct()
    )


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed catalog from each article's last detail row, parsing shares by position.

    Logs the number of rows rejected for an invalid ID or timestamp.
    """
    details = read_details(spark, data_dir)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "rejected %d detail rows", cleaning.get_rejected_details(details).count()
        )
    return cleaning.clean_catalog(details)


def clean_catalog_by_material_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed catalog, parsing outer fabric shares by material name."""
    return cleaning.clean_catalog_by_name(read_details(spark, data_dir))


def material_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each composition text by position and by name to expose positional parsing errors."""
    return materials.compute_material_shares(read_details(spark, data_dir))


def material_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all raw materials in the outer fabrics, including those without a catalog column."""
    return materials.compute_material_breakdown(read_details(spark, data_dir))
