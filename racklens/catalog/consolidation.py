"""Consolidate crawls from all stored source formats into a single catalog."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit, struct, to_json

from racklens.operators.rows import keep_first
from racklens.schemas import CATALOG, CATALOG_KEY, TEXT, extend_schema, schema

SOURCED_CATALOG_SCHEMA = extend_schema(CATALOG, source=TEXT)

SOURCED_QUARANTINE_SCHEMA = schema(source=TEXT, reason=TEXT, record=TEXT)


def merge_by_source_priority(catalogs: Mapping[str, DataFrame]) -> DataFrame:
    """Keep one whole row per catalog key, tagged with its `source`; later sources take priority."""
    ranked_catalogs = (
        df.select(
            *CATALOG.names, lit(source).alias("source"), lit(priority).alias("rank")
        )
        for priority, (source, df) in enumerate(catalogs.items())
    )
    return keep_first(
        reduce(DataFrame.union, ranked_catalogs), CATALOG_KEY, [desc("rank")]
    ).drop("rank")


def build_quarantine_records(rejected: Mapping[str, DataFrame]) -> DataFrame:
    """Serialise each distinct rejected row as a JSON `record` with its `source` and `reason`."""
    records = (
        df.select(
            lit(source).alias("source"),
            "reason",
            to_json(struct(*df.drop("reason").columns)).alias("record"),
        )
        for source, df in rejected.items()
    )
    return reduce(DataFrame.union, records).distinct()


def count_by_source(df: DataFrame) -> dict[str, int]:
    """Collect row counts per source to the driver, assuming a small number of sources."""
    return dict(sorted(df.groupBy("source").count().collect()))
