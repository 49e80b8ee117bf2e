"""Current catalog table: the latest state of each article, maintained by upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, min_by, struct

from racklens.schemas import CATALOG, DEDUP_ORDER, SNAPSHOT, TIME, extend_schema
from racklens.sources.merge_table import MergeTable

CURRENT_CATALOG_SCHEMA = extend_schema(CATALOG, first_seen=TIME)


def open_current_catalog(spark: SparkSession, path: str) -> MergeTable:
    """Open the current catalog table at `path`. The table is created on the first upsert."""
    return MergeTable(spark, path, CURRENT_CATALOG_SCHEMA, _get_latest_states)


def upsert_batch(table: MergeTable, batch_df: DataFrame) -> None:
    """Upsert a batch of catalog rows, inserting new articles and updating existing ones.

    The latest row is chosen by snapshot time rather than arrival time, so the upsert is idempotent
    and independent of batch order and batch boundaries.
    """
    table.merge(batch_df.withColumn("first_seen", col(SNAPSHOT)))


def _get_latest_states(rows: DataFrame) -> DataFrame:
    age = expr(f"TIMESTAMP_NTZ '1970-01-01' - {SNAPSHOT}")
    nulls_last = (
        sort_key for name in DEDUP_ORDER for sort_key in (isnull(name), col(name))
    )
    latest = min_by(struct(*CATALOG.names), struct(age, *nulls_last))
    first_seen = F.min("first_seen").alias("first_seen")
    states_df = rows.groupBy("product_id").agg(latest.alias("latest"), first_seen)
    return states_df.select("latest.*", "first_seen")
