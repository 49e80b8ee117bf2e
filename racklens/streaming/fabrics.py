"""Fabric change detection over a stream of detail rows that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType

from racklens.analytics.materials import detect_fabric_changes
from racklens.operators.bounded import semi_join
from racklens.schemas import DOUBLE, LONG, MATERIALS, SNAPSHOT, TIME, schema
from racklens.scratch import materialize, workspace
from racklens.sources.merge_table import MergeTable, keep_latest_by_key
from racklens.streaming import ingest

CHANGE_KEY = ["product_id", SNAPSHOT]

FABRIC_CHANGES = schema(
    product_id=LONG,
    scrapy_datetime=TIME,
    previous_datetime=TIME,
    **{
        f"{prefix}_{material}": DOUBLE
        for prefix in ("old", "new")
        for material in MATERIALS
    },
    is_withdrawn=BooleanType(),
)


class FabricChangeTracker:
    """Maintains a catalog with shares by material name, and its fabric changes, under `path`.

    A late-arriving row can alter a fabric in any snapshot, which may add, update or retract the
    adjacent changes. Each batch therefore recomputes all changes for its products and upserts those
    that differ from the stored ones. Replaying a batch, fully or partially, is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.catalog = ingest.open_live_catalog(
            spark, f"{path}/catalog", shares_by_name=True
        )
        self._quarantine = ingest.open_detail_quarantine(spark, f"{path}/quarantine")
        self._changes = MergeTable(
            spark, f"{path}/changes", FABRIC_CHANGES, keep_latest_by_key(CHANGE_KEY)
        )

    def follow(self, details: DataFrame) -> DataStreamWriter:
        """Return a writer that updates both tables from a stream of raw detail rows."""
        return details.writeStream.foreachBatch(self.update)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of raw detail rows."""
        with workspace(batch.sparkSession):
            cleaned_df = ingest.upsert_details(
                self.catalog, self._quarantine, batch, batch_id
            )
            product_ids = materialize(cleaned_df.select("product_id").distinct())
            fabrics = semi_join(self.catalog.read(), product_ids, "product_id").filter(
                "is_outer"
            )
            current_changes = materialize(detect_fabric_changes(fabrics))
            stored_changes = materialize(
                semi_join(self.read(), product_ids, "product_id")
            )
            tombstones = stored_changes.join(
                current_changes, CHANGE_KEY, "anti"
            ).withColumn("is_withdrawn", lit(True))
            upserts = current_changes.subtract(stored_changes).withColumn(
                "is_withdrawn", lit(False)
            )
            self._changes.merge(upserts.unionByName(tombstones))

    def read(self) -> DataFrame:
        """Read the fabric changes as of the latest batch, excluding retracted ones."""
        return self._changes.read().filter("NOT is_withdrawn").drop("is_withdrawn")
