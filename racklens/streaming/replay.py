"""Replay a stored table through a streaming job to backfill its tables or test restart recovery."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import left, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

BATCH_BYTES = 64 << 30
MIN_BATCHES = 3

_POLL_SECONDS = 0.05

# The first micro-batch runs immediately. This interval is so long that a second never triggers.
_SINGLE_BATCH_TRIGGER_INTERVAL = "36500 days"


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    folder: str,
    batch_bytes: int = BATCH_BYTES,
    emptied: Sequence[str] = (),
) -> DataFrame:
    """Stream the `schema` columns of a Parquet table in micro-batches of at most `batch_bytes`.

    Files not processed by an earlier call are first copied, exactly once, to a staging directory
    under `folder`. Staging splits them into smaller files, so batch size is independent of source
    file size and even a table with one small file yields `MIN_BATCHES` batches. String columns
    listed in `emptied` are staged as empty strings, with nulls preserved.
    """
    n_rows = spark.read.schema(schema).parquet(path).count()
    n_bytes = _size(spark, path)
    rows_per_file = math.ceil(n_rows / max(MIN_BATCHES, n_bytes / batch_bytes))
    # The streaming file source only accepts a single file through a glob pattern.
    parent, _, name = path.rpartition("/")
    source_df = spark.readStream.schema(schema).parquet(f"{parent}/{{{name}}}")
    source_df = source_df.withColumns(
        {column: left(column, lit(0)) for column in emptied}
    )
    writer = source_df.writeStream.format("parquet")
    staging_dir = f"{folder}/inbox"
    run_to_end(
        writer.options(path=staging_dir, maxRecordsPerFile=rows_per_file),
        f"{folder}/relayed",
    )
    max_bytes = min(batch_bytes, _size(spark, staging_dir) // MIN_BATCHES + 1)
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(staging_dir)
    )


def run_one_batch(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process the next micro-batch, if there is one, and stop the query."""
    query = writer.trigger(processingTime=_SINGLE_BATCH_TRIGGER_INTERVAL).start(
        checkpointLocation=checkpoint
    )
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            if query.status["message"] == "Waiting for next trigger":
                break
    finally:
        query.stop()


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all data available since the checkpoint and stop the query."""
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint
    ).awaitTermination()


def run_with_restart(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run one micro-batch, then restart from the checkpoint and process the remaining data."""
    run_one_batch(writer, checkpoint)
    run_to_end(writer, checkpoint)


def _size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a table's data files, using only the file listing."""
    return (
        spark.read.format("binaryFile").load(path).groupBy().sum("length").first()[0]
        or 0
    )
