"""Spark session setup and default configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A micro-batch needs more than the 100 generated classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Limit the Arrow batches of HTML and text sent to Python by bytes, regardless of row size.
    _BATCH_BYTES: "4m",
    # Recording a Python call site for every Column multiplies the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("racklens").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batch size, keeping the session's limit if it is already lower.

    Spark reads the setting at execution time, not planning time, so run the action in the context.
    """
    original = spark.conf.get(_BATCH_BYTES, None)
    limit = SETTINGS[_BATCH_BYTES]
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    exceeds_limit = original is None or to_bytes(original) > to_bytes(limit)
    if exceeds_limit:
        spark.conf.set(_BATCH_BYTES, limit)
    try:
        yield
    finally:
        if original is None:
            spark.conf.unset(_BATCH_BYTES)
        elif exceeds_limit:
            spark.conf.set(_BATCH_BYTES, original)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
