"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import gc
import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from racklens import files
from racklens.session import is_local

log = logging.getLogger(__name__)

_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the racklens checkpoint directory. Only local mode may fall back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="racklens-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/racklens"


def output_folder(spark: SparkSession, name: str) -> str:
    """Return a unique default output path for a job. It is not deleted when the job ends."""
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    log.info("writing %s to %s", name, path)
    return path


def temporary_folder(spark: SparkSession) -> str:
    """Return a new scratch directory, deleted when its `workspace` or the application exits."""
    if parent := _workspace.get():
        return files.ManagedFolder(spark, parent, "temporary").path
    folder = files.ManagedFolder(spark, shared_folder(spark), "temporary")
    folder.remove_at_exit()
    return folder.path


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results created within this context when it exits."""
    folder = files.ManagedFolder(spark, shared_folder(spark), "temporary")
    folder.remove_at_exit()
    token = _workspace.set(folder.path)
    try:
        yield
    finally:
        _workspace.reset(token)
        folder.remove()


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark can delete unused shuffle files immediately.

    Spark's ContextCleaner only detects unused shuffles after a GC, which may be 30 minutes away.
    """
    gc.collect()
    spark._jvm.System.gc()


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so that it is computed only once.

    Unlike a cache, the result survives executor loss. Unlike `checkpoint()`, it supports column
    pruning and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = path or f"{temporary_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_observed(
    rows: DataFrame, *metrics: Column, path: str | None = None
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and return it with the named metrics observed during the write.

    This needs no extra scan. There is no shuffle between the observation and the write, so Spark
    counts each partition once, even if it is recomputed after executor loss.
    """
    observation = Observation()
    materialized = materialize(rows.observe(observation, *metrics), path)
    return materialized, observation.get


def materialize_counted(
    rows: DataFrame, path: str | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with the number of rows written."""
    materialized, metrics = materialize_observed(
        rows, count("*").alias("n_rows"), path=path
    )
    return materialized, metrics["n_rows"]
