"""Incremental replication of an append-only Parquet table to a relational database.

Source files are immutable, so the file is the unit of replication. The commit log `<name>_files`
in the database records the replicated slices of each file, in the same transaction that inserts
their rows. The cost of a run therefore scales with the new data: it never opens a fully replicated
file or scans the target table, which has no index.
"""

import logging
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    substring_index,
    xxhash64,
)

from racklens.operators.bounded import broadcast_if_small
from racklens.schemas import CATALOG
from racklens.scratch import materialize, materialize_observed, workspace
from racklens.sources.database import SLICE_KEY, DatabaseTable, SliceCommitLog
from racklens.sources.tables import ParquetTable

log = logging.getLogger(__name__)

# Each file is one load. `load_no` and `folder_no` hash the file and partition directory names.
FILE_LEDGER = SliceCommitLog("files", ("n_slices", "folder_no"))


def mirror_table(
    source: ParquetTable, target: DatabaseTable, files_per_batch: int = 1000
) -> int:
    """Replicate missing catalog rows to the database exactly once and return the row count.

    Runs can safely be interrupted, retried or executed concurrently. Files are processed in
    batches, oldest partition first, to bound the staging table's size. Partitions deleted from
    `source` remain in the database. A partition rewritten after replication would produce
    duplicates, so an error is raised and nothing is written.
    """
    with workspace(source.spark):
        commits = materialize(target.open_ledger(FILE_LEDGER))
        pending_files = (
            _find_pending_files(source, commits).orderBy("path").toLocalIterator()
        )
        batches = batched((file["path"] for file in pending_files), files_per_batch)
        n_rows = sum(
            _publish_unclaimed_slices(source, paths, commits, target)
            for paths in batches
        )
    log.info("%s lacked %d rows of %s", target.name, n_rows, source.path)
    return n_rows


def _find_pending_files(source: ParquetTable, commits: DataFrame) -> DataFrame:
    """Return the `path` of each file with at least one uncommitted slice."""
    listing = source.spark.read.format("binaryFile").load(
        source.path, recursiveFileLookup=True
    )
    source_files = materialize(listing.select("path", *_file_id_columns()))
    loads = commits.groupBy("load_no", "folder_no", "n_slices").agg(
        count("*").alias("n_claimed")
    )
    pending_files = source_files.join(
        loads.filter("n_claimed = n_slices"), "load_no", "anti"
    )
    deleted_files = loads.join(source_files, "load_no", "anti")
    if rewritten_file := pending_files.join(deleted_files, "folder_no", "semi").first():
        raise ValueError(
            f"{rewritten_file['path']} replaces a delivered file; mirror to a new table"
        )
    return pending_files.select("path")


def _publish_unclaimed_slices(
    source: ParquetTable,
    paths: Sequence[str],
    commits: DataFrame,
    target: DatabaseTable,
) -> int:
    """Publish the uncommitted slices of the given files, assigning rows to slices round-robin."""
    reader = source.spark.read.schema(source.schema).option("basePath", source.path)
    df = reader.parquet(*paths).select(
        *CATALOG.names, *_file_id_columns(), "_metadata.row_index"
    )
    with workspace(source.spark):
        file_plan = materialize(_plan_file_slices(df, commits, target.rows_per_slice))
        slices = (
            file_plan.withColumn(
                "slice_no", explode(sequence(lit(0), col("n_slices") - 1))
            )
            .withColumn("n_rows", expr("(n_file_rows - 1 - slice_no) DIV n_slices + 1"))
            .join(commits, list(SLICE_KEY), "anti")
        )
        slices, metrics = materialize_observed(slices, F.sum("n_rows").alias("n_rows"))
        sliced_df = df.join(
            broadcast_if_small(file_plan.select("load_no", "n_slices")), "load_no"
        )
        sliced_df = sliced_df.withColumn("slice_no", col("row_index") % col("n_slices"))
        pending_keys = broadcast_if_small(slices.select(*SLICE_KEY))
        target.publish(
            sliced_df.join(pending_keys, list(SLICE_KEY), "semi"), slices, FILE_LEDGER
        )
    return metrics["n_rows"] or 0


def _plan_file_slices(
    df: DataFrame, commits: DataFrame, rows_per_slice: int
) -> DataFrame:
    """Compute `n_file_rows` and `n_slices` per file, reusing the slice count of a partial load."""
    row_counts = df.groupBy("load_no", "folder_no").agg(count("*").alias("n_file_rows"))
    prior_slice_counts = commits.select("load_no", "n_slices").distinct()
    n_slices = coalesce("n_slices", ceil(col("n_file_rows") / rows_per_slice))
    return row_counts.join(prior_slice_counts, "load_no", "left").withColumn(
        "n_slices", n_slices
    )


def _file_id_columns() -> tuple[Column, Column]:
    """Derive `load_no` and `folder_no` from table-relative paths, so the table can be moved."""
    relative_path = substring_index("_metadata.file_path", "/", -2)
    partition_dir = substring_index(relative_path, "/", 1)
    return xxhash64(relative_path).alias("load_no"), xxhash64(partition_dir).alias(
        "folder_no"
    )
