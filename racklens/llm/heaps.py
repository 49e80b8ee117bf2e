"""External-memory min-heaps, one per cluster, stored in the shared folder.

These are sequence heaps: each push writes a run of Parquet files sorted by cluster and key, and a
pop reads the smallest keys of each run. Pop limits only increase, so a pop rewrites no files, and
Parquet statistics let the scan skip the entries that remain. See Sanders, "Fast Priority Queues
for Cached Memory" (2000).
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from racklens import files
from racklens.scratch import temporary_folder

# Rows per Parquet page, the smallest unit that a pop reads for a heap in a file.
PAGE_ROWS = 1024

# Maximum number of key ranges per scan. With more clusters, adjacent clusters share a range.
_MAX_RANGES = 32


@dataclass
class _StoredRun:
    """A sorted run on disk. Keys up to their cluster's watermark in `popped` count as deleted."""

    folder: files.ManagedFolder
    entries: DataFrame
    size: int
    popped: np.ndarray

    def up_to(self, limits: np.ndarray) -> DataFrame:
        def build_range_predicate(clusters: np.ndarray) -> str:
            low = self.popped[clusters].min()
            high = limits[clusters].max()
            key_predicate = f"key > double('{low}') AND key <= double('{high}')"
            return f"cluster >= {clusters[0]} AND cluster <= {clusters[-1]} AND {key_predicate}"

        cluster_ranges = np.array_split(
            np.arange(len(limits)), min(len(limits), _MAX_RANGES)
        )
        candidates = self.entries.filter(
            " OR ".join(map(build_range_predicate, cluster_ranges))
        )
        if len(cluster_ranges) == len(limits):
            return candidates
        low, high = (lit(values)[col("cluster")] for values in (self.popped, limits))
        return candidates.filter((col("key") > low) & (col("key") <= high))


class ClusterHeaps:
    """Min-heaps of entries with a zero-based `cluster`, a finite double `key` and other columns."""

    def __init__(self, spark: SparkSession, n_clusters: int):
        self._spark = spark
        self._folder = temporary_folder(spark)
        self._no_limits = np.full(n_clusters, np.inf)
        self._runs: list[_StoredRun] = []

    def push(self, entries: DataFrame) -> tuple[DataFrame, int]:
        """Write entries as a sorted run without a shuffle; return the stored rows and row count."""
        folder = files.ManagedFolder(self._spark, self._folder, "run")
        metrics = Observation()
        observed = entries.observe(metrics, count("*").alias("size"))
        writer = observed.sortWithinPartitions("cluster", "key").write
        writer.option("parquet.page.row.count.limit", PAGE_ROWS).parquet(
            f"{folder.path}/rows"
        )
        stored = self._spark.read.schema(entries.schema).parquet(f"{folder.path}/rows")
        self._runs.append(
            _StoredRun(folder, stored, metrics.get["size"], -self._no_limits)
        )
        return stored, self._runs[-1].size

    def pop(self, limits: np.ndarray) -> DataFrame:
        """Pop the entries up to each cluster's limit. Read the result before calling `compact`."""
        popped_dfs = [run.up_to(limits) for run in self._runs]
        for run in self._runs:
            run.popped = np.maximum(run.popped, limits)
        return reduce(lambda acc, df: acc.union(df), popped_dfs)

    def remaining(self) -> DataFrame:
        """Return all entries that have not been popped."""
        return self._remaining_in(self._runs)

    def compact(self, max_stored: int) -> None:
        """Merge the older runs' remaining entries if more than `max_stored` entries are on disk."""
        if sum(run.size for run in self._runs) > max_stored and len(self._runs) > 1:
            older_runs, self._runs = self._runs[:-1], self._runs[-1:]
            self.push(self._remaining_in(older_runs))
            for run in older_runs:
                run.folder.remove()

    def _remaining_in(self, runs: list[_StoredRun]) -> DataFrame:
        remaining_dfs = (run.up_to(self._no_limits) for run in runs)
        return reduce(lambda acc, df: acc.union(df), remaining_dfs)
