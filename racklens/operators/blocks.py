"""Parquet datasets organised into numbered blocks that can be read selectively.

Consecutive blocks are grouped into partitions by the `shelf` column. Each file is sorted by block,
so readers can use Parquet statistics to skip the pages of all other blocks.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from racklens.operators.bounded import broadcast_if_small

BLOCKS_PER_PARTITION = 256

# Maximum number of block range predicates to push down to a scan.
MAX_RANGES = 64


def append_blocks(
    df: DataFrame, path: str, page_rows: int, partition_by: Sequence[str] = ()
) -> None:
    """Append rows with a `block` column to `path`, partitioned by `partition_by`, then `shelf`."""
    partition_cols = [*partition_by, "shelf"]
    balanced = df.withColumn("shelf", _block_partition()).hint(
        "rebalance", *partition_cols
    )
    writer = balanced.sortWithinPartitions(*partition_cols, "block").write.partitionBy(
        *partition_cols
    )
    writer.option("parquet.page.row.count.limit", page_rows).parquet(
        path, mode="append"
    )


def block_selector(requested: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters stored rows to those whose `block` is in `requested`.

    Pushes down one predicate per block if there are few blocks, or otherwise one min/max range per
    partition. Falls back to a full scan only when the blocks span too many partitions.
    """
    blocks = requested.select("block").distinct()
    exact_ranges = blocks.select(_block_partition(), "block", "block").take(
        MAX_RANGES + 1
    )
    if len(exact_ranges) <= MAX_RANGES:
        return lambda df: df.filter(_in_ranges(exact_ranges))
    ranges = (
        blocks.groupBy(_block_partition())
        .agg(F.min("block"), F.max("block"))
        .take(MAX_RANGES + 1)
    )
    range_filter = _in_ranges(ranges) if len(ranges) <= MAX_RANGES else lit(True)
    blocks = broadcast_if_small(blocks)
    return lambda df: df.filter(range_filter).join(blocks, "block", "semi")


def _block_partition() -> Column:
    return expr(f"block DIV {BLOCKS_PER_PARTITION}")


def _in_ranges(ranges: Sequence[tuple[int, int, int]]) -> Column:
    terms = (
        (col("shelf") == part) & col("block").between(*bounds)
        for part, *bounds in ranges
    )
    return reduce(or_, terms, lit(False))
