"""Consecutive row numbers within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from racklens.operators.bounded import broadcast_if_small
from racklens.scratch import materialize


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Assign 0-based row numbers within each group by `order`, using a distributed range sort."""
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    return number_blocks(sorted_df, keys, spark_partition_id(), output_col)


def number_blocks(
    df: DataFrame, keys: Sequence[str], block: Column, output_col: str
) -> DataFrame:
    """Assign 0-based row numbers within each group to rows that are already in ordered blocks.

    A block is a contiguous run of one group's rows in one partition, and `block` orders the blocks
    within a group. Only block sizes are shuffled. Row positions are materialized first so that the
    sizes stay consistent with the rows across task retries.
    """
    indexed = materialize(
        df.withColumns({"_block": block, "_position": monotonically_increasing_id()})
    ).withColumn("_group", struct(*keys))
    n_preceding = F.sum("size").over(
        Window.partitionBy("_group").orderBy("_block")
    ) - col("size")
    offsets = (
        indexed.groupBy("_group", "_block")
        .agg(count("*").alias("size"), F.min("_position").alias("start"))
        .select("_group", "_block", (n_preceding - col("start")).alias("_shift"))
    )
    return indexed.join(broadcast_if_small(offsets), ["_group", "_block"]).select(
        *df.columns, expr("_position + _shift").alias(output_col)
    )
