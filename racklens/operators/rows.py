"""Helpers to select, repartition and deduplicate rows, and to explode parallel arrays."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    lit,
    posexplode,
    row_number,
    struct,
    try_element_at,
)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group by `order`, with a 1-based rank in `rank_col`.

    Null keys compare equal. Spark applies the limit both before and after the shuffle, so each task
    shuffles at most `n` rows per group, regardless of group size.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= n)


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order` (`dropDuplicates` keeps any row)."""
    return top_n_per_group(df, keys, order, 1, "_rank").drop("_rank")


def repartition_if_small(df: DataFrame, by: str) -> DataFrame:
    """Repartition a small scan across all cores before costly work. Large scans are left as is."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() * 2 > parallelism
        else df.repartition(parallelism, by)
    )


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` with no match in `right` on `keys`, treating nulls as equal.

    Columns are compared individually because sorting on a struct key would build two structs per
    comparison.
    """
    right_keys = right.select(*keys).toDF(*(f"_taken_{i}" for i in range(len(keys))))
    conditions = [
        col(key).eqNullSafe(col(right_key))
        for key, right_key in zip(keys, right_keys.columns)
    ]
    return left.join(right_keys, conditions, "anti")


def zip_lists(
    df: DataFrame,
    keep_cols: Sequence[str],
    array_cols: Mapping[str, Column],
    position_col: str,
    fill_forward: bool = False,
) -> DataFrame:
    """Zip and explode several arrays, producing one row per position in the longest array.

    Shorter arrays are padded with null or, with `fill_forward`, with their last value. Null arrays
    are treated as empty. There is no shuffle, so values cannot leak between input rows.
    """
    arrays = [
        coalesce(values, array()).alias(name) for name, values in array_cols.items()
    ]
    last_values = [try_element_at(name, lit(-1)).alias(name) for name in array_cols]
    # Exploding a named column would make Spark infer a filter that recomputes all the arrays.
    exploded = posexplode(arrays_zip(*array_cols)).alias(position_col, "_place")
    zipped = (
        df.select(*keep_cols, *arrays)
        .withColumn("_last", struct(*last_values))
        .select(*keep_cols, "_last", exploded)
    )
    if not fill_forward:
        return zipped.select(*keep_cols, position_col, "_place.*")
    filled = [
        coalesce(f"_place.{name}", f"_last.{name}").alias(name) for name in array_cols
    ]
    return zipped.select(*keep_cols, position_col, *filled)
