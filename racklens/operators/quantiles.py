"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, floor, struct, when

# Log-scale buckets with a relative width of 0.4%; fewer than 400,000 cover all finite doubles.
_BUCKET_EXPR = "coalesce(floor(signum(value) * log1p(abs(value)) * 256), 1000000)"


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Return `n_rows`, `n_values` (the non-null count) and one column per quantile for each group.

    Quantile p is the linearly interpolated value at position p * (n_values - 1) of the sorted
    values, or null if the group has no values. Null keys compare equal. `weight` optionally names
    a column of frequency weights.

    Spark's `percentile` holds all distinct values of a group in one task's memory. This function
    instead aggregates value counts into narrow histogram buckets and uses cumulative counts to find
    the buckets that contain the target positions. Only those buckets are sorted.
    """
    value_counts = (
        df.groupBy(struct(*keys).alias("group"), col(value_col).alias("value"))
        .agg((F.sum(weight) if weight else count("*")).alias("n"))
        .withColumn("band", expr(_BUCKET_EXPR))
        .repartition("group", "band")
    )
    positions = {
        name: (col("n_values") - 1) * float(p) for name, p in quantiles.items()
    }
    bucket_window = Window.partitionBy("group", "band").orderBy("value")
    return (
        value_counts.join(
            _find_quantile_buckets(value_counts, list(positions.values())),
            ["group", "band"],
        )
        .withColumn("below", col("below") + F.sum("n").over(bucket_window) - col("n"))
        .groupBy("group", "n_rows", "n_values")
        .agg(*(_value_at(position).alias(name) for name, position in positions.items()))
        .select("group.*", "n_rows", "n_values", *quantiles)
    )


def _find_quantile_buckets(
    value_counts: DataFrame, positions: Sequence[Column]
) -> DataFrame:
    """Return the buckets covering `positions`, with group totals and start offsets (`below`)."""
    group_window = Window.partitionBy("group")
    buckets = (
        value_counts.groupBy("group", "band")
        .agg(F.sum("n").alias("n"), expr("sum(if(value IS NULL, 0, n)) AS n_values"))
        .withColumns(
            {
                "below": F.sum("n").over(group_window.orderBy("band")) - col("n"),
                "n_rows": F.sum("n").over(group_window),
                "n_values": F.sum("n_values").over(group_window),
            }
        )
    )
    is_required = reduce(or_, map(_covers_position, positions), col("n_values") == 0)
    return buckets.filter(is_required).drop("n")


def _covers_position(position: Column) -> Column:
    """Check whether the range `[below, below + n)` contains the floor or ceiling of `position`."""
    return (col("below") <= ceil(position)) & (floor(position) < expr("below + n"))


def _value_at(position: Column) -> Column:
    adjacent_value = when(_covers_position(position), col("value"))
    low = F.min(adjacent_value)
    high = F.max(adjacent_value)
    fraction = position - floor(position)
    return when(low == high, low).otherwise(low * (1 - fraction) + high * fraction)
