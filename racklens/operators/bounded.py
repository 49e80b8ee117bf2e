"""Size-aware joins for tables that are usually small but unbounded, such as the crawls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, octet_length
from pyspark.sql.types import NumericType, StructField

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 32 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if `df` is within the row and byte limits; otherwise return it as is."""
    renamed_df = df.toDF(*map(str, range(len(df.columns))))
    n_bytes = coalesce(F.sum(sum(map(_byte_size, renamed_df.schema))), lit(0))
    is_small = (count("*") <= max_rows) & (n_bytes <= MAX_BROADCAST_BYTES)
    return broadcast(df) if renamed_df.agg(is_small).first()[0] else df


def semi_join(left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """Return the rows of `left` whose join key `column` is non-null and present in `right`.

    The min and max keys are pushed down to the scan to prune partitions and files. A semi-join
    filters the remaining rows, broadcasting the keys if they are within the row and byte limits.
    """
    keys = right.select(column).distinct()
    key_type = right.schema[column].dataType
    # Collect the bounds as strings to avoid time zone conversion.
    min_key, max_key, n_keys, n_bytes = keys.select(
        F.min(column).cast("string"),
        F.max(column).cast("string"),
        count(column),
        F.sum(octet_length(col(column).cast("string"))),
    ).first()
    in_range = col(column).between(
        lit(min_key).cast(key_type), lit(max_key).cast(key_type)
    )
    if n_keys <= 1:
        return left.filter(in_range)
    keys = keys.filter(in_range)
    if n_keys <= MAX_BROADCAST_ROWS and n_bytes <= MAX_BROADCAST_BYTES:
        keys = broadcast(keys)
    return left.filter(in_range).join(keys, column, "semi").select(*left.columns)


def _byte_size(column: StructField) -> Column:
    if isinstance(column.dataType, NumericType):
        return lit(8)
    return coalesce(octet_length(col(column.name).cast("string")), lit(0)).cast("long")
