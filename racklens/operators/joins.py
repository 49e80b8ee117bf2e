"""A salted lookup join that spreads hot keys across tasks."""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

# Target number of rows per salt bucket. A key with more rows than this is considered hot.
ROWS_PER_SALT_SETTING = "spark.racklens.join.rowsPerSlice"
DEFAULT_ROWS_PER_SALT = "20000"

MAX_SALT_BUCKETS = 4096
MAX_HOT_KEYS = 4096


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Compute `df.join(lookup, on, how)`, salting hot keys to handle skew in `df`.

    Rows with a hot key are salted by a hash of all their columns, and the key's lookup rows are
    replicated to every salt bucket; other keys are joined as usual. Hashing is deterministic across
    task retries but gives identical rows the same salt, so deduplicate or aggregate them first.
    `df` is read a second time to count its keys, so materialize it if it is expensive to compute.

    Only the `MAX_HOT_KEYS` most frequent keys are salted, which bounds the broadcast; any other key
    accounts for less than one in `MAX_HOT_KEYS` rows. AQE alone is not enough: it cannot split a
    join whose lookup was just aggregated on the join key, and does not account for join fan-out.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    on = list(on)
    key_not_null = reduce(and_, map(isnotnull, on))
    if how == "inner":
        # Filter explicitly so that both reads of `df` have the same plan and reuse its shuffles.
        df = df.filter(key_not_null)
    rows_per_salt = int(
        df.sparkSession.conf.get(ROWS_PER_SALT_SETTING, DEFAULT_ROWS_PER_SALT)
    )
    hot_key_buckets = least(ceil(col("count") / rows_per_salt), lit(MAX_SALT_BUCKETS))
    hot_keys = broadcast(
        df.groupBy(*on)
        .count()
        .filter(col("count") > rows_per_salt)
        .orderBy(desc("count"), *on)
        .limit(MAX_HOT_KEYS)
        .select(*on, hot_key_buckets.alias("_slices"))
    )
    n_buckets = coalesce("_slices", lit(1))
    row_hash = xxhash64(*df.columns)
    # Null keys never match, so those rows can go to any partition.
    salt = when(key_not_null, pmod(row_hash, n_buckets)).otherwise(row_hash)
    salted = df.join(hot_keys, on, "left").select(*df.columns, salt.alias("_slice"))
    replicated_lookup = lookup.join(hot_keys, on, "left").select(
        *lookup.columns, explode(sequence(lit(0), n_buckets - 1)).alias("_slice")
    )
    return salted.join(replicated_lookup, [*on, "_slice"], how).drop("_slice")
