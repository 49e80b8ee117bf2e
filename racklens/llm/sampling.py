"""Bounded, deterministic sampling for fitting classifiers and indexes."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    create_map,
    desc,
    floor,
    least,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from racklens.operators.rows import keep_first
from racklens.scratch import materialize

_N_BANDS = 128


def bounded_sample(
    df: DataFrame, max_rows: int, stratum_col: str | None = None, max_strata: int = 500
) -> DataFrame:
    """Return a materialized sample of up to `max_rows` distinct rows with the smallest hashes.

    If `stratum_col` is set, each of its non-null values is sampled separately, and more than
    `max_strata` values raise an error. The result is independent of duplicates and partitioning.

    Only rows whose normalized hash is below the sampling rate are shuffled. The initial rate
    assumes few duplicates. If it yields too few distinct rows, the rate is re-estimated from their
    count and the input is scanned again.
    """
    hashed = df.withColumns(
        {
            "_stratum": col(stratum_col) if stratum_col else lit("all"),
            "_place": shiftrightunsigned(xxhash64(*df.columns), 11) / 2.0**53,
        }
    )
    stratum_sizes = dict(
        hashed.groupBy("_stratum").count().dropna().take(max_strata + 1)
    )
    if len(stratum_sizes) > max_strata:
        raise ValueError(
            f"{stratum_col} has more than {max_strata} values; is it a class label?"
        )
    target_size = 1.25 * max_rows + 32
    rates = {stratum: target_size / size for stratum, size in stratum_sizes.items()}
    while True:
        sample_df = materialize(
            hashed.filter(col("_place") < _lookup_by_stratum(rates)).distinct()
        )
        counts, cutoffs = _find_sample_cutoffs(sample_df, rates, max_rows)
        underfilled = [
            stratum
            for stratum, rate in rates.items()
            if rate < 1 and counts[stratum] < max_rows
        ]
        if not underfilled:
            return sample_df.filter(
                col("_place") <= _lookup_by_stratum(cutoffs)
            ).select(*df.columns)
        rates |= {
            stratum: rates[stratum] * target_size / (counts[stratum] + 1)
            for stratum in underfilled
        }


def _find_sample_cutoffs(
    sample_df: DataFrame, rates: Mapping, max_rows: int
) -> tuple[Counter, dict]:
    """Return each stratum's row count, capped at `max_rows`, and the normalized hash at that rank.

    Rows are counted per hash band, so only the band containing the cutoff needs to be sorted.
    """
    band_width = least(_lookup_by_stratum(rates), lit(1.0)) / _N_BANDS
    banded = sample_df.select(
        "_stratum", "_place", floor(col("_place") / band_width).alias("band")
    )
    n_before = F.sum("size").over(Window.partitionBy("_stratum").orderBy("band")) - col(
        "size"
    )
    band_sizes = banded.groupBy("_stratum", "band").agg(count("*").alias("size"))
    included_bands = band_sizes.withColumn("n_before", n_before).filter(
        col("n_before") < max_rows
    )
    cutoff_bands = keep_first(included_bands, ["_stratum"], [desc("band")])
    rank = col("n_before") + row_number().over(
        Window.partitionBy("_stratum").orderBy("_place")
    )
    cutoffs = (
        banded.join(broadcast(cutoff_bands), ["_stratum", "band"])
        .withColumn("rank", rank)
        .filter(col("rank") <= max_rows)
        .groupBy("_stratum")
        .agg(F.max("rank"), F.max("_place"))
        .collect()
    )
    return Counter({row[0]: row[1] for row in cutoffs}), {
        row[0]: row[2] for row in cutoffs
    }


def _lookup_by_stratum(values_by_stratum: Mapping[object, float]) -> Column:
    entries = [lit(part) for entry in values_by_stratum.items() for part in entry]
    return create_map(*entries)[col("_stratum")] if entries else lit(None)
