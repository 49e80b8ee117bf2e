"""Approximate (MinHash LSH) and exact Jaccard similarity joins between collections of word sets."""

from fractions import Fraction
from math import ceil, log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    col,
    explode,
    floor,
    getbit,
    lit,
    row_number,
    sequence,
    xxhash64,
)

from racklens.operators.joins import salted_join
from racklens.scratch import materialize

# LSH bands are sized so that a pair at the threshold matches in about this fraction of them.
_BAND_MATCH_PROBABILITY = 0.1

# Above this threshold, longer bands would cost more in hashing than they save in candidate pairs.
_HIGHEST_PLANNED_THRESHOLD = 0.9

# Sets with at most this many words are small enough to enumerate their subsets.
_SMALL_SET_SIZE = 9


def approx_similarity_join(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    false_negative_rate: float = 1e-4,
) -> DataFrame:
    """Return the pairs `(left_words, right_words, similarity)` with similarity >= `threshold`.

    Both inputs need a `words` column of sorted, deduplicated arrays. Reported similarities are
    exact. A pair exactly at the threshold is missed with probability `false_negative_rate`; more
    similar pairs are missed far less often, and identical sets always match.
    """
    return _verify_candidates(
        candidate_pairs(left, right, threshold, false_negative_rate), threshold
    )


def exact_similarity_join(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Join like `approx_similarity_join`, but without false negatives.

    The intersection of two similar sets covers at least a `threshold` fraction of each. Small sets
    are therefore joined on subsets of that size, regardless of word frequency. Large sets use
    prefix filtering: they are joined on their rarest words, one more than a similar set can lack.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    sides = [
        side.select("words").filter("size(words) > 0").distinct()
        for side in (left, right)
    ]
    left, right = map(materialize, sides)
    min_ratio = _fraction(threshold)
    size = F.size("words")
    max_missing = floor(
        size.cast("long")
        * (min_ratio.denominator - min_ratio.numerator)
        / min_ratio.denominator
    )
    words = left.union(right).select(explode("words").alias("word"))
    frequencies = materialize(words.groupBy("word").count())

    def explode_subsets(sets: DataFrame, output_col: str) -> DataFrame:
        masks = sequence(lit(0), F.pow(2, size).cast("int") - 1)
        deletion_mask = explode(
            F.filter(masks, lambda mask: bit_count(mask) <= max_missing)
        ).alias("gaps")
        subset = F.filter("words", lambda _, i: getbit("gaps", i) == 0)
        masked_sets = sets.filter(size <= _SMALL_SET_SIZE).select(
            "words", deletion_mask
        )
        return masked_sets.select(
            col("words").alias(output_col), xxhash64(subset).alias("subset")
        )

    def build_prefix_index(sets: DataFrame, output_col: str) -> DataFrame:
        may_match_large = size >= ceil(min_ratio * (_SMALL_SET_SIZE + 1))
        sets = sets.filter(may_match_large).withColumn("set", xxhash64("words"))
        members = sets.select(
            "set", max_missing.alias("n_spare"), explode("words").alias("word")
        )
        rank = row_number().over(Window.partitionBy("set").orderBy("count", "word"))
        ranked = salted_join(members, frequencies, ["word"]).withColumn("rank", rank)
        prefixes = ranked.filter("rank <= n_spare + 1")
        return materialize(prefixes.select(col("set").alias(output_col), "word"))

    subset_pairs = salted_join(
        explode_subsets(left, "left_words"),
        explode_subsets(right, "right_words"),
        ["subset"],
    )
    prefix_pairs = salted_join(
        build_prefix_index(left, "left_set"),
        build_prefix_index(right, "right_set"),
        ["word"],
    )
    prefix_pairs = materialize(prefix_pairs.drop("word").distinct())
    for side, sets in ("left", left), ("right", right):
        set_lookup = sets.select(xxhash64("words"), "words").toDF(
            f"{side}_set", f"{side}_words"
        )
        prefix_pairs = salted_join(prefix_pairs, set_lookup, [f"{side}_set"]).drop(
            f"{side}_set"
        )
    return _verify_candidates(
        subset_pairs.drop("subset").unionByName(prefix_pairs), threshold
    )


def candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    false_negative_rate: float = 1e-4,
) -> DataFrame:
    """Return candidate pairs `(left_words, right_words)`, one row per matching MinHash band.

    Bands shared by many sets are salted across several tasks.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    capped_threshold = min(threshold, _HIGHEST_PLANNED_THRESHOLD)
    band_size = max(1, round(log(_BAND_MATCH_PROBABILITY) / log(capped_threshold)))
    n_bands = ceil(log(false_negative_rate) / log(1 - capped_threshold**band_size))
    minhash_exprs = ", ".join(
        f"array_min(transform(words, word -> xxhash64(word, number, {i})))"
        for i in range(band_size)
    )
    bands_expr = f"transform(sequence(1, {n_bands}), number -> xxhash64({minhash_exprs})) AS bands"

    def explode_bands(sets: DataFrame, output_col: str) -> DataFrame:
        distinct_sets = sets.select("words").filter("size(words) > 0").distinct()
        signatures = materialize(
            distinct_sets.selectExpr(f"words AS {output_col}", bands_expr)
        )
        return signatures.select(output_col, explode("bands").alias("band"))

    pairs = salted_join(
        explode_bands(left, "left_words"), explode_bands(right, "right_words"), ["band"]
    )
    return pairs.drop("band")


def _fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(10_000)


def _verify_candidates(candidates: DataFrame, threshold: float) -> DataFrame:
    min_ratio = _fraction(threshold)
    intersection_size = F.size(array_intersect("left_words", "right_words")).cast(
        "bigint"
    )
    union_size = F.size("left_words") + F.size("right_words") - intersection_size
    return (
        candidates.filter(
            intersection_size * min_ratio.denominator
            >= union_size * min_ratio.numerator
        )
        .withColumn("similarity", intersection_size / union_size)
        .distinct()
    )
