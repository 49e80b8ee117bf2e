"""Like-for-like price comparison of rival products with their closest main catalog matches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, desc, lit, xxhash64

from racklens.functions.text import word_set
from racklens.operators.joins import salted_join
from racklens.operators.quantiles import exact_quantiles
from racklens.operators.similarity import exact_similarity_join
from racklens.schemas import SNAPSHOT
from racklens.scratch import materialize

_OFFER, _NAME, _CHOICE = (
    [SNAPSHOT, key] for key in ("left_words", "right_words", "choice")
)


def compare_prices(
    main: DataFrame, rival: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Compare each priced `rival` row with the median price of its comparables in `main`.

    Comparables are the priced articles in the same snapshot whose names have the highest Jaccard
    `similarity` at or above `threshold`, including ties. Each article counts once, at its lowest
    matched price. For unmatched rows, `n_articles` is 0 and the other three metrics are null.

    Names are compared as word sets, once across all snapshots. Products with the same comparables
    share one median, which avoids rereading the articles of a very common name for each product.
    """
    words = word_set(col("product_name"))
    main_offers = materialize(
        main.filter("product_price > 0")
        .groupBy(SNAPSHOT, words.alias("left_words"), "product_id")
        .agg(F.min("product_price").alias("price"))
    )
    columns = SNAPSHOT, "product_id", col("product_price").alias("rival_price")
    rival_offers = rival.filter("product_price > 0").select(
        *columns, words.alias("right_words")
    )
    rival_offers = materialize(rival_offers)
    best_matches = materialize(
        _find_most_similar_names(main_offers, rival_offers, threshold)
    )
    # Identify each set of matched names by a 128-bit hash, regardless of its size.
    set_hash = array(*(bit_xor(xxhash64(lit(seed), "left_words")) for seed in range(2)))
    match_sets = materialize(
        best_matches.groupBy(*_NAME, "similarity").agg(set_hash.alias("choice"))
    )

    representatives = match_sets.groupBy(_CHOICE).agg(
        F.min("right_words").alias("right_words")
    )
    matched_names = materialize(
        salted_join(best_matches, representatives, _NAME).select(*_OFFER, "choice")
    )
    comparables = salted_join(main_offers, matched_names, _OFFER).groupBy(
        *_CHOICE, "product_id"
    )
    min_prices = comparables.agg(F.min("price").alias("price"))
    medians = exact_quantiles(min_prices, _CHOICE, "price", {"main_price": 0.5})
    return salted_join(
        rival_offers, salted_join(match_sets, medians, _CHOICE), _NAME, "left"
    ).selectExpr(
        SNAPSHOT,
        "product_id",
        "rival_price",
        "similarity",
        "coalesce(n_values, 0) AS n_articles",
        "main_price",
        "rival_price / main_price AS price_ratio",
    )


def _find_most_similar_names(
    main_offers: DataFrame, rival_offers: DataFrame, threshold: float
) -> DataFrame:
    """Return the most similar main catalog names for each rival name within the same snapshot."""
    pairs = exact_similarity_join(
        main_offers.selectExpr("left_words AS words"),
        rival_offers.selectExpr("right_words AS words"),
        threshold,
    )
    snapshot_pairs = salted_join(
        materialize(pairs), rival_offers.select(_NAME).distinct(), ["right_words"]
    )
    candidates = salted_join(
        materialize(snapshot_pairs), main_offers.select(_OFFER).distinct(), _OFFER
    )
    rank = F.rank().over(Window.partitionBy(_NAME).orderBy(desc("similarity")))
    return candidates.withColumn("rank", rank).filter("rank = 1").drop("rank")
