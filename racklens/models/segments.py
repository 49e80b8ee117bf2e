"""Product segmentation using k-means on standardised log price and material shares."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, lit, log, stddev_pop

from racklens.schemas import MATERIALS
from racklens.scratch import materialize

MAX_ITERATIONS = 100

# Convergence tolerance: stop when no centroid moves more than this many standard deviations.
TOLERANCE = 0.005


def segment_articles(
    articles: DataFrame, n_segments: int = 6, seed: int = 7
) -> DataFrame:
    """Add a zero-based `segment` id to catalog rows with a positive price.

    Many articles share the same price and material composition, so k-means is fitted on the
    distinct points, weighted by article count.
    """
    points = materialize(articles.groupBy("product_price", *MATERIALS).count())
    n_segments = min(n_segments, points.count())
    if n_segments < 2:
        return articles.withColumn("segment", lit(0))
    features = _standardized(articles, [log("product_price"), *map(col, MATERIALS)])
    # Each initialisation step adds a centroid, and MLlib fails if it ends up with fewer than k.
    model = KMeans(
        k=n_segments,
        initSteps=n_segments - 1,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        weightCol="count",
        predictionCol="segment",
    ).fit(points.withColumn("features", features))
    return model.transform(articles.withColumn("features", features)).drop("features")


def _standardized(df: DataFrame, features: list[Column]) -> Column:
    """Return a vector of the features' z-scores over `df`. Constant features map to 0."""
    stats = df.select(
        *(array(avg(feature), stddev_pop(feature)) for feature in features)
    )
    scaled = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats.first())
    ]
    return array_to_vector(array(*scaled))
