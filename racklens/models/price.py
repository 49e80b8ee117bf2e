"""Hedonic price model: ridge regression of log price on article attributes."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    stddev_pop,
    transform,
)

from racklens.functions.text import word_set
from racklens.schemas import MATERIALS, schema
from racklens.scratch import materialize

log = logging.getLogger(__name__)

# Hash buckets allocated per distinct feature. Feature hashing supports any number of features.
BUCKETS_PER_FEATURE = 8

# Ridge penalty as a pseudo-count: the number of articles in which each feature has no effect.
PRIOR_ARTICLES = 5

_SHARE_COLUMNS = [f"{name}_feature" for name in MATERIALS]


def train_price_model(
    articles: DataFrame, max_buckets: int = 2**22, max_stddevs: float = 2.5
) -> PipelineModel:
    """Train the price model on catalog rows with a `product_category` and a positive price.

    All rows and features are used. `max_buckets` caps the model size, at the cost of more hash
    collisions. Misparsed prices are off by a factor of 100, so log prices are clipped to within
    `max_stddevs` standard deviations of the mean; pass infinity to disable clipping. On empty
    input, a warning is logged and the model always predicts one dollar.
    """
    label = F.log("product_price").alias("label")
    examples = _with_features(articles).select("traits", *_SHARE_COLUMNS, label)
    examples = materialize(examples.sortWithinPartitions(*examples.columns))
    summary = examples.select(count("*"), avg("label"), stddev_pop("label"))
    n_rows, mean, stddev = summary.first()
    if not n_rows:
        log.warning("there are no priced articles to learn from")
        placeholder = articles.sparkSession.range(1).select(
            lit(1.0).alias("product_price")
        )
        return train_price_model(
            articles.unionByName(placeholder, allowMissingColumns=True)
        )
    clip_margin = max_stddevs * stddev if stddev else 0.0
    lower = lit(mean - clip_margin)
    upper = lit(mean + clip_margin)
    n_features = examples.select(explode("traits")).distinct().count()
    n_buckets = min(1 << (BUCKETS_PER_FEATURE * n_features).bit_length(), max_buckets)
    penalty = PRIOR_ARTICLES / n_rows
    stages = [
        HashingTF(
            numFeatures=n_buckets,
            binary=True,
            inputCol="traits",
            outputCol="trait_flags",
        ),
        _append_shares(n_buckets),
        LinearRegression(
            solver="l-bfgs", regParam=penalty, standardization=False, maxIter=30
        ),
    ]
    clipped = examples.withColumn("label", greatest(lower, least("label", upper)))
    return Pipeline(stages=stages).fit(clipped)


def predict_prices(model: PipelineModel, articles: DataFrame) -> DataFrame:
    """Add a `predicted_price` column.

    An unseen feature has no effect unless its hash collides with a learned one. The collision rate
    is below one in `BUCKETS_PER_FEATURE`, provided training did not reach `max_buckets`.
    """
    return model.transform(_with_features(articles)).select(
        *articles.columns, exp("prediction").alias("predicted_price")
    )


def _append_shares(n_buckets: int) -> SQLTransformer:
    """Build a stage that concatenates `trait_flags` and material shares into sparse `features`.

    `VectorAssembler` produces the same vector, but lists each of the millions of buckets in the
    column metadata, which bloats every downstream plan and task. The JSON round trip is needed
    because SQL cannot access a vector's fields directly.
    """
    flags_ddl = "trait_flags STRUCT<indices: ARRAY<INT>, values: ARRAY<DOUBLE>>"
    size = n_buckets + len(_SHARE_COLUMNS)
    return SQLTransformer(statement=f"""
        WITH opened AS (
            SELECT *, from_json(to_json(struct(trait_flags)), '{flags_ddl}').trait_flags AS _flags
            FROM __THIS__
        )
        SELECT * EXCEPT (_flags), from_json(
            to_json(named_struct('features', named_struct(
                'type', 0,
                'size', {size},
                'indices', concat(_flags.indices, sequence({n_buckets}, {size - 1})),
                'values', concat(_flags.values, array({", ".join(_SHARE_COLUMNS)}))
            ))),
            '{schema(features=VectorUDT()).json()}'
        ).features AS features
        FROM opened
        """)


def _with_features(articles: DataFrame) -> DataFrame:
    def encode_category(name: str) -> Column:
        return concat_ws("=", lit(name), name)

    def encode_words(name: str) -> Column:
        words = coalesce(word_set(col(name)), array())
        return transform(words, lambda word: concat_ws(":", lit(name), word))

    sustainability = expr("if(sustainable != '', 'sustainable', 'conventional')")
    features = concat(
        array(
            encode_category("product_category"), encode_category("fit"), sustainability
        ),
        *map(encode_words, ("product_category", "product_name", "color_name")),
    )
    shares = (expr(f"greatest(0D, least({name}, 1D))") for name in MATERIALS)
    return articles.withColumns(
        {"traits": features, **dict(zip(_SHARE_COLUMNS, shares))}
    )
