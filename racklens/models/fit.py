"""Predict garment fit from the product name using a decision list.

The model is a DataFrame with one rule per word, so it scales to any vocabulary size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
)

from racklens.functions.text import word_set
from racklens.operators.joins import salted_join

# Pseudo-count of counterexample styles added to every rule, so rare words get lower confidence.
CONFIDENCE_SMOOTHING = 2

# Token added to every name. Its rule predicts the most common fit as a fallback for unseen names.
WILDCARD_WORD = "*"


def learn_fit_rules(articles: DataFrame) -> DataFrame:
    """Learn a `predicted_fit` and `confidence` for each word in the names of labelled articles.

    Colour variants of a style share a name and count as one training example.
    """
    styles = (
        articles.filter("fit IS NOT NULL")
        .select("style_id", "product_name", "fit")
        .distinct()
    )
    return (
        _explode_words(styles)
        .groupBy("word", "fit")
        .agg(count("*").alias("n"))
        .groupBy("word")
        .agg(
            expr("min_by(fit, struct(-n, fit)) AS predicted_fit"),
            (F.max("n") / (F.sum("n") + CONFIDENCE_SMOOTHING)).alias("confidence"),
        )
    )


def predict_fits(rules: DataFrame, articles: DataFrame) -> DataFrame:
    """Add `predicted_fit` from the highest-confidence rule that matches each article's name."""
    keyed_articles = articles.withColumn("name", coalesce("product_name", lit("")))
    distinct_names = keyed_articles.selectExpr("name AS product_name").distinct()
    predictions = (
        salted_join(_explode_words(distinct_names), rules, ["word"])
        .groupBy(col("product_name").alias("name"))
        .agg(expr("min_by(predicted_fit, struct(-confidence, word)) AS predicted_fit"))
    )
    return salted_join(keyed_articles, predictions, ["name"], "left").select(
        *articles.columns, "predicted_fit"
    )


def _explode_words(df: DataFrame) -> DataFrame:
    words = coalesce(word_set(col("product_name")), array())
    return df.withColumn("word", explode(array_append(words, WILDCARD_WORD)))
