"""Jobs that train models on the catalog and return predictions alongside the actual values."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from racklens.catalog.categories import attach_category
from racklens.catalog.snapshots import get_current_rows
from racklens.models import fit, markdown, price, segments
from racklens.models.holdout import is_held_out
from racklens.schemas import MATERIALS
from racklens.scratch import materialize, output_folder
from racklens.sources.inputs import read_history, read_table


def price_model(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    max_buckets: int = 2**22,
    max_deviations: float = 2.5,
) -> DataFrame:
    """Train a price model on article features, save it and predict every article's price.

    The model has at most `max_buckets` feature weights and is trained on log prices clipped to
    `max_deviations` standard deviations.
    """
    priced_articles = get_current_rows(read_history(spark, data_dir)).filter(
        "product_price > 0"
    )
    listings = read_table(spark, data_dir, "raw_listings")
    articles = materialize(attach_category(materialize(priced_articles), listings))
    articles = articles.withColumn("is_held_out", is_held_out())
    model_path = target or output_folder(spark, "price-model")
    train_df = articles.filter("NOT is_held_out")
    price.train_price_model(train_df, max_buckets, max_deviations).save(model_path)
    return price.predict_prices(PipelineModel.load(model_path), articles).select(
        "product_id", "is_held_out", "product_price", "predicted_price"
    )


def infer_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each article's fit from its name so articles with a missing fit can be counted."""
    split = (
        when(isnull("fit"), "unknown")
        .when(is_held_out(), "held_out")
        .otherwise("training")
    )
    articles = materialize(
        get_current_rows(read_history(spark, data_dir)).select(
            "product_id", "style_id", "product_name", "fit", split.alias("row_use")
        )
    )
    rules = fit.learn_fit_rules(articles.filter("row_use = 'training'"))
    return fit.predict_fits(rules, articles).drop("style_id", "product_name")


def product_segments(
    spark: SparkSession, data_dir: str, *, n_segments: int = 6
) -> DataFrame:
    """Cluster articles by price and materials to identify candidate product types to offer."""
    priced_articles = get_current_rows(read_history(spark, data_dir)).filter(
        "product_price > 0"
    )
    articles = materialize(
        priced_articles.select("product_id", "product_price", *MATERIALS)
    )
    return segments.segment_articles(articles, n_segments).drop(*MATERIALS)


def markdown_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each article's markdown probability against the outcome in the latest snapshot."""
    return markdown.backtest_markdown_risk(read_history(spark, data_dir))


def markdown_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each article's markdown probability for the next crawl from the full history."""
    return markdown.predict_markdown_risk(read_history(spark, data_dir))
