"""Reports on price and assortment changes over time."""

from pyspark.sql import DataFrame, SparkSession

from racklens.analytics import trends
from racklens.sources.inputs import read_history


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additions, removals and changes between the two latest snapshots."""
    return trends.diff_latest_snapshots(read_history(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price increase and decrease in the catalog history."""
    return trends.detect_price_changes(read_history(spark, data_dir))


def filled_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's price per snapshot over its lifetime, forward-filling gaps."""
    return trends.forward_fill_prices(read_history(spark, data_dir))


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price index (base 100) that is unaffected by added or removed articles."""
    return trends.compute_price_index(read_history(spark, data_dir))


def assortment_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and removed articles per snapshot."""
    return trends.compute_assortment_churn(read_history(spark, data_dir))


def article_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each article's first and last seen dates, availability gaps and first markdown."""
    return trends.summarize_article_lifecycle(read_history(spark, data_dir))
