"""Train/holdout split of articles for model evaluation."""

from pyspark.sql import Column
from pyspark.sql.functions import col

HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Flag holdout rows by style to avoid leakage, as colour variants share a name and price."""
    return col("style_id") % HOLDOUT_MODULUS == 0
