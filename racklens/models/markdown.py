"""Estimate the probability that an article is marked down by the next snapshot.

Prices are grouped by three features: the price relative to launch, the direction of the last
change, and the cents, since retailers signal sale prices through price endings. The risk is the
group's historical markdown rate, smoothed towards the parent group's rate when examples are scarce.
Only integer counts are aggregated, so the result does not depend on how the data is partitioned.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    first,
    lag,
    lead,
    lit,
)

from racklens.catalog.snapshots import (
    get_article_prices,
    article_window,
    in_snapshots,
    get_latest_snapshot_times,
)
from racklens.scratch import materialize

# Ordered from coarse to fine. There are at most 4 * 4 * 100 feature combinations.
FEATURE_EXPRS = {
    "standing": "if(price > 2 * launch_price, 2, int(signum(price - launch_price)))",
    "last_move": "coalesce(int(signum(price - price_before)), 2)",
    "cents": "int(pmod(rint(price * 100), 100))",
}

# Weight of the prior (the parent group's markdown rate), as a pseudo-count of examples.
PRIOR_EXAMPLES = 20


def predict_markdown_risk(history: DataFrame) -> DataFrame:
    """Return the `price` and markdown `risk` of each priced article in the latest snapshot."""
    is_latest = in_snapshots(get_latest_snapshot_times(history, 1))
    examples = materialize(_build_examples(history))
    return (
        examples.filter(is_latest)
        .join(broadcast(_risk_by_features(examples)), list(FEATURE_EXPRS))
        .select("product_id", "price", "risk")
    )


def backtest_markdown_risk(history: DataFrame) -> DataFrame:
    """Predict markdown risk with the latest snapshot held out and join the actual outcomes."""
    is_latest = in_snapshots(get_latest_snapshot_times(history, 1))
    outcomes = get_article_prices(history.filter(is_latest).filter("product_price > 0"))
    return (
        predict_markdown_risk(history.filter(~is_latest))
        .withColumnRenamed("price", "previous_price")
        .join(outcomes, "product_id")
        .selectExpr(
            "product_id", "previous_price", "price < previous_price AS was_cut", "risk"
        )
    )


def _build_examples(history: DataFrame) -> DataFrame:
    """Build features and a `was_cut` label per price. The label is null without a later price."""
    window = article_window()
    helper_cols = {
        "launch_price": first("price").over(window),
        "price_before": lag("price").over(window),
    }
    return (
        get_article_prices(history.filter("product_price > 0"))
        .withColumns(
            {**helper_cols, "was_cut": lead("price").over(window) < col("price")}
        )
        .withColumns({name: expr(sql) for name, sql in FEATURE_EXPRS.items()})
        .drop(*helper_cols)
    )


def _risk_by_features(examples: DataFrame) -> DataFrame:
    counts = examples.groupBy(*FEATURE_EXPRS).agg(
        count("was_cut").alias("n_examples"), count_if("was_cut").alias("n_cuts")
    )
    risk, prior_examples = lit(0.5), 2
    for depth in range(1, len(FEATURE_EXPRS) + 1):
        window = Window.partitionBy(*list(FEATURE_EXPRS)[:depth])
        n_cuts = F.sum("n_cuts").over(window)
        n_examples = F.sum("n_examples").over(window)
        risk = (n_cuts + risk * prior_examples) / (n_examples + prior_examples)
        prior_examples = PRIOR_EXAMPLES
    return counts.select(*FEATURE_EXPRS, risk.alias("risk"))
