"""Price and assortment trends across snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    exp,
    expr,
    first,
    isnotnull,
    lag,
    last,
    lead,
    max_by,
    struct,
    when,
    zeroifnull,
)

from racklens.catalog.snapshots import (
    get_article_prices,
    article_window,
    snapshot_window,
    get_current_rows,
    in_snapshots,
    get_latest_snapshot_times,
    build_snapshot_calendar,
)
from racklens.schemas import CATALOG, SNAPSHOT


def diff_latest_snapshots(history: DataFrame) -> DataFrame:
    """Diff the two latest snapshots, returning each article's change type and changed columns."""
    compare_cols = sorted(set(CATALOG.names) - {"product_id", SNAPSHOT})
    snapshot_times = get_latest_snapshot_times(history, 2)
    new, old = (
        get_current_rows(history.filter(in_snapshots(times))).select(
            "product_id", struct(*compare_cols).alias(side)
        )
        for side, times in (("new", snapshot_times[:1]), ("old", snapshot_times[1:]))
    )
    diff_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in compare_cols
    )
    changed_cols_sql = (
        f"if(old IS NULL OR new IS NULL, array(), array_compact(array({diff_sql})))"
    )
    return (
        new.join(old, "product_id", "full")
        .withColumn("changed_columns", expr(changed_cols_sql))
        .selectExpr(
            "product_id",
            """CASE WHEN old IS NULL THEN 'added'
                    WHEN new IS NULL THEN 'removed'
                    WHEN size(changed_columns) > 0 THEN 'changed'
                    ELSE 'same' END AS change_type""",
            "old.product_price AS old_price",
            "new.product_price AS new_price",
            "changed_columns",
        )
    )


def detect_price_changes(history: DataFrame) -> DataFrame:
    """Return every price increase or decrease relative to the article's last known price."""
    return (
        _with_previous_price(
            get_article_prices(history.filter("product_price IS NOT NULL"))
        )
        .filter("price != previous_price")
        .selectExpr(
            "product_id",
            SNAPSHOT,
            "previous_datetime",
            "previous_price AS old_price",
            "price AS new_price",
            "try_divide(price, previous_price) AS price_ratio",
        )
    )


def forward_fill_prices(history: DataFrame) -> DataFrame:
    """Forward-fill each article's price across all snapshots from its first to last appearance.

    Each observation is exploded only up to the next one, so no surplus rows are generated.
    """
    calendar = build_snapshot_calendar(history)
    window = article_window()
    priced_at = when(isnotnull("price"), col(SNAPSHOT))
    return (
        get_article_prices(history)
        .join(calendar, SNAPSHOT)
        .select(
            "product_id",
            col("snapshot_no").alias("seen_in"),
            lead("snapshot_no").over(window).alias("seen_next"),
            last("price", ignorenulls=True).over(window).alias("price"),
            F.max(priced_at).over(window).alias("price_datetime"),
        )
        .selectExpr(
            "*",
            "explode(sequence(seen_in, coalesce(seen_next - 1, seen_in))) AS snapshot_no",
        )
        .join(calendar, "snapshot_no")
        .selectExpr(
            "product_id",
            SNAPSHOT,
            "price",
            "price_datetime",
            "snapshot_no = seen_in AS is_present",
        )
    )


def compute_price_index(history: DataFrame) -> DataFrame:
    """Compute a chained Jevons index; each link uses only articles priced in both its snapshots."""
    transitions = _aggregate_snapshot_transitions(
        get_article_prices(history, above_zero=True),
        n_matched="count(price / previous_price)",
        log_link="avg(ln(price / previous_price))",
    )
    return transitions.select(
        SNAPSHOT,
        "n_matched",
        exp("log_link").alias("link"),
        (exp(F.sum("log_link").over(snapshot_window())) * 100).alias("index_value"),
    )


def compute_assortment_churn(history: DataFrame) -> DataFrame:
    """Count new, retained, returning and removed articles per snapshot."""
    previous_count = lag("n_articles", default=0).over(snapshot_window())
    return _aggregate_snapshot_transitions(
        get_article_prices(history), n_kept="count(*)"
    ).select(
        SNAPSHOT,
        "n_articles",
        "n_new",
        "n_kept",
        expr("n_articles - n_new - n_kept AS n_returned"),
        (previous_count - col("n_kept")).alias("n_gone"),
    )


def summarize_article_lifecycle(history: DataFrame) -> DataFrame:
    """Summarise each article's first and last appearance, listed periods and first markdown."""
    window = article_window()
    return (
        get_article_prices(history, above_zero=True)
        .join(build_snapshot_calendar(history), SNAPSHOT)
        .withColumns(
            {
                "seen_before": lag("snapshot_no").over(window),
                "launch_price": first("price", ignorenulls=True).over(window),
            }
        )
        .groupBy("product_id")
        .agg(
            F.min(SNAPSHOT).alias("first_seen"),
            F.max(SNAPSHOT).alias("last_seen"),
            count("*").alias("n_snapshots"),
            expr("count_if(seen_before IS DISTINCT FROM snapshot_no - 1) AS n_spells"),
            bool_or("is_newest").alias("is_active"),
            F.max("launch_price").alias("launch_price"),
            F.min("price").alias("lowest_price"),
            expr(
                f"min({SNAPSHOT}) FILTER (WHERE price < launch_price) AS first_markdown"
            ),
        )
    )


def _with_previous_price(prices: DataFrame) -> DataFrame:
    """Add the timestamp and price of each article's previous observation."""
    window = article_window()
    return prices.withColumns(
        {
            "previous_datetime": lag(SNAPSHOT).over(window),
            "previous_price": lag("price").over(window),
        }
    )


def _aggregate_snapshot_transitions(prices: DataFrame, **measures: str) -> DataFrame:
    """Compute `n_articles` and `n_new` per snapshot, plus `measures` over the retained articles.

    Articles are grouped by the snapshot of their previous appearance. Only the latest group can be
    from the immediately preceding snapshot, which avoids joining articles to the snapshot calendar.
    Measures default to 0 when no articles were retained from that snapshot.
    """
    is_consecutive = col("previous_datetime") == lag(SNAPSHOT).over(snapshot_window())
    return (
        _with_previous_price(prices)
        .groupBy(SNAPSHOT, "previous_datetime")
        .agg(
            count("*").alias("n"),
            *(expr(sql).alias(name) for name, sql in measures.items()),
        )
        .groupBy(SNAPSHOT)
        .agg(
            F.sum("n").alias("n_articles"),
            expr("sum(if(previous_datetime IS NULL, n, 0)) AS n_new"),
            F.max("previous_datetime").alias("previous_datetime"),
            *(max_by(name, "previous_datetime").alias(name) for name in measures),
        )
        .withColumns(
            {name: zeroifnull(when(is_consecutive, col(name))) for name in measures}
        )
    )
