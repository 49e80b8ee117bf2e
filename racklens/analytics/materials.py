"""Material analysis: composition shares, raw material usage and common blends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    lag,
)

from racklens.analytics.pricing import compute_median_prices
from racklens.catalog.cleaning import select_outer_fabric_rows
from racklens.catalog.snapshots import get_current_rows, deduplicate_history
from racklens.functions import materials
from racklens.functions.parsing import first_number
from racklens.operators.rows import keep_first, top_n_per_group
from racklens.schemas import MATERIALS, SNAPSHOT


def compute_material_shares(details: DataFrame) -> DataFrame:
    """Return each distinct composition's row count and shares, parsed by position and by name."""
    composition = col("composition")
    shares_by_name = materials.shares_by_name(composition)
    named_columns = {f"named_{name}": share for name, share in shares_by_name.items()}
    return (
        details.groupBy("composition")
        .agg(count_distinct("row_no").alias("n_rows"))
        .withColumns({**materials.shares_by_position(composition), **named_columns})
    )


def summarize_material_usage(history: DataFrame) -> DataFrame:
    """Count the articles using each material per snapshot, with its mean and maximum share."""
    return (
        deduplicate_history(history, *MATERIALS)
        .unpivot([SNAPSHOT, "product_id"], list(MATERIALS), "material", "share")
        .filter("share > 0")
        .groupBy(SNAPSHOT, "material")
        .agg(
            count_distinct("product_id").alias("n_articles"),
            avg("share").alias("mean_share"),
            F.max("share").alias("max_share"),
        )
    )


def compute_material_mix(history: DataFrame) -> DataFrame:
    """Compute the article count and average shares per snapshot, fit and material in use.

    `mean_share` averages over articles that use the material, and `mix_share` over all articles.
    """
    return (
        history.unpivot(
            [SNAPSHOT, "fit", "product_id"], list(MATERIALS), "material", "share"
        )
        .groupBy(SNAPSHOT, "fit", "material")
        .agg(
            expr("count(DISTINCT if(share > 0, product_id, NULL)) AS n_articles"),
            expr("avg(if(share > 0, share, NULL)) AS mean_share"),
            avg("share").alias("mix_share"),
        )
        .filter("n_articles > 0")
    )


def compute_material_breakdown(details: DataFrame) -> DataFrame:
    """Compute the article count and mean share of every outer fabric material per snapshot."""
    token = col("token")
    return (
        select_outer_fabric_rows(details)
        .withColumn("token", explode(materials.composition_tokens(col("composition"))))
        .withColumns(
            {"material": materials.material_name(token), "share": first_number(token)}
        )
        .filter("material != ''")
        .groupBy(SNAPSHOT, "material")
        .agg(
            count_distinct("product_id").alias("n_articles"),
            (avg("share") / 100).alias("mean_share"),
        )
    )


def find_common_blends(history: DataFrame, n_blends: int = 5) -> DataFrame:
    """Return the most common complete blends per fit among current rows, with median prices."""
    articles = get_current_rows(history).filter(materials.is_complete_blend())
    blends = compute_median_prices(articles, ["fit", *MATERIALS]).withColumnRenamed(
        "n_rows", "n_articles"
    )
    order = [desc(name) for name in ("n_articles", *MATERIALS)]
    return top_n_per_group(blends, ["fit"], order, n_blends, "blend_rank").select(
        "fit", "blend_rank", *MATERIALS, "n_articles", "median_price"
    )


def detect_fabric_changes(fabrics: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Detect material share changes above `tolerance` since each article's previous observation.

    Rows without a positive share are ignored. The rest are deduplicated per article and snapshot,
    keeping the highest `row_no`.
    """
    valid_fabrics = fabrics.filter(greatest(*MATERIALS) > 0)
    latest = keep_first(valid_fabrics, ["product_id", SNAPSHOT], [desc("row_no")])
    window = Window.partitionBy("product_id").orderBy(SNAPSHOT)
    differences = (F.abs(col(f"new_{name}") - col(f"old_{name}")) for name in MATERIALS)
    return latest.select(
        "product_id",
        SNAPSHOT,
        lag(SNAPSHOT).over(window).alias("previous_datetime"),
        *(lag(name).over(window).alias(f"old_{name}") for name in MATERIALS),
        *(col(name).alias(f"new_{name}") for name in MATERIALS),
    ).filter(greatest(*differences) > tolerance)
