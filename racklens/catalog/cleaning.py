"""Clean raw detail rows into typed catalog rows with a single shuffle."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, when

from racklens.functions import materials, parsing, text
from racklens.operators.rows import keep_first
from racklens.schemas import CATALOG, CATALOG_KEY, SNAPSHOT, TIME

ID_COLUMNS = ("product_id", "style_id", "color_id")

REJECT_REASONS = tuple(f"bad_{name}" for name in (*ID_COLUMNS, SNAPSHOT))

NORMALIZED_COLUMNS = (
    "row_no",
    *ID_COLUMNS,
    "product_name",
    "color_name",
    "fit",
    "product_price",
    "size_number",
    "size_model",
    "composition",
    "sustainable",
    SNAPSHOT,
)

_ROW_COUNT_EXPRS = {
    "n_details": "sum(n)",
    "n_rejected": "sum(n) FILTER (WHERE fate = 'rejected')",
    "n_marked": "sum(n) FILTER (WHERE fate = 'marked')",
}


def normalize_details(details: DataFrame) -> DataFrame:
    """Cast and normalise the rows with valid ids and timestamps, preserving any extra columns."""
    return details.filter(_reject_reason().isNull()).withColumns(_typed_columns())


def get_rejected_details(details: DataFrame) -> DataFrame:
    """Return the raw rows rejected by `normalize_details`, with a `reason` column."""
    return details.withColumn("reason", _reject_reason()).filter("reason IS NOT NULL")


def get_candidate_rows(details: DataFrame) -> DataFrame:
    """Return the normalised rows eligible for the catalog: those without a layer marker."""
    return normalize_details(details).filter(
        ~materials.has_layer_marker(col("composition"))
    )


def last_rows(
    candidates: DataFrame, order: Sequence[str] = ("row_no",), scope: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by `scope` and catalog key, keeping the last candidate in crawl `order`."""
    return keep_first(
        candidates, [*scope, *CATALOG_KEY], [desc(name) for name in order]
    )


def select_outer_fabric_rows(
    details: DataFrame, order: Sequence[str] = ("row_no",), scope: Sequence[str] = ()
) -> DataFrame:
    """Select the last outer fabric row per catalog key, falling back to the last lining row."""
    is_outer = coalesce(col("layer_label") == materials.OUTER_LAYER, lit(True))
    candidates = get_candidate_rows(details).withColumn("is_outer", is_outer)
    return last_rows(candidates, ["is_outer", *order], scope)


def clean_catalog(
    details: DataFrame, order: Sequence[str] = ("row_no",), scope: Sequence[str] = ()
) -> DataFrame:
    """Build the catalog using the original cleaning rules, with the `scope` columns first.

    Each article's last row is used even if it describes a lining, and material shares are parsed
    by position. This keeps new snapshots comparable with the stored history.
    """
    shares = materials.shares_by_position(col("composition"))
    deduplicated = last_rows(get_candidate_rows(details), order, scope)
    return deduplicated.withColumns(shares).select(*scope, *CATALOG.names)


def clean_catalog_by_name(
    details: DataFrame, order: Sequence[str] = ("row_no",), scope: Sequence[str] = ()
) -> DataFrame:
    """Return the same articles as `clean_catalog`, with outer fabric shares parsed by name."""
    shares = materials.shares_by_name(col("composition"))
    deduplicated = select_outer_fabric_rows(details, order, scope)
    return deduplicated.withColumns(shares).select(*scope, *CATALOG.names)


def get_cleaning_function(shares_by_name: bool) -> Callable[..., DataFrame]:
    """Return the cleaning function selected by a job's `shares_by_name` option."""
    return clean_catalog_by_name if shares_by_name else clean_catalog


def dropped_row_metrics(weight: str) -> list[Column]:
    """Build `observe` metrics for total, rejected (also by reason) and layer-marked detail rows.

    Counts are weighted by the `weight` column.
    """
    conditions = {"n_details": lit(True)}
    conditions |= {
        f"n_{outcome}": _cleaning_outcome() == outcome
        for outcome in ("rejected", "marked")
    }
    conditions |= {
        f"n_{reason}": _reject_reason() == reason for reason in REJECT_REASONS
    }
    return [
        coalesce(F.sum(when(condition, col(weight))), lit(0)).alias(name)
        for name, condition in conditions.items()
    ]


def count_cleaning_outcomes(
    details: DataFrame, scope: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Count the rejected, layer-marked, superseded and kept rows of `clean_catalog` per `scope`.

    Counts are weighted by the `weight` column, if given.
    """
    count_exprs = _ROW_COUNT_EXPRS | {
        "n_superseded": "sum(n - 1) FILTER (WHERE fate = 'candidate')",
        "n_catalog": "count_if(fate = 'candidate')",
    }
    candidate_columns = {
        name: when(col("fate") == "candidate", value)
        for name, value in _typed_columns().items()
    }
    return (
        details.withColumn("fate", _cleaning_outcome())
        .withColumns(candidate_columns)
        .groupBy(*scope, "fate", *CATALOG_KEY)
        .agg((F.sum(weight) if weight else count("*")).alias("n"))
        .groupBy(*scope)
        .agg(*_count_columns(count_exprs))
    )


def _count_columns(count_exprs: Mapping[str, str]) -> list[Column]:
    return [
        F.expr(f"coalesce({expr}, 0) AS {name}") for name, expr in count_exprs.items()
    ]


def _cleaning_outcome() -> Column:
    return (
        when(_reject_reason().isNotNull(), "rejected")
        .when(materials.has_layer_marker(col("composition")), "marked")
        .otherwise("candidate")
    )


def _reject_reason() -> Column:
    checks = {name: parsing.is_padded_id(col(name)) for name in ID_COLUMNS}
    checks[SNAPSHOT] = parsing.parse_timestamp(col(SNAPSHOT)).isNotNull()
    return coalesce(
        *(when(ok, None).otherwise(f"bad_{name}") for name, ok in checks.items())
    )


def _typed_columns() -> dict[str, Column]:
    """Return the cast and normalisation expressions for rows that pass validation."""
    return {
        **{name: parsing.parse_padded_id(col(name)) for name in ID_COLUMNS},
        SNAPSHOT: col(SNAPSHOT).try_cast(TIME),
        "product_name": text.normalize_name(col("product_name")),
        "color_name": text.normalize_color(col("color_name")),
        "fit": text.normalize_fit(col("fit")),
        "product_price": parsing.parse_price(col("product_price")),
        "size_number": parsing.size_number(col("size")),
        "size_model": parsing.size_model(col("size")),
    }
