"""Page store: resolve each URL in a crawl to its latest usable fetch."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    isnotnull,
    length,
    max_by,
    posexplode,
    struct,
    when,
)

from racklens.functions.markup import Selector
from racklens.operators.bounded import semi_join
from racklens.operators.elements import select_elements
from racklens.operators.joins import salted_join
from racklens.operators.rows import keep_first
from racklens.scratch import materialize
from racklens.session import small_batches

PAGE_KEY = ("run_id", "url")
FETCH_ORDER = ("fetched_at", "fetch_id")


def is_usable() -> Column:
    """Return whether a fetch has HTTP status 200 and an HTML body. Never null."""
    return expr("http_status <=> 200 AND html IS NOT NULL")


def resolve_pages(fetches_df: DataFrame) -> DataFrame:
    """Return the latest usable fetch, its HTML length and the fetch count per crawl and URL.

    A later failed fetch does not invalidate a page. Only the length is shuffled, not the HTML.
    """
    return (
        fetches_df.select(
            *PAGE_KEY, *FETCH_ORDER, when(is_usable(), length("html")).alias("size")
        )
        .distinct()
        .groupBy(*PAGE_KEY)
        .agg(
            F.max(when(isnotnull("size"), struct(*FETCH_ORDER, "size"))).alias("page"),
            count("*").alias("n_fetches"),
        )
        .selectExpr(*PAGE_KEY, "page.fetch_id", "page.size AS html_length", "n_fetches")
    )


def summarize_fetch_attempts(fetches_df: DataFrame) -> DataFrame:
    """Return the fetch count and last HTTP status per crawl and URL, without reading the HTML."""
    return (
        fetches_df.select(*PAGE_KEY, *FETCH_ORDER, "http_status")
        .distinct()
        .groupBy(*PAGE_KEY)
        .agg(
            count("*").alias("n_fetches"),
            max_by("http_status", struct(*FETCH_ORDER)).alias("last_status"),
        )
    )


def lookup_pages(page_keys_df: DataFrame, fetches_df: DataFrame) -> DataFrame:
    """Add the raw `html` to each row by crawl and URL, or null if the page is missing.

    A small set of URLs is pushed down to the scan; a very large one requires shuffling the HTML.
    The other jobs join parsed pages instead, which are much smaller.
    """
    usable_df = semi_join(fetches_df.filter(is_usable()), page_keys_df, "url")
    return salted_join(
        page_keys_df,
        _get_latest_fetches(usable_df).select(*PAGE_KEY, "html"),
        PAGE_KEY,
        "left",
    )


def parse_pages(
    fetches_df: DataFrame,
    selectors: Mapping[str, Selector],
    key: Sequence[str] = PAGE_KEY,
) -> DataFrame:
    """Return one row per `key` (crawl and URL by default), with a column of matches per selector.

    Pages are parsed before the latest fetch is chosen, so only the matches are shuffled. A
    frequently fetched URL is parsed once per Arrow batch and shuffled once per task.
    """

    def deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sort_indices = pc.sort_indices(
            batch, [(name, "ascending") for name in FETCH_ORDER]
        )
        page_keys = zip(*(batch[name].take(sort_indices).to_pylist() for name in key))
        return batch.take(
            pa.array(
                dict(zip(page_keys, sort_indices.to_pylist())).values(), pa.int64()
            )
        )

    usable_df = fetches_df.filter(is_usable()).select(*key, *FETCH_ORDER, "html")
    return _get_latest_fetches(
        select_elements(usable_df, selectors, thin_out=deduplicate_batch), key
    )


def checkpoint_parsed_pages(
    fetches_df: DataFrame,
    selectors: Mapping[str, Selector],
    key: Sequence[str] = PAGE_KEY,
) -> DataFrame:
    """Run `parse_pages` eagerly and materialize the result in the checkpoint directory.

    Uses small Arrow batches so each task receives only a few MB of HTML at a time, even if the
    session has Spark's default batch size, where worker memory scales with 10,000 pages of HTML.
    """
    with small_batches(fetches_df.sparkSession):
        return materialize(parse_pages(fetches_df, selectors, key))


def extract_element_rows(
    fetches_df: DataFrame, selectors: Mapping[str, Selector], fields: Mapping[str, str]
) -> DataFrame:
    """Return one row per page, `selector` and match `pos`, reading the same `fields` from each."""
    selectors = {
        name: replace(selector, fields=fields) for name, selector in selectors.items()
    }
    pages_df = checkpoint_parsed_pages(fetches_df, selectors)
    return (
        pages_df.unpivot(list(PAGE_KEY), list(selectors), "selector", "matches")
        .select(*PAGE_KEY, "selector", posexplode("matches").alias("pos", "match"))
        .select(*PAGE_KEY, "selector", "pos", "match.*")
    )


def _get_latest_fetches(
    usable_df: DataFrame, key: Sequence[str] = PAGE_KEY
) -> DataFrame:
    return keep_first(usable_df, key, [desc(name) for name in FETCH_ORDER]).drop(
        *FETCH_ORDER
    )
