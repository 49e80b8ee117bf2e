"""Extraction and load stages for a batch of completed crawls."""

import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    sequence,
    try_divide,
)

from racklens.catalog import cleaning
from racklens.crawl.details import (
    PARENT_KEY,
    expand_variants,
    get_listed_articles,
    extract_variant_details,
)
from racklens.crawl.listing import LISTING_ELEMENTS, collect_listing
from racklens.crawl.pages import parse_pages
from racklens.crawl.products import PRODUCT_ELEMENTS
from racklens.functions.parsing import format_timestamp
from racklens.operators.bounded import semi_join, broadcast_if_small
from racklens.operators.joins import salted_join
from racklens.schemas import CATALOG_KEY, CRAWL_RUNS, RAW_DETAILS, SNAPSHOT, TIME
from racklens.scratch import materialize, materialize_counted, materialize_observed
from racklens.session import small_batches
from racklens.shop import DEFAULT_SHOP, Shop
from racklens.sources.tables import Ledger, ParquetTable, add_to_quarantine

log = logging.getLogger(__name__)

# The order in which a crawler visits detail rows. Deduplication keeps the last row per article.
CRAWL_ORDER = ("run_id", "last_visit", "swatch_pos", "line_pos")

# Path, relative to the table directory, that stores the coverage of quarantined crawls.
HELD_CRAWLS_PATH = "_held/crawls"


class Crawls:
    """The crawls listed in `runs` (duplicates allowed), backed by the request log `fetches`.

    Requests from other crawls are filtered out at scan time. Stages shared by several steps are
    computed lazily and materialized in the checkpoint directory, so each page is parsed once. Jobs
    that only need the early stages can pass a subset of `elements`.
    """

    def __init__(
        self,
        start_urls: DataFrame,
        runs: DataFrame,
        fetches: DataFrame,
        shop: Shop = DEFAULT_SHOP,
        elements: Sequence[str] = (*LISTING_ELEMENTS, *PRODUCT_ELEMENTS),
    ):
        self.shop = shop
        self.start_urls = start_urls
        self.fetches = semi_join(fetches, runs, "run_id")
        self._runs = runs
        self._stamps = runs.groupBy("run_id").agg(
            format_timestamp(F.max("run_ts")).alias(SNAPSHOT)
        )
        self._selectors = shop.selectors(*elements)
        self._observed: dict[str, int | None] = {}

    @cached_property
    def pages(self) -> DataFrame:
        """The parsed pages. Each task receives HTML in batches of only a few MB."""
        with small_batches(self.fetches.sparkSession):
            return self._store_pages(parse_pages(self.fetches, self._selectors))

    @cached_property
    def listing(self) -> DataFrame:
        """The listing tiles for every start URL."""
        tiles = collect_listing(self.start_urls, self.pages, self.shop)
        return self._store(tiles, count("*").alias("n_listed"))

    @cached_property
    def variants(self) -> DataFrame:
        """The swatches on the page of each listed article."""
        swatches = expand_variants(
            get_listed_articles(self.listing), self.pages, self.shop
        )
        return self._store(swatches, count("*").alias("n_variants"))

    @cached_property
    def _collected(self) -> DataFrame:
        return self._store(
            self.article_details(), *cleaning.dropped_row_metrics("n_visits")
        )

    def start_addresses(self) -> DataFrame:
        """Cross join the distinct start URLs with the crawls still in the request log."""
        # Hash-partition the URLs into blocks to spread the cross join across tasks.
        n_blocks = int(
            self.fetches.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        block_ids = explode(sequence(lit(0), lit(n_blocks - 1)))
        runs = self.fetches.select("run_id").distinct().withColumn("block", block_ids)
        urls = self.start_urls.select(
            "url", pmod(F.hash("url"), n_blocks).alias("block")
        )
        partitioned_urls = urls.distinct().repartition(n_blocks, "block")
        return partitioned_urls.join(runs, "block").select("run_id", "url")

    def article_details(self) -> DataFrame:
        """Return timestamped detail rows per listed article, each representing `n_visits` visits."""
        timestamps = broadcast_if_small(self._stamps)
        return extract_variant_details(self.variants, self.pages, self.shop).join(
            timestamps, "run_id"
        )

    def details(self) -> DataFrame:
        """Return detail rows for every visit, as a crawler without a cache would collect them."""
        visit_key = ["run_id", "start_id", "listing_pos"]
        visits = self.listing.selectExpr(*visit_key, "product_id AS parent_id")
        columns = [name for name in RAW_DETAILS.names if name != "row_no"]
        return salted_join(visits, self.article_details(), PARENT_KEY).select(
            *visit_key, "swatch_pos", "line_pos", *columns
        )

    def catalog_per_run(self, shares_by_name: bool = False) -> DataFrame:
        """Return catalog rows cleaned separately for each crawl, including their `run_id`."""
        return cleaning.get_cleaning_function(shares_by_name)(
            self.article_details(), CRAWL_ORDER, ["run_id"]
        )

    def stage_counts(self) -> DataFrame:
        """Count listing tiles and cleaning outcomes per crawl. Crawls without pages get zeros."""
        listing_counts = self.listing.groupBy("run_id").agg(
            count("*").alias("n_listed")
        )
        outcome_counts = cleaning.count_cleaning_outcomes(
            self.article_details(), ["run_id"], weight="n_visits"
        )
        runs = self._stamps.select("run_id")
        return (
            runs.join(listing_counts, "run_id", "left")
            .join(outcome_counts, "run_id", "left")
            .fillna(0)
        )

    def coverage(self) -> DataFrame:
        """Compute shop coverage for each crawl in the request log.

        `n_listings` of the `n_starts` start URLs list at least one article. `n_covered` of the
        `n_articles` listed articles yield a catalog row. `coverage` is the product of the two
        ratios, or 0 if nothing is listed.
        """

        def build_distinct_counts(**columns: str) -> list[Column]:
            return [
                count_distinct(column).alias(name) for name, column in columns.items()
            ]

        tiles_by_run = self.listing.filter("product_id IS NOT NULL").groupBy("run_id")
        listing_counts = tiles_by_run.agg(
            *build_distinct_counts(n_listings="start_id", n_articles="product_id")
        )
        candidates_by_run = cleaning.get_candidate_rows(self._collected).groupBy(
            "run_id"
        )
        covered_counts = candidates_by_run.agg(
            *build_distinct_counts(n_covered="parent_id")
        )
        n_starts = lit(self.start_urls.count()).cast("long")
        runs = self.fetches.select("run_id").distinct().withColumn("n_starts", n_starts)
        counts = runs.join(listing_counts, "run_id", "left").join(
            covered_counts, "run_id", "left"
        )
        coverage_ratio = try_divide("n_listings", "n_starts") * try_divide(
            "n_covered", "n_articles"
        )
        return counts.withColumn("coverage", coverage_ratio).fillna(0)

    def admitted_to(self, table: ParquetTable, min_coverage: float) -> "Crawls":
        """Quarantine crawls below `min_coverage` and return the rest, without reparsing pages.

        A snapshot from a crawl that was blocked or hit changed markup would make most products
        look discontinued. Such crawls are recorded under the table's `HELD_CRAWLS_PATH` and are not
        marked as loaded, so a later load re-evaluates them after a refetch or a selector fix.
        """
        if min_coverage <= 0:
            return self
        quarantined, n_quarantined = materialize_counted(
            self.coverage().filter(col("coverage") < min_coverage)
        )
        if not n_quarantined:
            return self
        add_to_quarantine(quarantined, f"{table.path}/{HELD_CRAWLS_PATH}")
        log.warning(
            "%d crawls are held back; see %s/%s",
            n_quarantined,
            table.path,
            HELD_CRAWLS_PATH,
        )
        runs = materialize(self._runs.join(quarantined, "run_id", "anti"))
        accepted = Crawls(self.start_urls, runs, self.fetches, self.shop)
        accepted.pages = accepted._store_pages(semi_join(self.pages, runs, "run_id"))
        return accepted

    def load(self, table: ParquetTable, shares_by_name: bool = False) -> dict[str, int]:
        """Append the cleaned snapshots to a catalog table and report each stage's row count.

        Crawls that ended in the same second form one snapshot. Rows already written by an
        interrupted load are skipped, and crawls with pages are recorded via `open_crawl_ledger`.

        Counts are observed as the stages are written, so they need no extra scan, and only these
        snapshots are read from the table. The counts describe the crawls, so a resumed load reports
        the same values. The table's report also includes `n_added`, the rows this attempt wrote.
        """
        snapshots = self._stamps.select(col(SNAPSHOT).cast(TIME))
        catalog = cleaning.get_cleaning_function(shares_by_name)(
            self._collected, CRAWL_ORDER
        )
        return self._record(table, *table.append_new(catalog, CATALOG_KEY, snapshots))

    def load_per_run(
        self, table: ParquetTable, shares_by_name: bool = False
    ) -> dict[str, int]:
        """Like `load`, but write one partition per crawl, overwriting any earlier attempt."""
        catalog = cleaning.get_cleaning_function(shares_by_name)(
            self._collected, CRAWL_ORDER, ["run_id"]
        )
        n_catalog = table.replace_partitions(catalog)
        return self._record(table, n_catalog, n_catalog)

    def _record(
        self, table: ParquetTable, n_catalog: int, n_added: int
    ) -> dict[str, int]:
        counts = dict(self._observed)
        run_range = [counts.pop("first_run_id"), counts.pop("last_run_id")]
        n_candidates = counts["n_details"] - counts["n_rejected"] - counts["n_marked"]
        counts |= {"n_superseded": n_candidates - n_catalog, "n_catalog": n_catalog}
        # Update the ledger last: once recorded, a crawl is never loaded or reported again.
        table.report({"run_range": run_range, **counts, "n_added": n_added})
        open_crawl_ledger(table).record_all(self.pages)
        return counts

    def _store_pages(self, pages: DataFrame) -> DataFrame:
        return self._store(
            pages,
            count("*").alias("n_pages"),
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
        )

    def _store(self, df: DataFrame, *metrics: Column) -> DataFrame:
        materialized, observed_metrics = materialize_observed(df, *metrics)
        self._observed |= observed_metrics
        return materialized


def open_crawl_ledger(table: ParquetTable) -> Ledger:
    """Return the ledger of crawls whose snapshots are fully loaded into the table."""
    return table.ledger("crawls", CRAWL_RUNS["run_id"])
