"""Jobs that build and audit the catalog from the stored pages of finished crawls.

Each job processes all crawls in `crawl_runs`, or only `run_id` if given, for the site `shop`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from racklens.analytics.materials import compute_material_mix
from racklens.analytics.pricing import compute_median_prices
from racklens.catalog.categories import attach_category
from racklens.catalog.cleaning import clean_catalog_by_name
from racklens.catalog.consolidation import merge_by_source_priority
from racklens.crawl import audits, listing, pages
from racklens.crawl.products import PRODUCT_ELEMENTS, SWATCH_ELEMENTS
from racklens.crawl.runs import CRAWL_ORDER, Crawls, open_crawl_ledger
from racklens.schemas import CATALOG_KEY, DOUBLE, LONG, SNAPSHOT, TEXT, TIME, schema
from racklens.scratch import materialize, output_folder, workspace
from racklens.shop import DEFAULT_SHOP, Shop
from racklens.sources.database import configured_table
from racklens.sources.inputs import read_details, read_fetches, read_table
from racklens.sources.mirror import mirror_table
from racklens.sources.tables import Ledger, open_catalog, open_table

PRICE_REPORT = schema(
    run_id=LONG, product_category=TEXT, fit=TEXT, n_rows=LONG, median_price=DOUBLE
)

MATERIAL_REPORT = schema(
    scrapy_datetime=TIME,
    fit=TEXT,
    material=TEXT,
    n_articles=LONG,
    mean_share=DOUBLE,
    mix_share=DOUBLE,
)


def _read_finished_crawls(
    spark: SparkSession,
    data_dir: str,
    run_id: int | None,
    shop: Shop,
    product_elements: Sequence[str] = (),
    skip: Ledger | None = None,
) -> Crawls:
    runs = read_table(spark, data_dir, "crawl_runs")
    if run_id is not None:
        runs = runs.filter(col("run_id") == run_id)
    return Crawls(
        read_table(spark, data_dir, "start_urls"),
        materialize(runs.join(skip.read(), "run_id", "anti")) if skip else runs,
        read_fetches(spark, data_dir),
        shop,
        [*listing.LISTING_ELEMENTS, *product_elements],
    )


def crawl_to_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    name: str | None = None,
    run_id: int | None = None,
    shop: Shop = DEFAULT_SHOP,
    shares_by_name: bool = False,
    min_coverage: float = 0.0,
    database_table: str | None = None,
    url: str | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Run the full pipeline: append a cleaned snapshot of each finished crawl to the catalog table.

    Crawls that are already loaded are skipped, and those with coverage below `min_coverage` are
    deferred to a later load. Logs the row count of every stage, writes the counts under `_loads`
    and returns the table.

    If `database_table` is set, any rows missing from it are then inserted exactly once. Its JDBC
    URL and options can also be configured through `spark.racklens.jdbc.*`.
    """
    if database_table and not target:
        raise ValueError(
            "a database table follows one lasting catalog table; name its target"
        )
    if (url or options) and not database_table:
        raise ValueError("name the database table that is to receive the rows")
    jdbc_table = (
        configured_table(spark, database_table, url, options)
        if database_table
        else None
    )
    table = open_catalog(spark, target or output_folder(spark, "catalog"))
    with workspace(spark):
        crawls = _read_finished_crawls(
            spark, data_dir, run_id, shop, PRODUCT_ELEMENTS, open_crawl_ledger(table)
        )
        crawls.admitted_to(table, min_coverage).load(table, shares_by_name)
    if name:
        table.register(name)
    if jdbc_table:
        mirror_table(table, jdbc_table)
    return table.read()


def crawl_to_material_report(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    history: str | None = None,
    run_id: int | None = None,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Build the dashboard table of material mix by fit from crawled pages and raw details.

    Both sources are loaded into the catalog table at `history`, with outer fabric shares parsed by
    material name. Pages take precedence when both sources have the same key, and rows that are
    already stored are skipped.
    """
    catalog = open_catalog(spark, history or output_folder(spark, "catalog"))
    with workspace(spark):
        crawled_details = _read_finished_crawls(
            spark, data_dir, run_id, shop, PRODUCT_ELEMENTS
        ).article_details()
        sources = {
            "details": clean_catalog_by_name(read_details(spark, data_dir)),
            "pages": clean_catalog_by_name(crawled_details, CRAWL_ORDER),
        }
        catalog.append_new(materialize(merge_by_source_priority(sources)), CATALOG_KEY)
    report = open_table(
        spark, target or output_folder(spark, "report"), MATERIAL_REPORT, SNAPSHOT
    )
    report.replace_partitions(compute_material_mix(catalog.read()))
    return report.read()


def crawl_to_price_report(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run_id: int | None = None,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Build the dashboard table of median prices by category and fit directly from crawled pages.

    Reprocessing a crawl overwrites its partition of the report.
    """
    crawls = _read_finished_crawls(spark, data_dir, run_id, shop, PRODUCT_ELEMENTS)
    catalog = materialize(crawls.catalog_per_run().select("run_id", *CATALOG_KEY))
    catalog = attach_category(catalog, crawls.listing, crawl="run_id")
    report = open_table(
        spark, target or output_folder(spark, "report"), PRICE_REPORT, "run_id"
    )
    report.replace_partitions(
        compute_median_prices(catalog, ["run_id", "product_category", "fit"])
    )
    return report.read()


def lookup_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: int | None = None,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Return the raw page for each start URL, to help debug empty listings."""
    crawls = _read_finished_crawls(spark, data_dir, run_id, shop)
    return pages.lookup_pages(crawls.start_addresses(), crawls.fetches)


def collect_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: int | None = None,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Return the articles listed at each start URL, with category, name and price text."""
    crawls = _read_finished_crawls(spark, data_dir, run_id, shop)
    return listing.collect_listing(crawls.start_urls, crawls.pages, shop)


def expand_variants(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: int | None = None,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Return each listed article's colour variants and the number of times it is listed."""
    return _read_finished_crawls(
        spark, data_dir, run_id, shop, SWATCH_ELEMENTS
    ).variants.drop("last_visit")


def collect_details(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: int | None = None,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Return the raw description lines for every colour variant of every listed article."""
    return _read_finished_crawls(
        spark, data_dir, run_id, shop, PRODUCT_ELEMENTS
    ).details()


def crawl_stage_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: int | None = None,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Count the rows listed, collected, rejected, dropped, superseded and kept in each crawl."""
    return _read_finished_crawls(
        spark, data_dir, run_id, shop, PRODUCT_ELEMENTS
    ).stage_counts()


def crawl_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: int | None = None,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Compute each crawl's coverage of the shop, to help choose `min_coverage` for a load."""
    return _read_finished_crawls(
        spark, data_dir, run_id, shop, PRODUCT_ELEMENTS
    ).coverage()


def missing_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: int | None = None,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """List the URLs to refetch: those that a crawl requires but has no page for."""
    return audits.find_missing_pages(
        _read_finished_crawls(spark, data_dir, run_id, shop, SWATCH_ELEMENTS)
    )


def listing_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: int | None = None,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Check that each listing has its reported item count and a name and price per article."""
    return audits.audit_listings(_read_finished_crawls(spark, data_dir, run_id, shop))


def swatch_hop_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    run_id: int | None = None,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Count the swatch hops from a listing to each article; the catalog follows only one hop."""
    return audits.compute_swatch_hops(
        _read_finished_crawls(spark, data_dir, run_id, shop, SWATCH_ELEMENTS)
    )
