"""Crawl audits: missing pages, broken listings and product pages, new labels and coverage gaps."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    endswith,
    exists,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    transform,
    when,
)

from racklens.crawl import products
from racklens.crawl.listing import extract_listing_totals
from racklens.crawl.pages import PAGE_KEY, summarize_fetch_attempts
from racklens.crawl.runs import Crawls
from racklens.operators.graphs import hop_counts
from racklens.operators.joins import salted_join
from racklens.shop import DEFAULT_SHOP, Shop


def profile_attributes(pages_df: DataFrame, shop: Shop = DEFAULT_SHOP) -> DataFrame:
    """Return each description label's page count, first crawl and whether the catalog maps it."""
    return (
        products.with_description(pages_df)
        .select("run_id", explode(products.labels()).alias("label"))
        .groupBy("label")
        .agg(count("*").alias("n_pages"), F.min("run_id").alias("first_run_id"))
        .withColumn("is_known", col("label").isin(*shop.labels))
    )


def find_page_defects(pages_df: DataFrame, shop: Shop = DEFAULT_SHOP) -> DataFrame:
    """Return one row per product page and `defect`. Valid pages produce no rows."""
    label_by_column = {column: label for label, column in shop.labels.items()}
    first_values = {
        column: get(products.label_values(label_by_column[column]), 0)
        for column in ("product_id", "composition")
    }
    fields_df = products.with_description(pages_df).withColumns(
        {
            **products.header_columns(),
            **first_values,
            "codes": products.swatches_column()["product_id"],
        }
    )
    has_description = size("description") > 0
    checks = {
        "no_headline": isnull("product_name"),
        "no_price": isnotnull("product_name") & isnull("product_price"),
        "no_swatches": size("codes") == 0,
        "swatch_without_code": exists("codes", isnull),
        "no_description": ~has_description,
        "no_composition": has_description & isnull("composition"),
        "no_article_number": has_description & isnull("product_id"),
        "unknown_label": exists(
            "description", lambda lines: ~lines[0].isin(*shop.labels)
        ),
        "wrong_article_number": ~endswith(
            "url", shop.product_url_tail(col("product_id"))
        ),
    }
    defects = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return fields_df.select(*PAGE_KEY, explode(defects).alias("defect"))


def find_missing_pages(crawls: Crawls) -> DataFrame:
    """Return each crawl's required URLs that have no page, with a summary of fetch attempts."""
    start_urls_df = crawls.start_addresses()
    listings_df = extract_listing_totals(crawls.pages, crawls.shop).join(
        start_urls_df, list(PAGE_KEY), "left_semi"
    )
    product_url = crawls.shop.product_url(col("product_id"))
    # In priority order: a URL required as several page kinds is assigned the first one.
    required_urls = {
        "start": start_urls_df,
        "listing": listings_df.select("run_id", "listing_url"),
        "article": crawls.listing.select("run_id", product_url),
        "variant": crawls.variants.select("run_id", product_url),
    }
    ranked_dfs = (
        urls_df.toDF(*PAGE_KEY).withColumn("rank", lit(rank))
        for rank, urls_df in enumerate(required_urls.values())
    )
    return (
        reduce(DataFrame.union, ranked_dfs)
        .filter("url IS NOT NULL")
        .groupBy(*PAGE_KEY)
        .agg(get(lit(list(required_urls)), F.min("rank")).alias("page_kind"))
        .join(crawls.pages, list(PAGE_KEY), "left_anti")
        .join(summarize_fetch_attempts(crawls.fetches), list(PAGE_KEY), "left")
        .fillna({"n_fetches": 0})
    )


def audit_listings(crawls: Crawls) -> DataFrame:
    """Return the declared and actual counts and the first failed check per crawl and start URL."""
    start_pages_df = crawls.pages.selectExpr(*PAGE_KEY, "true AS has_start_page")
    count_columns = {
        "n_articles": "tiles",
        "n_names": "tile_names",
        "n_prices": "tile_prices",
    }
    counts_df = crawls.pages.selectExpr(
        "run_id",
        "url AS listing_url",
        "true AS has_listing_page",
        *(
            f"if(size(product_list) > 0, size({source}), NULL) AS {alias}"
            for alias, source in count_columns.items()
        ),
    )
    listings_df = extract_listing_totals(crawls.pages, crawls.shop).join(
        counts_df, ["run_id", "listing_url"], "left"
    )
    verdict_expr = """
        CASE WHEN has_start_page IS NULL THEN 'no_start_page'
             WHEN declared_total IS NULL THEN 'no_total'
             WHEN has_listing_page IS NULL THEN 'no_listing_page'
             WHEN n_articles IS NULL THEN 'no_list'
             WHEN n_names != n_articles OR n_prices != n_articles THEN 'misaligned'
             WHEN declared_total != string(n_articles) THEN 'wrong_total'
             ELSE 'ok' END AS verdict"""
    metric_columns = ["declared_total", *count_columns]
    results_df = (
        crawls.start_addresses()
        .join(start_pages_df, list(PAGE_KEY), "left")
        .join(listings_df, list(PAGE_KEY), "left")
        .selectExpr(*PAGE_KEY, *metric_columns, verdict_expr)
    )
    return salted_join(crawls.start_urls, results_df, ["url"]).select(
        "run_id", "start_id", *metric_columns, "verdict"
    )


def compute_swatch_hops(crawls: Crawls) -> DataFrame:
    """Compute each article's shortest distance in swatch links from a listed article, per crawl.

    `hops` is null for an article that has a page but is unreachable.
    """

    def to_node_id(code: Column) -> Column:
        return concat("run_id", lit(":"), code)

    articles_df = crawls.pages.select(
        to_node_id(crawls.shop.product_code(col("url"))).alias("node"),
        transform(
            array_compact(products.swatches_column()["product_id"]), to_node_id
        ).alias("links"),
    ).filter("node IS NOT NULL")
    listed_df = crawls.listing.select(
        to_node_id(col("product_id")).alias("node")
    ).dropna()
    return (
        hop_counts(articles_df, listed_df)
        .join(articles_df.selectExpr("node", "true AS found"), "node", "full")
        .selectExpr(
            "split(node, ':', 2) AS parts", "hops", "found IS NOT NULL AS has_page"
        )
        .selectExpr(
            "bigint(parts[0]) AS run_id", "parts[1] AS product_id", "hops", "has_page"
        )
    )
