"""Jobs that join multiple sources: results, options and idempotency."""

import json
from collections import defaultdict
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from racklens import cli
from racklens.plans import crawls, details, pages
from racklens.schemas import CATALOG, CRAWL_PAGES, MATERIALS
from racklens.shop import Shop
from racklens.sources.csv_export import CSV_COLUMNS
from tests.support import builders
from tests.support.builders import (
    article,
    block,
    make_detail,
    product_page,
    swatch,
    week,
    write_tables,
)
from tests.support.compare import assert_same_rows, to_sorted_tuples


def make_crawl_tables(site: str = Shop().site) -> dict[str, list[dict]]:
    """Build the tables for a synthetic crawl whose only article has a polyester lining."""
    composition = block(
        "Composition", "Shell: Cotton 98%, Elastane 2%", "Lining: Polyester 65%"
    )
    bodies = {
        "start": builders.start_page("1"),
        "start?page-size=1": builders.listing_page(builders.tile("1001")),
        f"{site}/productpage.1001.html": product_page(
            swatch("1001"),
            block("Art. No.", "1001") + block("Fit", "Slim Fit") + composition,
        ),
    }
    fetches = [
        (n, 1, url, week(0), 200, html) for n, (url, html) in enumerate(bodies.items())
    ]
    return {
        "start_urls": [{"start_id": 1, "url": "start"}],
        "crawl_runs": [{"run_id": 1, "run_ts": week(0)}],
        "crawl_pages": [dict(zip(CRAWL_PAGES.names, fetch)) for fetch in fetches],
    }


def make_export_line(file_name: str, line_no: int, row: dict) -> dict:
    fields = ["" if row[name] is None else str(row[name]) for name in CSV_COLUMNS]
    return {
        "file_name": file_name,
        "line_no": line_no,
        "line_text": ",".join(["0", *fields]),
    }


def test_material_report_uses_outer_fabric_and_is_idempotent(spark, tmp_path):
    raw = [
        make_detail(1, "1001"),
        make_detail(2, "1002", composition="polyester 40%, COTTON 60%"),
    ]
    data_dir = write_tables(tmp_path / "shop", raw_details=raw, **make_crawl_tables())
    paths = {"target": str(tmp_path / "report"), "history": str(tmp_path / "history")}
    expected = [
        ("cotton", 2, 0.79, 0.79),
        ("polyester", 1, 0.4, 0.2),
        ("elastane", 1, 0.02, 0.01),
    ]
    for _ in range(2):
        report = crawls.crawl_to_material_report(spark, data_dir, **paths)
        assert_same_rows(report, [(week(0), "slim_fit", *row) for row in expected])
    assert spark.read.parquet(paths["history"]).count() == 2


def test_material_report_matches_aggregated_history_on_sample_data(
    spark, data_root, tmp_path
):
    report = crawls.crawl_to_material_report(
        spark, f"{data_root}/sf0.001", history=str(tmp_path)
    )
    groups, expected = defaultdict(list), []
    for row in spark.read.schema(CATALOG).parquet(str(tmp_path)).collect():
        for material in MATERIALS:
            groups[row.scrapy_datetime, row.fit, material].append(
                (row.product_id, row[material])
            )
    for key, rows in groups.items():
        if with_material := [(code, share) for code, share in rows if share > 0]:
            means = (
                fmean(share for _, share in subset) for subset in (with_material, rows)
            )
            expected.append((*key, len(dict(with_material)), *means))
    assert_same_rows(report, expected)


def test_cli_loads_custom_shop_idempotently_into_named_table_with_shares_by_name(
    spark, tmp_path
):
    site = "https://other.example/de"
    profile = tmp_path / "shop.json"
    profile.write_text(
        json.dumps({"site": site, "elements": {"headline": {"tag": "h1"}}})
    )
    data_dir = write_tables(tmp_path / "shop", **make_crawl_tables(site))
    options = [
        "--target",
        str(tmp_path / "table"),
        "--shop",
        str(profile),
        "--shares-by-name",
    ]
    for _ in range(2):
        cli.main(["crawl_to_catalog", data_dir, "--name", "other_site", *options])
    assert to_sorted_tuples(spark.sql("SELECT cotton, polyester FROM other_site")) == [
        (0.98, 0.0)
    ]
    totals = pages.listing_total(spark, data_dir, shop=Shop(page_size_query="?n="))
    assert totals.first().listing_url == "start?n=1"
