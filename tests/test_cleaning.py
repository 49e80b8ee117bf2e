"""Tests for detail row cleaning and the side outputs and logs of the cleaning and crawl jobs."""

import json
import logging

import pyarrow.parquet as pq
import pytest

from racklens.catalog import cleaning, rival
from racklens.plans import crawls, details
from racklens.schemas import RAW_DETAILS, RIVAL_LISTINGS
from racklens.sources.inputs import table_path
from tests.support import awkward_shop
from tests.support.builders import (
    make_arrow_table,
    make_detail,
    make_df,
    week,
    write_tables,
)
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.plain_crawl import ReferenceCrawl

LINES = [
    make_detail(1, composition="Cotton 98%, Elastane 2%", layer_label="Shell"),
    make_detail(
        2, composition="Polyester 65%, Cotton 35%", layer_label="Pocket lining"
    ),
    make_detail(3, composition="Pocket: Cotton 100%"),
    make_detail(4, "pending"),
    make_detail(5, scrapy_datetime="2024-05-32 09:00:00"),
]


def test_positional_cleaning_uses_last_line_and_name_based_uses_shell(spark):
    details_df = make_df(spark, RAW_DETAILS, LINES)
    assert to_sorted_tuples(
        cleaning.clean_catalog(details_df).select("cotton", "elastane")
    ) == [(0.65, 0)]
    by_name = cleaning.clean_catalog_by_name(details_df)
    assert to_sorted_tuples(by_name.select("cotton", "elastane")) == [(0.98, 0.02)]


def test_deduplication_ignores_case_but_keeps_distinct_prices(spark):
    rows = [
        make_detail(1),
        make_detail(2, product_name="SLIM JEANS"),
        make_detail(3, product_price="$ 18"),
    ]
    catalog = cleaning.clean_catalog(make_df(spark, RAW_DETAILS, rows))
    assert to_sorted_tuples(catalog.select("product_price")) == [(18.0,), (20.0,)]


def test_each_row_has_exactly_one_cleaning_outcome(spark):
    assert cleaning.count_cleaning_outcomes(
        make_df(spark, RAW_DETAILS, LINES * 2)
    ).first().asDict() == {
        "n_details": 10,
        "n_rejected": 4,
        "n_marked": 2,
        "n_superseded": 3,
        "n_catalog": 1,
    }


def test_accepts_legacy_column_names_and_extra_index_column(spark, tmp_path, caplog):
    legacy_names = {"fit": "Fit", "size": "Size", "composition": "Composition"}
    legacy_table = make_arrow_table(RAW_DETAILS, LINES).drop_columns(
        ["layer_label", "product_safety"]
    )
    legacy_table = legacy_table.rename_columns(
        legacy_names | {"scrapy_datetime": "scrapy_datetime_base"}
    )
    legacy_table = legacy_table.add_column(0, "Unnamed: 0", legacy_table["row_no"])
    pq.write_table(legacy_table, table_path(tmp_path, "raw_details"))
    with caplog.at_level(logging.INFO, "racklens"):
        catalog = details.clean_catalog(spark, str(tmp_path))
    assert_same_rows(
        catalog, cleaning.clean_catalog(make_df(spark, RAW_DETAILS, LINES))
    )
    assert "rejected 2 detail rows" in caplog.text


def test_rejected_rows_are_quarantined_unchanged(spark, tmp_path):
    quarantine = str(tmp_path / "quarantine")
    data_dir = write_tables(tmp_path, raw_details=LINES)
    details.normalize_details(spark, data_dir, quarantine=quarantine)
    rejected_df = spark.read.parquet(quarantine)
    assert_same_rows(rejected_df.drop("reason"), make_df(spark, RAW_DETAILS, LINES[3:]))
    assert to_sorted_tuples(rejected_df.select("reason")) == [
        ("bad_product_id",),
        ("bad_scrapy_datetime",),
    ]


def test_rival_price_parsing_distinguishes_ranges_from_markdowns(spark):
    prices = [
        "$20.00 - $25.00",
        "Now $15.00 Was $1,020.00",
        "USD 9.50",
        "See bag for price",
    ]
    rows = [
        {"product_id": f"R-{n}", "product_price": price}
        for n, price in enumerate(prices)
    ]
    listings_df = make_df(
        spark, RIVAL_LISTINGS, [*rows, {"product_id": "R-2"}, {"product_id": " "}]
    )
    catalog = rival.clean_rival_listings(listings_df)
    assert to_sorted_tuples(
        catalog.select("product_id", "product_price", "high_price", "regular_price")
    ) == [
        ("R-0", 20.0, 25.0, None),
        ("R-1", 15.0, None, 1020.0),
        ("R-2", 9.5, None, None),
        ("R-3", None, None, None),
    ]
    assert rival.get_rejected_rival_listings(listings_df).count() == 1


@pytest.fixture
def shop_dir(tmp_path):
    return awkward_shop.write(tmp_path / "shop")


def test_single_run_appends_to_existing_table_and_writes_load_report(
    spark, tmp_path, shop_dir
):
    reference = ReferenceCrawl(shop_dir)
    target = str(tmp_path / "catalog")
    crawls.crawl_to_catalog(spark, shop_dir, target=target, run_id=1)
    catalog = crawls.crawl_to_catalog(spark, shop_dir, target=target, run_id=3)
    assert_same_rows(
        catalog,
        [row for run, *row in reference.stream_ingest_crawls() if run in (1, 3)],
    )
    assert {row[-1] for row in to_sorted_tuples(catalog)} == {week(0), week(1)}
    report = json.loads(max(tmp_path.glob("catalog/_loads/*.json")).read_text())
    stages = "listed", "details", "rejected", "marked", "superseded", "catalog"
    counts = [report[f"n_{stage}"] for stage in stages]
    assert (
        report["run_range"] == [3, 3] and (3, *counts) in reference.crawl_stage_counts()
    )


def test_price_report_overwrites_only_selected_runs(spark, tmp_path, shop_dir):
    target = str(tmp_path / "report")
    full_report = to_sorted_tuples(
        crawls.crawl_to_price_report(spark, shop_dir, target=target)
    )
    assert_same_rows(
        crawls.crawl_to_price_report(spark, shop_dir, target=target, run_id=2),
        full_report,
    )
