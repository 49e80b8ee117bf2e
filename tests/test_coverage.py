"""Holding back crawls that fall below the minimum coverage threshold."""

import pytest

from racklens.crawl.runs import HELD_CRAWLS_PATH, open_crawl_ledger
from racklens.plans.crawls import crawl_to_catalog
from racklens.schemas import CRAWL_RUNS
from racklens.sources.inputs import read_table
from racklens.streaming.ingest import ingest_crawls, open_run_history
from tests.support import builders as build
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.plain_crawl import ReferenceCrawl
from tests.test_load_counts import read_load_reports

CODES = [f"000000{style}001" for style in range(1, 5)]
START = f"{build.SITE}/jeans.html"


def write_shop(data_dir, page_limits: dict[int, int]) -> str:
    """Write a synthetic four-article shop that throttles each run after its product page limit."""
    pages = {
        START: build.start_page("4"),
        f"{START}?page-size=4": build.listing_page(*map(build.tile, CODES)),
    }
    for code in CODES:
        parts = build.swatch(code, classes="active"), build.block("Art. No.", code)
        pages[build.product_url(code)] = build.product_page(*parts)
    fetches = [
        {
            "fetch_id": 10 * run + i,
            "run_id": run,
            "url": url,
            "fetched_at": build.week(run),
        }
        | {"http_status": 200 if i < 2 + limit else 429, "html": html}
        for run, limit in page_limits.items()
        for i, (url, html) in enumerate(pages.items())
    ]
    runs = [{"run_id": run, "run_ts": build.week(run)} for run in page_limits]
    start_urls = [{"start_id": 1, "url": START}]
    return build.write_tables(
        data_dir, start_urls=start_urls, crawl_runs=runs, crawl_pages=fetches
    )


@pytest.fixture
def throttled(tmp_path) -> str:
    return write_shop(tmp_path / "throttled", {1: 3, 2: 1})


def test_throttled_crawl_is_held_until_refetched(spark, throttled, tmp_path):
    target = tmp_path / "catalog"
    loaded = crawl_to_catalog(spark, throttled, target=str(target), min_coverage=0.75)
    assert to_sorted_tuples(loaded.select("scrapy_datetime")) == [(build.week(1),)] * 3
    assert to_sorted_tuples(spark.read.parquet(f"{target}/{HELD_CRAWLS_PATH}")) == [
        (2, 1, 1, 4, 1, 0.25)
    ]

    refetched = write_shop(tmp_path / "refetched", {1: 3, 2: 4})
    loaded = crawl_to_catalog(spark, refetched, target=str(target), min_coverage=0.75)
    assert_same_rows(loaded, ReferenceCrawl(refetched).crawl_to_catalog())
    reported = [
        (r["run_range"], r["n_listed"], r["n_added"]) for r in read_load_reports(target)
    ]
    assert reported == [([1, 1], 4, 3), ([2, 2], 4, 4)]


@pytest.mark.parametrize(("min_coverage", "admitted"), [(0.5, [(1,)]), (1.0, [])])
def test_stream_holds_low_coverage_crawls(
    spark, throttled, tmp_path, min_coverage, admitted
):
    history = open_run_history(spark, str(tmp_path / "history"))
    runs = spark.readStream.schema(CRAWL_RUNS).parquet(
        throttled, pathGlobFilter="crawl_runs.*"
    )
    writer = ingest_crawls(
        runs,
        lambda: read_table(spark, throttled, "start_urls"),
        lambda: read_table(spark, throttled, "crawl_pages"),
        history,
        min_coverage=min_coverage,
    )
    checkpoint_dir = str(tmp_path / "progress")
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint_dir
    ).awaitTermination()
    assert to_sorted_tuples(history.read().select("run_id")) == admitted * 3
    assert to_sorted_tuples(open_crawl_ledger(history).read()) == admitted
