"""Check every job against an independent reference implementation in SQL or plain Python."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from racklens.cli import discover_jobs
from racklens.operators.joins import ROWS_PER_SALT_SETTING
from racklens.plans import sql
from tests.support import awkward_shop
from tests.support.builders import write_tables
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.plain_crawl import ReferenceCrawl

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in sql.names()]
JOBS_WITH_REFERENCE = [name for name in JOBS if hasattr(ReferenceCrawl, name)]

# Approximations, models, the CSV import and multi-source jobs have dedicated tests.
TESTED_ELSEWHERE = {
    "approx_distinct_articles",
    "approx_price_quantiles",
    "crawl_to_material_report",
    "infer_fit",
    "markdown_forecast",
    "markdown_risk",
    "price_model",
    "product_segments",
    "rival_material_usage",
}

reference_crawl = cache(ReferenceCrawl)

# Force small inputs through the large-scale code paths, in a non-default time zone.
EDGE_CASE_SETTINGS = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.autoBroadcastJoinThreshold": -1,
    ROWS_PER_SALT_SETTING: 1,
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def tables(request, spark, tmp_path_factory, data_root):
    """Return a Spark session and an input data directory."""
    if request.param == "sample":
        return spark, str(data_root / "sf0.01")
    data_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "empty":
        return spark, write_tables(data_dir)
    session = spark.newSession()
    for name, value in EDGE_CASE_SETTINGS.items():
        session.conf.set(name, value)
    return session, awkward_shop.write(data_dir)


@pytest.fixture(scope="module")
def results(request, tables):
    """Yield a future per selected job, run concurrently as one small job leaves most cores idle."""
    session, data_dir = tables

    def run_job(name):
        result = JOBS[name](session, data_dir)
        return session.createDataFrame(result.toArrow(), result.schema)

    selected = [
        test for test in request.session.items if "results" in test.fixturenames
    ]
    names = dict.fromkeys(test.callspec.params["name"] for test in selected)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_job, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql(tables, results, name):
    assert_matches_sql(results[name].result(), name, tables[1])


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE)
def test_job_matches_python_reference(tables, results, name):
    assert_same_rows(
        results[name].result(), getattr(reference_crawl(tables[1]), name)()
    )


@pytest.mark.parametrize("name", sorted(TESTED_ELSEWHERE))
def test_job_handles_empty_tables(spark, tmp_path, name):
    assert JOBS[name](spark, write_tables(tmp_path)).collect() == []
