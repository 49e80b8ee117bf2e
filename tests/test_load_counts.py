"""Stage counts in load reports, including after a resumed load or executor loss."""

import json
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from racklens.catalog.cleaning import REJECT_REASONS
from racklens.plans.crawls import crawl_stage_counts, crawl_to_catalog
from racklens.plans.streams import stream_ingest_crawls
from racklens.scratch import materialize_observed
from racklens.sources.tables import Ledger, open_catalog
from tests.support.builders import write_tables
from tests.support.compare import assert_same_rows, to_sorted_tuples


def read_load_reports(target: Path) -> list[dict]:
    return [
        json.loads(path.read_text()) for path in sorted(target.glob("_loads/*.json"))
    ]


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def unbroken(spark, data_dir, tmp_path_factory) -> tuple[DataFrame, dict]:
    """Return the table and report from an uninterrupted load."""
    target = tmp_path_factory.mktemp("unbroken")
    return (
        crawl_to_catalog(spark, data_dir, target=str(target)),
        read_load_reports(target)[0],
    )


def test_reported_counts_match_audit(spark, data_dir, unbroken):
    table, report = unbroken
    audit = crawl_stage_counts(spark, data_dir).drop("run_id")
    totals = (
        audit.agg(*(F.sum(name).alias(name) for name in audit.columns)).first().asDict()
    )
    assert totals.items() <= report.items()
    assert (
        report["n_rejected"]
        == sum(report[f"n_{reason}"] for reason in REJECT_REASONS)
        > 0
    )
    assert report["n_added"] == report["n_catalog"] == table.count()


def test_resumed_load_reports_same_stage_counts(spark, data_dir, unbroken, tmp_path):
    table, report = unbroken
    n_stored = open_catalog(spark, str(tmp_path)).append(
        table.filter("product_id % 3 = 0")
    )
    assert_same_rows(crawl_to_catalog(spark, data_dir, target=str(tmp_path)), table)
    assert n_stored > 0
    assert read_load_reports(tmp_path) == [
        report | {"n_added": report["n_catalog"] - n_stored}
    ]


def test_retry_after_failed_ledger_update_writes_second_report(
    spark, data_dir, unbroken, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Ledger, "record_all")
        crawl_to_catalog(spark, data_dir, target=str(tmp_path))
    assert_same_rows(
        crawl_to_catalog(spark, data_dir, target=str(tmp_path)), unbroken[0]
    )
    assert read_load_reports(tmp_path) == [unbroken[1], unbroken[1] | {"n_added": 0}]


def test_micro_batch_counts_sum_to_batch_load_counts(
    spark, data_dir, unbroken, tmp_path
):
    for _ in range(2):
        stream_ingest_crawls(spark, data_dir, target=str(tmp_path))
    reports = read_load_reports(tmp_path / "history")
    expected = dict(unbroken[1])
    run_ids = [run_id for report in reports for run_id in report["run_range"]]
    assert [min(run_ids), max(run_ids)] == expected.pop("run_range")
    assert {
        name: sum(report[name] for report in reports) for name in expected
    } == expected


def test_empty_load_reports_zero_counts(spark, tmp_path):
    crawl_to_catalog(spark, write_tables(tmp_path), target=str(tmp_path / "table"))
    (report,) = read_load_reports(tmp_path / "table")
    assert report.pop("run_range") == [None, None] and set(report.values()) == {0}


def test_metrics_are_observed_when_plan_is_optimized_to_empty_relation(spark):
    df, metrics = materialize_observed(
        spark.range(5).filter("false"), count("*").alias("n")
    )
    assert metrics == {"n": 0} and to_sorted_tuples(df) == []
