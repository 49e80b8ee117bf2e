"""Tests for streaming jobs with late data, duplicates, restarts and replayed micro-batches."""

from itertools import count

import pyarrow.parquet as pq
import pytest

from racklens import files
from racklens.plans import streams
from racklens.schemas import CATALOG, CRAWL_PAGES, CRAWL_RUNS, RAW_DETAILS, START_URLS
from racklens.scratch import shared_folder
from racklens.sources.inputs import LEGACY_COLUMN_NAMES
from racklens.streaming import ingest, monitoring, replay
from racklens.streaming.prices import MedianPriceTracker, PriceChangeTracker
from tests.support import builders
from tests.support.builders import (
    make_arrow_table,
    article,
    make_detail,
    make_df,
    product_url,
    swatch,
    week,
)
from tests.support.compare import to_sorted_tuples


class StreamHarness:
    """File-source test stream that restarts the query from its checkpoint for each new file."""

    def __init__(self, spark, folder, schema):
        self._folder = folder
        self._schema = schema
        self._numbers = count()
        (folder / "inbox").mkdir()
        self.stream = spark.readStream.schema(schema).parquet(str(folder / "inbox"))

    def deliver(self, writer, *rows):
        file = self._folder / "inbox" / f"{next(self._numbers)}.parquet"
        pq.write_table(make_arrow_table(self._schema, list(rows)), file)
        replay.run_to_end(writer, str(self._folder / "checkpoint"))

    def repeat_last_batch(self, writer):
        """Replay the last micro-batch, simulating a failure between the sink write and commit."""
        commits_dir = self._folder / "checkpoint" / "commits"
        last_commit = max(commits_dir.glob("[0-9]*"))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink()
        replay.run_to_end(writer, str(self._folder / "checkpoint"))
        assert last_commit.exists()


def make_fetch(fetch_id, url="u", minute=0, status=200, html="", run_id=1):
    fetch_ts = week(0).replace(minute=minute)
    return dict(zip(CRAWL_PAGES.names, (fetch_id, run_id, url, fetch_ts, status, html)))


@pytest.mark.parametrize("n_files", [1, 6])
def test_table_replays_in_batches_across_restart(spark, tmp_path, n_files):
    path = str(tmp_path / "table")
    checkpoint = str(tmp_path / "checkpoint")
    batches = []
    df = spark.range(0, 60, 1, n_files)
    df.write.parquet(path)
    stream = replay.stream_table(spark, path, df.schema, str(tmp_path))
    writer = stream.writeStream.foreachBatch(
        lambda batch, _: batches.append(to_sorted_tuples(batch))
    )
    replay.run_one_batch(writer, checkpoint)
    assert len(batches) == 1
    replay.run_to_end(writer, checkpoint)
    assert len(batches) >= replay.MIN_BATCHES and to_sorted_tuples(
        sum(batches, [])
    ) == to_sorted_tuples(df)


def test_batch_size_is_bounded_for_single_file_table(spark, tmp_path):
    df = spark.range(0, 40_000, 1, 1).selectExpr("xxhash64(id) AS noise")
    batch_sizes = []
    df.write.parquet(str(tmp_path / "table"))
    stream = replay.stream_table(
        spark, str(tmp_path / "table"), df.schema, str(tmp_path), 50_000
    )
    writer = stream.writeStream.foreachBatch(
        lambda batch, _: batch_sizes.append(batch.count())
    )
    replay.run_to_end(writer, str(tmp_path / "checkpoint"))
    assert sum(batch_sizes) == 40_000 and 8 * max(batch_sizes) <= 50_000


def test_stream_accepts_legacy_column_names_and_rerun_is_noop(spark, tmp_path):
    details = make_arrow_table(
        RAW_DETAILS, [make_detail(1), make_detail(2, "1002"), make_detail(3, "x")]
    )
    legacy_details = details.rename_columns(
        {new: old for old, new in LEGACY_COLUMN_NAMES.items()}
    )
    pq.write_table(legacy_details, tmp_path / "raw_details.parquet")
    target, files_per_run = tmp_path / "target", []
    for _ in range(2):
        catalog = streams.stream_clean_details(spark, str(tmp_path), target=str(target))
        assert to_sorted_tuples(catalog) == [
            tuple(article(product_id).values()) for product_id in (1001, 1002)
        ]
        files_per_run.append(set(target.rglob("*.parquet")))
    assert (
        files_per_run[0] == files_per_run[1]
        and pq.read_table(target / "quarantine").num_rows == 1
    )


def test_stream_rerun_ingests_new_files(spark, tmp_path):
    source_dir = tmp_path / "catalog_history.parquet"
    target = str(tmp_path / "board")
    source_dir.mkdir()
    for product_ids in ([1], [2], [3, 4]):
        for product_id in product_ids:
            pq.write_table(
                make_arrow_table(CATALOG, [article(product_id)]),
                source_dir / f"{product_id}.parquet",
            )
        medians_df = streams.stream_price_board(spark, str(tmp_path), target=target)
        assert to_sorted_tuples(medians_df.select("n_rows")) == [(product_ids[-1],)]


def test_batch_failure_propagates_to_caller(spark, tmp_path):
    path, df = str(tmp_path / "table"), spark.range(3)
    df.write.parquet(path)
    stream = replay.stream_table(spark, path, df.schema, str(tmp_path))
    writer = stream.writeStream.foreachBatch(lambda batch, _: 1 / 0)
    with pytest.raises(Exception, match="division by zero"):
        replay.run_with_restart(writer, str(tmp_path / "checkpoint"))


def test_crawl_ingestion_is_idempotent_and_reads_pages_added_after_start(
    spark, tmp_path
):
    html_by_url = {
        "start": builders.start_page("1"),
        "start?page-size=1": builders.listing_page(builders.tile("1001")),
        product_url("1001"): builders.product_page(
            swatch("1001"), builders.block("Art. No.", "1001")
        ),
    }
    harness = StreamHarness(spark, tmp_path, CRAWL_RUNS)
    fetches = []
    history = ingest.open_run_history(spark, str(tmp_path / "history"))
    writer = ingest.ingest_crawls(
        harness.stream,
        lambda: make_df(spark, START_URLS, [{"start_id": 1, "url": "start"}]),
        lambda: make_df(spark, CRAWL_PAGES, fetches),
        history,
    )
    run_events = []
    initial_scratch_files = files.list_names(spark, shared_folder(spark))
    for run_id in (2, 1):
        for url, html in html_by_url.items():
            fetches.append(make_fetch(len(fetches), url, html=html, run_id=run_id))
        run_events.append(
            {"run_id": run_id, "run_ts": week(run_id).replace(microsecond=999)}
        )
        harness.deliver(writer, *run_events)
    written_files = history.read().inputFiles()
    harness.deliver(writer, *run_events)
    harness.repeat_last_batch(writer)
    assert sorted(history.read().inputFiles()) == sorted(written_files)
    stored_df = history.read().select("run_id", "product_id", "scrapy_datetime")
    assert to_sorted_tuples(stored_df) == [(1, 1001, week(1)), (2, 1001, week(2))]
    assert files.list_names(spark, shared_folder(spark)) == initial_scratch_files


def test_late_detail_row_does_not_overwrite_newer_row(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, RAW_DETAILS)
    catalog = ingest.open_live_catalog(spark, str(tmp_path / "catalog"))
    quarantine = ingest.open_detail_quarantine(spark, str(tmp_path / "quarantine"))
    writer = ingest.clean_details(harness.stream, catalog, quarantine)
    for row_no, expected_cotton in ((50, 0.5), (40, 0.5), (60, 0.6)):
        harness.deliver(
            writer,
            make_detail(row_no, composition=f"Cotton {row_no}%"),
            make_detail(row_no + 1, "x"),
        )
        assert to_sorted_tuples(catalog.read().select("cotton")) == [(expected_cotton,)]
    harness.repeat_last_batch(writer)
    assert catalog.read().count() == 1
    assert to_sorted_tuples(quarantine.read().select("row_no")) == [(41,), (51,), (61,)]


def test_median_tracker_updates_medians_and_deduplicates_rows(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, CATALOG)
    tracker = MedianPriceTracker(spark, str(tmp_path))
    writer = tracker.follow(harness.stream)
    harness.deliver(writer, article(1, price=10.0, fit=None), article(1, 1))
    unchanged_row = (week(1), "slim_fit", 1, 20.0)
    assert to_sorted_tuples(tracker.medians.read()) == [
        unchanged_row,
        (week(0), None, 1, 10.0),
    ]
    harness.deliver(
        writer, *(article(1, price=price, fit=None) for price in (10.0, 15.0, None))
    )
    harness.repeat_last_batch(writer)
    assert to_sorted_tuples(tracker.medians.read()) == [
        unchanged_row,
        (week(0), None, 3, 12.5),
    ]


def test_change_tracker_handles_late_prices_and_emits_only_changes(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, CATALOG)
    tracker = PriceChangeTracker(spark, str(tmp_path))
    writer = tracker.follow(harness.stream)
    harness.deliver(
        writer,
        article(1, 5, 10.0),
        article(1, 2, 12.0),
        article(2),
        article(3, price=0.0),
    )
    harness.deliver(writer, article(1, 4, 30.0), article(2), article(2, price=25.0))
    harness.deliver(writer, article(1, 0, 9.0))
    harness.repeat_last_batch(writer)
    columns = (
        "product_id",
        "latest_price",
        "previous_price",
        "earlier_low",
        "is_new_low",
    )
    assert to_sorted_tuples(tracker.changes.read().select("batch_id", *columns)) == [
        (0, 1, 10.0, 12.0, 12.0, True),
        (0, 2, 20.0, None, None, False),
        (1, 1, 10.0, 30.0, 12.0, True),
        (2, 1, 10.0, 30.0, 9.0, False),
    ]
    assert to_sorted_tuples(tracker.articles.read().select(*columns)) == [
        (1, 10.0, 30.0, 9.0, False),
        (2, 20.0, None, None, False),
    ]


def test_fetch_is_counted_once_in_its_15_minute_window(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, CRAWL_PAGES)
    monitor = monitoring.FetchHealthMonitor(spark, str(tmp_path / "health"))
    writer = monitor.follow(harness.stream)
    harness.deliver(
        writer, make_fetch(1, minute=15), make_fetch(2, minute=29, status=429)
    )
    harness.deliver(
        writer,
        make_fetch(1, minute=15),
        make_fetch(3, minute=14, status=None),
        make_fetch(4, html=None),
    )
    harness.repeat_last_batch(writer)
    counts = {
        start.minute: metrics
        for _, start, *metrics in to_sorted_tuples(monitor.windows.read())
    }
    assert counts == {0: [2, 0, 0, 1, 1], 15: [2, 1, 1, 0, 0]}
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_frontier_handles_page_arriving_before_or_after_its_swatch(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, CRAWL_PAGES)
    frontier = monitoring.open_frontier(spark, str(tmp_path / "frontier"))
    writer = monitoring.track_crawl_frontier(harness.stream, frontier)

    def get_event_minutes_by_variant():
        variants = to_sorted_tuples(monitoring.get_discovered_variants(frontier))
        return {
            code: [ts and ts.minute for ts in timestamps]
            for _, code, *timestamps in variants
        }

    harness.deliver(
        writer,
        make_fetch(1, product_url("early"), 1),
        make_fetch(2, product_url("late"), 2, 503),
    )
    assert get_event_minutes_by_variant() == {}
    harness.deliver(
        writer,
        make_fetch(3, minute=5, html=swatch("early") + swatch("late") + swatch(None)),
    )
    assert get_event_minutes_by_variant() == {"early": [5, 1], "late": [5, None]}
    harness.deliver(writer, make_fetch(4, product_url("late"), 4, html=swatch("early")))
    harness.repeat_last_batch(writer)
    assert get_event_minutes_by_variant() == {"early": [4, 1], "late": [5, 4]}
