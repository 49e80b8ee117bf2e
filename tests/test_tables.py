"""Tests for Parquet tables, merges and backfills, including failure recovery."""

from itertools import islice
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from racklens import files, scratch
from racklens.catalog import current, loading, periods
from racklens.catalog.cleaning import clean_catalog
from racklens.schemas import CATALOG, LONG, SNAPSHOT, schema
from racklens.sources.inputs import read_details
from racklens.sources.merge_table import MergeTable, keep_latest_by_key
from racklens.sources.tables import open_catalog
from tests.support.builders import article, make_detail, make_df, week, write_tables
from tests.support.compare import assert_same_rows, get_final_plan, to_sorted_tuples

HISTORY = [
    *(
        article(1, snapshot, price)
        for snapshot, price in enumerate([20.0, 20.0, 15.0, 20.0])
    ),
    article(2, 0, 30.0, sustainable="Recycled"),
    article(2, 1, None),
    article(2, 3, 30.0, color_name=None),
    article(2, 3, 30.0, color_name="écru", fit=None),
    article(2, 3, 35.0),
    article(3, 1, None),
]


@pytest.fixture
def history(spark):
    return make_df(spark, CATALOG, HISTORY)


def filter_snapshot(history, week_no):
    return history.filter(col(SNAPSHOT).cast("string") == str(week(week_no)))


def with_read_failure(df):
    """Simulate a source read failure by raising an error when product 2 is evaluated."""
    failing_fit = expr("if(product_id = 2, raise_error('lost'), fit)")
    return df.repartition(2).withColumn("fit", failing_fit)


def data_files(path) -> set[Path]:
    return set(Path(path).rglob("*.parquet"))


def test_append_preserves_types_nulls_and_duplicates(spark, tmp_path, history):
    table = open_catalog(spark, str(tmp_path / "new"))
    assert table.read().schema == CATALOG and table.read().isEmpty()
    table.append(history)
    reordered_df = history.select(lit(0).alias("index"), *reversed(CATALOG.names))
    open_catalog(spark, table.path).append(reordered_df)
    assert_same_rows(table.read(), history.union(history))


def test_append_rejects_missing_columns(spark, tmp_path, history):
    with pytest.raises(ValueError, match="fit, cotton"):
        open_catalog(spark, str(tmp_path)).append(history.drop("cotton", "fit"))


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path, history):
    table = open_catalog(spark, str(tmp_path))
    table.append(history.union(filter_snapshot(history, 1)))
    table.replace_partitions(filter_snapshot(history, 1))
    table.replace_partitions(history.limit(0))
    assert_same_rows(table.read(), history)


def test_registered_table_can_be_queried_by_name(spark, tmp_path, history):
    table = open_catalog(spark, str(tmp_path / "it's here"))
    for week_no in (0, 1):
        table.append(filter_snapshot(history, week_no))
        table.register("registered_catalog")
    assert_same_rows(spark.sql("SELECT * FROM registered_catalog"), table.read())


def test_compaction_is_idempotent_and_supports_partition_pruning(
    spark, tmp_path, history
):
    first, second = (open_catalog(spark, str(tmp_path / name)) for name in "ab")
    removed = loading.compact_history(history.union(history), first).agg(
        F.sum("rows_removed")
    )
    assert to_sorted_tuples(removed) == [(len(HISTORY),)]
    removed = loading.compact_history(first.read(), second).agg(F.sum("rows_removed"))
    assert to_sorted_tuples(removed) == [(0,)]
    assert f"PartitionFilters: [isnotnull({SNAPSHOT}" in get_final_plan(
        filter_snapshot(second.read(), 1)
    )


def test_in_place_compaction_is_rejected(spark, tmp_path, history):
    table = open_catalog(spark, str(tmp_path))
    table.append(history)
    with pytest.raises(ValueError, match="already holds rows"):
        loading.compact_history(table.read(), table)


@pytest.mark.parametrize("n_steps", [0, 1, 2, 5])
def test_backfill_resumes_from_any_step(spark, tmp_path, history, n_steps):
    table = open_catalog(spark, str(tmp_path))
    list(islice(loading.iter_backfill_steps(history, table), n_steps))
    assert loading.backfill(history, table) == [
        str(week(n)) for n in range(n_steps // 2, 4)
    ]
    written_files = data_files(tmp_path)
    assert loading.backfill(history, table) == []
    assert data_files(tmp_path) == written_files
    assert_same_rows(table.read(), history)


def test_backfill_overwrites_partial_load(spark, tmp_path, history):
    table = open_catalog(spark, str(tmp_path))
    next(loading.iter_backfill_steps(make_df(spark, CATALOG, [article(99, 2)]), table))
    loading.backfill(history, table)
    assert_same_rows(table.read(), history)


def test_backfill_skips_snapshots_written_by_other_loads(spark, tmp_path, history):
    table = open_catalog(spark, str(tmp_path))
    table.append(history)
    assert loading.backfill(make_df(spark, CATALOG, [article(99, 2)]), table) == []
    assert_same_rows(table.read(), history)


def test_backfill_reads_only_pending_raw_snapshots(spark, tmp_path, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    rows = [
        make_detail(1),
        make_detail(2, snapshot=1),
        make_detail(3, scrapy_datetime="never"),
    ]
    details = read_details(spark, write_tables(tmp_path / "shop", raw_details=rows))
    plans = []
    table = open_catalog(spark, str(tmp_path / "table"))
    table.append(make_df(spark, CATALOG, [article(1)]))

    def clean_and_record_plan(snapshot_df):
        plans.append(get_final_plan(clean_catalog(snapshot_df)))
        return clean_catalog(snapshot_df)

    assert [
        loading.backfill(details, table, clean_and_record_plan) for _ in range(2)
    ] == [[str(week(1))], []]
    assert len(plans) == 1 and f"EqualTo({SNAPSHOT},{week(1)})" in plans[0]


def test_small_merges_preserve_base_files_and_bound_layer_count(spark, tmp_path):
    df = make_df(
        spark, schema(id=LONG, value=LONG), [{"id": n, "value": 0} for n in range(1000)]
    )
    MergeTable(spark, str(tmp_path), df.schema, keep_latest_by_key(["id"])).replace_all(
        df
    )
    base_files = data_files(tmp_path)
    table = MergeTable(spark, str(tmp_path), df.schema, keep_latest_by_key(["id"]))
    for merge_no in range(1, 11):
        table.merge(
            df.filter(col("id") == merge_no // 2).withColumn("value", lit(merge_no))
        )
        assert base_files <= data_files(tmp_path) and len(list(tmp_path.iterdir())) <= 5
    assert to_sorted_tuples(table.read().filter("value > 0")) == [
        *zip(range(6), (1, 3, 5, 7, 9, 10))
    ]
    assert table.read().count() == 1000
    for _ in range(2):
        table.replace_all(df)
    assert base_files <= set().union(*map(data_files, table.unused_folders()))


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    files.write_text_atomically(spark, str(tmp_path), "1", "é")
    with pytest.raises(FileExistsError):
        files.write_text_atomically(spark, str(tmp_path), "1", "other")
    assert files.list_names(spark, str(tmp_path)) == ["1"]
    assert files.read_text(spark, f"{tmp_path}/1") == "é"


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 1, 0, 2, 1)])
def test_current_catalog_is_independent_of_upsert_order(
    spark, tmp_path, history, order
):
    table = current.open_current_catalog(spark, str(tmp_path))
    for week_no in order:
        current.upsert_batch(table, filter_snapshot(history, week_no))
    expected = [(HISTORY[3], week(0)), (HISTORY[7], week(0)), (HISTORY[9], week(1))]
    assert_same_rows(
        table.read(), [(*row.values(), first_seen) for row, first_seen in expected]
    )


def test_failed_merge_preserves_last_committed_state(spark, tmp_path, history):
    table = current.open_current_catalog(spark, str(tmp_path))
    current.upsert_batch(table, filter_snapshot(history, 0))
    committed_rows = to_sorted_tuples(table.read())
    with pytest.raises(Exception, match="lost"):
        current.upsert_batch(table, with_read_failure(history))
    assert to_sorted_tuples(table.read()) == committed_rows
    current.upsert_batch(table, history)
    assert table.read().count() == 3


def test_incremental_period_updates_match_full_build(spark, tmp_path, history):
    table = periods.PeriodTable(spark, str(tmp_path))
    for week_no in (0, 1, 2, 2, 3, 3):
        table.update(history.filter(col(SNAPSHOT).cast("string") <= str(week(week_no))))
    expected = [
        (1, week(0), week(2), 20.0, 2, week(1)),
        (1, week(2), week(3), 15.0, 1, week(2)),
        (1, week(3), None, 20.0, 1, week(3)),
        (2, week(0), None, 30.0, 2, week(3)),
    ]
    assert_same_rows(table.read(), expected)
    assert_same_rows(periods.build_price_periods(history), expected)


@pytest.mark.parametrize(
    "missing",
    [(2, 3, 6, 7, 8), (0, 4), (2,), (6, 7)],
    ids=["behind", "first", "late", "grown"],
)
def test_period_update_includes_missed_and_late_rows(spark, tmp_path, history, missing):
    table = periods.PeriodTable(spark, str(tmp_path))
    table.build(
        make_df(
            spark, CATALOG, [row for n, row in enumerate(HISTORY) if n not in missing]
        )
    )
    table.update(history)
    assert_same_rows(table.read(), periods.build_price_periods(history))


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_uri = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    checkpoint_dir = checkpoint_uri.removeprefix("file:")
    assert all(
        checkpoint_dir in file
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )
