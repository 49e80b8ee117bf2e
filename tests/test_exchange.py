"""CSV export and import, and the database sink. The malformed lines are synthetic."""

import csv
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from racklens.schemas import CATALOG, EXPORT_LINES
from racklens.sources import csv_import, database
from racklens.sources.csv_export import CSV_COLUMNS, read_catalog_csv, write_catalog_csv
from tests.support.builders import article, make_df, write_tables
from tests.support.compare import assert_same_rows, to_sorted_tuples

HEADER = "," + ",".join(CSV_COLUMNS)
VALID_LINE = (
    "0,1001,slim_fit,,slim_jeans,20.0,ink,1,1,2024-03-03 02:30:00,,,1.0,0.0,0.0,0.0"
)
TEXTS = [
    " padded\t",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash",
    '\\"',
    "#",
    "null",
    "é😀",
    None,
]


def test_csv_export_has_expected_layout(spark, tmp_path):
    rows = [article(1002, sustainable='a "b", c'), article(1001), article(1001, 1)]
    write_catalog_csv(make_df(spark, CATALOG, rows), str(tmp_path / "out"))
    partitions = sorted((tmp_path / "out").glob("snapshot=*"))
    assert [path.name[9:] for path in partitions] == [
        "2024-03-03T02-30-00",
        "2024-03-10T02-30-00",
    ]
    files = [
        file.read_text().splitlines() for file in sorted(partitions[0].glob("*.csv"))
    ]
    assert {lines[0] for lines in files} == {HEADER}
    assert [line for lines in files for line in lines[1:]] == [
        VALID_LINE,
        '1,1002,slim_fit,"a ""b"", c",slim_jeans,20.0,ink,1,2,'
        "2024-03-03 02:30:00,,,1.0,0.0,0.0,0.0",
    ]


@pytest.mark.parametrize("index", [True, False])
def test_csv_round_trip_preserves_values(spark, tmp_path, index):
    texts = [*TEXTS, "line\nbreak", "\r", "a\r\nb"]
    rows = [
        article(n, 0, n / 3 * 10.0 ** (3 * n - 15), fit=text)
        for n, text in enumerate(texts)
    ]
    catalog = make_df(spark, CATALOG, rows)
    path = str(tmp_path / "out")
    write_catalog_csv(catalog, path, index)
    read_back = read_catalog_csv(spark, path, index)
    assert read_back.columns == ["row_index"] * index + list(CSV_COLUMNS)
    assert to_sorted_tuples(read_back.select(*CATALOG.names)) == to_sorted_tuples(
        catalog
    )


def test_read_lines_preserves_line_numbers_across_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 300)
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("".join(f"{number}\r\n" for number in range(400)))
    lines = csv_import.read_lines(spark, str(tmp_path))
    assert lines.dtypes == make_df(spark, EXPORT_LINES, []).dtypes
    assert_same_rows(
        lines.drop("file_name"), [(number, str(number)) for number in range(400)] * 2
    )


def parse_record(line: str) -> list:
    """Parse one CSV line with the standard library, raising if it is malformed."""

    def parse_field(pattern, convert, text):
        return convert(re.fullmatch(pattern, text, re.ASCII)[0])

    values = []
    for name, text in zip(
        CSV_COLUMNS, next(csv.reader([line], strict=True))[1:], strict=True
    ):
        dtype = CATALOG[name].dataType.simpleString()
        if dtype == "bigint":
            values.append(parse_field(r"\d{1,18}", int, text))
        elif dtype == "timestamp_ntz":
            values.append(
                parse_field(
                    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", datetime.fromisoformat, text
                )
            )
        elif dtype == "double" and text:
            values.append(parse_field(r"\d+(\.\d+)?", float, text))
        else:
            values.append(text or None)
    return values


@pytest.fixture
def jvm_in_new_york(spark):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("America/New_York"))
    yield
    timezone_cls.setDefault(original_timezone)


def test_database_preserves_values_and_allows_duplicate_keys(spark, jvm_in_new_york):
    dst_times = [
        datetime(2024, 3, 10, 2, 30),
        *(datetime(2024, 11, 3, h, 30) for h in (1, 5, 6)),
    ]
    rows = [article(n, fit=text) for n, text in enumerate([*TEXTS, "", "ü" * 70_000])]
    rows += [article(2**63 - 1, price=None, scrapy_datetime=time) for time in dst_times]
    catalog = make_df(spark, CATALOG, rows)
    table = database.DatabaseTable(spark, database.embedded_database(spark), "articles")
    table.append(catalog)
    table.append(catalog)
    assert_same_rows(table.read(), catalog.union(catalog))
    assert spark.read.jdbc(table.url, table.name).dtypes[-1] == (
        "scrapy_datetime",
        "timestamp",
    )


def test_task_retries_do_not_duplicate_rows(spark):
    class RetryingTable(database.DatabaseTable):
        def _insert(self, df, name, mode="append", **options):
            super()._insert(df, name, mode, **options)
            if not df.isEmpty():
                super()._insert(df, name)
                super()._insert(df.limit(1), name)

    catalog = make_df(spark, CATALOG, [article(1), article(2), article(2)])
    table = RetryingTable(spark, database.embedded_database(spark), "articles")
    table.append(catalog)
    assert_same_rows(table.read(), catalog)


def test_load_commits_in_slices_and_resumes_after_failure(spark):
    class FailingTable(database.DatabaseTable):
        def _copy_statement(self, staging, load_slice):
            return super()._copy_statement(
                staging if load_slice.slice_no < 2 else "lost", load_slice
            )

    catalog = make_df(spark, CATALOG, [article(n) for n in range(40)])
    table_args = (spark, database.embedded_database(spark), "articles")
    table = database.DatabaseTable(*table_args, rows_per_slice=10)
    with pytest.raises(Exception, match="LOST"):
        FailingTable(*table_args, rows_per_slice=10).append(catalog, "march")
    assert 0 < table.read().count() < 40
    table.append(catalog, "march")
    assert_same_rows(table.read(), catalog)


def test_embedded_database_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="JDBC URL"):
        database.embedded_database(spark)
