"""Tests for the cost of reloading existing rows and the correctness of the fast paths."""

from racklens.operators.rows import null_safe_anti_join
from racklens.schemas import CATALOG, CATALOG_KEY, EXPORT_LINES
from racklens.sources import csv_import, tables
from racklens.sources.csv_export import CSV_COLUMNS
from tests.support.builders import article, make_df, table
from tests.support.compare import assert_same_rows, get_final_plan


def test_append_new_does_not_materialize_cheap_input(spark, tmp_path, monkeypatch):
    catalog = tables.open_catalog(spark, str(tmp_path))
    catalog.append(make_df(spark, CATALOG, [article(1, price=None)]))
    monkeypatch.delattr(tables, "materialize_counted")
    incoming_df = make_df(
        spark, CATALOG, [article(1, price=None), article(1), article(2)]
    )
    assert catalog.append_new(incoming_df, CATALOG_KEY) == (3, 2)
    assert_same_rows(catalog.read(), incoming_df)


def test_anti_join_uses_null_safe_equality_per_key_column(spark):
    existing = [(None, None), (1, None), (0, "")]
    new = [(0, None), (None, ""), (1, ""), (1, "")]
    left, right = (
        table(spark, "a INT, b STRING", keys) for keys in (existing + new, 2 * existing)
    )
    unmatched_df = null_safe_anti_join(left, right, ["a", "b"])
    assert_same_rows(unmatched_df, new)
    assert "struct(" not in get_final_plan(unmatched_df)


def test_quoted_and_unquoted_csv_lines_parse_identically(spark):
    row = article(1001, elasterell=None)
    fields = [
        "0",
        *("" if row[name] is None else str(row[name]) for name in CSV_COLUMNS),
    ]
    texts = [",".join(fields), ",".join(f'"{field}"' for field in fields)]
    lines = [
        {"file_name": "a", "line_no": n, "line_text": text}
        for n, text in enumerate(texts)
    ]
    records = csv_import.accepted_records(
        csv_import.parse_lines(make_df(spark, EXPORT_LINES, lines))
    )
    assert_same_rows(
        records.select(*CATALOG.names), make_df(spark, CATALOG, [row, row])
    )
