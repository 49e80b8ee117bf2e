"""Strict import of potentially malformed CSV exports with one record per line.

Spark's CSV reader is permissive: it closes unterminated quotes, pads short records and accepts
`NaN` as a price. The import must detect those lines, so records are split and validated here.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    isnotnull,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    when,
)

from racklens.functions.parsing import parse_id, parse_number, parse_timestamp
from racklens.functions.text import replace_text
from racklens.operators.numbering import number_blocks
from racklens.schemas import DOUBLE, EXPORT_LINES, LONG, TIME
from racklens.scratch import materialize
from racklens.sources.csv_export import CSV_COLUMNS, CSV_SCHEMA

# Matches a field up to the next unquoted comma.
_FIELD = r'(?:[^,"]++|"[^"]*+"?+)*+'
_HEADER = rf'\A{_FIELD},("?)product_id\1(?:,|\z)'
_QUOTED_START = r'\A"((?:[^"]++|"")*+)"'

_PARSERS = {LONG: parse_id, DOUBLE: parse_number, TIME: parse_timestamp}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all `.csv` files under `path`, numbered from 0 within each file.

    Large files are split across multiple tasks.
    """
    lines = spark.read.text(
        path, recursiveFileLookup=True, pathGlobFilter="*.csv"
    ).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block_start",
        "value AS line_text",
    )
    return number_blocks(lines, ["file_name"], col("block_start"), "line_no").to(
        EXPORT_LINES
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed columns, with a rejection `reason` for invalid records.

    Duplicate rows, empty lines and headers (including mid-file ones) are dropped. The result is
    materialized because a filter on `reason` would otherwise split each line once per column.
    """
    string_cols = {
        name: _field_value(get("fields", position))
        for position, name in enumerate(CSV_COLUMNS, start=1)
    }
    typed_cols = {
        field.name: _PARSERS[field.dataType](col(field.name))
        for field in CSV_SCHEMA
        if field.dataType in _PARSERS
    }
    return materialize(
        lines.filter("line_text != ''")
        .filter(~col("line_text").rlike(_HEADER))
        .distinct()
        .withColumn("fields", _split_fields(col("line_text")))
        .withColumns(string_cols)
        .withColumns({**typed_cols, "reason": _rejection_reason(typed_cols)})
        .drop("fields")
    )


def accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the valid catalog rows from `parse_lines`, with their source file and line number."""
    return parsed.filter("reason IS NULL").select("file_name", "line_no", *CSV_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines from `parse_lines`, with their rejection reasons."""
    return parsed.filter("reason IS NOT NULL").select(*EXPORT_LINES.names, "reason")


def _split_fields(line: Column) -> Column:
    """Split a line into raw fields. Most lines have no quotes and only need a split on commas."""
    matches = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD})"), 1)
    return when(line.contains('"'), matches).otherwise(split(line, ","))


def _field_value(field: Column) -> Column:
    unquoted = replace_text(regexp_replace(field, _QUOTED_START, "$1"), '""', '"')
    return when(
        ~field.isin("", '""'), when(field.startswith('"'), unquoted).otherwise(field)
    )


def _rejection_reason(typed_cols: dict[str, Column]) -> Column:
    """Return the first validation error. IDs and timestamps are required; doubles may be empty."""
    reason = when(regexp_count("line_text", lit('"')) % 2 == 1, "unclosed_quote")
    reason = reason.when(size("fields") != len(CSV_COLUMNS) + 1, "wrong_field_count")
    for name, value in typed_cols.items():
        is_invalid = value.isNull()
        if CSV_SCHEMA[name].dataType == DOUBLE:
            is_invalid &= isnotnull(name)
        reason = reason.when(is_invalid, f"bad_{name}")
    return reason
