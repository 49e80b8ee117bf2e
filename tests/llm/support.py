"""Small synthetic corpora and helpers for the operators' brute-force reference implementations."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from racklens.sources.inputs import table_path
from tests.support.compare import SPARK_TYPES, assert_same_rows

# Synthetic edge cases: null, empty, blank, no letters, unusual whitespace and non-ASCII text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 345 !?",
    "A\x0bb\x0cC\xa0d\x85e\x1cf\x00",
    "İß ÉÉ 語言 😀",
    "x",
]


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential `doc_id` values starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate synthetic text with a long-tailed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def read_sample_rows(data_dir, table_name: str) -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def index_by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Compute connected components by propagating the minimum label until convergence."""
    labels = {node: node for node in nodes}
    edges = list(edges)
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            changed |= labels[a] != labels[b]
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def assert_matches_statement(result_df: DataFrame, query: str, data_dir) -> None:
    """Assert that the schema and rows match DuckDB's result for `query` on the corpus tables."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages", "conversations"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    expected = connection.sql(query)
    expected_types = [SPARK_TYPES[str(dtype)] for dtype in expected.types]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(result_df, expected.fetchall())
