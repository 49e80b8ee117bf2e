"""Per-task memory usage on large graphs. The node IDs are synthetic."""

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from racklens.operators import graphs

LINKS = pa.schema(
    {"node": pa.string(), "target": pa.string(), "target_block": pa.int64()}
)
DISTANCES = pa.schema(
    {"node": pa.string(), "block": pa.int64(), "hops": pa.int32(), "offer": pa.int32()}
)


def make_arrow_table(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def test_block_size_stays_bounded_in_large_partition(spark, configure, monkeypatch):
    configure("spark.sql.shuffle.partitions", 1)
    n_oversized = spark.sparkContext.accumulator(0)
    map_blocks = graphs._map_blocks

    def spy_map_blocks(df, n_rows, order, solve, schema):
        def spy_solve(block):
            n_oversized.add(int(block.nbytes > 6 << 20))
            return solve(block)

        return map_blocks(df, n_rows, order, spy_solve, schema)

    monkeypatch.setattr(graphs, "_map_blocks", spy_map_blocks)
    ids = spark.range(200_000).filter("id % 50000 != 0")
    edges = ids.selectExpr("lpad(id - 1, 20, '0') AS a", "lpad(id, 20, '0') AS b")
    components = graphs.connected_components(edges).groupBy("component")
    ranges = components.agg(F.min("node"), F.max("node"), count("*")).collect()
    assert sorted((int(low), int(high), size) for _, low, high, size in ranges) == [
        (low, low + 49_999, 50_000) for low in range(0, 200_000, 50_000)
    ]
    assert n_oversized.value == 0


def test_block_bfs_does_not_materialize_links_as_python_objects():
    nodes = [f"{n:010}" for n in range(2001)]
    links = [
        (node, target, 0)
        for n, node in enumerate(nodes)
        for target in nodes[n + 1 : n + 101]
    ]
    adjacency = make_arrow_table(LINKS, links)
    frontier = make_arrow_table(DISTANCES, [(nodes[0], 0, None, 0)])
    tracemalloc.start()
    try:
        result = graphs._make_block_bfs(2)(adjacency, frontier)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert result.sort_by("node").to_pylist() == [
        {"node": node, "block": 0, "hops": (n + 99) // 100, "due": 0}
        for n, node in enumerate(nodes)
    ]
    assert peak_bytes < 40 * len(links)


def test_block_bfs_returns_only_nodes_with_improved_distance():
    links = [("a", "b", 0), ("a", "near", 0), ("near", "c", 0), ("b", "beyond", 7)]
    distances = [
        ("a", 0, 9, None),
        ("near", 0, 2, None),
        ("a", 0, None, 3),
        ("near", 0, None, 2),
    ]
    result = graphs._make_block_bfs(5)(
        make_arrow_table(LINKS, links), make_arrow_table(DISTANCES, distances)
    )
    assert sorted(tuple(row.values()) for row in result.to_pylist()) == [
        ("a", 0, 3, 0),
        ("b", 0, 4, 0),
        ("beyond", 7, 5, 5),
    ]
