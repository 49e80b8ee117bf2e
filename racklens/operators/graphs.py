"""Connected components and shortest hop counts over DataFrames.

Both algorithms iterate over blocks of bounded size. Each task solves its block locally and only
cross-block data is shuffled, so a long chain does not need one iteration per edge. Each iteration's
result is written to the shared checkpoint directory, which truncates lineage and limits
recomputation after an executor failure to part of one iteration.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from racklens import files
from racklens.functions import union_find, walks
from racklens.functions.union_find import find_component_roots
from racklens.functions.walks import (
    UNREACHED,
    breadth_first_search,
    update_shortest_hops,
)
from racklens.operators.blocks import append_blocks, block_selector
from racklens.operators.joins import salted_join
from racklens.operators.numbering import number_rows
from racklens.schemas import LONG, extend_schema
from racklens.scratch import (
    materialize,
    materialize_observed,
    temporary_folder,
    workspace,
)

cloudpickle.register_pickle_by_value(union_find)
cloudpickle.register_pickle_by_value(walks)

# Fewer rows do not justify a task, and more Arrow batches (a million rows) may not fit in memory.
MIN_BLOCK_ROWS = 5000
MAX_BLOCK_BATCHES = 100

# Processing a block takes several times its size in memory, so also flush once it reaches this.
MAX_BLOCK_BYTES = 4 << 20

# Target number of nodes per BFS block. Edges within a block are traversed in a single iteration.
NEIGHBOURHOOD_NODES = 32_768

# Minimum degree of a hub. Hubs are close to every node, so partitioning ignores their edges.
HUB_LINKS = 1024


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one `(node, component)` row for each node of the undirected edges `(a, b)`.

    The component label is an arbitrary member node. To include an isolated node, give it a
    self-loop.

    Each iteration runs union-find within every block; a hub's edges are spread over many blocks.
    A node with different roots in different blocks connects those roots, and these connections are
    the next iteration's edges. Roots are chosen by a hash that is reseeded every iteration, so a
    chain shrinks by a constant fraction even if no two of its edges share a block.
    """
    levels = []
    while (n_edges := edges.count()) or not levels:
        level = materialize(
            _block_roots(edges, n_edges, seed=len(levels))
            .groupBy("node")
            .agg(collect_set("root").alias("roots"))
            .withColumn("component", array_min("roots"))
        )
        levels.append(level.select("node", "component"))
        edges = level.selectExpr("component AS a", "explode(roots) AS b").filter(
            "a != b"
        )
    labels = levels.pop()
    for level in reversed(levels):
        joined = salted_join(
            level, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = materialize(
            joined.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels


def hop_counts(nodes: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum number of `hops` from any of the `sources` to each reachable `node`.

    `nodes` has one row per `node`, with its adjacency list in the array `links`. Sources and edge
    targets missing from `nodes` are reachable but have no outgoing edges.

    Adjacent nodes are co-located in blocks, and both edges and visited nodes are stored by block.
    In each iteration, every block with candidate distances runs a local BFS and emits candidates
    for neighbouring blocks. An iteration reads only blocks with candidates and writes only nodes
    whose distance improved. Search depth is unlimited.
    """
    spark = nodes.sparkSession
    state_path = temporary_folder(nodes.sparkSession)
    sources = sources.select("node").distinct()
    with workspace(spark):
        links = nodes.select("node", explode(array_distinct("links")).alias("target"))
        links = materialize(links.filter("node != target"))
        node_blocks = _partition_graph(links, sources)
        target_blocks = node_blocks.toDF("target", "target_block")
        block_links = salted_join(links, target_blocks, ["target"]).join(
            node_blocks, "node"
        )
        adjacency_path = temporary_folder(spark)
        append_blocks(block_links, adjacency_path, NEIGHBOURHOOD_NODES)
        adjacency = spark.read.schema(
            extend_schema(block_links.schema, shelf=LONG)
        ).parquet(adjacency_path)

        # `due` is the 1-based iteration that processes a candidate, or 0 for a visited node.
        updates = node_blocks.join(sources, "node").selectExpr(
            "node", "block", "0 AS hops", "1 AS due"
        )
        reader = spark.read.schema(
            extend_schema(updates.drop("due").schema, shelf=LONG)
        )
        files.make_folder(spark, f"{state_path}/due=0")
        for iteration in count(1):
            append_blocks(updates, state_path, NEIGHBOURHOOD_NODES, ["due"])
            visited = reader.parquet(f"{state_path}/due=0")
            if not files.list_names(spark, f"{state_path}/due={iteration}"):
                return visited.groupBy("node").agg(F.min("hops").alias("hops"))
            candidates = reader.parquet(f"{state_path}/due={iteration}")
            select_active = block_selector(candidates)
            frontier = candidates.groupBy("node", "block").agg(
                F.min("hops").alias("offer")
            )
            distances = (
                select_active(visited)
                .drop("shelf")
                .unionByName(frontier, allowMissingColumns=True)
            )
            by_block = (
                select_active(adjacency)
                .groupBy("block")
                .cogroup(distances.groupBy("block"))
            )
            updates = by_block.applyInArrow(
                _make_block_bfs(iteration + 1), updates.schema
            )


def _partition_graph(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Assign a `block` to each `node` that is weakly connected to a source.

    Components that fit in a block are never split and are hash-partitioned into blocks with
    negative IDs. Larger components are split in traversal order.
    """
    labels = connected_components(
        links.toDF("a", "b").union(sources.select("node", "node"))
    )
    component_sizes, metrics = materialize_observed(
        labels.join(sources.withColumn("is_source", lit(True)), "node", "left")
        .groupBy("component")
        .agg(F.count("*").alias("size"), F.max("is_source").alias("has_source"))
        .filter("has_source"),
        F.sum("size").alias("n_nodes"),
        count_if(col("size") > NEIGHBOURHOOD_NODES).alias("n_large"),
    )
    n_blocks = (metrics["n_nodes"] or 0) // NEIGHBOURHOOD_NODES + 1
    nodes = materialize(salted_join(labels, component_sizes, ["component"]))
    fits_in_block = col("size") <= NEIGHBOURHOOD_NODES
    hash_blocks = nodes.filter(fits_in_block).select(
        "node", -1 - pmod(xxhash64("component"), n_blocks)
    )
    if not metrics["n_large"]:
        return materialize(hash_blocks.toDF("node", "block"))
    large_components = nodes.filter(~fits_in_block).select("node", "component")
    traversed = large_components.join(
        _traversal_order(_edges_without_hubs(links, large_components)), "node", "left"
    )
    order = ["component", "root", "steps", "node"]
    numbered = number_rows(
        traversed.withColumn("graph", lit(0)), ["graph"], order, "place"
    )
    range_blocks = numbered.selectExpr(
        "node", f"place DIV {NEIGHBOURHOOD_NODES} AS block"
    )
    return materialize(range_blocks.union(hash_blocks))


def _edges_without_hubs(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges `(a, b)` whose endpoints are both non-hub members of `nodes`."""
    endpoints = links.select(explode(array("node", "target")).alias("node"))
    non_hubs = endpoints.groupBy("node").count().filter(col("count") < HUB_LINKS)
    non_hubs = materialize(non_hubs.join(nodes, "node", "semi").select("node"))
    edges = salted_join(links, non_hubs.toDF("target"), ["target"]).join(
        non_hubs, "node", "semi"
    )
    return materialize(edges.toDF("a", "b"))


def _traversal_order(edges: DataFrame) -> DataFrame:
    """Return a sort key `(root, steps)` for each `node` that keeps adjacent nodes close together.

    Iterates like `connected_components`, but traverses each local component breadth-first. A node's
    `steps` array holds its root's steps from later iterations, followed by its own. The last
    iteration therefore orders whole regions of the graph, and earlier ones order their subgraphs.
    """
    levels = []
    while (n_edges := edges.count()) or not levels:
        level = materialize(
            _block_traversals(edges, n_edges, seed=len(levels))
            .groupBy("node")
            .agg(
                collect_set("root").alias("roots"),
                F.min(struct("root", "step")).alias("own"),
            )
            .select("node", "roots", "own.*")
        )
        levels.append(level.selectExpr("node", "root", "array(step) AS steps"))
        edges = level.selectExpr("root AS a", "explode(roots) AS b").filter("a != b")
    sort_keys = levels.pop()
    for level in reversed(levels):
        joined = salted_join(
            level, sort_keys.toDF("root", "final", "before"), ["root"], "left"
        )
        steps_expr = "concat(coalesce(before, array()), steps) AS steps"
        sort_keys = materialize(
            joined.selectExpr("node", "coalesce(final, root) AS root", steps_expr)
        )
    return sort_keys


def _map_blocks(
    rows: DataFrame,
    n_rows: int,
    order: Sequence[str],
    solve: Callable[[pa.Table], pa.Table],
    result: StructType,
) -> DataFrame:
    """Apply `solve` to each block. Sorting groups similar IDs and makes retries deterministic."""

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, n_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            n_bytes += batch.nbytes
            if n_bytes >= MAX_BLOCK_BYTES or len(buffer) == MAX_BLOCK_BATCHES:
                yield pa.Table.from_batches(buffer)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.Table.from_batches(buffer)

    def solve_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_result in map(solve, iter_blocks(batches)):
            yield from block_result.to_batches()

    max_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(n_rows // MIN_BLOCK_ROWS, max_partitions)
    # The final iterations have few rows, so a single task can read them without a shuffle.
    partitioned = (
        rows.repartitionByRange(n_partitions, *order)
        if n_partitions > 1
        else rows.coalesce(1)
    )
    return partitioned.sortWithinPartitions(*order).mapInArrow(solve_blocks, result)


def _block_roots(edges: DataFrame, n_edges: int, seed: int) -> DataFrame:
    """Return a `root` per `node` and block: the lowest-hash node of its local component."""

    def find_roots(block: pa.Table) -> pa.Table:
        endpoints = pa.concat_arrays(
            block["a"].chunks + block["b"].chunks
        ).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[node_indices] = np.concatenate([block["hash_a"], block["hash_b"]])
        hash_order = np.argsort(hashes)
        roots = find_component_roots(
            len(hash_order), np.argsort(hash_order)[node_indices].reshape(2, -1)
        )
        nodes = endpoints.dictionary.take(hash_order)
        return pa.table({"node": nodes, "root": nodes.take(roots)})

    output_schema = edges.selectExpr("a AS node", "a AS root").schema
    return _map_blocks(
        _hash_edges(edges, seed), n_edges, ["a", "b"], find_roots, output_schema
    )


def _block_traversals(edges: DataFrame, n_edges: int, seed: int) -> DataFrame:
    """Return the BFS `root` and traversal `step` for each `node` in each block that contains it.

    Roots are chosen by hash, so local components that share a node often start from the same root.
    """

    def traverse_block(block: pa.Table) -> pa.Table:
        endpoints = pa.concat_arrays(block["a"].chunks + block["b"].chunks)
        hashes = np.concatenate([block["hash_a"], block["hash_b"]])
        # A hash collision merges two nodes, which at worst omits one of them from the ordering.
        _, first_indices, node_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes, (roots, steps) = endpoints.take(first_indices), breadth_first_search(
            len(first_indices), node_indices.reshape(2, -1)
        )
        return pa.table({"node": nodes, "root": nodes.take(roots), "step": steps})

    output_schema = extend_schema(
        edges.selectExpr("a AS node", "a AS root").schema, step=LONG
    )
    return _map_blocks(
        _hash_edges(edges, seed), n_edges, ["a", "b"], traverse_block, output_schema
    )


def _hash_edges(edges: DataFrame, seed: int) -> DataFrame:
    return (
        edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
        .selectExpr(
            "a", "b", f"xxhash64(a, {seed}) AS hash_a", f"xxhash64(b, {seed}) AS hash_b"
        )
    )


def _make_block_bfs(next_iteration: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a per-block BFS that expands nodes with a shorter candidate distance, nearest first.

    Nodes are dictionary-encoded, so an edge takes a few bytes in an array, not a Python object.
    """

    def run_bfs(adjacency: pa.Table, distances: pa.Table) -> pa.Table:
        node_chunks = (
            distances["node"].chunks
            + adjacency["node"].chunks
            + adjacency["target"].chunks
        )
        encoded = pa.chunked_array(node_chunks).dictionary_encode().combine_chunks()
        nodes = encoded.dictionary
        node_indices, endpoints = np.split(encoded.indices.to_numpy(), [len(distances)])
        links = endpoints.reshape(2, -1)

        def min_per_node(column: str) -> np.ndarray:
            hops = np.full(len(nodes), UNREACHED, np.int32)
            np.minimum.at(
                hops, node_indices, distances[column].fill_null(UNREACHED).to_numpy()
            )
            return hops

        current_block = distances["block"][0].as_py()
        blocks = np.full(len(nodes), current_block)
        blocks[links[1]] = adjacency["target_block"].to_numpy()
        due = np.where(blocks == current_block, 0, next_iteration).astype(np.int32)
        previous_hops = min_per_node("hops")
        hops = update_shortest_hops(links, previous_hops, min_per_node("offer"))
        updates = pa.table({"node": nodes, "block": blocks, "hops": hops, "due": due})
        return updates.filter(hops < previous_hops)

    return run_bfs
