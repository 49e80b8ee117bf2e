"""Near-duplicate vector detection by cosine similarity, using an inverted multi-index.

Vectors are split into two halves, each with its own k-means codebook, and a pair of codewords
identifies a grid cell. Each vector is assigned to its nearest cell (its home cell) and probes as
many cells, nearest first, as the target recall requires. It is compared exactly with the members of
those cells. See Babenko and Lempitsky, "The Inverted Multi-Index" (2012).

Most probes find no match, so candidates are prefiltered using sketches of four bits per component.
The full vector is shuffled only to cells where the sketches cannot rule out a link.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from math import ceil, inf, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    concat_ws,
    count,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from racklens.functions.union_find import find_component_roots
from racklens.llm import vector_sketches
from racklens.llm.linking import assign_component_ids, build_tiles
from racklens.llm.sampling import bounded_sample
from racklens.llm.tasks import (
    Batches,
    with_arrow_columns,
    broadcast,
    map_batches,
    sum_vectors,
)
from racklens.operators.bounded import MAX_BROADCAST_ROWS, broadcast_if_small
from racklens.operators.joins import salted_join
from racklens.scratch import materialize, materialize_counted

log = logging.getLogger(__name__)

_MIN_SAMPLE_ROWS = 20_000
_KMEANS_ITERATIONS = 10
_CALIBRATION_PAIRS = 4096
_BATCH_ROWS = 1024

_ROUTE_SCHEMA = "home long, cells array<long>, sketch binary"


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks for the first and second half of the vectors, with one row per codeword."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, unit_vectors: np.ndarray, n_codewords: int) -> "MultiIndex":
        """Fit a separate k-means codebook on each half of the sampled vectors."""
        return cls(
            *(
                _kmeans(half, n_codewords)
                for half in np.array_split(unit_vectors, 2, axis=1)
            )
        )

    @property
    def dimension(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def traverse(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's next nearest cell, using a vectorised multi-sequence algorithm.

        With both codebooks sorted by distance, cell distances never decrease along a grid row. The
        next cell is therefore the nearest among the first unvisited cells of all rows.
        """
        halves = np.array_split(unit_vectors, 2, axis=1)
        row_dists, col_dists = map(
            _codeword_distances, halves, (self.first, self.second)
        )
        col_order = col_dists.argsort(axis=1, kind="stable")
        col_dists = np.pad(
            np.sort(col_dists, axis=1), [(0, 0), (0, 1)], constant_values=inf
        )
        frontier = row_dists + col_dists[:, :1]
        n_visited = np.zeros(row_dists.shape, np.int64)
        vector_idx = np.arange(len(unit_vectors))
        for _ in range(len(self.first) * len(self.second)):
            row = frontier.argmin(axis=1)
            rank = n_visited[vector_idx, row]
            yield row * len(self.second) + col_order[vector_idx, rank]
            n_visited[vector_idx, row] += 1
            frontier[vector_idx, row] = (
                row_dists[vector_idx, row] + col_dists[vector_idx, rank + 1]
            )

    def visits_for(
        self, unit_vectors: np.ndarray, threshold: float, target_recall: float
    ) -> int:
        """Estimate how many cells to probe to reach `target_recall` on the hardest links.

        A sample may contain no links, or only easy ones. Each sampled vector is therefore paired
        with a synthetic neighbour at exactly the threshold, rotated towards another sampled vector
        because real neighbours follow the data distribution. A pair is found once either vector
        probes the other's home cell.
        """
        rng = np.random.default_rng(0)
        anchors, targets = unit_vectors[
            rng.integers(len(unit_vectors), size=(2, _CALIBRATION_PAIRS))
        ]
        tangents = targets + rng.normal(scale=1e-6, size=targets.shape)
        tangents = _normalize(
            tangents - anchors * (tangents * anchors).sum(axis=1, keepdims=True)
        )
        neighbors = threshold * anchors + sqrt(1 - threshold**2) * tangents
        n_visits = np.minimum(
            self._visits_until(anchors, neighbors),
            self._visits_until(neighbors, anchors),
        )
        return int(np.quantile(n_visits, target_recall, method="higher"))

    def _visits_until(self, queries: np.ndarray, targets: np.ndarray) -> list[int]:
        """For each query, count the cells that are at least as close as its target's home cell."""
        counts = []
        for query_batch, target_batch in zip(
            _split_into_batches(queries), _split_into_batches(targets)
        ):
            home_cells = np.divmod(next(self.traverse(target_batch)), len(self.second))
            distances = map(
                _codeword_distances,
                np.array_split(query_batch, 2, axis=1),
                (self.first, self.second),
            )
            for row_dists, col_dists, row, col in zip(*distances, *home_cells):
                max_col_dists = col_dists[col] + (row_dists[row] - row_dists)
                counts.append(
                    np.sort(col_dists).searchsorted(max_col_dists, "right").sum()
                )
        return counts


def fit_calibrated_index(
    unit_vectors: np.ndarray, n_codewords: int, threshold: float, target_recall: float
) -> tuple[MultiIndex, int]:
    """Fit an index and return it with the number of probes needed for the target recall.

    The sample must be in random order. The probe count is calibrated on held-out vectors, because
    a fine grid has codewords very close to its training vectors, which would overestimate recall.
    """
    held_out, train = np.split(
        unit_vectors, [min(len(unit_vectors) // 2, _CALIBRATION_PAIRS)]
    )
    index = MultiIndex.fit(train, n_codewords)
    return index, index.visits_for(
        held_out if len(held_out) else train, threshold, target_recall
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.95,
    target_recall: float = 0.99,
    max_sample_rows: int = 250_000,
    rows_per_codeword: int = 40,
    cell_rows: int = 256,
    tile_rows: int = 1024,
) -> DataFrame:
    """Group near-duplicate vectors and return each row's id, `n_links`, `component_id` and `kept`.

    Two rows are linked if the index finds the pair and their cosine similarity, in double
    precision, is at least `threshold`. `component_id` is the smallest id in the row's connected
    component, and `kept` is true if it equals the row's id. Identical vectors are deduplicated
    first and always linked.

    Every row is indexed. The codebooks are sized for about `cell_rows` vectors per cell and fitted
    on a sample of `rows_per_codeword` vectors per codeword. The sample is capped at
    `max_sample_rows`; if that is too few, the grid is coarser and its cells are larger. Oversized
    cells are split into tiles of `tile_rows` rows per side.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked,
    nor are vectors of different dimensions. The output has one row per input row, and duplicate
    rows are linked to each other. A null id never counts as the smallest. Other columns are
    ignored.
    """
    hashed = _with_node_hash(vectors, id_col, vector_col)
    grouped = hashed.filter("node IS NOT NULL").groupBy("node", "vector")
    nodes = grouped.agg(F.min("id").alias("id"), count("*").alias("copies"))
    # Materialize the generated ids so they stay stable across task retries.
    numbered = nodes.withColumn("number", monotonically_increasing_id())
    nodes, n_nodes = materialize_counted(numbered)
    max_codewords = (max_sample_rows - _CALIBRATION_PAIRS) // rows_per_codeword
    n_codewords = max(1, min(ceil(sqrt(n_nodes / cell_rows)), max_codewords))
    target_rows = max(
        _MIN_SAMPLE_ROWS, n_codewords * rows_per_codeword + _CALIBRATION_PAIRS
    )
    sample = bounded_sample(
        nodes.select("node", "vector"), min(target_rows, max_sample_rows)
    )
    unit_vectors = _to_modal_dimension_matrix(
        sample.toArrow().sort_by("node")["vector"].combine_chunks()
    )
    index, n_visits = fit_calibrated_index(
        unit_vectors, n_codewords, threshold, target_recall
    )
    log.info(
        "%d vectors visit %d of %d cells each", n_nodes, n_visits, len(index.first) ** 2
    )

    route = partial(_route_to_cells, broadcast(vectors.sparkSession, index), n_visits)
    routes = with_arrow_columns(
        nodes.select("number", "vector"), ["vector"], _ROUTE_SCHEMA, route
    )
    candidate_cells = _find_candidate_cells(
        materialize(routes.drop("vector")), threshold, tile_rows
    )
    candidates = nodes.join(
        broadcast_if_small(candidate_cells, MAX_BROADCAST_ROWS // n_visits), "number"
    )
    tiles = _build_cell_tiles(
        candidates, ["node", "vector", "copies", "home", "cells"], tile_rows
    )
    schema = "node string, n_links long, root string"
    matches = materialize(
        map_batches(tiles, partial(_verify_candidates, threshold), schema)
    )

    links = matches.filter("node != root").selectExpr("node AS a", "root AS b")
    counts = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = assign_component_ids(nodes.drop("vector", "number"), links).join(
        counts, "node", "left"
    )
    components = components.selectExpr(
        "node", "nvl(n_links, 0) + copies - 1 AS n_links", "component_id"
    )
    component_id = coalesce("component_id", "id")
    return salted_join(
        materialize(hashed.drop("vector")), components, ["node"], "left"
    ).select(
        F.col("id").alias(id_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def measure_recall(
    vectors: DataFrame,
    results: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.95,
    n_queries: int = 2000,
) -> float:
    """Estimate the link recall of `results` by brute-force search for up to `n_queries` rows.

    Only sampled rows of the most common dimension are used. Return 1 if there are no true links.
    """
    valid_rows = _with_node_hash(vectors, id_col, vector_col).filter("node IS NOT NULL")
    counts = results.groupBy(F.col(id_col).alias("id")).agg(
        F.min("n_links").alias("n_links")
    )
    queries = bounded_sample(valid_rows, n_queries).join(counts, "id").toArrow()
    dimension = _to_modal_dimension_matrix(queries["vector"].combine_chunks()).shape[1]
    queries = queries.filter(
        pc.equal(pc.list_value_length(queries["vector"]), dimension)
    )
    shared = broadcast(
        vectors.sparkSession,
        _to_unit_matrix(queries["vector"].combine_chunks(), dimension),
    )

    def count_matches(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            for unit_vectors in _split_into_batches(
                _to_unit_matrix(batch["vector"], dimension)
            ):
                yield (unit_vectors @ shared.value.T >= threshold).sum(keepdims=True)

    corpus = valid_rows.select("vector").filter(size("vector") == dimension)
    n_true_links = sum_vectors(corpus, 1, count_matches).item() - len(queries)
    return (
        pc.sum(queries["n_links"]).as_py() / n_true_links if n_true_links > 0 else 1.0
    )


def _with_node_hash(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select `id` and `vector`, and add a 128-bit hash as `node` (null for invalid vectors)."""
    is_finite = forall("vector", lambda value: F.abs(value) < inf)
    is_valid = is_finite & exists("vector", lambda value: value != 0)
    hashes = (F.hex(xxhash64(lit(seed), "vector")) for seed in range(2))
    df = vectors.select(id_col, vector_col).toDF("id", "vector")
    return df.withColumn("node", when(is_valid, concat_ws("-", *hashes)))


def _build_cell_tiles(
    routes: DataFrame, payload_cols: list[str], tile_rows: int
) -> DataFrame:
    """Build tiles of `payload_cols` that pair each cell's probes with its members (by `home`)."""
    item = struct(*payload_cols).alias("item")
    cell = explode("cells").alias("bucket")
    entries = routes.select(item, cell, "home").selectExpr(
        "bucket", "item", "bucket = home AS is_member", "true AS is_probe"
    )
    return build_tiles(entries, tile_rows)


def _find_candidate_cells(
    routes: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Materialize `number`, `home` and candidate `cells` for vectors that pass the prefilter."""
    tiles = _build_cell_tiles(routes, ["number", "sketch"], tile_rows)
    candidates = map_batches(
        tiles, partial(_prefilter_candidates, threshold), "number long, cell long"
    )
    cells = candidates.groupBy("number").agg(
        sort_array(collect_set("cell")).alias("cells")
    )
    return materialize(cells.join(routes.select("number", "home"), "number"))


def _normalize(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each non-zero row, scaling it first to avoid overflow when squaring."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _to_unit_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Truncate or zero-pad vectors to `dimension` and return them as a row-normalized matrix."""
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    indices = (np.cumsum(lengths) - lengths)[:, None] + np.arange(dimension)
    matrix = np.zeros(indices.shape)
    in_bounds = np.arange(dimension) < lengths[:, None]
    matrix[in_bounds] = values[indices[in_bounds]]
    return _normalize(matrix)


def _to_modal_dimension_matrix(sample: pa.ListArray) -> np.ndarray:
    """Return unit vectors of the sample's most common dimension, or a placeholder if empty."""
    if not len(sample):
        return np.ones((1, 1))
    return _to_unit_matrix(sample, pc.mode(sample.value_lengths())[0]["mode"].as_py())


def _split_into_batches(matrix: np.ndarray) -> list[np.ndarray]:
    return np.array_split(matrix, len(matrix) // _BATCH_ROWS + 1)


def _codeword_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the codewords, minus each point's squared norm."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _kmeans(points: np.ndarray, n_codewords: int) -> np.ndarray:
    """Run Lloyd's algorithm, seeded with the first points. Assumes they are in random order."""
    codebook = points[:n_codewords].copy()
    for _ in range(_KMEANS_ITERATIONS):
        batch_labels = [
            _codeword_distances(batch, codebook).argmin(axis=1)
            for batch in _split_into_batches(points)
        ]
        labels = np.concatenate(batch_labels)
        sums = np.zeros_like(codebook)
        np.add.at(sums, labels, points)
        sizes = np.bincount(labels, minlength=len(codebook))[:, None]
        np.divide(sums, sizes, out=codebook, where=sizes > 0)
    return codebook


def _route_to_cells(shared: Broadcast, n_visits: int, vectors: pa.ListArray) -> tuple:
    """Return each vector's home cell, probed cells and sketch, using one grid per vector length."""
    lengths = vectors.value_lengths().to_numpy().astype(np.int64)
    batches = _split_into_batches(_to_unit_matrix(vectors, shared.value.dimension))
    cells = np.hstack(
        [list(islice(shared.value.traverse(batch), n_visits)) for batch in batches]
    )
    cells |= lengths << 40
    sketches = np.empty(len(vectors), object)
    for length in np.unique(lengths):
        mask = lengths == length
        sketches[mask] = vector_sketches.encode(
            _to_unit_matrix(vectors.filter(mask), length)
        )
    return cells[0], list(cells.T), sketches


def _prefilter_candidates(threshold: float, batches: Batches) -> Batches:
    """For each tile, yield the members and probes whose sketches cannot rule out a link."""
    for batch in batches:
        for cell, *sides in zip(
            batch["bucket"].to_pylist(), batch["members"], batch["probes"]
        ):
            members, probes = (side.values.field("number").to_numpy() for side in sides)
            sketches = (side.values.field("sketch") for side in sides)
            is_candidate = vector_sketches.cosine_candidate_mask(threshold, *sketches)
            is_candidate &= members[:, None] != probes
            ids = np.union1d(
                members[is_candidate.any(axis=1)], probes[is_candidate.any(axis=0)]
            )
            yield pa.record_batch({"number": ids, "cell": np.full_like(ids, cell)})


def _build_probe_mask(items: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the distinct home cells each item probes, and its own home cell's index."""
    home_cells, home_idx = np.unique(
        items.field("home").to_numpy(), return_inverse=True
    )
    cells = items.field("cells").flatten().to_numpy()
    item_idx = np.repeat(
        np.arange(len(items)), items.field("cells").value_lengths().to_numpy()
    )
    is_home = np.isin(cells, home_cells)
    probe_mask = np.zeros((len(items), len(home_cells)), bool)
    probe_mask[item_idx[is_home], home_cells.searchsorted(cells[is_home])] = True
    return probe_mask, home_idx


def _verify_candidates(threshold: float, batches: Batches) -> Batches:
    """Check exact similarity per tile; yield each linked node's link count and component root."""
    for batch in batches:
        for members, probes in zip(batch["members"], batch["probes"]):
            items = pa.concat_arrays([members.values, probes.values])
            nodes = items.field("node").dictionary_encode()
            node_idx = nodes.indices.to_numpy()
            n_nodes = len(nodes.dictionary)
            copies = items.field("copies").to_numpy()
            unit_vectors = _to_unit_matrix(
                items.field("vector"), len(items.field("vector")[0])
            )
            member, probe = np.nonzero(
                unit_vectors[: len(members)] @ unit_vectors[len(members) :].T
                >= threshold
            )
            probe += len(members)
            member, probe = np.array([member, probe])[
                :, node_idx[member] != node_idx[probe]
            ]
            # Avoid double counting: a member that probes the other's cell counts the link there.
            probe_mask, home_idx = _build_probe_mask(items)
            is_one_way = ~probe_mask[member, home_idx[probe]]
            n_links = np.bincount(node_idx[probe], copies[member], n_nodes)
            n_links += np.bincount(
                node_idx[member], copies[probe] * is_one_way, n_nodes
            )
            pairs = node_idx[np.array([member, probe])]
            linked = np.flatnonzero(np.bincount(pairs.ravel()))
            yield pa.record_batch(
                {
                    "node": nodes.dictionary.take(linked),
                    "n_links": n_links[linked].astype(np.int64),
                    "root": nodes.dictionary.take(
                        find_component_roots(n_nodes, pairs)[linked]
                    ),
                }
            )
