"""Exact k-means on integer-quantized vectors, using distance bounds to skip most rescans.

Scanning a vector gives an upper bound (the distance to its centroid) and a lower bound (the
distance to the second nearest). In one iteration, the gap between them shrinks by at most its own
centroid's shift plus the largest shift of any other centroid. That sum, accumulated over
iterations, is the cluster's *drift*. Each cluster keeps a heap of its vectors, keyed by their gap
plus the drift at scan time, so bounds never need updating: vectors whose key the drift has reached
are popped and rescanned, and all others provably keep their assignment. See Hamerly and Drake,
"Accelerating Lloyd's Algorithm for k-Means Clustering" (2015).

Vectors are never shuffled, and cluster sums are updated incrementally from reassigned vectors. All
sums and distances are integers, so the result does not depend on partitioning or partition order.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, forall, get, lit, sha2, size, when

from racklens.llm.arrays import flatten_text_bytes, run_bounds
from racklens.llm.heaps import ClusterHeaps
from racklens.llm.tasks import Batches, with_arrow_columns, lent, map_batches
from racklens.scratch import materialize, temporary_folder, workspace

log = logging.getLogger(__name__)

# Bounds are doubles. Widening them by this relative tolerance keeps them valid despite rounding.
_EPSILON = 1e-9

_MAX_COMPONENT = 2.0**62
_DISTANCE_BATCH_SIZE = 1 << 20
_NO_CLUSTER = -1


@dataclass(frozen=True)
class ClusteringResult:
    """The `centroids` (one per row), the `members`, and the vectors scanned per assignment step.

    `members` has each vector's id, its `cluster`, and the squared `distance` to that centroid.
    """

    centroids: np.ndarray
    members: DataFrame
    n_scanned: list[int]

    def with_inertia(self) -> DataFrame:
        """Return `members` with per-cluster and total inertia, each null if it overflows a long."""
        distance_sum = F.sum(col("distance").cast("decimal(38, 0)"))
        inertia = when(count("distance") == count("*"), distance_sum).try_cast("long")
        sums = dict(self.members.groupBy("cluster").agg(inertia).collect())
        fits_in_long = None not in sums.values() and sum(sums.values()) < 2**63
        by_cluster = lit([sums.get(cluster) for cluster in range(len(self.centroids))])
        return self.members.withColumns(
            {
                "cluster_inertia": get(by_cluster.cast("array<long>"), "cluster"),
                "inertia": lit(sum(sums.values()) if fits_in_long else None).cast(
                    "long"
                ),
            }
        )


def cluster_vectors(
    vectors: DataFrame,
    dimension: int,
    n_clusters: int = 8,
    n_rounds: int = 10,
    scale: float = 1024,
    seed: int = 3,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> ClusteringResult:
    """Run Lloyd's algorithm on the vectors, quantized to integers as `floor(scale * x)`.

    The initial centroids are the vectors with the smallest SHA-256 of `<seed>:<id>`. Each iteration
    assigns every vector to its nearest centroid (ties go to the lowest index) and updates the
    centroid of each non-empty cluster to its mean, rounded down. A final assignment step follows.

    Vectors that are null, do not have length `dimension`, or contain a null or non-finite component
    are dropped. All other rows are clustered and returned, including duplicates; rows with a null
    id are picked last as initial centroids. Fewer vectors than `n_clusters` yield fewer centroids,
    and empty input yields no rows. Components are clipped to +/-2^62. A distance that overflows a
    long is returned as null, but the assignment is still exact. Other columns are ignored.
    """
    spark = vectors.sparkSession
    output_dir = temporary_folder(vectors.sparkSession)
    is_finite = forall("vector", lambda value: F.abs(value) < np.inf)
    df = vectors.select(id_col, vector_col).toDF("id", "vector")
    df = df.filter((size("vector") == dimension) & is_finite)
    sample_key = sha2(concat(lit(f"{seed}:"), col("id").cast("string")), 256)
    initial_rows = (
        df.orderBy(sample_key.asc_nulls_last(), "vector")
        .select("vector")
        .take(n_clusters)
    )
    centroids = _quantize(np.array(initial_rows, float).reshape(-1, dimension), scale)
    if not initial_rows:
        empty_df = (
            df.selectExpr("id", "0", "0L").toDF(id_col, "cluster", "distance").limit(0)
        )
        return ClusteringResult(centroids, empty_df, [])

    with workspace(spark):
        heaps, drift = ClusterHeaps(spark, len(centroids)), np.zeros(len(centroids))
        totals, n_scanned = np.zeros((len(centroids), dimension + 1), object), []
        to_scan = df.select(
            "id", col("vector").alias("point"), lit(_NO_CLUSTER).alias("cluster")
        )
        n_partitions = to_scan.rdd.getNumPartitions()
        while True:
            with lent(spark, _ClusterAssigner(centroids, drift, scale)) as assigner:
                scanned, n_vectors = heaps.push(_assign_clusters(to_scan, assigner))
            n_scanned.append(n_vectors)
            if len(n_scanned) > n_rounds:
                break
            heaps.compact(max_stored=2 * n_scanned[0])
            totals += _compute_cluster_deltas(
                scanned.filter("cluster != previous"), totals.shape
            )
            new_centroids = _update_centroids(totals, centroids)
            if np.array_equal(new_centroids, centroids):
                break
            centroids, drift = new_centroids, drift + _compute_drift_bounds(
                centroids, new_centroids
            )
            # Each run adds its own partitions; coalesce so the next run's files do not multiply.
            to_scan = heaps.pop(drift).coalesce(n_partitions)
        with lent(spark, _ClusterAssigner(centroids, drift, scale)) as assigner:
            members = _compute_distances(heaps.remaining(), assigner).withColumnRenamed(
                "id", id_col
            )
            members = materialize(members, f"{output_dir}/members")
    log.info("the assignments scanned %s vectors", n_scanned)
    return ClusteringResult(centroids, members, n_scanned)


@dataclass(frozen=True)
class _ClusterAssigner:
    """Per-iteration state that is broadcast to tasks to assign vectors to clusters."""

    centroids: np.ndarray
    drift: np.ndarray
    scale: float

    def scan(self, vectors: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the packed point, nearest centroid index and heap key of each vector."""
        points = self._points(vectors)
        n_batches = len(points) * len(self.centroids) // _DISTANCE_BATCH_SIZE + 1
        assignments = map(self._assign, np.array_split(points, n_batches))
        return _pack_points(points), *map(np.concatenate, zip(*assignments))

    def distances(self, vectors: pa.Array, clusters: pa.Array) -> list[pa.Array]:
        """Return the squared distance from each vector to its assigned centroid."""
        points, centroids = _to_exact_dtype(self._points(vectors), self.centroids)
        sq_distances = ((points - centroids[clusters.to_numpy()]) ** 2).sum(axis=1)
        is_overflow = sq_distances >= 2**63
        return [
            pa.array(
                np.where(is_overflow, 0, sq_distances).astype(np.int64),
                mask=is_overflow,
            )
        ]

    def _assign(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        points, centroids = _to_exact_dtype(points, self.centroids)
        sq_norms = (points**2).sum(axis=1, keepdims=True) + (centroids**2).sum(axis=1)
        sq_distances = sq_norms - 2 * (points @ centroids.T)
        nearest = sq_distances.argmin(axis=1)
        rows = np.arange(len(points))
        distances = np.sqrt(sq_distances.astype(float))
        upper, distances[rows, nearest] = distances[rows, nearest], np.finfo(float).max
        keys = (distances.min(axis=1) + self.drift[nearest]) * (
            1 - _EPSILON
        ) - upper * (1 + _EPSILON)
        return nearest, keys

    def _points(self, vectors: pa.Array) -> np.ndarray:
        """Return integer points by quantizing raw vectors or unpacking `_pack_points` output."""
        dimension = self.centroids.shape[1]
        if pa.types.is_list(vectors.type):
            return _quantize(
                vectors.flatten().to_numpy().reshape(-1, dimension), self.scale
            )
        return _unpack_points(vectors, dimension)


def _assign_clusters(to_scan: DataFrame, assigner: Broadcast) -> DataFrame:
    df = to_scan.select("id", "point", col("cluster").alias("previous"))
    schema = "point binary, cluster int, key double"
    return with_arrow_columns(
        df, ["point"], schema, lambda points: assigner.value.scan(points)
    )


def _compute_distances(entries: DataFrame, assigner: Broadcast) -> DataFrame:
    df = entries.select("id", "point", "cluster")
    input_cols = ["point", "cluster"]
    distances = with_arrow_columns(
        df, input_cols, "distance long", lambda *cols: assigner.value.distances(*cols)
    )
    return distances.drop("point")


def _compute_cluster_deltas(
    reassigned: DataFrame, shape: tuple[int, int]
) -> np.ndarray:
    """Return the change in each cluster's sums and size (last column) due to reassigned vectors."""
    n_clusters, n_cols = shape

    def aggregate_partition(batches: Batches) -> Batches:
        # The extra row absorbs the subtractions from `_NO_CLUSTER`.
        totals = np.zeros((n_clusters + 1, n_cols), object)
        for batch in batches:
            points = _unpack_points(batch["point"], n_cols - 1)
            augmented = np.column_stack([points, np.ones(len(points), np.int64)])
            if _max_abs_component(augmented) * len(augmented) >= 2**63:
                augmented = augmented.astype(object)
            for labels, sign in (batch["cluster"].to_numpy(), 1), (
                batch["previous"].to_numpy(),
                -1,
            ):
                order = labels.argsort()
                starts = run_bounds(labels[order])[:-1]
                totals[labels[order[starts]]] += sign * np.add.reduceat(
                    augmented[order], starts
                )
        flat_indices = np.flatnonzero(totals[:-1])
        sums = pa.array(totals.ravel()[flat_indices].tolist(), pa.decimal128(38, 0))
        yield pa.record_batch({"place": flat_indices, "sum": sums})

    df = reassigned.select("point", "cluster", "previous")
    partial_sums = map_batches(
        df, aggregate_partition, "place long, sum decimal(38, 0)"
    )
    sums = partial_sums.groupBy("place").agg(F.sum("sum").alias("sum")).toArrow()
    deltas = np.zeros(n_clusters * n_cols, object)
    deltas[sums["place"].to_numpy()] = np.array(
        list(map(int, sums["sum"].to_pylist())), object
    )
    return deltas.reshape(shape)


def _update_centroids(totals: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    sums, sizes = totals[:, :-1], totals[:, -1:]
    return np.where(sizes > 0, sums // np.maximum(sizes, 1), centroids).astype(np.int64)


def _compute_drift_bounds(
    old_centroids: np.ndarray, new_centroids: np.ndarray
) -> np.ndarray:
    """Return each centroid's shift plus the largest shift of any other centroid."""
    shifts = np.sqrt(
        ((new_centroids.astype(object) - old_centroids) ** 2).sum(axis=1).astype(float)
    )
    second_largest, largest = np.sort(np.append(shifts, 0))[-2:]
    return (shifts + np.where(shifts == largest, second_largest, largest)) * (
        1 + _EPSILON
    )


def _quantize(matrix: np.ndarray, scale: float) -> np.ndarray:
    with np.errstate(over="ignore"):
        scaled = matrix.astype(float) * scale
    return np.floor(scaled.clip(-_MAX_COMPONENT, _MAX_COMPONENT)).astype(np.int64)


def _max_abs_component(points: np.ndarray) -> int:
    return int(np.abs(points).max(initial=0))


def _to_exact_dtype(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both arrays to doubles if every distance term stays exact, otherwise to Python ints."""
    max_term = (
        _max_abs_component(points) + _max_abs_component(centroids)
    ) ** 2 * centroids.shape[1]
    dtype = float if max_term < 2**53 else object
    return points.astype(dtype), centroids.astype(dtype)


def _pack_points(points: np.ndarray) -> pa.Array:
    """Serialize each row to bytes using the narrowest integer type that fits all rows."""
    downcast = points.astype(
        np.min_scalar_type(-_max_abs_component(points) - 1).newbyteorder("<")
    )
    row_type = pa.binary(downcast.itemsize * downcast.shape[1])
    buffers = [None, pa.py_buffer(downcast)]
    return pa.Array.from_buffers(row_type, len(downcast), buffers).cast(pa.binary())


def _unpack_points(packed: pa.Array, dimension: int) -> np.ndarray:
    points = np.empty((len(packed), dimension), np.int64)
    widths = pc.binary_length(packed).to_numpy() // dimension
    for width in np.unique(widths):
        data, _ = flatten_text_bytes(packed.filter(widths == width))
        points[widths == width] = data.view(f"<i{width}").reshape(-1, dimension)
    return points
