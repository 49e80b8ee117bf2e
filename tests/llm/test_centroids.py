import hashlib
import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from racklens.llm import heaps, jobs
from racklens.llm.centroids import cluster_vectors
from tests.llm.support import read_sample_rows, table
from tests.support.compare import assert_same_rows, count_scanned_rows

COLUMNS = "vec_id long, embedding array<double>"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(
    rows: list[tuple], n_clusters: int, n_rounds: int
) -> tuple[list, list[tuple]]:
    """Run Lloyd's algorithm on Python ints; return centroids and (id, cluster, distance) rows."""
    points = np.array(
        [[math.floor(1024 * x) for x in vector] for _, vector in rows], object
    )
    sort_keys = [
        (vec_id is None, sha256(f"3:{vec_id}"), vector) for vec_id, vector in rows
    ]
    centroids = points[sorted(range(len(rows)), key=sort_keys.__getitem__)[:n_clusters]]
    for iteration in range(n_rounds + 1):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = distances.argmin(axis=1)
        for cluster in set(labels) if iteration < n_rounds else ():
            cluster_points = points[labels == cluster]
            centroids[cluster] = cluster_points.sum(axis=0) // len(cluster_points)
    assignments = zip(
        (vec_id for vec_id, _ in rows), labels.tolist(), distances.min(axis=1)
    )
    return centroids.tolist(), list(assignments)


def test_job_matches_reference_kmeans(spark, data_root):
    sample_rows = read_sample_rows(data_root / "sf0.01", "embeddings")
    centroids, assignments = reference_kmeans(
        [(row["vec_id"], row["embedding"]) for row in sample_rows], 8, 10
    )
    inertias = [
        sum(d for _, label, d in assignments if label == cluster)
        for cluster in range(8)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    result_df = jobs.cluster_embeddings(spark, str(data_root / "sf0.01"))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 3,
        "string",
    ]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in assignments
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("n_clusters", [5, 40])
def test_pruning_reduces_rescans_without_changing_result(spark, n_clusters):
    # The coarse grid makes many vectors equidistant from two centroids.
    rows = list(
        enumerate(
            (np.random.default_rng(0).integers(-99, 99, (3000, 2)) / 1024).tolist()
        )
    )
    result = cluster_vectors(
        table(spark, COLUMNS, rows).repartition(3), 2, n_clusters, n_rounds=7
    )
    centroids, assignments = reference_kmeans(rows, n_clusters, 7)
    assert result.centroids.tolist() == centroids
    assert_same_rows(result.members, assignments)
    assert result.n_scanned[0] == 3000 and result.n_scanned[-1] < 1500


def test_handles_invalid_vectors_duplicates_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [(1, [0.0, 0.0])] * 3 + [
        (None, [-0.3, 0.2]),
        (2, [2e6, 0.5]),
        (2, [2e6, -0.0001]),
    ]
    vectors_df = table(
        spark, COLUMNS, [*rows, *enumerate(invalid_vectors)]
    ).repartition(2)
    vectors_df = vectors_df.withColumns(
        {name: lit("x") for name in ("id", "cluster", "distance")}
    )
    for n_clusters in (1, 8):
        result = cluster_vectors(vectors_df, 2, n_clusters, n_rounds=2)
        centroids, assignments = reference_kmeans(rows, n_clusters, 2)
        assert result.centroids.tolist() == centroids
        assert_same_rows(result.members, assignments)
    assert cluster_vectors(vectors_df.limit(0), 2).with_inertia().collect() == []


def test_distance_is_null_on_long_overflow(spark):
    vectors_df = table(spark, COLUMNS, enumerate([[1e308], [-1e308], [0.0]]))
    result_df = cluster_vectors(vectors_df, 1, n_clusters=1, n_rounds=1).with_inertia()
    assert_same_rows(
        result_df, [(i, 0, None if i < 2 else 0, None, None) for i in range(3)]
    )


def test_heap_pop_scans_few_extra_rows_and_compaction_preserves_entries(spark):
    def make_entries(start: int, end: int):
        ids_df = spark.range(start, end, numPartitions=1)
        return ids_df.selectExpr(
            "int(id % 2) AS cluster", "double(id * 7919 % 100000) AS key"
        )

    cluster_heaps = heaps.ClusterHeaps(spark, 2)
    cluster_heaps.push(make_entries(0, 100_000))
    cluster_heaps.pop(np.array([50_000.0, 9.0]))
    popped_df = cluster_heaps.pop(np.array([50_010.0, 13.0]))
    assert sorted(row.key for row in popped_df.collect()) == [
        11,
        13,
        *range(50_002, 50_011, 2),
    ]
    assert count_scanned_rows(popped_df) <= 4 * heaps.PAGE_ROWS
    cluster_heaps.push(make_entries(0, 1))
    cluster_heaps.compact(max_stored=100_000)
    assert (
        cluster_heaps.remaining().count()
        == count_scanned_rows(cluster_heaps.remaining())
        == 100_001 - 25_006 - 7
    )
