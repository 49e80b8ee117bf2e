import math
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from racklens.llm import jobs, vector_sketches
from racklens.llm.embeddings import (
    MultiIndex,
    fit_calibrated_index,
    find_near_duplicate_vectors,
    measure_recall,
)
from tests.llm.support import index_by_id, reference_connected_components, table

COLUMNS = "vec_id long, embedding array<double>"


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


@pytest.fixture(scope="module")
def planted() -> np.ndarray:
    """Generate vector pairs around the cosine threshold, a dense cluster and exact duplicates."""
    rng = np.random.default_rng(0)
    base, orthogonal = l2_normalize(rng.normal(size=(2, 1500, 64)))
    orthogonal = l2_normalize(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    cosines = rng.uniform(0.94, 0.96, (1500, 1))
    neighbors = cosines * base + np.sqrt(1 - cosines**2) * orthogonal
    dense_cluster = base[0] + rng.normal(scale=0.028, size=(500, 64))
    return np.vstack(
        [base, 3 * neighbors, dense_cluster, np.repeat(base[1:2], 1000, axis=0)]
    )


@pytest.fixture(scope="module")
def true_links(planted) -> np.ndarray:
    adjacency = l2_normalize(planted) @ l2_normalize(planted).T >= 0.95
    np.fill_diagonal(adjacency, False)
    return adjacency


def test_cells_are_visited_in_order_of_distance():
    points = l2_normalize(np.random.default_rng(1).normal(size=(300, 7)))
    index = MultiIndex.fit(points, 5)
    centroids = np.array(
        [np.concatenate([a, b]) for a in index.first for b in index.second]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.array_equal(
        np.array(list(index.traverse(points))).T, distances.argsort(axis=1)
    )


@pytest.mark.parametrize("dimension", [2, 7, 64, 769])
@pytest.mark.parametrize("cosine", [0.5, 0.95, 1.0])
def test_sketches_have_no_false_negatives_at_threshold(dimension, cosine):
    # Heavy tails give vectors with one dominant component, the worst case for 4-bit quantization.
    base, orthogonal = l2_normalize(
        np.random.default_rng(2).standard_t(2, size=(2, 500, dimension))
    )
    orthogonal = l2_normalize(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    neighbors = cosine * base + math.sqrt(1 - cosine**2) * orthogonal
    sketches = (
        pa.array(vector_sketches.encode(vectors)) for vectors in (base, neighbors)
    )
    assert vector_sketches.cosine_candidate_mask(cosine, *sketches).diagonal().all()


def test_sketches_are_compact_and_prune_unrelated_vectors(planted):
    sketches = pa.array(vector_sketches.encode(planted[:1500]))
    assert len(sketches[0].as_py()) == 33
    assert np.array_equal(
        vector_sketches.cosine_candidate_mask(0.95, sketches, sketches), np.eye(1500)
    )


def test_finds_near_duplicates_with_high_recall_and_no_false_positives(
    spark, planted, true_links
):
    vectors_df = table(spark, COLUMNS, enumerate(planted.tolist()))
    result_df = find_near_duplicate_vectors(vectors_df, cell_rows=16, tile_rows=128)
    rows_by_id = index_by_id(result_df)
    n_links = np.array([rows_by_id[i].n_links for i in range(len(planted))])
    components = reference_connected_components(
        range(3500), np.argwhere(true_links[:3500, :3500]).tolist()
    )
    has_one_neighbor = true_links.sum(axis=1) == 1
    assert (n_links <= true_links.sum(axis=1)).all()
    assert n_links[has_one_neighbor].mean() >= 0.97 and n_links[3000:3500].sum() > 0
    assert all(
        components[rows_by_id[i].component_id] == components[i] for i in components
    )
    assert all(
        rows_by_id[i].component_id == 1 and not rows_by_id[i].kept
        for i in range(3500, 4500)
    )
    recall = measure_recall(vectors_df, result_df, n_queries=len(planted))
    assert recall == pytest.approx(n_links.sum() / true_links.sum()) and recall >= 0.99


def test_single_cell_tiled_search_matches_brute_force(spark, planted, true_links):
    vectors_df = table(spark, COLUMNS, enumerate(planted.tolist()))
    rows_by_id = index_by_id(
        find_near_duplicate_vectors(vectors_df, cell_rows=10**6, tile_rows=500)
    )
    assert [rows_by_id[i].n_links for i in range(len(planted))] == true_links.sum(
        axis=1
    ).tolist()


@pytest.mark.parametrize("n_codewords", [14, 442, 1398, 4420])
def test_finds_held_out_pairs_at_threshold_for_any_codebook_size(n_codewords):
    rng = np.random.default_rng(3)
    # The larger codebooks overfit a sample this small, which must not reduce recall.
    sample = l2_normalize(rng.normal(size=(12_000, 64)))
    index, n_probes = fit_calibrated_index(sample, n_codewords, 0.95, 0.99)
    base, orthogonal = l2_normalize(rng.normal(size=(2, 1000, 64)))
    orthogonal = l2_normalize(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    paired_vectors = base, 0.95 * base + math.sqrt(1 - 0.95**2) * orthogonal
    left_cells, right_cells = (
        np.array(list(islice(index.traverse(vectors), n_probes)))
        for vectors in paired_vectors
    )
    assert ((left_cells == right_cells[0]) | (right_cells == left_cells[0])).any(
        axis=0
    ).mean() >= 0.97


def test_job_finds_known_near_duplicates_and_reports_recall(
    spark, tmp_path, planted, true_links
):
    vec_ids = [*range(2, 900), *range(1502, 2400)]
    rows = zip(vec_ids, planted[vec_ids].tolist())
    table(spark, COLUMNS, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    rows_by_id = index_by_id(jobs.deduplicate_embeddings(spark, str(tmp_path)))
    for i, row in rows_by_id.items():
        allowed_rows = [(i, 0, i, True)] + [(i, 1, i % 1500, i < 1500)] * true_links[
            i
        ].sum()
        assert row[:4] in allowed_rows
    recall = sum(row.n_links for row in rows_by_id.values()) / true_links[vec_ids].sum()
    assert (
        len(rows_by_id) == len(vec_ids)
        and rows_by_id[2].recall == pytest.approx(recall)
        and recall >= 0.97
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1.0, 1.0, 0.0]),
        (23, [2.0, 2.0, 0.1]),
    ]
    rows += [
        (24, [-1.0, 1.0]),
        (24, [-1.0, 1.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors),
    ]
    vectors_df = table(spark, COLUMNS, rows).withColumns(
        {"id": lit(0), "n_links": lit(0)}
    )
    expected = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 1, 22, True),
        (23, 1, 22, False),
    ]
    expected += [(24, 1, 24, True)] * 2 + [(None, 2, 20, False)]
    expected += [(i, 0, i, True) for i in range(len(invalid_vectors))]
    actual = map(tuple, find_near_duplicate_vectors(vectors_df).collect())
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, COLUMNS, [])).count() == 0
