"""Test nearest-neighbour search against an exact brute-force reference."""

import math

import numpy as np
import pytest

from starword.llm import neighbours, queries
from starword.llm.kmeans_tree import TreeNode
from starword.llm.neighbours import VectorIndex, nearest_neighbours
from tests.conftest import sample, read_sample_rows
from tests.support import assert_same_rows, create_df, collect_tuples

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def find_exact_neighbours(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    results = []
    for query_id, query, *_ in query_rows:
        distances = np.linalg.norm(vectors - query, axis=1)
        order = [
            idx for idx in np.lexsort((ids, distances))[: k + 5] if ids[idx] != query_id
        ]
        for rank, idx in enumerate(order[:k], 1):
            results.append((query_id, rank, int(ids[idx]), float(distances[idx])))
    return results


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    distances = {
        (query_id, neighbour_id): distance
        for query_id, _, neighbour_id, distance in expected
    }
    hits = [row for row in actual if (row[0], row[2]) in distances]
    assert all(
        row[3] == pytest.approx(distances[row[0], row[2]], rel=1e-12) for row in hits
    )
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    return len(hits) / len(expected)


def test_recall_on_sample_data(spark):
    rows = read_sample_rows("sf0.1", "embeddings")
    actual = collect_tuples(queries.nearest_embeddings(spark, sample("sf0.1")))
    assert (
        recall(
            actual,
            find_exact_neighbours(rows, [row for row in rows if row[0] % 100 == 0], 10),
        )
        >= 0.95
    )


def test_clustered_vectors_need_few_probes_even_for_queries_outside_calibration_set(
    spark,
):
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(40, 16)).repeat(200, axis=0) + rng.normal(size=(8000, 16)) / 4
    )
    rows = list(enumerate(points.astype(np.float32).tolist()))
    index = VectorIndex.build(
        create_df(spark, rows, VECTOR_SCHEMA), max_sample_values=16 * 3000
    )
    query_df = create_df(spark, rows[::10], VECTOR_SCHEMA)
    n_probes = index.visits_for(0.95, query_df, 10, max_queries=100)
    assert (
        sum(index.leaf_sizes.values()) == 8000 and n_probes < len(index.leaf_sizes) / 8
    )
    assert (
        recall(
            collect_tuples(index.search(query_df, 10, n_probes)),
            find_exact_neighbours(rows, rows[::10], 10),
        )
        >= 0.9
    )


def test_splits_hot_vector_across_tiles_and_breaks_ties_by_smallest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_VECTORS", 50)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 10)
    points = np.random.default_rng(1).integers(1, 6, (600, 4)).astype(float).tolist()
    rows = [(n, points[n if n % 3 else 0]) for n in range(600)]
    vectors_df = create_df(spark, rows, VECTOR_SCHEMA)
    query_df = create_df(spark, rows[::20], VECTOR_SCHEMA)
    result_df = nearest_neighbours(vectors_df, query_df, recall=1)
    assert_same_rows(result_df, find_exact_neighbours(rows, rows[::20], 10))


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [4.0, 4.0]),
        (2, [1.0, 1.0]),
        (None, [1.0, 0.0]),
    ]
    rows = [(*row, "x") for row in [*rows, *enumerate(invalid_vectors, 10)]]
    vectors_df = create_df(spark, rows, f"{VECTOR_SCHEMA}, leaf string")
    result_df = nearest_neighbours(vectors_df, vectors_df.filter("vec_id <> 1"))
    expected = [
        (0, 1, 2, 1.0),
        (0, 2, 1, 5.0),
        (2, 1, 0, 1.0),
        (2, 2, 0, 1.0),
        (2, 3, 1, 18**0.5),
    ]
    assert_same_rows(result_df, expected)


def test_search_starts_at_assigned_leaf_and_visits_each_leaf_once():
    points = np.random.default_rng(1).normal(size=(2000, 8))
    tree = TreeNode.fit(points, leaves=60, branching=4)
    leaves = tree.leaves_of(points)
    assert tree.children[0].children[0].children
    for point, leaf in zip(points[:50], leaves):
        visit_order = list(tree.best_bins(point))
        assert visit_order[0] == leaf and sorted(visit_order) == list(
            range(leaves.max() + 1)
        )
