"""Tests for nearest-neighbour and maximum inner product search against brute force."""

import math

import numpy as np
import pytest

from latelane.llm import pivots, queries, vantage
from tests.llm.support import table
from tests.support import assert_rows, read_rows, sample_folder

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    (-1, None),
    (-2, [1, None, 0]),
    (-3, [math.nan, 0, 1]),
    (-4, [1, -math.inf, 0]),
    (None, [1, 1, 1]),
]


def brute_force_knn(rows, query_ids, k, cost_fn):
    vectors = {vec_id: np.array(vector, float) for vec_id, vector in rows}
    for query_id in sorted(vectors.keys() & query_ids):
        query = vectors[query_id]
        ids = [
            vec_id
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        ]
        costs = (
            cost_fn(query, np.array([vectors[vec_id] for vec_id in ids])).tolist()
            if ids
            else []
        )
        for rank, (cost, vec_id) in enumerate(sorted(zip(costs, ids))[:k], 1):
            yield query_id, rank, vec_id, cost


def nearest(rows, query_ids, k):
    rows = [(vec_id, vector) for vec_id, vector in rows if any(vector)]
    return list(
        brute_force_knn(
            rows,
            query_ids,
            k,
            lambda query, candidates: np.linalg.norm(candidates - query, axis=1),
        )
    )


def highest(rows, query_ids, k):
    def compute_costs(query, candidates):
        return -np.floor(64 * candidates).astype(int) @ np.floor(64 * query).astype(int)

    return [
        (*row[:3], -row[3])
        for row in brute_force_knn(rows, query_ids, k, compute_costs)
    ]


@pytest.fixture(scope="module")
def rows():
    """Return grid vectors with many ties, plus edge cases.

    Includes one vector repeated in a third of the rows, zero vectors, mismatched dimensions and a duplicate row.
    """
    grid = np.random.default_rng(1).integers(-12, 13, (1600, 3)) / 4
    vectors = [
        *grid.tolist(),
        *[[0.5, 0.25, -1]] * 800,
        [0, 0, 0],
        [0, 0, 0],
        [1, 2],
        [2, 1],
        [7],
        [],
    ]
    return [*enumerate(vectors), (0, vectors[0])]


def make_vectors_and_queries(spark, rows):
    vectors = table(
        spark,
        rows + INVALID_VECTORS,
        VECTORS_SCHEMA,
        clashing="vector shard block pivot key score rank",
    )
    return vectors, vectors.filter(
        "vec_id % 37 = 0 OR vec_id NOT BETWEEN 0 AND 2399 OR vec_id IS NULL"
    )


QUERY_IDS = {*range(0, 2400, 37), *range(2400, 2406)}


def test_approximation_factor_of_one_is_exact(spark, rows):
    vectors, query_vectors = make_vectors_and_queries(spark, rows)
    actual = vantage.VantageIndex.build(vectors, shard_rows=900).search(
        query_vectors, k=7, factor=1, block_queries=30
    )
    assert_rows(actual.collect(), nearest(rows, QUERY_IDS, 7))


def test_larger_factor_prunes_more_within_approximation_bound():
    points = np.random.default_rng(2).normal(size=(6200, 6))
    vectors = points[200:]
    query_vectors = points[:200]
    order, radii = vantage.build_tree(vectors)
    exact_distances = np.linalg.norm(query_vectors[:, None] - vectors, axis=2)
    comparison_counts = []
    for factor in (1, 2, 8):
        search = vantage.TreeSearch(
            order, vectors[order], radii, np.full(200, -1), query_vectors
        )
        distances = search.run(10, factor).finds()[2].reshape(200, 10)
        comparison_counts.append(search.compared)
        assert np.all(distances <= factor * np.sort(exact_distances)[:, :10] + 1e-12)
        assert (
            factor > 2
            or np.mean(distances <= np.sort(exact_distances)[:, 9:10] + 1e-12) >= 0.9
        )
    assert (
        exact_distances.size
        > comparison_counts[0]
        > comparison_counts[1]
        > comparison_counts[2]
    )


def test_nearest_neighbour_recall_on_sample(spark):
    folder = sample_folder("sf0.1")
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(folder, "embeddings")
    ]
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in nearest(rows, range(0, len(rows), 100), 10)
    }
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in queries.nearest_neighbours(spark, folder).collect()
    }
    assert len(actual) == len(expected) and len(actual.keys() & expected) >= 0.9 * len(
        expected
    )
    assert all(
        math.isclose(actual[pair], expected[pair], rel_tol=1e-12)
        for pair in actual.keys() & expected
    )


def test_inner_products_are_exact(spark, rows):
    actual = pivots.top_inner_products(
        *make_vectors_and_queries(spark, rows), k=7, tile_rows=16
    )
    assert_rows(actual.collect(), highest(rows, QUERY_IDS, 7))


@pytest.mark.parametrize("length", [1e3, 1e9], ids=["doubles", "beyond doubles"])
def test_annulus_search_stops_early_with_exact_results(length):
    points = np.random.default_rng(3).normal(size=(5000, 3))
    points = np.floor(length * points / np.linalg.norm(points, axis=1, keepdims=True))
    pivot_distances = np.linalg.norm(points - points[0], axis=1)
    order = np.argsort(pivot_distances)
    segment = pivots.Segment(points[0], pivot_distances[order], order, points[order])
    _, ids, costs = segment.search(
        np.full(50, -1), points[:50], np.full(50, -(2**62)), 5
    ).finds()
    exact_costs = -points[:50].astype(int) @ points.astype(int).T
    assert (
        ids.tolist() == np.argsort(exact_costs, kind="stable")[:, :5].ravel().tolist()
    )
    assert costs.tolist() == np.sort(exact_costs)[:, :5].ravel().tolist()
    assert 0 < segment.compared < exact_costs.size / 4


def test_sample_inner_products_match_brute_force(spark, sample):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(sample, "embeddings")
    ]
    assert_rows(
        queries.top_inner_products(spark, sample).collect(),
        highest(rows, range(0, len(rows), 20), 20),
    )


def test_rejects_scores_that_overflow_int64(spark):
    vectors = table(spark, [(1, [1e30]), (2, [1e30])], VECTORS_SCHEMA)
    with pytest.raises(ValueError, match="64 bits"):
        pivots.top_inner_products(vectors, vectors, k=1)


@pytest.mark.parametrize("few", [[], [(1, [1.0])]], ids=["empty", "alone"])
def test_empty_or_single_vector_input_returns_no_results(spark, few):
    vectors = table(spark, few, VECTORS_SCHEMA)
    assert vantage.VantageIndex.build(vectors).search(vectors).collect() == []
    assert pivots.top_inner_products(vectors, vectors, k=3).collect() == []
