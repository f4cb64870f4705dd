from math import inf, nan

import numpy as np
import pytest

from panelcast.llm.nearest_neighbours import (
    CollisionCountingParams,
    SortedProjectionIndex,
    find_nearest_neighbours,
)
from tests.helpers import assert_rows, physical_plan
from tests.llm.corpora import documents

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(ids, matrix, query_ids, k=10):
    neighbours = []
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - matrix[list(ids).index(query_id)], axis=1)
        nearest = sorted(
            (float(d), int(i)) for d, i in zip(distances, ids) if i != query_id
        )[:k]
        neighbours += [
            (int(query_id), rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(nearest, start=1)
        ]
    return neighbours


def compute_recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.fixture(scope="module")
def clustered():
    """Return clusters of widely varying spread, far from the origin, with one vector repeated in a third of the rows."""
    rng = np.random.default_rng(1)
    cluster = rng.integers(20, size=3000)
    matrix = (
        500
        + 10 * rng.normal(size=(20, 32))[cluster]
        + rng.normal(size=(3000, 32)) * 1.5 ** -cluster[:, None]
    )
    matrix[::3] = matrix[0]
    return matrix


def test_sharded_search_meets_recall_target_and_supports_exact_mode(spark, clustered):
    vectors = documents(spark, enumerate(clustered.tolist()), SCHEMA)
    ids = range(len(clustered))
    queries = vectors.filter("vec_id % 7 = 0")
    expected = brute_force_neighbours(ids, clustered, ids[::7])
    result = find_nearest_neighbours(vectors, queries, shard_values=20_000)
    actual = result.collect()
    assert len(actual) == len(expected) and compute_recall(actual, expected) >= 0.95
    distances = [
        np.linalg.norm(clustered[row.query_id] - clustered[row.vec_id])
        for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(distances, rel=1e-12)
    assert "Cartesian" not in physical_plan(
        result
    ) and "Broadcast" not in physical_plan(result)
    exact_params = CollisionCountingParams(recall=1)
    assert_rows(
        find_nearest_neighbours(
            vectors, queries, hashing=exact_params, shard_values=20_000
        ),
        expected,
    )


def test_collision_counting_prunes_most_distance_computations_on_random_data():
    matrix = np.random.default_rng(2).normal(size=(8000, 64))
    index = SortedProjectionIndex(matrix, CollisionCountingParams())
    ids = np.arange(8000)
    actual = [
        (query, 0, vec_id)
        for query in range(40)
        for vec_id in index.nearest(matrix[query], 10, ids == query)[0]
    ]
    assert (
        compute_recall(actual, brute_force_neighbours(ids, matrix, range(40))) >= 0.95
    )
    assert index.n_verified < 0.45 * 40 * 8000


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [1e200, 1e200],
    ]
    rows = [
        (5, [1.0, 1.0]),
        (4, [1.0, 2.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (2, [1e30, 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors = documents(
        spark, [*rows, (1, [1.0, 1.0, 1.0]), *enumerate(invalid, start=10)], SCHEMA
    )
    result = find_nearest_neighbours(
        vectors, vectors.filter("NOT vec_id BETWEEN 2 AND 4 OR vec_id IS NULL")
    )
    assert_rows(result, [(5, 1, 3, 1.0), (5, 2, 4, 1.0), (5, 3, 2, 1e30)])
    assert find_nearest_neighbours(vectors.limit(0), vectors).collect() == []
    assert find_nearest_neighbours(vectors, vectors.limit(0)).collect() == []
    with pytest.raises(ValueError, match="recall"):
        CollisionCountingParams(recall=0)
