"""Tests that check nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from tests.rows import count_by_value
from tillroll.llm import hnsw
from tillroll.llm.neighbours import build_index, nearest_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def random_vectors(kind, count, seed=0):
    rng = np.random.default_rng(seed)
    noise = rng.normal(size=(count, 64))
    centres = rng.normal(size=(40, 64))[np.arange(count) % 40]
    return noise if kind == "uniform" else noise + 20 * centres


@pytest.mark.parametrize("kind", ["uniform", "clustered"])
def test_full_size_hnsw_graph_has_high_recall(kind):
    vectors = np.random.default_rng(1).permutation(random_vectors(kind, 8292))
    queries, vectors = vectors[:100], vectors[100:]
    graph = hnsw.build_graph(vectors, links=16, candidates=100)
    assert graph.layer_sizes.tolist() == [8192, 512, 32, 2]
    approx_neighbours = graph.search(queries, beam=96)[:, :10]
    exact_neighbours = [
        np.square(vectors - query).sum(axis=1).argsort()[:10] for query in queries
    ]
    assert (
        np.mean(
            [np.isin(a, b).mean() for a, b in zip(exact_neighbours, approx_neighbours)]
        )
        >= 0.93
    )


def test_merged_shard_results_are_ranked_by_exact_distance(spark):
    vectors = random_vectors("uniform", 1500)
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    index_df = build_index(vectors_df, shard_size=400)
    assert index_df.count() == 4
    neighbours = sorted(
        count_by_value(
            nearest_neighbours(
                index_df, vectors_df.filter("vec_id % 50 = 0"), block_size=10
            )
        )
    )
    assert [row[:2] for row in neighbours] == [
        (q, r) for q in range(0, 1500, 50) for r in range(1, 11)
    ]
    hits = 0
    for query_id, rank, vec_id, score in neighbours:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        assert score == pytest.approx(distances[vec_id], rel=1e-12)
        hits += vec_id == distances.argsort()[rank]
    assert hits >= 0.97 * len(neighbours)


def test_ties_among_many_duplicates_are_broken_by_smallest_id(spark):
    vectors = random_vectors("uniform", 900)
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    neighbours_df = nearest_neighbours(
        build_index(vectors_df, shard_size=500), vectors_df.filter("vec_id = 6"), k=3
    )
    assert sorted(count_by_value(neighbours_df)) == [
        (6, 1, 0, 0.0),
        (6, 2, 3, 0.0),
        (6, 3, 9, 0.0),
    ]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [4.0, 4.0]),
        (2, [4.0, 4.0]),
        (None, [1.0, 1.0]),
        (3, [7.0]),
    ]
    rows = spark.createDataFrame(
        [*rows, *enumerate(invalid_vectors, 10)], VECTORS_SCHEMA
    )
    rows = rows.selectExpr("*", "1 AS id", "2 AS score", "3 AS dimension")
    neighbours_df = nearest_neighbours(build_index(rows), rows)
    assert count_by_value(neighbours_df) == {(1, 1, 2, 5.0): 1, (2, 1, 1, 5.0): 1}


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    assert nearest_neighbours(build_index(empty_df), empty_df).collect() == []
