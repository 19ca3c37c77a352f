"""Test approximate nearest neighbour search with a k-means tree against exact search."""

import math

import numpy as np
import pytest

from gradloom.llm import queries
from gradloom.llm.kmeans_tree import KMeansTree
from gradloom.llm.neighbours import TreeIndex
from gradloom.sources.tables import create_local_dataframe
from tests import brute_force as brute
from tests.compare import assert_rows_equal

SCHEMA = "vec_id bigint, embedding array<float>"


def exact_neighbours(vectors, query_id, k):
    scores = {
        vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
        for vec_id, vector in vectors.items()
    }
    top_ids = sorted(
        scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
    )[:k]
    return [
        (query_id, rank, vec_id, scores[vec_id])
        for rank, vec_id in enumerate(top_ids, 1)
    ]


def recall(vectors, rows, k):
    rows_by_query = brute.group_rows(rows, lambda row: row.query_id)
    assert all(
        sorted(row.rank for row in query_rows) == list(range(1, k + 1))
        for query_rows in rows_by_query.values()
    )
    ground_truth = {
        (query_id, vec_id): score
        for query_id in rows_by_query
        for _, _, vec_id, score in exact_neighbours(vectors, query_id, k)
    }
    hits = [row for row in rows if (row.query_id, row.vec_id) in ground_truth]
    assert [row.score for row in hits] == pytest.approx(
        [ground_truth[row.query_id, row.vec_id] for row in hits], rel=1e-12
    )
    return len(hits) / len(ground_truth)


def test_traversal_visits_each_leaf_once_starting_with_query_cluster():
    rng = np.random.default_rng(0)
    points = np.repeat(10 * np.eye(8), 50, axis=0) + rng.normal(size=(400, 8))
    tree = KMeansTree(points, branching=4, leaf_size=10)
    leaf_order = list(tree.best_bins(points[0]))
    assert sorted(leaf_order) == list(range(tree.n_leaves))
    assert leaf_order[0] in tree.leaves_of(points[:50])


def test_recall_on_standard_dataset(spark, standard_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in brute.table(standard_dir, "embeddings")
    }
    rows = queries.nearest_neighbours(spark, standard_dir).collect()
    assert {row.query_id for row in rows} == {
        vec_id for vec_id in vectors if vec_id % 20 == 0
    }
    assert recall(vectors, rows, 20) >= 0.9


def test_recall_with_sampled_tree_varying_norms_and_duplicates(spark):
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(1500, 8)) * rng.uniform(0.3, 3, (1500, 1))).astype(
        np.float32
    )
    points[::3] = 4
    vectors = dict(enumerate(points.tolist()))
    df = create_local_dataframe(spark, vectors.items(), SCHEMA)
    index = TreeIndex(df, sample_values=4000, block_rows=200)
    rows = index.search(df.where("vec_id < 90"), 5, lane_queries=50).collect()
    assert recall(vectors, rows, 5) >= 0.9
    assert [row.vec_id for row in sorted(rows) if row.query_id == 3] == [
        0,
        6,
        9,
        12,
        15,
    ]


def test_search_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {0: [1.0, 0.0], 1: [2.0, 1.0], 2: [2.0, -1.0], 3: [-1.0, 0.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (None, [5.0, 5.0]),
        (1, [2.0, 1.0]),
        (2, [3.0, 3.0]),
    ]
    df = create_local_dataframe(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS vector", "1 AS leaf", "1 AS score"
    )
    assert_rows_equal(
        TreeIndex(df).search(df),
        [
            row
            for vec_id in valid_vectors
            for row in exact_neighbours(valid_vectors, vec_id, 20)
        ],
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    df = create_local_dataframe(spark, rows, SCHEMA)
    assert TreeIndex(df).search(df).collect() == []
