"""Tests for graph triplets, fact sentences and PageRank."""

import numpy as np
import pytest

from gradloom.operators.graph import UserLookup
from gradloom.operators.pagerank import converged_pagerank, pagerank
from gradloom.queries import graphs
from gradloom.sources.tables import SCHEMAS, read_table, create_local_dataframe
from tests import brute_force as brute
from tests import datasets
from tests.compare import assert_rows_equal


def exact_scores(data_dir):
    edges = np.array(
        [(row["src"], row["dst"]) for row in brute.table(data_dir, "graph_edges")],
        np.int64,
    )
    ids = np.union1d(
        edges,
        np.array(
            [row["vertex_id"] for row in brute.table(data_dir, "graph_vertices")],
            np.int64,
        ),
    )
    src, dst = np.searchsorted(ids, edges).T
    n = len(ids)
    out_degree = np.bincount(src, minlength=len(ids))
    scores = np.full(n, 1 / n)
    for _ in range(300):
        scores = 0.15 / n + 0.85 * (
            scores[out_degree == 0].sum() / n
            + np.bincount(dst, scores[src] / out_degree[src], n)
        )
    return dict(zip(ids.tolist(), scores))


def test_builds_fact_sentences_for_small_graph(spark):
    # All user names are fictional.
    vertices = [
        (1, "ines", "pupil"),
        (2, "omar", "prof"),
        (2, "omar", "visitor"),
        (3, None, "prof"),
        (4, "uma", None),
    ]
    edges = [
        (2, 1, "advisor"),
        (2, 1, "advisor"),
        (1, 1, None),
        (2, 0, "colleague"),
        (3, 2, "host"),
    ]
    users = UserLookup(
        create_local_dataframe(spark, vertices, SCHEMAS["graph_vertices"])
    )
    assert sorted(
        row.fact
        for row in users.facts(
            create_local_dataframe(spark, edges, SCHEMAS["graph_edges"])
        ).collect()
    ) == [
        "ines is the null of ines",
        "null is the host of omar",
        "omar is the advisor of ines",
        "omar is the advisor of ines",
        "omar is the colleague of John Doe",
    ]


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_pagerank_converges_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores = dict(graphs.pagerank_converged(spark, data_dir).collect())
    assert scores == pytest.approx(exact_scores(data_dir), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)


def test_pagerank_converges_within_tolerance_for_hub_with_long_path(spark, tmp_path):
    hub_edges = [(src, 0) for src in range(100, 20_000)]
    path_and_cycle_edges = [(k, k + 1) for k in range(40)] + [(40, 36), (0, 100)]
    data_dir = datasets.write_tables(
        tmp_path,
        {"graph_edges": [(*edge, None) for edge in hub_edges + path_and_cycle_edges]},
    )
    assert dict(graphs.pagerank_converged(spark, data_dir).collect()) == pytest.approx(
        exact_scores(data_dir), rel=1e-3
    )


def test_empty_graph_returns_no_scores(spark, empty_dir):
    assert graphs.pagerank_converged(spark, empty_dir).collect() == []


def test_splitting_high_degree_sources_preserves_scores(
    spark, awkward_dir, cluster_plans
):
    graph = read_table(spark, awkward_dir, "graph_vertices"), read_table(
        spark, awkward_dir, "graph_edges"
    )
    assert_rows_equal(
        pagerank(*graph, iterations=7, edges_per_key=5),
        pagerank(*graph, iterations=7).collect(),
    )


def test_pagerank_raises_when_not_converged(spark, awkward_dir):
    graph = read_table(spark, awkward_dir, "graph_vertices"), read_table(
        spark, awkward_dir, "graph_edges"
    )
    with pytest.raises(RuntimeError, match="did not reach"):
        converged_pagerank(*graph, tolerance=1e-9, max_iterations=6)
