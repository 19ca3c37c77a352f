"""Test connected components and the reduction in work across iterations."""

from gradloom.operators.components import connected_components
from tests.compare import assert_rows_equal
from tests.costs import costs


def test_converged_components_are_excluded_from_later_iterations(spark):
    n_pairs, path_length = 5000, 200
    pairs_df = spark.range(n_pairs).selectExpr(
        "0L AS graph", "2 * id + 1 AS a", "2 * id AS b"
    )
    path_df = spark.range(path_length).selectExpr(
        "1L AS graph", "id AS a", "id + 1 AS b"
    )
    expected = [(0, 2 * k + 1, 2 * k) for k in range(n_pairs)] + [
        (1, k + 1, 0) for k in range(path_length)
    ]
    with costs(spark) as metrics:
        assert_rows_equal(
            connected_components(pairs_df.union(path_df), ["graph"]), expected
        )
    assert metrics["written"] < 10 * n_pairs
