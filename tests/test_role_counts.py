"""Tests that distinct source and target counts run in small tasks and stay exact for a high-degree vertex."""

from gradloom.operators.graph import role_relation_counts
from tests.compare import assert_rows_equal
from tests.costs import costs


def test_endpoints_in_large_partition_are_repartitioned_before_deduplication(
    spark, capsys
):
    n_edges = 30_000
    group_exprs = "'a' AS src_role", "string(NULL) AS relation", "'' AS dst_role"
    triplets_df = spark.range(0, n_edges, 1, 1).selectExpr(
        "id div 2 AS src", "IF(id % 3 = 0, 0, id) AS dst", *group_exprs
    )
    with costs(spark) as metrics:
        counts_df = role_relation_counts(triplets_df)
        counts_df.explain()
        assert_rows_equal(counts_df, [("a", None, "", n_edges, 15_000, 20_001)])
    plan = capsys.readouterr().out
    assert plan.index("REPARTITION_BY_NUM") > plan.rindex("HashAggregate")
    assert metrics["shuffled"] < 2.1 * n_edges
