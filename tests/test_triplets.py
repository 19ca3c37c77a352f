"""A user table too large to broadcast is shuffled once, and triplets stay correct for skewed keys and edge cases."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from gradloom.execution import keeping_partitioning
from gradloom.operators.graph import DEFAULT_USER_ATTRIBUTES, UserLookup
from gradloom.sources.tables import SCHEMAS, create_local_dataframe
from tests.compare import assert_rows_equal
from tests.costs import costs

N_USERS = 5000


@pytest.fixture
def vertices(spark):
    # These users are synthetic test data.
    return create_local_dataframe(
        spark,
        ((k, f"user {k}", "pupil") for k in range(N_USERS)),
        SCHEMAS["graph_vertices"],
    )


def reference_triplets(vertices, edges):
    def nulls_first_key(row):
        return [(value is not None, value) for value in row[1:]]

    sorted_vertices = sorted(
        vertices.where("vertex_id IS NOT NULL").collect(),
        key=nulls_first_key,
        reverse=True,
    )
    users = {row.vertex_id: row[1:] for row in sorted_vertices}
    return [
        (
            *edge,
            *users.get(edge.src, DEFAULT_USER_ATTRIBUTES),
            *users.get(edge.dst, DEFAULT_USER_ATTRIBUTES),
        )
        for edge in edges.collect()
    ]


def triplets(vertices, edges):
    return (
        UserLookup(vertices)
        .triplets(edges)
        .select(*edges.columns, "src_name", "src_role", "dst_name", "dst_role")
    )


def test_users_are_shuffled_once_and_edges_once_per_endpoint(
    spark, cluster_plans, vertices
):
    edges = spark.range(0, 3000, 1, 4).selectExpr(
        "id AS src", "id * 7 % 6000 AS dst", "'peer' AS relation"
    )
    expected = reference_triplets(vertices, edges)
    with costs(spark) as metrics:
        assert_rows_equal(triplets(vertices, edges), expected)
    assert metrics["shuffled"] < 1.05 * (N_USERS + 2 * 3000)


@pytest.mark.parametrize("hub", ["7", "-1", "NULL"], ids=["listed", "unlisted", "null"])
def test_salting_duplicate_hub_self_loops_avoids_skew_and_false_matches(
    spark, cluster_plans, vertices, hub
):
    endpoint_exprs = (
        f"IF(id % 3 = 0, {hub}, id % 6000) AS src",
        f"IF(id % 3 = 0, {hub}, id * 7 % 6001) AS dst",
    )
    edges = spark.range(0, 30_000, 1, 32).selectExpr(
        *endpoint_exprs, "string(NULL) AS relation"
    )
    # These users' IDs collide with the salted join keys of the hub's edges.
    collisions = edges.where("src <=> dst").selectExpr(
        "bigint(hash(spark_partition_id(), src, dst))", "'b'", "'b'"
    )
    dirty_rows = [
        (7, None, "z"),
        (7, None, "z"),
        (8, "", None),
        (10, None, None),
        (11, "zoe", "a"),
        (None, "nobody", "a"),
    ]
    vertices = vertices.union(
        create_local_dataframe(
            spark,
            dirty_rows + collisions.distinct().collect(),
            SCHEMAS["graph_vertices"],
        )
    )
    result = triplets(vertices, edges)
    assert_rows_equal(result, reference_triplets(vertices, edges))
    partition_counts = result.groupBy(spark_partition_id()).agg(
        count("*"), F.max("dst_name")
    )
    assert max(n for _, n, _ in partition_counts.collect()) < 30_000 / 4


@pytest.mark.parametrize("kind", ["int", "string"])
def test_supports_int_and_string_vertex_ids(spark, cluster_plans, vertices, kind):
    vertices = vertices.withColumn("vertex_id", col("vertex_id").cast(kind))
    edges = spark.range(2000).selectExpr(
        f"{kind}(id % 3) AS src", f"{kind}(id * 3) AS dst"
    )
    assert_rows_equal(triplets(vertices, edges), reference_triplets(vertices, edges))


@pytest.mark.parametrize("chosen", [None, "true", "false"])
def test_aqe_setting_is_restored_after_error(spark, settings, chosen):
    if chosen:
        settings("spark.sql.adaptive.enabled", chosen)
    with pytest.raises(RuntimeError), keeping_partitioning(spark):
        raise RuntimeError
    assert spark.conf.get("spark.sql.adaptive.enabled", None) == chosen
