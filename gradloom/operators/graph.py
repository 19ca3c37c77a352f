"""Operators for a directed property graph of users and their relationships.

Every edge row counts as an edge, including parallel edges and self-loops. Strings are never normalised.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, when

from gradloom.arithmetic import ceil_div
from gradloom.execution import keeping_partitioning, get_shuffle_partitions
from gradloom.operators.codebook import DictionaryEncoder
from gradloom.operators.lookup import Lookup, KeyFrequencySampler
from gradloom.sources.scratch import checkpoint_dataframe, materialize_to_parquet

# The name and role of an endpoint that has no vertex row.
DEFAULT_USER_ATTRIBUTES = ("John Doe", "Missing")

_ENDPOINTS_PER_TASK = 1 << 20


class UserLookup:
    """A vertex table deduplicated by id, reusable across joins with any number of edge tables.

    For duplicate ids, the row with the smallest ``(user_name, user_role)`` is kept (nulls first), so the
    result does not depend on row order.
    """

    def __init__(
        self, vertices: DataFrame, default: tuple[str, str] = DEFAULT_USER_ATTRIBUTES
    ) -> None:
        self.default = default
        deduplicated = vertices.groupBy("vertex_id").agg(
            expr("min(struct(user_name, user_role)) AS user")
        )
        self.listed = deduplicated.selectExpr(
            "vertex_id",
            "user.user_name AS name",
            "user.user_role AS role",
            "true AS listed",
        )

    @cached_property
    def _lookup(self) -> Lookup:
        # Deduplication already partitioned the users by id. Preserve that for the src and dst joins of every edge table.
        with keeping_partitioning(self.listed.sparkSession):
            checkpointed = checkpoint_dataframe(self.listed)
        return Lookup(checkpointed, "vertex_id", is_partitioned=True)

    def describe(self, vertices: DataFrame) -> DataFrame:
        """Add ``user_name``, ``user_role`` and ``is_default`` to rows with distinct ``vertex_id``."""
        enriched = self._with_default(vertices.join(self.listed, "vertex_id", "left"))
        return enriched.selectExpr(
            *vertices.columns,
            "name AS user_name",
            "role AS user_role",
            "listed IS NULL AS is_default",
        )

    def triplets(self, edges: DataFrame, use_codes: bool = False) -> DataFrame:
        """Add ``src_name``, ``src_role``, ``dst_name`` and ``dst_role`` to every edge.

        With ``use_codes``, frequent relations and roles are dictionary-encoded when the edges must be shuffled.
        This takes an extra scan of ``relation``, so the edges should be materialised.
        """

        def join_user(df: DataFrame, endpoint: str) -> DataFrame:
            joined = self._lookup.attach(
                df,
                on=endpoint,
                prefix=f"{endpoint}_",
                traffic=KeyFrequencySampler(edges, endpoint),
            )
            return self._with_default(joined, f"{endpoint}_").drop(f"{endpoint}_listed")

        if self._lookup.fits or not use_codes:
            return join_user(join_user(edges, "src"), "dst")
        relation_encoder = DictionaryEncoder(edges, "relation")
        role_encoder = DictionaryEncoder(self._lookup.table, "role")
        with_source = join_user(relation_encoder.encode(edges, "relation"), "src")
        triplets = join_user(role_encoder.encode(with_source, "src_role"), "dst")
        return relation_encoder.decode(
            role_encoder.decode(triplets, "src_role"), "relation"
        )

    def facts(self, edges: DataFrame) -> DataFrame:
        """Add ``fact`` to every edge: "<source> is the <relation> of <target>", with nulls rendered as 'null'."""
        source, relation, target = (
            f"coalesce({column}, 'null')"
            for column in ("src_name", "relation", "dst_name")
        )
        fact_expr = f"concat({source}, ' is the ', {relation}, ' of ', {target})"
        return self.triplets(edges).selectExpr(*edges.columns, f"{fact_expr} AS fact")

    def _with_default(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Fill in the default name and role for unmatched vertices. Matched vertices keep theirs, even if null."""
        is_matched = col(f"{prefix}listed")
        defaults = zip((f"{prefix}name", f"{prefix}role"), self.default)
        return df.withColumns(
            {
                name: when(is_matched, col(name)).otherwise(value)
                for name, value in defaults
            }
        )


def vertex_ids(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the distinct ids that appear in the vertex table or as an edge endpoint."""
    return (
        vertices.select("vertex_id")
        .union(edges.selectExpr("stack(2, src, dst)"))
        .distinct()
    )


def role_relation_counts(triplets: DataFrame) -> DataFrame:
    """Count edges, distinct sources and distinct targets per source role, relation and target role.

    Endpoints are repartitioned by vertex, with enough partitions to keep each small, and deduplicated per partition.
    The few hot vertices that would cause skew are salted across partitions and deduplicated in a second aggregation.
    """
    group_keys = ["src_role", "relation", "dst_role"]
    edges = materialize_to_parquet(triplets.select(*group_keys, "src", "dst"))
    endpoints = edges.selectExpr(
        *group_keys,
        "stack(2, true, src, dst, false, dst, src) AS (is_source, vertex, other)",
    )
    n_partitions = max(
        get_shuffle_partitions(edges.sparkSession),
        ceil_div(2 * edges.count(), _ENDPOINTS_PER_TASK),
    )
    hot_vertices = (
        KeyFrequencySampler(endpoints, "vertex")
        .hot_keys(4 * n_partitions)
        .selectExpr("vertex", "vertex AS hub")
    )
    salt_expr = f"IF(hub IS NULL, 0, pmod(hash(other, spark_partition_id()), {n_partitions})) AS salt"
    return (
        endpoints.join(broadcast(hot_vertices), "vertex", "left")
        .selectExpr(*group_keys, "is_source", "vertex", "hub", salt_expr)
        .repartition(n_partitions, "vertex", "salt")
        .groupBy(*group_keys, "is_source", "vertex", "hub", "salt")
        .agg(expr("count(*) AS n_ends"))
        .groupBy(*group_keys, "is_source", "hub")
        .agg(
            expr("sum(n_ends) AS n_ends"),
            expr("IF(hub IS NULL, count(vertex), 1) AS n_vertices"),
        )
        .groupBy(*group_keys)
        .agg(
            expr("sum(IF(is_source, n_ends, 0)) AS n_edges"),
            expr("sum(IF(is_source, n_vertices, 0)) AS n_sources"),
            expr("sum(IF(is_source, 0, n_vertices)) AS n_targets"),
        )
    )


def compute_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Count each vertex's outgoing and incoming edges, distinct neighbours (excluding itself) and missing neighbours."""
    known_vertices = checkpoint_dataframe(
        vertices.selectExpr("vertex_id", "true AS listed").distinct()
    )
    # Each vertex pair contributes one row per endpoint; a self-loop contributes only one.
    stack_expr = "stack(2, low, high, forward, backward, high, IF(low = high, NULL, low), backward, forward)"
    endpoints = _count_edges_by_pair(edges).selectExpr(
        f"{stack_expr} AS (vertex_id, other, sent, received)"
    )
    sampler = KeyFrequencySampler(
        edges.selectExpr("stack(2, src, dst) AS other"), "other"
    )
    endpoints = Lookup(known_vertices, "vertex_id").attach(
        endpoints.where("other IS NOT NULL"), on="other", traffic=sampler
    )
    # The union keeps isolated vertices in the output, with zero counts.
    return (
        endpoints.unionByName(known_vertices, allowMissingColumns=True)
        .groupBy("vertex_id")
        .agg(
            expr("coalesce(sum(sent), 0) AS out_degree"),
            expr("coalesce(sum(received), 0) AS in_degree"),
            expr("count_if(other != vertex_id) AS neighbours"),
            expr(
                "count_if(other != vertex_id AND listed IS NULL) AS missing_neighbours"
            ),
        )
    )


def adjacency_square_trace(edges: DataFrame) -> DataFrame:
    """Compute the ``trace`` of the squared adjacency matrix and the number of reciprocal vertex pairs per relation."""
    return (
        _count_edges_by_pair(edges, "relation")
        .groupBy("relation")
        .agg(
            expr("sum(n_edges) AS n_edges"),
            expr("sum(forward * backward * IF(low = high, 1, 2)) AS trace"),
            expr(
                "count_if(low != high AND forward > 0 AND backward > 0) AS mutual_pairs"
            ),
        )
    )


def _count_edges_by_pair(edges: DataFrame, *group_keys: str) -> DataFrame:
    """Count edges per unordered vertex pair. A self-loop counts as both forward and backward."""
    return edges.groupBy(
        *group_keys, expr("least(src, dst) AS low"), expr("greatest(src, dst) AS high")
    ).agg(
        expr("count(*) AS n_edges"),
        expr("count_if(src <= dst) AS forward"),
        expr("count_if(src >= dst) AS backward"),
    )
