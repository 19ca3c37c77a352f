"""Distributed connected components."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from gradloom.operators.lookup import Lookup, KeyFrequencySampler
from gradloom.sources.scratch import materialize_to_parquet

# The tables shrink with each iteration, so the total lookup cost is about this many times that of the largest.
_LOOKUPS = 8


def connected_components(edges: DataFrame, graph_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in edges ``(a, b)``. A component's root is its smallest node.

    The numeric ``graph_cols`` identify independent graphs. In each iteration of randomized contraction, every node
    selects the lowest-hash node among itself and its neighbours as its representative, and nodes with the same
    representative are merged. This shrinks the graph by a constant factor, and fully contracted components drop out
    (Bögeholz et al., "In-database connected component analysis", 2020).
    """

    def build_key(node_col: str) -> Column:
        return (
            struct(*graph_cols, col(node_col).alias("id"))
            if graph_cols
            else col(node_col)
        )

    def build_lookup(df: DataFrame, node_col: str, value_col: str) -> Lookup:
        return Lookup(
            df.select(build_key(node_col).alias("key"), col(value_col).alias("found")),
            "key",
            _LOOKUPS,
        )

    def relabel(
        df: DataFrame, node_col: str, lookup: Lookup, sample_source: DataFrame
    ) -> DataFrame:
        sampler = KeyFrequencySampler(
            sample_source.withColumn("key", build_key(node_col)), "key"
        )
        joined = lookup.attach(
            df.withColumn("key", build_key(node_col)).drop(*graph_cols, node_col),
            traffic=sampler,
        )
        restored_cols = {name: col("key")[name] for name in graph_cols}
        return joined.withColumns(
            {
                **restored_cols,
                node_col: coalesce("found", "key.id" if graph_cols else "key"),
            }
        )[df.columns]

    mappings = []
    while True:
        normalized_edges = edges.where("a != b").selectExpr(
            *graph_cols, "least(a, b) AS low", "greatest(a, b) AS high"
        )
        unique_edges = materialize_to_parquet(
            normalized_edges.distinct().toDF(*graph_cols, "a", "b")
        )
        if unique_edges.isEmpty():
            break
        adjacency = unique_edges.selectExpr(
            *graph_cols, "stack(2, a, b, b, a) AS (node, other)"
        )
        candidate = f"IF(xxhash64({len(mappings)}, node) < xxhash64({len(mappings)}, other), node, other)"
        representative = expr(
            f"min_by({candidate}, xxhash64({len(mappings)}, {candidate})) AS pick"
        )
        mappings.append(
            materialize_to_parquet(
                adjacency.groupBy(*graph_cols, "node").agg(representative)
            )
        )
        representatives = build_lookup(mappings[-1], "node", "pick")
        edges = relabel(
            relabel(unique_edges, "a", representatives, unique_edges),
            "b",
            representatives,
            unique_edges,
        )
    if not mappings:
        return unique_edges.toDF(*graph_cols, "node", "root")

    merged = mappings.pop()
    for mapping in reversed(mappings):
        merged = materialize_to_parquet(
            relabel(mapping, "pick", build_lookup(merged, "node", "pick"), mapping)
        )
    roots = materialize_to_parquet(
        merged.groupBy(*graph_cols, "pick").agg(F.min("node").alias("root"))
    )
    node_roots = relabel(
        merged, "pick", build_lookup(roots, "pick", "root"), merged
    ).withColumnRenamed("pick", "root")
    return materialize_to_parquet(node_roots.where("node != root"))


def relation_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each edge endpoint's ``component`` (its smallest vertex id) and component size, per relation.

    Edges are undirected, and null is treated as a separate relation. ``n_missing`` counts members not in ``vertices``.
    """
    edges = edges.selectExpr(
        "xxhash64(relation, relation IS NULL) AS graph",
        "relation",
        "src AS a",
        "dst AS b",
    )
    roots = connected_components(edges, ["graph"]).withColumnRenamed(
        "node", "vertex_id"
    )
    known_vertices = (
        vertices.select("vertex_id").distinct().withColumn("listed", lit(True))
    )
    members = materialize_to_parquet(
        edges.selectExpr("graph", "relation", "explode(array(a, b)) AS vertex_id")
        .distinct()
        .join(roots, ["graph", "vertex_id"], "left")
        .join(known_vertices, "vertex_id", "left")
        .selectExpr("*", "coalesce(root, vertex_id) AS component")
        .selectExpr(
            "relation", "vertex_id", "listed", "struct(graph, component) AS group"
        )
    )
    count_exprs = expr("count(*) AS n_members"), expr(
        "count_if(listed IS NULL) AS n_missing"
    )
    with_counts = Lookup(
        materialize_to_parquet(members.groupBy("group").agg(*count_exprs)), "group"
    ).attach(members)
    return with_counts.select(
        "relation", "vertex_id", "group.component", "n_members", "n_missing"
    )
