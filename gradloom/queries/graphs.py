"""Queries over the property graph of users and their relationships."""

from pyspark.sql import DataFrame, SparkSession

from gradloom.operators import graph
from gradloom.operators.pagerank import converged_pagerank
from gradloom.plans import graphs
from gradloom.sources.scratch import new_scratch_path
from gradloom.sources.tables import read_table, write_table


def graph_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every edge as a sentence and return the result."""
    return graphs.write_facts(
        *_read_graph_tables(spark, data_dir), new_scratch_path(spark, "facts")
    )


def build_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph and return its vertices: one row per id, with a default user for missing endpoints."""
    vertices, _ = graphs.build_graph(
        *_read_graph_tables(spark, data_dir), new_scratch_path(spark, "graph")
    )
    return vertices


def graph_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every edge with the name and role of both endpoints."""
    vertices, edges = _read_graph_tables(spark, data_dir)
    triplets = graph.UserLookup(vertices).triplets(edges, use_codes=True)
    return triplets.select(
        "src", "src_name", "src_role", "relation", "dst", "dst_name", "dst_role"
    )


def role_relation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges by source role, relation and destination role."""
    return graph.role_relation_counts(graph_triplets(spark, data_dir))


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's degrees, neighbour count and number of neighbours missing from the vertex table."""
    return graph.compute_degrees(*_read_graph_tables(spark, data_dir))


def adjacency_square_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure reciprocity per relation type using the trace of the squared adjacency matrix."""
    return graph.adjacency_square_trace(read_table(spark, data_dir, "graph_edges"))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's score after ten iterations of PageRank."""
    return graphs.rank_users(
        *_read_graph_tables(spark, data_dir), new_scratch_path(spark, "ranks")
    )


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank as a probability distribution, with every score within 0.1% of its exact value."""
    return write_table(
        converged_pagerank(*_read_graph_tables(spark, data_dir)),
        new_scratch_path(spark, "ranks"),
    )


def relation_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components for each relation type, with their sizes and missing users."""
    return graphs.write_connected_components(
        *_read_graph_tables(spark, data_dir), new_scratch_path(spark, "components")
    )


def _read_graph_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "graph_vertices"), read_table(
        spark, data_dir, "graph_edges"
    )
