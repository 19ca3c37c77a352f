"""Property graph jobs."""

from pyspark.sql import DataFrame

from gradloom.operators.components import relation_components
from gradloom.operators.graph import UserLookup, vertex_ids
from gradloom.operators.pagerank import pagerank
from gradloom.sources.tables import write_table


def build_graph(
    vertices: DataFrame, edges: DataFrame, output: str
) -> tuple[DataFrame, DataFrame]:
    """Write ``vertices`` and ``edges`` tables in which every edge endpoint matches exactly one vertex."""
    all_vertices = UserLookup(vertices).describe(vertex_ids(vertices, edges))
    return write_table(all_vertices, f"{output}/vertices"), write_table(
        edges, f"{output}/edges"
    )


def write_facts(vertices: DataFrame, edges: DataFrame, output: str) -> DataFrame:
    """Write every edge as a sentence. The output is Parquet because names may contain line breaks."""
    return write_table(
        UserLookup(vertices).facts(edges).select("src", "dst", "fact"), output
    )


def rank_users(
    vertices: DataFrame, edges: DataFrame, output: str, iterations: int = 10
) -> DataFrame:
    """Write every user's name and PageRank score after a fixed number of iterations."""
    scores = UserLookup(vertices).describe(pagerank(vertices, edges, iterations))
    return write_table(scores.select("vertex_id", "user_name", "score"), output)


def write_connected_components(
    vertices: DataFrame, edges: DataFrame, output: str
) -> DataFrame:
    """Write the connected components of the user graph for each relation type."""
    return write_table(relation_components(vertices, edges), output)
