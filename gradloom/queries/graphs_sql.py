"""DuckDB SQL equivalents of the graph queries."""

from gradloom.queries.inputs_sql import GRAPH

GRAPH_FACTS_JOB = f"WITH {GRAPH} SELECT * FROM facts"

BUILD_GRAPH = f"WITH {GRAPH} SELECT * FROM users"

GRAPH_TRIPLETS = f"WITH {GRAPH} SELECT * FROM triplets"

ROLE_RELATION_COUNTS = f"""
WITH {GRAPH}
SELECT src_role, relation, dst_role,
    count(*) AS n_edges, count(DISTINCT src) AS n_sources, count(DISTINCT dst) AS n_targets
FROM triplets GROUP BY ALL"""

VERTEX_DEGREES = f"""
WITH {GRAPH},
joined AS (
    SELECT own, is_default
    FROM (SELECT src AS own, dst AS other FROM graph_edges UNION SELECT dst, src FROM graph_edges)
    JOIN users ON vertex_id = other WHERE own != other)
SELECT vertex_id,
    (SELECT count(*) FROM graph_edges WHERE src = vertex_id) AS out_degree,
    (SELECT count(*) FROM graph_edges WHERE dst = vertex_id) AS in_degree,
    (SELECT count(*) FROM joined WHERE own = vertex_id) AS neighbours,
    (SELECT count(*) FROM joined WHERE own = vertex_id AND joined.is_default) AS missing_neighbours
FROM users"""

ADJACENCY_SQUARE_TRACE = """
WITH adjacency AS (SELECT relation, src, dst, count(*) AS n FROM graph_edges GROUP BY ALL)
SELECT a.relation, sum(a.n)::BIGINT AS n_edges, coalesce(sum(a.n * b.n), 0)::BIGINT AS trace,
    count(b.n) FILTER (a.src < a.dst) AS mutual_pairs
FROM adjacency a LEFT JOIN adjacency b
    ON a.relation IS NOT DISTINCT FROM b.relation AND a.src = b.dst AND a.dst = b.src
GROUP BY a.relation"""

PAGERANK = f"""
WITH RECURSIVE {GRAPH},
links AS (
    SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM graph_edges
    UNION ALL SELECT vertex_id, vertex_id, 0 FROM users),
scores AS (
    SELECT 0 AS iteration, vertex_id, 1::DOUBLE AS score FROM users
    UNION ALL
    SELECT iteration + 1, dst, 0.15 + 0.85 * sum(score * share)
    FROM scores JOIN links ON src = vertex_id WHERE iteration < 10 GROUP BY iteration, dst)
SELECT vertex_id, user_name, score FROM scores JOIN users USING (vertex_id) WHERE iteration = 10"""
