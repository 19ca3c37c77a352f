"""Common table expressions (CTEs) shared by the DuckDB queries."""


def _valid_lists_sql(values_column: str) -> str:
    return f"""len(feat_index) = len({values_column})
        AND len(list_filter(feat_index, lambda i: i BETWEEN 0 AND 33762577)) = len(feat_index)
        AND len(list_filter({values_column}, lambda v: isfinite(v))) = len({values_column})"""


EXAMPLES = f"""
valid AS (SELECT * FROM examples WHERE label IN (-1, 1) AND {_valid_lists_sql("feat_value")}),
entries AS (
    SELECT example_id, shard, label, generate_subscripts(feat_index, 1) - 1 AS pos,
        unnest(feat_index) AS feature, unnest(feat_value)::DOUBLE AS x
    FROM valid),
training AS (
    SELECT *, (shard // 5)::INTEGER AS worker, count(*) OVER (PARTITION BY shard // 5) AS size,
        row_number() OVER (PARTITION BY shard // 5 ORDER BY shard, example_id) - 1 AS place
    FROM valid WHERE shard BETWEEN 0 AND 21),
holdout AS (
    SELECT *, count(*) OVER () AS size, row_number() OVER (ORDER BY example_id) - 1 AS place
    FROM valid WHERE shard = 23)"""

MODEL = "model AS (SELECT feature, weight::DOUBLE AS weight FROM model_weights WHERE isfinite(weight))"

SCORED = f"""{EXAMPLES}, {MODEL},
sums AS (
    SELECT example_id, sum(weight * x) AS margin, sum(weight * weight) AS sq_norm
    FROM entries JOIN model USING (feature) GROUP BY ALL),
scored AS (
    SELECT example_id, shard, label, coalesce(margin, 0) AS margin, coalesce(sq_norm, 0) AS sq_norm
    FROM valid LEFT JOIN sums USING (example_id))"""

SNAPSHOT_SCORES = f"""{EXAMPLES},
steps AS (SELECT step, row_number() OVER (ORDER BY step) - 1 AS eval_no FROM model_snapshots GROUP BY step),
frozen AS (SELECT step, feature, weight::DOUBLE AS weight FROM model_snapshots WHERE isfinite(weight)),
sums AS (
    SELECT step, example_id, sum(weight * x ORDER BY pos) AS margin, sum(weight * weight) AS sq_norm
    FROM entries JOIN frozen USING (feature) WHERE shard = 23 GROUP BY ALL),
tests AS (SELECT example_id, label, place, size, unnest((SELECT list(step) FROM steps)) AS step FROM holdout),
scored AS (
    SELECT tests.*, coalesce(margin, 0) AS margin, coalesce(sq_norm, 0) AS sq_norm
    FROM tests LEFT JOIN sums USING (step, example_id))"""

PUSHES = f"""
pushes AS (SELECT DISTINCT * FROM gradient_pushes WHERE n_updates >= 1 AND {_valid_lists_sql("delta")}),
deltas AS (
    SELECT push_id, worker, pushed_at, unnest(feat_index) AS feature, unnest(delta)::DOUBLE AS delta
    FROM pushes)"""

MESSAGES = f"""
messages AS (SELECT DISTINCT * FROM example_feed WHERE label IN (-1, 1) AND {_valid_lists_sql("feat_value")})"""

TILES = """
tiles AS (
    SELECT DISTINCT *, coalesce(
        bi >= 0 AND bj >= 0 AND n_rows BETWEEN 1 AND 32 AND n_cols BETWEEN 1 AND 32
        AND len(cells) = n_rows::BIGINT * n_cols AND len(list_filter(cells, lambda v: isfinite(v))) = len(cells),
        false) AS is_sound
    FROM matrix_tiles),
sound AS (SELECT * FROM tiles WHERE is_sound),
tile_cells AS (
    SELECT bi, bj, 32 * bi + p // n_cols AS i, 32 * bj + p % n_cols AS j, v
    FROM (SELECT bi, bj, n_cols, generate_subscripts(cells, 1) - 1 AS p, unnest(cells)::DOUBLE AS v FROM sound))"""

GRAPH = """
listed AS (
    SELECT * FROM graph_vertices
    QUALIFY row_number() OVER (PARTITION BY vertex_id ORDER BY user_name NULLS FIRST, user_role NULLS FIRST) = 1),
users AS (
    SELECT *, false AS is_default FROM listed
    UNION ALL
    SELECT src, 'John Doe', 'Missing', true
    FROM (SELECT src FROM graph_edges UNION SELECT dst FROM graph_edges EXCEPT SELECT vertex_id FROM listed)),
triplets AS (
    SELECT src, s.user_name AS src_name, s.user_role AS src_role, relation,
        dst, d.user_name AS dst_name, d.user_role AS dst_role
    FROM graph_edges JOIN users s ON s.vertex_id = src JOIN users d ON d.vertex_id = dst),
facts AS (
    SELECT src, dst, coalesce(src_name, 'null') || ' is the ' || coalesce(relation, 'null')
        || ' of ' || coalesce(dst_name, 'null') AS fact
    FROM triplets)"""
