"""DuckDB reference SQL for the final state of the streaming jobs' tables."""

from gradloom.queries.inputs_sql import (
    GRAPH,
    MESSAGES,
    MODEL,
    PUSHES,
    SNAPSHOT_SCORES,
    TILES,
)

STREAM_HOURLY_ERRORS = f"""
WITH {MESSAGES}, {MODEL},
sums AS (
    SELECT message_id, sum(weight * x) AS margin
    FROM (SELECT message_id, unnest(feat_index) AS feature, unnest(feat_value)::DOUBLE AS x FROM messages)
    JOIN model USING (feature) GROUP BY ALL)
SELECT date_trunc('hour', coalesce(logged_at, received_at)) AS hour_start, count(*) AS n,
    count(*) FILTER (sign(coalesce(margin, 0)) != label) AS errors, errors / n AS error_rate,
    count(*) FILTER (received_at > logged_at + INTERVAL 1 HOUR) AS late
FROM messages LEFT JOIN sums USING (message_id) GROUP BY hour_start"""

STREAM_APPLY_PUSHES = f"""
WITH {PUSHES}
SELECT feature, -sum(delta) AS weight, count(DISTINCT push_id) AS n_pushes, max(pushed_at) AS last_pushed_at
FROM deltas GROUP BY feature"""

STREAM_SNAPSHOT_ERRORS = f"""
WITH {SNAPSHOT_SCORES},
tested AS (
    SELECT step, count(label) AS n, count(*) FILTER (sign(margin) != label) AS errors
    FROM steps LEFT JOIN scored USING (step) GROUP BY step)
SELECT *, (SELECT e.step FROM tested e WHERE e.step <= tested.step ORDER BY e.errors, e.step DESC LIMIT 1) AS best_step
FROM tested"""

STREAM_MATRIX_TRACE = f"""
WITH {TILES}
SELECT (SELECT coalesce(sum(a.v * b.v), 0) FROM tile_cells a JOIN tile_cells b ON a.i = b.j AND a.j = b.i) AS trace,
    count(r.bi) AS paired_tiles, count(*) - count(r.bi) AS waiting_tiles
FROM sound l LEFT JOIN sound r ON l.bi = r.bj AND l.bj = r.bi"""

STREAM_GRAPH_FACTS = (
    f"WITH {GRAPH} SELECT *, count(*) AS n_edges FROM facts GROUP BY ALL"
)
