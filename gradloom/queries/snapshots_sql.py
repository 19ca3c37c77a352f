"""DuckDB reference SQL for the snapshot queries."""

from gradloom.queries.inputs_sql import MODEL, PUSHES, SNAPSHOT_SCORES

FREEZE_MODEL_SNAPSHOT = f"""
WITH {MODEL}, {PUSHES}
SELECT feature, (SELECT coalesce(max(step), 0) + 2000 FROM model_snapshots) AS step,
    weight AS frozen_weight, weight - coalesce(sum(delta), 0) AS live_weight
FROM model LEFT JOIN deltas USING (feature) GROUP BY feature, weight"""

SNAPSHOT_ERROR_CURVE = f"""
WITH {SNAPSHOT_SCORES}
SELECT step, count(*) AS n, count(*) FILTER (sign(margin) != label) AS errors, errors / n AS error_rate,
    avg(label * margin) AS mean_label_margin, avg(sq_norm) AS mean_sq_norm
FROM scored GROUP BY step"""

WINDOWED_ERROR_CURVE = f"""
WITH {SNAPSHOT_SCORES},
slots AS (
    SELECT step, eval_no, (10000 * eval_no + unnest(range(10000))) % (SELECT max(size) FROM holdout) AS place
    FROM steps)
SELECT step, eval_no, count(*) AS n, count(*) FILTER (sign(margin) != label) AS errors, errors / n AS error_rate
FROM slots JOIN scored USING (step, place) GROUP BY step, eval_no"""

PROMOTE_BEST_SNAPSHOT = f"""
WITH {SNAPSHOT_SCORES},
winner AS (
    SELECT step, count(*) FILTER (sign(margin) != label) AS errors
    FROM steps LEFT JOIN scored USING (step) GROUP BY step ORDER BY errors, step DESC LIMIT 1)
SELECT feature, weight::FLOAT AS weight, step, errors FROM frozen JOIN winner USING (step)"""

SNAPSHOT_DRIFT = f"""
WITH {SNAPSHOT_SCORES},
moves AS (SELECT step, lag(step) OVER (ORDER BY step) AS prev_step FROM steps QUALIFY prev_step IS NOT NULL),
earlier AS (SELECT moves.step, feature, weight FROM frozen JOIN moves ON frozen.step = prev_step),
changes AS (
    SELECT step, coalesce(frozen.weight, 0) - coalesce(earlier.weight, 0) AS change
    FROM frozen FULL JOIN earlier USING (step, feature)),
flips AS (
    SELECT moves.step, count(*) FILTER (sign(a.margin) != sign(b.margin)) AS flipped
    FROM moves JOIN scored a ON a.step = moves.step
    JOIN scored b ON b.step = prev_step AND b.example_id = a.example_id GROUP BY ALL)
SELECT step, prev_step, count(*) FILTER (change != 0) AS changed_features,
    sqrt(coalesce(sum(change * change), 0)) AS l2_change, coalesce(max(abs(change)), 0) AS max_change,
    coalesce(any_value(flips.flipped), 0) AS flipped
FROM moves LEFT JOIN changes USING (step) LEFT JOIN flips USING (step) GROUP BY step, prev_step"""

SNAPSHOT_AUC_AND_LOSS = f"""
WITH {SNAPSHOT_SCORES},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY step ORDER BY margin)
        + (count(*) OVER (PARTITION BY step, margin) - 1) / 2 AS mid_rank
    FROM scored)
SELECT step, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = -1) AS negatives,
    (sum(mid_rank) FILTER (label = 1) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc,
    avg(CASE WHEN label * margin < -40 THEN -label * margin ELSE ln(1 + exp(-label * margin)) END) AS log_loss
FROM ranked GROUP BY step"""
