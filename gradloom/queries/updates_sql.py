"""DuckDB reference SQL for the gradient and push queries."""

from gradloom.queries.inputs_sql import MODEL, PUSHES, SCORED

LOGISTIC_GRADIENTS = f"""
WITH {SCORED}
SELECT example_id, pos::INTEGER AS pos, feature,
    -label / (1 + exp(label * margin)) AS coef, 0.01 * coef * x AS delta
FROM entries JOIN scored USING (example_id, shard, label) WHERE shard BETWEEN 0 AND 21"""

POOLED_BATCH_GRADIENTS = f"""
WITH {SCORED},
members AS (SELECT example_id, worker, place, place // 100 + 1 AS step FROM training),
batches AS (
    SELECT worker, step, arg_min(label, place) AS y, sum(margin) AS margin
    FROM members JOIN scored USING (example_id) GROUP BY ALL)
SELECT worker, step, feature, margin, -0.1 * y * sum(x) / (1 + exp(y * margin)) AS delta
FROM entries JOIN members USING (example_id) JOIN batches USING (worker, step)
GROUP BY worker, step, feature, margin, y"""

SYNC_TRAINING_STEP = f"""
WITH {SCORED},
changes AS (
    SELECT feature,
        least(0.1, 50 / (SELECT count(*) FROM training)) * sum(label * x / (1 + exp(label * margin))) AS change
    FROM entries JOIN scored USING (example_id, shard, label) WHERE shard BETWEEN 0 AND 21 GROUP BY feature)
SELECT feature, coalesce(model.weight, 0) AS old_weight, old_weight + coalesce(change, 0) AS weight
FROM (SELECT feature FROM model_weights UNION SELECT feature FROM changes)
LEFT JOIN model USING (feature) LEFT JOIN changes USING (feature)"""

MERGE_GRADIENT_PUSHES = f"""
WITH {PUSHES}
SELECT feature, sum(delta) AS delta, count(*) AS n_entries, count(DISTINCT worker) AS n_workers
FROM deltas GROUP BY feature"""

APPLY_GRADIENT_PUSHES = f"""
WITH {PUSHES}, {MODEL},
merged AS (SELECT feature, sum(delta) AS delta FROM deltas GROUP BY feature)
SELECT feature, coalesce(model.weight, 0) - coalesce(delta, 0) AS weight, CASE
    WHEN feature NOT IN (SELECT feature FROM model_weights) THEN 'inserted'
    WHEN delta IS NOT NULL THEN 'updated' ELSE 'kept' END AS change_kind
FROM (SELECT feature FROM model_weights UNION SELECT feature FROM merged)
LEFT JOIN model USING (feature) LEFT JOIN merged USING (feature)"""

GLOBAL_ITERATIONS = f"""
WITH {PUSHES}
SELECT push_id, worker, sum(n_updates) OVER (ORDER BY pushed_at, push_id)::BIGINT AS iteration,
    sum(n_updates) OVER (PARTITION BY worker ORDER BY pushed_at, push_id)::BIGINT AS worker_iteration,
    iteration // 2000 > (iteration - n_updates) // 2000 AS is_checkpoint
FROM pushes"""

CHECKPOINT_WEIGHTS_FROM_PUSHES = f"""
WITH {PUSHES},
placed AS (
    SELECT push_id,
        (2000 * ((sum(n_updates) OVER (ORDER BY pushed_at, push_id) - n_updates) // 2000 + 1))::BIGINT AS mark
    FROM pushes)
SELECT mark AS "checkpoint", feature, -sum(sum(delta)) OVER (PARTITION BY feature ORDER BY mark) AS weight
FROM deltas JOIN placed USING (push_id)
WHERE mark <= (SELECT sum(n_updates) FROM pushes) GROUP BY mark, feature"""
