"""DuckDB reference SQL for the scoring queries."""

from gradloom.queries.inputs_sql import EXAMPLES, MODEL, SCORED

DENSE_MODEL_EXPORT = f"""
WITH {MODEL},
blocks AS (SELECT range::INTEGER AS block_no FROM range(338)),
stored AS (SELECT feature // 100000 AS block_no, weight FROM model WHERE feature BETWEEN 0 AND 33762577)
SELECT blocks.block_no, least(100000, 33762578 - blocks.block_no * 100000)::BIGINT AS n_weights,
    count(*) FILTER (weight != 0) AS n_nonzero,
    coalesce(sum(weight), 0) AS weight_sum, coalesce(sum(weight * weight), 0) AS sq_sum
FROM blocks LEFT JOIN stored USING (block_no) GROUP BY blocks.block_no"""

GATHER_WEIGHTS = f"""
WITH {EXAMPLES}, {MODEL},
gathered AS (
    SELECT example_id, list(coalesce(weight, 0)::FLOAT ORDER BY pos) AS weights,
        count(*) - count(weight) AS n_missing
    FROM entries LEFT JOIN model USING (feature) GROUP BY ALL)
SELECT example_id, coalesce(weights, []) AS weights, coalesce(n_missing, 0)::INTEGER AS n_missing
FROM valid LEFT JOIN gathered USING (example_id)"""

SCORE_EXAMPLES = f"""
WITH {SCORED}
SELECT example_id, label, margin, sign(margin)::INTEGER AS prediction, sign(margin) = label AS is_correct, sq_norm
FROM scored"""

ERROR_COUNT_BY_SHARD = f"""
WITH {SCORED}
SELECT shard, count(*) AS n,
    count(*) FILTER (label = -1 AND margin > 0) AS false_positives,
    count(*) FILTER (label = 1 AND margin < 0) AS false_negatives,
    count(*) FILTER (margin = 0) AS undecided,
    count(*) FILTER (sign(margin) != label) AS errors, errors / n AS error_rate
FROM scored GROUP BY shard"""

HOLDOUT_CALIBRATION = f"""
WITH {SCORED},
binned AS (
    SELECT label, 1 / (1 + exp(-margin)) AS p, least(9, floor(10 * p))::INTEGER AS bin
    FROM scored WHERE shard = 23)
SELECT bin, count(*) AS n, count(*) FILTER (label = 1) AS positives, avg(p) AS mean_probability,
    (SELECT count(*) FROM binned other WHERE (other.bin >= binned.bin) != (other.label = 1)) AS errors_at_cut
FROM binned GROUP BY bin"""

HOLDOUT_UNSEEN_FEATURES = f"""
WITH {SCORED},
lacking AS (
    SELECT example_id, count(DISTINCT feature) AS lacks FROM entries ANTI JOIN model USING (feature) GROUP BY ALL)
SELECT coalesce(lacks, 0)::INTEGER AS unseen, count(*) AS n,
    count(*) FILTER (sign(margin) != label) AS errors, count(*) FILTER (margin = 0) AS zero_margins
FROM scored LEFT JOIN lacking USING (example_id) WHERE shard = 23 GROUP BY ALL"""
