"""DuckDB SQL equivalents of the batching queries."""

from gradloom.queries.inputs_sql import EXAMPLES

WORKER_LOAD = f"""
WITH {EXAMPLES}
SELECT worker, count(DISTINCT shard) AS n_shards, count(*) AS n_examples,
    sum(len(feat_index))::BIGINT AS n_entries, list_unique(flatten(list(feat_index)))::BIGINT AS n_features,
    max(count(*)) OVER () / count(*) AS passes
FROM training GROUP BY worker"""

EXPLODE_FEATURES = f"""
WITH {EXAMPLES}
SELECT example_id, pos::INTEGER AS pos, valid.label::DOUBLE AS y, feature, x
FROM valid LEFT JOIN entries USING (example_id)"""

REPEAT_EPOCHS = f"""
WITH {EXAMPLES},
draws AS (
    SELECT worker, size, unnest(range(2 * (SELECT max(size) FROM training))) AS seq
    FROM (SELECT DISTINCT worker, size FROM training))
SELECT d.worker, seq, (seq // d.size)::INTEGER AS epoch, example_id
FROM draws d JOIN training t ON t.worker = d.worker AND t.place = seq % d.size"""

HOLDOUT_WINDOWS = f"""
WITH {EXAMPLES},
draws AS (
    SELECT size, unnest(range(10000 * greatest(10, (size + 9999) // 10000))) AS seq
    FROM (SELECT DISTINCT size FROM holdout))
SELECT seq // 10000 AS eval_no, (seq % 10000)::INTEGER AS slot, example_id
FROM draws JOIN holdout ON place = seq % draws.size"""

BATCH_ACTIVE_FEATURES = f"""
WITH {EXAMPLES}
SELECT worker, place // 100 + 1 AS step, feature,
    count(*) AS occurrences, count(DISTINCT example_id) AS n_examples
FROM training JOIN entries USING (example_id) GROUP BY ALL"""

POOL_BATCHES = f"""
WITH {EXAMPLES}
SELECT worker, place // 100 + 1 AS step, count(*)::INTEGER AS n_examples, arg_min(label, place) AS label,
    flatten(list(feat_index ORDER BY place)) AS feat_index, flatten(list(feat_value ORDER BY place)) AS feat_value
FROM training GROUP BY ALL"""
