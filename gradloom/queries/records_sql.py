"""DuckDB reference SQL for example validation and the holdout split."""

VALIDATE_EXAMPLES = """
SELECT example_id, shard, CASE
    WHEN label IS NULL OR label NOT IN (-1, 1) THEN 'bad_label'
    WHEN feat_index IS NULL OR feat_value IS NULL THEN 'null_list'
    WHEN len(feat_index) != len(feat_value) THEN 'length_mismatch'
    WHEN len(list_filter(feat_index, lambda i: i IS NULL OR i NOT BETWEEN 0 AND 33762577)) > 0 THEN 'bad_index'
    WHEN len(list_filter(feat_value, lambda v: v IS NULL OR NOT isfinite(v))) > 0 THEN 'bad_value'
    ELSE 'valid' END AS verdict
FROM examples"""

SPLIT_HOLDOUT = """
SELECT example_id, shard,
    CASE WHEN shard BETWEEN 0 AND 21 THEN 'train' WHEN shard = 23 THEN 'test' ELSE 'unused' END AS split,
    CASE WHEN shard BETWEEN 0 AND 21 THEN shard // 5 END::INTEGER AS worker
FROM examples"""
