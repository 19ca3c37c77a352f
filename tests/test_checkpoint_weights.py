"""Test that replaying the push log shuffles entries once and handles edge-case pushes and feature skew."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from gradloom.operators.pushes import checkpoint_weights, get_valid_pushes
from gradloom.sources.tables import SCHEMAS, create_local_dataframe
from tests.compare import assert_rows_equal
from tests.costs import costs


def make_push(push_id, offset_seconds, n_updates, features, deltas):
    pushed_at = (
        None
        if offset_seconds is None
        else datetime(2025, 3, 3) + timedelta(seconds=offset_seconds)
    )
    return push_id, 0, pushed_at, n_updates, features, deltas


def make_push_log(spark, pushes):
    return create_local_dataframe(spark, pushes, SCHEMAS["gradient_pushes"])


def replay_pushes(pushes, interval):
    weights, updated_weights, total_updates = Counter(), {}, 0
    for *_, n_updates, features, deltas in pushes:
        for feature, delta in zip(features, deltas):
            weights[feature] -= delta
            updated_weights[
                total_updates - total_updates % interval + interval, feature
            ] = weights[feature]
        total_updates += n_updates
    return [
        (*key, weight)
        for key, weight in updated_weights.items()
        if key[0] <= total_updates
    ]


def test_each_weight_update_is_shuffled_once(spark, cluster_plans):
    rng = random.Random(1)
    pushes = [
        make_push(-k, k, 1, rng.sample(range(1_000_000), 200), [0.5] * 200)
        for k in range(500)
    ]
    expected = replay_pushes(pushes, 10)
    with costs(spark) as metrics:
        assert_rows_equal(
            checkpoint_weights(get_valid_pushes(make_push_log(spark, pushes)), 10),
            expected,
        )
    assert metrics["shuffled"] < 1.1 * len(expected)


def test_arrays_are_shuffled_once_after_deduplicating_retries(spark, cluster_plans):
    rng = random.Random(2)
    pushes = [
        make_push(
            -k, k, 1, rng.choices(range(20), k=500), [rng.random() for _ in range(500)]
        )
        for k in range(400)
    ]
    valid_df = get_valid_pushes(make_push_log(spark, pushes))
    with costs(spark) as baseline_metrics:
        valid_df.write.format("noop").mode("append").save()
    with costs(spark) as metrics:
        assert len(checkpoint_weights(valid_df, 100).collect()) == 4 * 20
    assert metrics["shuffled_bytes"] < 2.2 * baseline_metrics["shuffled_bytes"]


def test_hot_feature_is_distributed_across_partitions(spark, cluster_plans):
    pushes = [make_push(k, k, 1, [7, 100 + k], [0.25, 1.0]) for k in range(8000)]
    weights_df = checkpoint_weights(get_valid_pushes(make_push_log(spark, pushes)), 1)
    assert_rows_equal(weights_df, replay_pushes(pushes, 1))
    rows = weights_df.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in rows if row.feature == 7}) > 2


def test_timestamp_ties_are_broken_by_push_id_regardless_of_retries(
    spark, cluster_plans
):
    pushes = [
        make_push(k, 0, 1 + k % 3, [k % 5, 100 + k], [0.25, 1.0]) for k in range(1000)
    ]
    log_df = make_push_log(spark, pushes[::-1] + 250 * [pushes[7]])
    assert_rows_equal(
        checkpoint_weights(get_valid_pushes(log_df), 30), replay_pushes(pushes, 30)
    )


@pytest.mark.parametrize("odd_id", [1, None])
def test_null_keys_retries_and_empty_or_invalid_pushes(spark, odd_id):
    ordered_pushes = [
        make_push(9, None, 1, [1], [1.0]),
        make_push(odd_id, 0, 1, [1, 1, 2], [2.0, 4.0, 0.0]),
        make_push(2, 0, 5, [1], [-7.0]),
        make_push(3, 1, 1, [], []),
        make_push(4, 2, 2, [2], [8.0]),
        make_push(5, 3, 1, [3], [16.0]),
    ]
    # Synthetic test pushes, intentionally malformed.
    invalid_pushes = [
        make_push(6, 0, 0, [1], [1.0]),
        make_push(7, 0, 1, None, [1.0]),
        make_push(8, 0, 1, [None], [1.0]),
    ]
    assert_rows_equal(
        checkpoint_weights(
            get_valid_pushes(make_push_log(spark, 2 * ordered_pushes + invalid_pushes)),
            2,
        ),
        replay_pushes(ordered_pushes, 2),
    )
    assert_rows_equal(
        checkpoint_weights(get_valid_pushes(make_push_log(spark, invalid_pushes)), 2),
        [],
    )


def test_each_row_counts_once_when_push_ids_are_not_deduplicated(spark):
    pushes = [
        make_push(1, 0, 1, [5], [1.0]),
        make_push(1, 0, 1, [5], [1.0]),
        make_push(1, 1, 2, [5, 6], [4.0, 8.0]),
    ]
    assert_rows_equal(
        checkpoint_weights(make_push_log(spark, pushes), 2),
        [(2, 5, -2.0), (4, 5, -6.0), (4, 6, -8.0)],
    )
