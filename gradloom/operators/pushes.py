"""Operators for the log of sparse gradients that workers push to a shared model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from gradloom.execution import (
    keeping_partitioning,
    get_shuffle_partitions,
    repartition_by_keys,
)
from gradloom.functions.validity import NUM_FEATURES, VALID, push_validation_status
from gradloom.operators.examples import explode_entries
from gradloom.operators.gradients import merge_gradients
from gradloom.operators.lookup import KeyFrequencySampler
from gradloom.operators.ordering import with_previous_value, with_running_total
from gradloom.sources.scratch import checkpoint_dataframe, materialize_to_parquet

CHECKPOINT_INTERVAL = 2000

_PUSH_ORDER = ("pushed_at", "push_id")


def get_valid_pushes(pushes: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Return the valid pushes, with retries deduplicated by ``push_id``. Invalid pushes are dropped entirely."""
    return pushes.where(push_validation_status(num_features) == VALID).dropDuplicates(
        ["push_id"]
    )


def get_rejected_pushes(
    pushes: DataFrame, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Return the invalid pushes, deduplicated by ``push_id``, with their validation status in ``verdict``."""
    with_status = pushes.withColumn("verdict", push_validation_status(num_features))
    return with_status.where(f"verdict != '{VALID}'").dropDuplicates(["push_id"])


def explode_push_deltas(pushes: DataFrame, *columns: str) -> DataFrame:
    """Explode pushes into one row per entry, with ``columns``, ``pos``, ``feature`` and ``delta`` as a double."""
    return explode_entries(pushes, *columns, values="delta").withColumnRenamed(
        "x", "delta"
    )


def merge_pushes(pushes: DataFrame) -> DataFrame:
    """Aggregate pushes into one update per feature, with counts of contributing entries and distinct workers."""
    count_aggs = expr("count(*) AS n_entries"), expr(
        "count(DISTINCT worker) AS n_workers"
    )
    return merge_gradients(explode_push_deltas(pushes, "worker"), *count_aggs)


def global_iterations(
    pushes: DataFrame, interval: int = CHECKPOINT_INTERVAL
) -> DataFrame:
    """Compute the cumulative update count after each push, both globally and per worker.

    ``is_checkpoint`` flags the first push that reaches or passes each multiple of ``interval``.
    """
    push_log = pushes.select("push_id", "worker", "pushed_at", "n_updates")
    with_iterations = with_running_total(
        push_log, "n_updates", "iteration", _PUSH_ORDER
    )
    return with_running_total(
        with_iterations, "n_updates", "worker_iteration", _PUSH_ORDER, ["worker"]
    ).selectExpr(
        "push_id",
        "worker",
        "iteration",
        "worker_iteration",
        f"iteration div {interval} > (iteration - n_updates) div {interval} AS is_checkpoint",
    )


def checkpoint_weights(
    pushes: DataFrame, interval: int = CHECKPOINT_INTERVAL
) -> DataFrame:
    """Replay the log from zero weights into incremental snapshots, one every ``interval`` updates.

    A checkpoint has a row for each feature that changed since the previous one. To reconstruct the full model,
    take each feature's latest row up to that checkpoint. Pushes after the last completed checkpoint are excluded.
    """
    # A checkpoint has at most ``interval`` pushes. Shuffle them as arrays, then explode and sum within each partition.
    partitioned = repartition_by_keys(
        _assign_checkpoints(pushes, interval), "checkpoint"
    )
    changes = materialize_to_parquet(
        explode_push_deltas(partitioned, "checkpoint")
        .groupBy("checkpoint", "feature")
        .agg(expr("sum(-delta) AS change"))
    )
    hot_features = KeyFrequencySampler(changes, "feature").hot_keys(
        4 * get_shuffle_partitions(pushes.sparkSession)
    )
    return with_running_total(
        changes,
        "change",
        "weight",
        ["checkpoint"],
        ["feature"],
        large_groups=hot_features,
    ).drop("change")


def _assign_checkpoints(pushes: DataFrame, interval: int) -> DataFrame:
    """Return the ``checkpoint`` and the feature and delta arrays of each push in a completed checkpoint.

    Deduplication already partitioned the pushes by id, so their arrays are not shuffled to count the updates.
    """
    projected = pushes.select(*_PUSH_ORDER, "n_updates", "feat_index", "delta")
    with keeping_partitioning(pushes.sparkSession):
        persisted = checkpoint_dataframe(
            projected.withColumn("row", monotonically_increasing_id())
        )
    id_stats = persisted.groupBy("push_id").agg(
        expr("sum(n_updates) AS n_updates"), expr("count(push_id) != 1 AS is_odd")
    )
    [(total_updates, has_invalid_ids)] = id_stats.selectExpr(
        "coalesce(sum(n_updates), 0)", "any(is_odd)"
    ).collect()
    # Null or duplicate ids cannot be used as the join key. Fall back to the row id, at the cost of shuffling the arrays.
    join_key = "row" if has_invalid_ids else "push_id"
    push_log = persisted.select(
        *_PUSH_ORDER, "n_updates", *(["row"] if has_invalid_ids else [])
    )
    with_iterations = with_running_total(
        push_log, "n_updates", "iteration", _PUSH_ORDER
    )
    assignments = with_iterations.selectExpr(
        join_key,
        f"((iteration - n_updates) div {interval} + 1) * {interval} AS checkpoint",
    )
    completed = assignments.where(f"checkpoint <= {total_updates}").hint("merge")
    return persisted.join(completed, join_key).select(
        "checkpoint", "feat_index", "delta"
    )


def staleness_report(pushes: DataFrame) -> DataFrame:
    """Report gradient staleness and write conflicts per worker.

    A push's staleness is the number of updates from other workers since its worker's previous push. Each of its distinct
    features is a conflict if one of those updates last wrote it, which avoids joining a push to every update it missed.
    """
    push_log = pushes.selectExpr(
        "worker", *_PUSH_ORDER, "n_updates", "array_distinct(feat_index) AS features"
    )
    with_iterations = with_running_total(
        push_log, "n_updates", "iteration", _PUSH_ORDER
    )
    with_last_seen = with_previous_value(
        with_iterations, "iteration", "last_seen", ["worker"]
    ).fillna({"last_seen": 0})
    staleness_expr = "iteration - n_updates - last_seen"
    worker_stats = with_last_seen.groupBy("worker").agg(
        expr("count(*) AS n_pushes"),
        expr(f"avg({staleness_expr}) AS mean_staleness"),
        expr(f"max({staleness_expr}) AS max_staleness"),
        expr("sum(size(features)) AS n_writes"),
    )
    writes = with_last_seen.selectExpr(
        "worker", "iteration", "last_seen", "explode(features) AS feature"
    )
    conflicts = with_previous_value(
        writes, "iteration", "last_write", ["feature"]
    ).where("last_write > last_seen")
    conflict_counts = conflicts.groupBy("worker").agg(expr("count(*) AS n_conflicts"))
    return worker_stats.join(conflict_counts, "worker", "left").fillna(
        {"n_conflicts": 0}
    )
