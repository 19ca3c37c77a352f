"""Collect stage metrics from the driver's status store for the Spark jobs run in a block of code."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def costs(spark: SparkSession) -> Iterator[Counter]:
    """Yield metrics populated on exit: rows ``shuffled`` and ``written``, ``shuffled_bytes`` and ``result_bytes``."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    # Long sessions evict skipped stages first. They did no work, so they are safe to omit.
    retained_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    for stage in map(jvm_sc.statusStore().lastStageAttempt, retained_ids):
        metrics.update(
            shuffled=stage.shuffleWriteRecords(), written=stage.outputRecords()
        )
        metrics.update(
            shuffled_bytes=stage.shuffleWriteBytes(), result_bytes=stage.resultSize()
        )


def make_long_examples(
    spark: SparkSession, n_examples: int = 600, length: int = 200
) -> DataFrame:
    """Generate examples in all shards with half frequent, repeated features and half rare ones. Every 50th is empty."""
    positions_expr = f"IF(id % 50 = 0, array(), sequence(1, {length}))"
    return spark.range(0, n_examples, 1, 4).selectExpr(
        "id AS example_id",
        "int(id % 24) AS shard",
        "IF(id % 5 < 2, 1L, -1L) AS label",
        f"transform({positions_expr}, k -> pmod(xxhash64(id, k), IF(k % 2 = 0, 40, 3000))) AS feat_index",
        f"transform({positions_expr}, k -> float((pmod(hash(k, id), 97) - 40) / 400)) AS feat_value",
    )
