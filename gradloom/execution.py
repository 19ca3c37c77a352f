"""Spark execution helpers: partitioning, caching, session configuration and concurrent jobs."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(rows: DataFrame, *keys: str, evenly: bool = False) -> DataFrame:
    """Hash-partition ``rows`` into the configured number of shuffle partitions, which AQE will not coalesce.

    Use this when the work is far more expensive than the input size suggests, or when the partitioning is reused.
    A few expensive keys can hash to the same partition; ``evenly`` uses range partitioning instead, which samples
    ``rows`` first.
    """
    repartition_fn = rows.repartitionByRange if evenly else rows.repartition
    return repartition_fn(get_shuffle_partitions(rows.sparkSession), *keys)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for the config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def keeping_partitioning(spark: SparkSession) -> Iterator[None]:
    """Preserve the partitioning and sort order of checkpoints created in the block, so joins can avoid a shuffle.

    Checkpoints lose both under adaptive query execution (AQE), so it is disabled for the duration of the block.
    """
    conf_key = "spark.sql.adaptive.enabled"
    previous_value = spark.conf.get(conf_key, None)
    spark.conf.set(conf_key, "false")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(conf_key)
        else:
            spark.conf.set(conf_key, previous_value)


@contextmanager
def in_background(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Yield a ``submit(fn, *args)`` function that runs Spark jobs on a background thread, in submission order.

    Both ``submit`` and exiting the block wait for the previous call and re-raise its exception, if any.
    The jobs inherit the caller's job group and scheduler pool, so cancelling the group cancels both threads' jobs.
    """
    pending: Future | None = None

    def wait() -> None:
        if pending is not None:
            pending.result()

    def submit(fn: Callable[..., object], *args: object) -> None:
        nonlocal pending
        wait()
        pending = thread_pool.submit(inheritable_thread_target(spark)(fn), *args)

    with ThreadPoolExecutor(max_workers=1) as thread_pool:
        yield submit
        wait()
