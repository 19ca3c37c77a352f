"""Shared streaming job infrastructure: output directory, checkpointing and ordered backfill."""

import logging
import uuid
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from gradloom.arithmetic import ceil_div
from gradloom.execution import cached, default_settings
from gradloom.sources.files import SharedPath, claim_folder
from gradloom.sources.tables import batch_bytes, stream_parquet_folder

# Duplicates can arrive arbitrarily late, so state never expires and must be able to spill to disk.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_logger = logging.getLogger(__name__)


class StreamJob(ABC):
    """Base class for jobs that merge micro-batches into tables under one output directory.

    After a failure, Spark replays the last batch with the same ID. To stay idempotent, every job
    keys its output by batch ID and skips anything already written.
    """

    def __init__(
        self, spark: SparkSession, output: str, **fixed_settings: object
    ) -> None:
        """Open the output directory. Resuming requires the same job type and ``fixed_settings``."""
        self.spark = spark
        self.folder = claim_folder(
            SharedPath(spark, output), job=type(self).__name__, **fixed_settings
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations, with any state managed by Spark."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one non-empty micro-batch of the prepared stream into the job's tables."""

    def caught_up(self) -> None:
        """Run work deferred until all available input is processed. May be called any number of times."""

    def run(self, stream_df: DataFrame, trigger_interval: str | None = None) -> None:
        """Start or resume the job. Return once available input is processed, unless ``trigger_interval`` is set."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        self._start(
            stream_df, trigger, polling=bool(trigger_interval)
        ).awaitTermination()
        self.caught_up()

    def backfill(self, source_df: DataFrame, replay_batch: Column) -> None:
        """Replay a stored table through one query in bounded micro-batches, by ascending ``replay_batch``.

        The table is copied because its files are unordered. Order-independent jobs can stream the files directly.
        """
        input_dir = self.folder / "inbox"
        staging_dir = input_dir.hidden_sibling("waiting")
        source_df.withColumn("delivery", replay_batch).write.partitionBy(
            "delivery"
        ).parquet(str(staging_dir))
        input_dir.make_folder()
        query = self._start(
            stream_parquet_folder(input_dir, source_df.schema),
            {"processingTime": "50 milliseconds"},
        )
        try:
            for partition_dir in staging_dir.partitions("delivery").values():
                partition_dir.rename_to(input_dir / uuid.uuid4().hex)
                # The first call may return based on a file listing that started before the partition was moved.
                query.processAllAvailable()
                query.processAllAvailable()
                self.caught_up()
        finally:
            query.stop()

    def _start(
        self, stream_df: DataFrame, trigger: dict, polling: bool = False
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The count also commits streaming state when a replayed batch needs no further processing.
            with cached(batch_df):
                if n_rows := batch_df.count():
                    self.process(batch_df, batch_id)
            _logger.info(
                "batch %d with %d new rows is in %s", batch_id, n_rows, self.folder
            )
            if polling:
                self.caught_up()

        writer = (
            self.prepare(stream_df)
            .writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with default_settings(self.spark, _ROCKSDB_STATE_CONF):
            return writer.option(
                "checkpointLocation", str(self.folder / "checkpoint")
            ).start()


def count_replay_batches(table_path: SharedPath) -> int:
    """Return the number of replay batches for a table: one per micro-batch of data, and at least two."""
    return max(2, ceil_div(table_path.n_bytes(), batch_bytes(table_path.spark)))


def assign_replay_batches_by_time(
    n_batches: int, df: DataFrame, timestamp_col: str
) -> Column:
    """Return a replay batch index that splits the time range into equal, chronologically ordered intervals."""
    epoch_seconds = (
        f"timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {timestamp_col})"
    )
    [(start, end)] = df.selectExpr(
        f"coalesce(min({epoch_seconds}), 0)", f"coalesce(max({epoch_seconds}), 0)"
    ).collect()
    return expr(f"({epoch_seconds} - ({start})) * {n_batches} div {end - start + 1}")


def append_partitions(
    staging_dir: SharedPath, column: str, table_path: SharedPath, batch_id: int
) -> None:
    """Move a batch's ``column=V`` partitions to ``<table_path>/column=V/batch=N``, skipping existing ones."""
    for value, partition_dir in staging_dir.partitions(column).items():
        target_dir = table_path / f"{column}={value}/batch={batch_id}"
        if not target_dir.exists():
            partition_dir.rename_to(target_dir)
