"""Queries that run streaming jobs over stored tables until all available data is processed.

Most jobs stream directly from the table's files. The trainers depend on arrival order, so the feed
is replayed in batches ordered by ``received_at``, with more batches for larger feeds. Every query
returns the final state of the job's persisted tables.
"""

from pyspark.sql import DataFrame, SparkSession

from gradloom.operators.scoring import predict
from gradloom.queries.inputs import read_holdout, read_model
from gradloom.sources.files import SharedPath
from gradloom.sources.scratch import new_scratch_path
from gradloom.sources.tables import read_table, stream_table
from gradloom.streaming.graph import FactCounter
from gradloom.streaming.ingest import RecordIngester
from gradloom.streaming.job import (
    StreamJob,
    count_replay_batches,
    assign_replay_batches_by_time,
)
from gradloom.streaming.matrix import RunningTrace
from gradloom.streaming.monitoring import HourlyErrorMonitor, SnapshotEvaluator
from gradloom.streaming.pushes import PushApplier
from gradloom.streaming.training import DailyTrainer, OnlineTrainer


def stream_train_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train online on feed messages in arrival order and return holdout predictions."""
    job = OnlineTrainer(
        spark, new_scratch_path(spark, "online"), read_holdout(spark, data_dir)
    )
    _replay_feed(job, data_dir)
    return predict(job.holdout, job.model()).selectExpr(
        "example_id",
        "label",
        "margin",
        "prediction",
        f"{job.iteration()}L AS iteration",
    )


def stream_train_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one synchronous training step per day of the feed and return the final weights."""
    job = DailyTrainer(spark, new_scratch_path(spark, "daily"))
    _replay_feed(job, data_dir)
    job.close()
    return job.model()


def stream_hourly_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's error rate on the feed per event-time hour, including late messages."""
    job = HourlyErrorMonitor(
        spark, new_scratch_path(spark, "hourly"), read_model(spark, data_dir)
    )
    job.run(stream_table(spark, data_dir, "example_feed"))
    return job.hours()


def stream_apply_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each gradient push exactly once and return the shared model."""
    job = PushApplier(spark, new_scratch_path(spark, "pushes"))
    job.run(stream_table(spark, data_dir, "gradient_pushes"))
    return job.model()


def stream_ingest_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingestion and return file, example and rejected record counts per shard."""
    job = RecordIngester(spark, new_scratch_path(spark, "ingested"))
    job.run(stream_table(spark, data_dir, "record_files"))
    return job.shard_totals()


def stream_snapshot_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each snapshot on arrival and return its holdout errors and the best step so far."""
    store_path = f"{data_dir}/model_snapshots.parquet"
    job = SnapshotEvaluator(
        spark,
        new_scratch_path(spark, "tests"),
        read_holdout(spark, data_dir),
        store_path,
    )
    job.run(stream_table(spark, data_dir, "model_snapshots"))
    return job.results()


def stream_matrix_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trace of the squared matrix from tiles that may arrive out of order."""
    job = RunningTrace(spark, new_scratch_path(spark, "trace"))
    job.run(stream_table(spark, data_dir, "matrix_tiles"))
    return job.totals()


def stream_graph_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render streamed edges as fact sentences and count the edges for each distinct fact."""
    job = FactCounter(
        spark,
        new_scratch_path(spark, "facts"),
        read_table(spark, data_dir, "graph_vertices"),
    )
    job.run(stream_table(spark, data_dir, "graph_edges"))
    return job.facts()


def _replay_feed(job: StreamJob, data_dir: str) -> None:
    feed = read_table(job.spark, data_dir, "example_feed")
    n_batches = count_replay_batches(
        SharedPath(job.spark, data_dir) / "example_feed.parquet"
    )
    job.backfill(feed, assign_replay_batches_by_time(n_batches, feed, "received_at"))
