"""Queries that train the classifier."""

from pyspark.sql import DataFrame, SparkSession

from gradloom.operators.local_runs import Merge
from gradloom.operators.models import pivot_snapshots
from gradloom.operators.scoring import margins, predict
from gradloom.plans import epoch_training, full_batch, local_sgd, sgd_jobs
from gradloom.queries.inputs import read_holdout, read_model
from gradloom.sources.files import SharedPath
from gradloom.sources.scratch import checkpoint_dataframe, new_scratch_path
from gradloom.sources.tables import read_table
from gradloom.sources.versions import VersionStore


def sync_sgd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run synchronous SGD on record files with one example per worker per step and return the error log."""
    return _train_from_records(spark, data_dir, "sync")


def sync_batch_sgd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run synchronous SGD on record files in shuffled batches of 100 per worker and return the final evaluation."""
    return _train_from_records(spark, data_dir, "sync_batch")


def async_sgd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run asynchronous SGD with per-example updates and return the error log by global iteration."""
    return _train_from_records(spark, data_dir, "async")


def async_batch_sgd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run asynchronous SGD on shuffled mini-batches and return the error log by worker iteration."""
    return _train_from_records(spark, data_dir, "async_batch")


def epoch_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record file's position, step and loss over three reshuffled epochs of five large synchronous steps."""
    return epoch_training.train_epochs(
        read_table(spark, data_dir, "record_files"), new_scratch_path(spark, "training")
    )


def extend_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the stored model to 40 million weights, continue training and return each example's status and margin."""
    examples = read_table(spark, data_dir, "examples")
    weights = read_table(spark, data_dir, "model_weights")
    return full_batch.extend_model(
        examples, weights, new_scratch_path(spark, "model"), new_length=40_000_000
    )


def restartable_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout metrics over ten large-batch synchronous steps, stopping and resuming halfway."""
    examples = read_table(spark, data_dir, "examples")
    path = new_scratch_path(spark, "training")
    sgd_jobs.train_restartably(examples, path, stop_after=5)
    return sgd_jobs.train_restartably(examples, path)


def train_sync_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten synchronous steps with the same batch size on every worker and return the weights."""
    return sgd_jobs.train_sync_batches(
        read_table(spark, data_dir, "examples"), new_scratch_path(spark, "training")
    )


def local_sgd_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one round of local SGD with per-example updates and sum the local weights."""
    return local_sgd.train_local_sgd(
        read_table(spark, data_dir, "examples"),
        new_scratch_path(spark, "model"),
        rate=0.01,
    )


def local_batch_sgd_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one round of local SGD with mini-batches of 100 and sum the local weights."""
    examples = read_table(spark, data_dir, "examples")
    path = new_scratch_path(spark, "model")
    return local_sgd.train_local_sgd(examples, path, rate=0.1, batch_size=100)


def train_pooled_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run local SGD, pooling each batch of 100 into one example with its first label, and sum the local weights."""
    examples = read_table(spark, data_dir, "examples")
    path = new_scratch_path(spark, "model")
    return local_sgd.train_local_sgd(
        examples, path, rate=0.1, batch_size=100, pooled=True
    )


def train_local_sgd_averaged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three passes of local SGD, averaging the local weights after each pass to avoid overshooting."""
    examples = read_table(spark, data_dir, "examples")
    path = new_scratch_path(spark, "model")
    return local_sgd.train_local_sgd(
        examples, path, rate=0.1, batch_size=100, passes=3, merge=Merge.MEAN
    )


def train_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run full-batch steps until the loss improves by less than 1% and return the loss curve."""
    return full_batch.train_until_converged(
        read_table(spark, data_dir, "examples"), new_scratch_path(spark, "model")
    )


def learning_rate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout errors and loss across five learning rates and flag the best one."""
    return full_batch.sweep_learning_rates(
        read_table(spark, data_dir, "examples"), new_scratch_path(spark, "model")
    )


def cross_validate_by_worker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run leave-one-worker-out cross-validation and return the errors and loss per fold."""
    return full_batch.cross_validate_by_worker(read_table(spark, data_dir, "examples"))


def fit_and_predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on all training shards, save and reload it, and return its holdout predictions."""
    model = local_sgd.fit_classifier(
        read_table(spark, data_dir, "examples"), new_scratch_path(spark, "model")
    )
    return predict(read_holdout(spark, data_dir), model).select(
        "example_id", "label", "margin", "prediction"
    )


def refresh_model_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continue training the stored model on the feed and return holdout margins for the old and new versions."""
    store = VersionStore(
        SharedPath(spark, new_scratch_path(spark, "models")), key="version"
    )
    store.publish(0, read_model(spark, data_dir))
    versions = [
        0,
        local_sgd.refresh_model(store, read_table(spark, data_dir, "example_feed")),
    ]
    weights = checkpoint_dataframe(
        pivot_snapshots(
            store.read_many().withColumnRenamed("version", "step"), versions
        )
    )
    scored = margins(read_holdout(spark, data_dir), weights)
    return scored.selectExpr(
        "example_id", "label", "margin_0 AS old_margin", "margin_1 AS new_margin"
    )


def compare_training_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout error across the four training modes by examples processed and by elapsed time."""
    return sgd_jobs.compare_modes(
        read_table(spark, data_dir, "examples"), new_scratch_path(spark, "comparison")
    )


def _train_from_records(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    files = read_table(spark, data_dir, "record_files")
    return sgd_jobs.train_from_records(
        files, new_scratch_path(spark, mode), sgd_jobs.MODES[mode]
    )
