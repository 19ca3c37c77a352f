"""Training input queries: feature entries, epochs, mini-batches and hold-out windows."""

from pyspark.sql import DataFrame, SparkSession

from gradloom.layout import DEFAULT_LAYOUT
from gradloom.operators import draws, examples, sketches
from gradloom.operators.ordering import number_rows
from gradloom.queries.inputs import (
    BATCH_SIZE,
    SEED,
    read_batches,
    read_holdout,
    read_training,
    read_valid_examples,
)


def worker_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how evenly the shard groups distribute load across workers."""
    return examples.summarize_worker_load(read_training(spark, data_dir))


def explode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid examples into one row per feature entry, the format used to join them with a model."""
    entries = examples.explode_entries(
        read_valid_examples(spark, data_dir), "example_id", "label", keep_empty=True
    )
    return entries.selectExpr("example_id", "pos", "double(label) AS y", "feature", "x")


def repeat_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat examples so all workers get the same number: two epochs for the largest worker, more for the rest."""
    numbered = draws.number_by_worker(
        read_training(spark, data_dir).select("worker", "shard", "example_id")
    )
    return draws.cycle(numbered, 2 * numbered.largest).select(
        "worker", "seq", "epoch", "example_id"
    )


def reshuffle_shards_per_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule three epochs per worker, each with a new random shard order."""
    keys = read_valid_examples(spark, data_dir).select("example_id", "shard")
    schedule = draws.reshuffled_epochs(keys, DEFAULT_LAYOUT, epochs=3, seed=SEED)
    return schedule.select("example_id", "epoch", "worker", "shard", "seq")


def shuffle_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle each worker's examples within a bounded buffer and split them into full mini-batches."""
    numbered = draws.number_by_worker(
        read_training(spark, data_dir).select("worker", "shard", "example_id")
    )
    batches = draws.shuffle_batches(
        draws.cycle_to_full_batches(numbered, BATCH_SIZE), BATCH_SIZE, SEED
    )
    return batches.select("worker", "seq", "example_id", "step", "slot")


def holdout_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign hold-out examples to ten consecutive evaluation windows, or more if needed to cover them all."""
    holdout = number_rows(
        read_holdout(spark, data_dir).select("example_id"), ["example_id"]
    )
    n_evals = max(10, draws.ceil_div(holdout.largest, draws.TEST_WINDOW))
    return draws.holdout_windows(holdout, n_evals).select(
        "eval_no", "slot", "example_id"
    )


def batch_active_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active features of each mini-batch."""
    return examples.active_features(read_batches(spark, data_dir))


def pool_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each mini-batch into a single example with the batch's first label."""
    return examples.pool_batches(read_batches(spark, data_dir))


def approx_active_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct feature count per shard, per worker and for the whole training set."""
    return sketches.approx_feature_counts(read_training(spark, data_dir))


def approx_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which features occur in at least 1% of the training examples."""
    return sketches.approx_hot_features(read_training(spark, data_dir))
