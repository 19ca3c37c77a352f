"""Queries that compute gradients and process gradient pushes to the shared model."""

from pyspark.sql import DataFrame, SparkSession

from gradloom.operators import gradients, pushes
from gradloom.plans.full_batch import run_training_step
from gradloom.plans.serving import LiveModel
from gradloom.queries.inputs import read_batches, read_model, read_pushes, read_training
from gradloom.sources.files import SharedPath
from gradloom.sources.scratch import new_scratch_path
from gradloom.sources.tables import read_table


def logistic_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training example's gradient at the stored weights, scaled by a learning rate of 0.01."""
    entries = gradients.logistic_gradients(
        read_training(spark, data_dir), read_model(spark, data_dir), 0.01
    )
    return entries.select("example_id", "pos", "feature", "coef", "delta")


def pooled_batch_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mini-batch's gradient at the stored weights, scaled by a learning rate of 0.1.

    Each mini-batch is pooled and scored as a single example.
    """
    return gradients.pooled_gradients(
        read_batches(spark, data_dir), read_model(spark, data_dir), 0.1
    )


def sync_training_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weight before and after one synchronous full-batch training step."""
    examples = read_table(spark, data_dir, "examples")
    weights = read_table(spark, data_dir, "model_weights")
    new_weights = run_training_step(examples, weights, new_scratch_path(spark, "model"))
    old_weights = read_model(spark, data_dir).withColumnRenamed("weight", "old_weight")
    return new_weights.join(old_weights, "feature", "left").selectExpr(
        "feature", "coalesce(double(old_weight), 0D) AS old_weight", "weight"
    )


def merge_gradient_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the gradient pushes from all workers into one update per feature."""
    return pushes.merge_pushes(read_pushes(spark, data_dir))


def apply_gradient_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge gradient pushes into a persisted copy of the stored model and return the result."""
    model = LiveModel(
        SharedPath(spark, new_scratch_path(spark, "live-model")),
        read_table(spark, data_dir, "model_weights"),
    )
    return model.apply(read_table(spark, data_dir, "gradient_pushes"))


def global_iterations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global iteration after each push and flag pushes that reach an evaluation checkpoint."""
    return pushes.global_iterations(read_pushes(spark, data_dir))


def checkpoint_weights_from_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the weights that changed at each checkpoint from the push log."""
    return pushes.checkpoint_weights(read_pushes(spark, data_dir))


def push_staleness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gradient staleness per worker.

    Counts the updates missed from other workers and how often they modified the same weights.
    """
    return pushes.staleness_report(read_pushes(spark, data_dir))
