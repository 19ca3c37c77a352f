"""Queries for the stored model's weights, predictions and evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from gradloom.operators import evaluation, models, scoring, sketches
from gradloom.plans.daily_predictions import predict_feed
from gradloom.plans.serving import evaluate_on_records
from gradloom.queries.inputs import SEED, read_holdout, read_model, read_valid_examples
from gradloom.sources.csv_log import CsvLog
from gradloom.sources.files import SharedPath
from gradloom.sources.scratch import new_scratch_path
from gradloom.sources.tables import read_table, write_table


def dense_model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full dense weight vector and aggregate the output in blocks of 100,000 weights."""
    vector = write_table(
        models.to_dense_vector(read_model(spark, data_dir)),
        new_scratch_path(spark, "dense-model"),
    )
    return models.dense_block_sums(vector, block_size=100_000)


def normal_model_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a weight for every observed feature from a seeded standard normal distribution."""
    return models.random_normal_model(read_valid_examples(spark, data_dir), SEED)


def gather_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the weights for each example, aligned with its feature indices."""
    return scoring.gather_weights(
        read_valid_examples(spark, data_dir), read_model(spark, data_dir)
    )


def score_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each example's margin, prediction and squared weight norm."""
    predictions = scoring.predict(
        read_valid_examples(spark, data_dir), read_model(spark, data_dir)
    )
    return write_table(predictions, new_scratch_path(spark, "predictions"))


def error_count_by_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count misclassifications by shard and error type."""
    scored = scoring.margins(
        read_valid_examples(spark, data_dir),
        read_model(spark, data_dir),
        ["example_id", "shard"],
    )
    return evaluation.summarize_predictions(scored, "shard").select(
        "shard",
        "n",
        "false_positives",
        "false_negatives",
        "undecided",
        "errors",
        "error_rate",
    )


def evaluate_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout error directly from the record files and append it to an error log."""
    error_log = CsvLog(SharedPath(spark, new_scratch_path(spark, "errors")))
    return evaluate_on_records(
        read_table(spark, data_dir, "record_files"),
        read_model(spark, data_dir),
        error_log,
    )


def holdout_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with holdout labels and count errors at each decision threshold."""
    return evaluation.compute_calibration(
        scoring.margins(read_holdout(spark, data_dir), read_model(spark, data_dir))
    )


def holdout_unseen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group holdout errors by the number of an example's features that are missing from the model."""
    return evaluation.errors_by_unseen_features(
        read_holdout(spark, data_dir), read_model(spark, data_dir)
    )


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate margin quantiles per label to assess class separation."""
    scored = scoring.margins(
        read_valid_examples(spark, data_dir), read_model(spark, data_dir)
    )
    return sketches.approx_margin_quantiles(scored, [1, 5, 25, 50, 75, 95, 99])


def predict_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid feed message using the subset of stored weights needed for its day."""
    feed = read_table(spark, data_dir, "example_feed")
    weights = read_table(spark, data_dir, "model_weights")
    return predict_feed(feed, weights, new_scratch_path(spark, "predictions"))
