"""Shared readers for the standard tables used as query inputs."""

from pyspark.sql import DataFrame, SparkSession

from gradloom.layout import DEFAULT_LAYOUT
from gradloom.operators.draws import assign_batches, number_by_worker
from gradloom.operators.examples import filter_valid_examples
from gradloom.operators.models import filter_finite_weights
from gradloom.operators.pushes import get_valid_pushes
from gradloom.sources.tables import read_table

SEED = 0
BATCH_SIZE = 100


def read_valid_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_examples(read_table(spark, data_dir, "examples"))


def read_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return DEFAULT_LAYOUT.training(read_valid_examples(spark, data_dir))


def read_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return DEFAULT_LAYOUT.holdout(read_valid_examples(spark, data_dir))


def read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each worker's examples in storage order and assign them to mini-batches."""
    return assign_batches(
        number_by_worker(read_training(spark, data_dir)).rows, BATCH_SIZE, "position"
    )


def read_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_finite_weights(read_table(spark, data_dir, "model_weights"))


def read_pushes(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_pushes(read_table(spark, data_dir, "gradient_pushes"))
