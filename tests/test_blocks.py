"""Test that scoring above the broadcast threshold returns the same rows without shuffling one row per entry."""

import pytest

from gradloom.operators.evaluation import summarize_predictions
from gradloom.operators.gradients import (
    gradient_step,
    logistic_gradients,
    pooled_gradients,
)
from gradloom.operators.scoring import gather_weights, margins, predict
from gradloom.operators.sketches import approx_margin_quantiles
from tests.compare import assert_rows_equal
from tests.costs import costs, make_long_examples

N_ENTRIES = 600 * 200
BATCH_COLUMNS = (
    "*",
    "shard AS worker",
    "example_id div 100 AS step",
    "example_id AS slot",
)

OPERATIONS = {
    "predictions": predict,
    "errors": lambda examples, model: summarize_predictions(
        margins(examples, model, ["example_id", "shard"]), "shard"
    ),
    "quantiles": lambda examples, model: approx_margin_quantiles(
        margins(examples, model), [5, 50, 95]
    ),
    "gradients": lambda examples, model: logistic_gradients(examples, model, 0.1),
    "step": lambda examples, model: gradient_step(model, examples, 0.1),
    "weights": gather_weights,
    "pooled": lambda examples, model: pooled_gradients(
        examples.selectExpr(*BATCH_COLUMNS), model, 0.1
    ),
}


@pytest.mark.parametrize("operation", OPERATIONS)
def test_shuffles_far_fewer_rows_than_feature_entries(spark, request, operation):
    model = spark.range(0, 4000, 3).selectExpr(
        "id AS feature", "float(sin(id)) AS weight"
    )
    expected = OPERATIONS[operation](make_long_examples(spark), model).collect()
    request.getfixturevalue("cluster_plans")
    with costs(spark) as metrics:
        assert_rows_equal(
            OPERATIONS[operation](make_long_examples(spark), model), expected
        )
    assert metrics["shuffled"] < N_ENTRIES / 3


@pytest.mark.parametrize("operation", ["gradients", "step", "pooled"])
def test_block_sizing_does_not_shuffle_examples(spark, cluster_plans, operation):
    model = spark.range(0, 4000, 3).selectExpr(
        "id AS feature", "float(sin(id)) AS weight"
    )
    with costs(spark) as metrics:
        OPERATIONS[operation](make_long_examples(spark), model)
    assert metrics["shuffled_bytes"] < N_ENTRIES / 2


@pytest.mark.parametrize("operation", ["gradients", "step"])
def test_gradients_shuffle_examples_only_once(spark, cluster_plans, operation):
    def measure_shuffle_bytes(df):
        with costs(spark) as metrics:
            df.write.format("noop").mode("append").save()
        return metrics["shuffled_bytes"]

    examples = make_long_examples(spark, length=2000)
    model = spark.range(0, 4000, 3).selectExpr(
        "id AS feature", "float(sin(id)) AS weight"
    )
    single_shuffle_bytes = measure_shuffle_bytes(examples.repartition(8, "example_id"))
    assert (
        measure_shuffle_bytes(OPERATIONS[operation](examples, model))
        < 1.5 * single_shuffle_bytes
    )
