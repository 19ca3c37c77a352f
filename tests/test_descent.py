"""Test that descent above the broadcast threshold produces the same weights without shuffling one row per entry."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from gradloom.operators.descent import _BlockEntries, descend
from gradloom.operators.models import zero_model
from gradloom.plans import full_batch
from tests.compare import assert_rows_equal
from tests.costs import costs, make_long_examples

N_ENTRIES = 600 * 200


def extended(examples, output):
    model = examples.sparkSession.range(0, 4000, 2).selectExpr(
        "id AS feature", "float(sin(id)) AS weight"
    )
    return full_batch.extend_model(examples, model, output, 40_000_000, steps=2)


JOBS = {
    "converged": lambda examples, output: full_batch.train_until_converged(
        examples, output, 0.0, max_steps=2
    ),
    "folds": lambda examples, _: full_batch.cross_validate_by_worker(examples, steps=2),
    "sweep": lambda examples, output: full_batch.sweep_learning_rates(
        examples, output, steps=2
    ),
    "extended": extended,
}


@pytest.mark.parametrize("job", JOBS)
def test_job_shuffles_far_fewer_rows_than_feature_entries(
    spark, tmp_path, request, job
):
    expected = JOBS[job](
        make_long_examples(spark), str(tmp_path / "broadcast")
    ).collect()
    request.getfixturevalue("cluster_plans")
    with costs(spark) as metrics:
        assert_rows_equal(
            JOBS[job](make_long_examples(spark), str(tmp_path / "blocks")), expected
        )
    assert metrics["shuffled"] < N_ENTRIES / 5


@pytest.mark.parametrize("n_examples", [0, 1, 60])
def test_block_descent_preserves_unused_initial_weights_and_ignores_excluded_examples(
    spark, request, n_examples
):
    initial_model = spark.range(0, 4000, 7).selectExpr(
        "id AS feature", "sin(id) AS weight_0", "cos(id) AS weight_1"
    )

    def train():
        with descend(
            make_long_examples(spark, n_examples, 9),
            initial_model,
            ["example_id", "shard"],
            1,
        ) as descent:
            descent.step(
                descent.fetch(), {"_0": 0.3, "_1": expr("shard / 50")}, "shard < 12"
            )
            return descent.model()

    expected = train().collect()
    request.getfixturevalue("cluster_plans")
    assert_rows_equal(train(), expected)


LEARNING_RATES = {
    "folds": lambda k: expr(f"IF(shard div 5 = {k}, 0D, 0.1D)"),
    "sweep": lambda k: 0.1**k,
}


@pytest.mark.parametrize("job", LEARNING_RATES)
def test_step_shuffles_weights_of_each_partition_once(spark, cluster_plans, job):
    rates = {f"_{k}": LEARNING_RATES[job](k) for k in range(5)}
    with descend(
        make_long_examples(spark, 60),
        zero_model(spark, list(rates)),
        ["example_id", "shard"],
        1,
    ) as descent:
        parts = [part for (part,) in descent.fetch().select("part").collect()]
        with costs(spark) as metrics:
            descent.step(descent.fetch(), rates)
    assert metrics["shuffled"] == 2 * len(parts) + len(set(parts))


def test_learning_rates_share_shuffled_arrays_on_first_step(spark, cluster_plans):
    def measure_shuffle_bytes(n_rates):
        rates = {f"_{k}": 0.3**k for k in range(n_rates)}
        with descend(
            make_long_examples(spark), zero_model(spark, list(rates)), ["example_id"], 2
        ) as descent:
            with costs(spark) as metrics:
                descent.step(descent.fetch(), rates)
                descent.fetch().collect()
        return metrics["shuffled_bytes"]

    assert measure_shuffle_bytes(5) < 2 * measure_shuffle_bytes(1)


@pytest.mark.parametrize(
    ("values", "steps"),
    [((0.0, 0.01, -0.3), 1), ((0.0, 0.01, -0.3), 3), ((0.0, 0.0), 1)],
)
def test_models_sharing_shuffle_data_keep_independent_weights_and_margins(
    spark, request, values, steps
):
    rates = {f"_{k}": rate for k, rate in enumerate(values)}

    def train_and_compare(expected):
        with descend(
            make_long_examples(spark, 60, 9),
            zero_model(spark, list(rates)),
            ["example_id"],
            steps,
        ) as descent:
            for _ in range(steps):
                descent.step(descent.fetch(), rates)
            results = descent.model(), descent.margins(descent.fetch())
            for result, expected_rows in zip(results, expected):
                assert_rows_equal(result, expected_rows)
            return [result.collect() for result in results]

    broadcast_results = train_and_compare([])
    request.getfixturevalue("cluster_plans")
    train_and_compare(broadcast_results)


def test_block_products_are_chunked_to_limit_peak_memory():
    rng = np.random.default_rng(0)
    lengths = np.append(rng.integers(0, 50, 40_000), [100_000, 0, 0])
    offsets = np.append(0, lengths.cumsum())
    row_indices = np.arange(len(lengths)).repeat(lengths)
    feature_indices = rng.integers(0, 500, len(row_indices))
    values = rng.random(len(row_indices), np.float32)
    columns = {"feat_index": feature_indices, "feat_value": values}
    entries = _BlockEntries(
        pa.table(
            {
                name: pa.ListArray.from_arrays(offsets, elements)
                for name, elements in columns.items()
            }
        ),
        4,
    )
    tracemalloc.start()
    try:
        margins = entries.per_example(np.sin(entries.features), entries.values)
        deltas = entries.per_feature(margins, entries.values)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_allclose(
        margins,
        np.bincount(row_indices, np.sin(feature_indices) * values, len(lengths)),
        atol=1e-10,
    )
    np.testing.assert_allclose(
        deltas,
        np.bincount(feature_indices, margins[row_indices] * values)[entries.features],
    )
    assert peak_bytes < 4 * len(row_indices)


def test_non_broadcast_model_scores_training_examples_without_reshuffling(
    spark, tmp_path, cluster_plans
):
    examples = make_long_examples(spark, length=2000)
    with costs(spark) as single_shuffle_metrics:
        examples.repartition(8, "example_id").write.format("noop").mode("append").save()
    with costs(spark) as metrics:
        first_run_rows = extended(examples, str(tmp_path / "model")).collect()
    assert metrics["shuffled_bytes"] < 1.6 * single_shuffle_metrics["shuffled_bytes"]
    assert_rows_equal(extended(examples, str(tmp_path / "model")), first_run_rows)
