"""Test the trainers against brute-force references, against each other, and on holdout accuracy."""

import math
from collections import defaultdict
from dataclasses import replace
from decimal import Decimal
from itertools import count

import pytest
from gradloom.operators.gradients import logistic_gradients
from gradloom.operators.scoring import predict
from gradloom.plans import full_batch, local_sgd
from gradloom.queries import training
from gradloom.sources.tables import SCHEMAS, read_table, create_local_dataframe
from gradloom.sources.versions import MODEL_SCHEMA
from tests import brute_force as brute
from tests.compare import assert_rows_equal

SMALL_TRAINING_SET = [
    (0, 0, 1, [0, 2], [1.0, 2.0]),
    (1, 5, -1, [1, 2], [1.0, 1.0]),
    (2, 0, -1, [0, 3], [0.5, 1.0]),
    (3, 5, 1, [2, 4, 4], [1.0, 1.0, 2.0]),
    (10, 23, 1, [2], [1.0]),
    (11, 23, -1, [1, 3], [1.0, 1.0]),
    (12, 23, 1, [5], [1.0]),
    (13, 23, -1, [], []),
    (14, 23, -1, [4, 4], [1.0, 1.0]),
]


def test_gradient_matches_finite_difference_of_loss(spark):
    row = {"label": -1, "feat_index": [3, 8, 3], "feat_value": [0.5, -2.0, 0.25]}
    weights, eps = {3: 0.7, 8: 0.2}, 1e-6
    examples = create_local_dataframe(
        spark, [(1, 0, *row.values())], SCHEMAS["examples"]
    )
    gradients = logistic_gradients(
        examples, create_local_dataframe(spark, weights.items(), MODEL_SCHEMA), 1.0
    )
    for feature, gradient in gradients.groupBy("feature").sum("delta").collect():
        loss_plus, loss_minus = (
            brute.loss(weights | {feature: weights[feature] + h}, [row])
            for h in (eps, -eps)
        )
        assert gradient == pytest.approx((loss_plus - loss_minus) / (2 * eps), rel=1e-6)


def test_fit_is_invariant_to_feature_scale(spark, standard_dir, tmp_path):
    examples = read_table(spark, standard_dir, "examples")
    scaled = examples.selectExpr(
        "* EXCEPT (feat_value)",
        "transform(feat_value, x -> float(10 * x)) AS feat_value",
    )
    model = local_sgd.fit_classifier(scaled, str(tmp_path / "model"), passes=2)
    weights = {feature: 10 * weight for feature, weight in model.collect()}
    assert brute.loss(
        weights, brute.holdout(brute.examples(standard_dir))
    ) < 0.8 * math.log(2)


def test_restartable_training(spark, data_dir):
    rows = brute.examples(data_dir)
    holdout = brute.holdout(rows)
    weights = {}
    n_trained = 0
    expected = []
    for step in range(11):
        partitions = brute.group_by_worker(rows).values()
        batch = [
            row
            for part in partitions
            for i, row in enumerate(part)
            if 1 + 10 * i // len(part) == step
        ]
        brute.update(weights, batch)
        n_trained += len(batch)
        label_margin = brute.mean(
            row["label"] * brute.margin(weights, row) for row in holdout
        )
        sq_norm = brute.mean(brute.sq_norm(weights, row) for row in holdout)
        expected.append(
            (
                step,
                n_trained,
                len(holdout),
                brute.errors(weights, holdout, 1e-12),
                label_margin,
                sq_norm,
            )
        )
    assert_rows_equal(training.restartable_training_job(spark, data_dir), expected)


def test_synchronous_batches(spark, data_dir):
    partitions = brute.group_by_worker(brute.examples(data_dir)).values()
    size = math.ceil(max(map(len, partitions), default=0) / 10)
    batches = (
        [
            row
            for part in partitions
            for row in brute.sample_cyclic(part, size * step, size)
        ]
        for step in range(10)
    )
    assert_rows_equal(
        training.train_sync_batches(spark, data_dir), brute.train(batches).items()
    )


def test_pooled_batches(spark, data_dir):
    def pool_batch(batch):
        features = {
            name: [item for row in batch for item in row[name]]
            for name in ("feat_index", "feat_value")
        }
        return {"label": batch[0]["label"], **features}

    weight_sums = defaultdict(float)
    for rows in brute.group_by_worker(brute.examples(data_dir)).values():
        for run in brute.chunks(rows, 4000):
            for feature, weight in brute.train(
                ([pool_batch(batch)] for batch in brute.chunks(run, 100)), 0.1
            ).items():
                weight_sums[feature] += weight
    assert_rows_equal(
        training.train_pooled_batches(spark, data_dir), weight_sums.items()
    )


def local_sgd_weights(
    data_dir, learning_rate, batch_size, passes, aggregate, run_length=4000
):
    partitions = brute.group_by_worker(brute.examples(data_dir)).values()
    runs = [run for part in partitions for run in brute.chunks(part, run_length)]
    global_weights = {}
    for _ in range(passes):
        local_weights = defaultdict(list)
        for run in runs:
            weights = brute.train(
                brute.chunks(run, batch_size), learning_rate, global_weights
            )
            for feature in {index for row in run for index in row["feat_index"]}:
                local_weights[feature].append(weights[feature])
        global_weights = {
            feature: aggregate(values) for feature, values in local_weights.items()
        }
    return global_weights.items()


@pytest.mark.parametrize(
    ("query", "recipe"),
    [
        (training.local_sgd_round, (0.01, 1, 1, sum)),
        (training.local_batch_sgd_round, (0.1, 100, 1, sum)),
        (training.train_local_sgd_averaged, (0.1, 100, 3, brute.mean)),
    ],
)
def test_local_sgd(spark, data_dir, query, recipe):
    assert_rows_equal(query(spark, data_dir), local_sgd_weights(data_dir, *recipe))


def test_training_until_converged(spark, data_dir, tmp_path):
    rows = brute.examples(data_dir)
    train = brute.training(rows)
    weights = {}
    expected = []
    for step in range(31 if train else 0):
        expected.append(
            (step, brute.loss(weights, train), brute.loss(weights, brute.holdout(rows)))
        )
        if step == 30 or (step and expected[-1][1] > 0.99 * expected[-2][1]):
            break
        brute.update(weights, train)
    output = tmp_path / "model"
    assert_rows_equal(
        full_batch.train_until_converged(
            read_table(spark, data_dir, "examples"), str(output)
        ),
        expected,
    )
    assert brute.read_written_weights(output) == pytest.approx(weights)


def test_learning_rate_sweep(spark, data_dir, tmp_path):
    rows = brute.examples(data_dir)
    train = brute.training(rows)
    holdout = brute.holdout(rows)
    models = {}
    for rate in map(
        Decimal, ["0.001", "0.010", "0.030", "0.100", "0.300"] if rows else []
    ):
        models[rate] = brute.train([train] * 5, float(rate) * min(1, 500 / len(train)))
    best_rate = min(
        models, key=lambda rate: brute.loss(models[rate], holdout), default=None
    )
    expected = (
        (
            rate,
            len(holdout),
            brute.errors(weights, holdout, 1e-12),
            brute.loss(weights, holdout),
            rate == best_rate,
        )
        for rate, weights in models.items()
    )
    output = tmp_path / "model"
    assert_rows_equal(
        full_batch.sweep_learning_rates(
            read_table(spark, data_dir, "examples"), str(output)
        ),
        expected,
    )
    assert best_rate is None or brute.read_written_weights(output) == pytest.approx(
        models[best_rate]
    )


def test_cross_validation(spark, data_dir):
    folds = brute.group_by_worker(brute.examples(data_dir))
    expected = []
    for fold, test in folds.items():
        train = [
            row
            for other_fold, rows in folds.items()
            if other_fold != fold
            for row in rows
        ]
        weights = brute.train([train] * 5)
        expected.append(
            (
                fold,
                len(train),
                len(test),
                brute.errors(weights, test, 1e-12),
                brute.loss(weights, test),
            )
        )
    assert_rows_equal(training.cross_validate_by_worker(spark, data_dir), expected)


def test_single_fold_is_evaluated_with_zero_weights(spark):
    examples = create_local_dataframe(
        spark, SMALL_TRAINING_SET, SCHEMAS["examples"]
    ).where("shard = 5")
    assert_rows_equal(
        full_batch.cross_validate_by_worker(examples), [(1, 0, 2, 2, math.log(2))]
    )


@pytest.mark.parametrize(
    ("tables", "bound"), [("standard_dir", 0.8), ("large_dir", 0.55)]
)
def test_fitted_classifier_is_accurate(spark, request, tables, bound):
    rows = training.fit_and_predict_holdout(
        spark, request.getfixturevalue(tables)
    ).collect()
    assert brute.mean(
        row.prediction != row.label for row in rows
    ) <= bound * brute.minority_class_fraction(rows)


def test_fit_ignores_non_training_shards_and_input_partitioning(
    spark, data_dir, tmp_path
):
    examples = read_table(spark, data_dir, "examples")
    training_only = examples.where("shard BETWEEN 0 AND 21").repartition(5)
    model = local_sgd.fit_classifier(examples, str(tmp_path / "all"), passes=2)
    assert_rows_equal(
        model,
        local_sgd.fit_classifier(
            training_only, str(tmp_path / "training"), passes=2
        ).collect(),
    )


def test_refresh_lowers_holdout_error(spark, large_dir):
    rows = training.refresh_model_from_feed(spark, large_dir).collect()
    old_errors, new_errors = (
        sum(row.label * row[col] <= 0 for row in rows)
        for col in ("old_margin", "new_margin")
    )
    assert new_errors <= 0.9 * old_errors


def test_refresh_reports_stored_model_margins(spark, data_dir):
    weights = brute.to_finite_weights(brute.table(data_dir, "model_weights"))
    result = training.refresh_model_from_feed(spark, data_dir)
    expected = (
        (row["example_id"], brute.margin(weights, row))
        for row in brute.holdout(brute.examples(data_dir))
    )
    assert_rows_equal(result.select("example_id", "old_margin"), expected)
    assert all(math.isfinite(row.new_margin) for row in result.collect())


def test_training_modes_are_compared_on_equal_example_counts(spark, standard_dir):
    curves = defaultdict(list)
    for row in sorted(training.compare_training_modes(spark, standard_dir).collect()):
        curves[row.mode].append(row)
    assert sorted(curves) == ["async", "async_batch", "sync", "sync_batch"]
    assert (
        len({tuple(row.examples_seen for row in curve) for curve in curves.values()})
        == 1
    )
    for first, *_, last in curves.values():
        assert last.examples_seen >= len(brute.training(brute.examples(standard_dir)))
        assert 0 < first.elapsed_seconds < last.elapsed_seconds
        assert last.log_loss < math.log(2)
