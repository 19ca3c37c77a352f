"""Tests for the statistical guarantees and seeded reproducibility of shuffles, random weights and estimates."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import groupby
from statistics import NormalDist

import numpy as np
import pytest

from gradloom.layout import DEFAULT_LAYOUT
from gradloom.operators import draws, sketches
from gradloom.operators.models import random_normal_model
from gradloom.operators.ordering import number_rows
from gradloom.queries import batching, scoring, snapshots
from gradloom.queries.inputs import read_training, read_valid_examples
from gradloom.sources.tables import create_local_dataframe
from tests import brute_force as brute
from tests.compare import assert_rows_equal


def test_reshuffled_cycle_reads_whole_files_in_new_order_each_epoch(spark):
    file_sizes = {0: [5000, 1, 2, 3, 4, 5, 6, 7], 1: [9, 8, 7, 6, 5]}
    records = [
        (w, w, file, k)
        for w in file_sizes
        for file, size in enumerate(file_sizes[w])
        for k in range(size)
    ]
    records_df = create_local_dataframe(
        spark, records, "worker int, shard int, file_id bigint, record_no bigint"
    )
    numbered = draws.number_by_worker(records_df, draws.RECORD_ORDER)

    def collect_samples(seed):
        sampled_df = draws.reshuffled_cycle(numbered, 17_000, seed)
        return sorted(
            sampled_df.select(
                "worker", "seq", "epoch", "file_id", "record_no"
            ).collect()
        )

    rows = collect_samples(seed=0)
    assert rows == collect_samples(seed=0) != collect_samples(seed=1)
    assert [(row.worker, row.seq) for row in rows] == [
        (w, seq) for w in file_sizes for seq in range(17_000)
    ]
    file_orders = defaultdict(set)
    for (worker, epoch), epoch_rows in groupby(
        rows, lambda row: (row.worker, row.epoch)
    ):
        visited, n_records = [(row.file_id, row.record_no) for row in epoch_rows], sum(
            file_sizes[worker]
        )
        file_order = tuple(dict.fromkeys(file for file, _ in visited))
        assert len(visited) == min(n_records, 17_000 - epoch * n_records)
        assert (
            visited
            == [
                (file, k)
                for file in file_order
                for k in range(file_sizes[worker][file])
            ][: len(visited)]
        )
        file_orders[worker].add(file_order)
    assert len(file_orders[0]) == 4 and len(file_orders[1]) > 100


def test_shuffled_batches_fill_each_position_once(spark, data_dir):
    rows = sorted(batching.shuffle_batches(spark, data_dir).collect())
    examples_by_worker = brute.group_by_worker(brute.examples(data_dir))
    assert {row.worker for row in rows} == set(examples_by_worker)
    for worker, examples in examples_by_worker.items():
        worker_rows, n_samples = [row for row in rows if row.worker == worker], -(
            -len(examples) // 100
        ) * 100
        assert [row.example_id for row in worker_rows] == [
            row["example_id"] for row in brute.sample_cyclic(examples, 0, n_samples)
        ]
        positions = np.array([100 * (row.step - 1) + row.slot for row in worker_rows])
        assert (
            sorted(positions)
            == [row.seq for row in worker_rows]
            == list(range(n_samples))
        )
        assert np.abs(positions - np.arange(n_samples)).mean() >= n_samples / 5


def test_shuffle_buffer_bounds_row_displacement(spark):
    def compute_displacements(seed, n_partitions):
        df = spark.range(0, 24_100, 1, n_partitions).selectExpr(
            "0 AS worker", "id AS seq"
        )
        shuffled_df = draws.shuffle_batches(df, 100, seed).orderBy("seq")
        return (
            shuffled_df.selectExpr("100 * (step - 1) + slot - seq")
            .toArrow()
            .column(0)
            .to_numpy()
        )

    displacements = compute_displacements(1, 3)
    assert np.abs(displacements).max() < 10_000 and np.abs(displacements).mean() >= 2000
    assert (displacements == compute_displacements(1, 7)).all() and (
        displacements != compute_displacements(2, 3)
    ).any()


def test_each_epoch_reads_whole_shards(spark, data_dir):
    rows = sorted(
        batching.reshuffle_shards_per_epoch(spark, data_dir).collect(),
        key=lambda row: row.seq,
    )
    examples_by_worker = brute.group_by_worker(brute.examples(data_dir))
    assert len(rows) == 3 * sum(map(len, examples_by_worker.values()))
    for worker, examples in examples_by_worker.items():
        worker_rows = [row for row in rows if row.worker == worker]
        assert [(row.seq, row.epoch) for row in worker_rows] == [
            (q, q // len(examples)) for q in range(3 * len(examples))
        ]
        expected_shards = [
            [row["example_id"] for row in shard]
            for _, shard in groupby(examples, lambda row: row["shard"])
        ]
        for epoch_rows in brute.chunks(worker_rows, len(examples)):
            actual_shards = [
                [row.example_id for row in shard]
                for _, shard in groupby(epoch_rows, lambda row: row.shard)
            ]
            assert sorted(actual_shards) == sorted(expected_shards)


def test_all_shard_orders_are_equally_likely(spark):
    examples_df = spark.range(3).selectExpr("id AS example_id", "int(id) AS shard")
    rows = (
        draws.reshuffled_epochs(examples_df, DEFAULT_LAYOUT, epochs=3000, seed=5)
        .orderBy("seq")
        .collect()
    )
    order_counts = Counter(
        tuple(row.shard for row in epoch_rows) for epoch_rows in brute.chunks(rows, 3)
    )
    assert len(order_counts) == 6 and all(
        420 < count < 580 for count in order_counts.values()
    )


@pytest.mark.parametrize(
    ("n_examples", "size"), [(1, 200), (7, 10), (25, 10), (100, 10)]
)
def test_window_weights_match_example_occurrence_counts(spark, n_examples, size):
    holdout = number_rows(spark.range(n_examples), ["id"])
    occurrences = Counter((seq // size, seq % n_examples) for seq in range(4 * size))
    expected = [(*key, count) for key, count in occurrences.items()]
    assert_rows_equal(
        draws.holdout_windows(holdout, 4, size).groupBy("eval_no", "id").count(),
        expected,
    )
    weighted_df = holdout.rows.selectExpr("*", "explode(sequence(0, 3)) AS eval_no")
    weighted_df = weighted_df.select(
        "eval_no", "id", draws.count_window_occurrences("eval_no", size).alias("times")
    )
    assert_rows_equal(weighted_df.where("times > 0"), expected)


def test_initial_weights_are_independent_standard_normals(spark, large_dir):
    features, weights = zip(
        *sorted(scoring.normal_model_init(spark, large_dir).collect())
    )
    assert list(features) == sorted(
        {index for row in brute.examples(large_dir) for index in row["feat_index"]}
    )
    n = len(weights)
    quantiles = np.array([NormalDist().cdf(weight) for weight in sorted(weights)])
    assert np.abs(quantiles - np.arange(n) / n).max() <= 3 / n**0.5
    assert abs(np.corrcoef(weights[:-1], weights[1:])[0, 1]) <= 5 / n**0.5


def test_initial_weights_depend_only_on_seed_and_feature(spark, standard_dir):
    examples_df = read_valid_examples(spark, standard_dir)
    weights = set(random_normal_model(examples_df, 1).collect())
    assert (
        set(
            random_normal_model(
                examples_df.where("shard = 3").repartition(5), 1
            ).collect()
        )
        < weights
    )
    assert not weights & set(random_normal_model(examples_df, 2).collect())


def test_distinct_features_are_estimated_within_five_percent(spark, data_dir):
    groups = defaultdict(list, {("all", 0): []})
    for row in brute.training(brute.examples(data_dir)):
        for key in (("shard", row["shard"]), ("worker", row["shard"] // 5), ("all", 0)):
            groups[key] += row["feat_index"]
    rows = batching.approx_active_features(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(entries)) for key, entries in groups.items()
    )
    for scope, group_no, _, estimate in rows:
        assert estimate == pytest.approx(
            len(set(groups[scope, group_no])), rel=0.05, abs=2
        )


@pytest.mark.parametrize("batch_rows", [1200, 10_000])
def test_detects_all_hot_features(spark, data_dir, settings, batch_rows):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    examples = brute.training(brute.examples(data_dir))
    n = len(examples)
    counts = Counter(index for row in examples for index in set(row["feat_index"]))
    rows = batching.approx_hot_features(spark, data_dir).collect()
    assert {feature for feature, count in counts.items() if count >= 0.01 * n} <= {
        row.feature for row in rows
    }
    for feature, estimate, total in rows:
        assert (
            total == n
            and counts[feature] >= 0.008 * n
            and abs(estimate - counts[feature]) <= 0.002 * n
        )


def test_margin_quantiles_are_within_rank_error_bound(spark, data_dir):
    weights = brute.to_finite_weights(brute.table(data_dir, "model_weights"))
    by_label = defaultdict(list)
    for row in brute.examples(data_dir):
        by_label[row["label"]].append(brute.margin(weights, row))
    rows = sorted(scoring.approx_margin_quantiles(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (y, pct) for y in sorted(by_label) for pct in (1, 5, 25, 50, 75, 95, 99)
    ]
    for label, pct, n, margin in rows:
        sorted_margins = sorted(by_label[label])
        min_rank = bisect_left(sorted_margins, margin - 1e-12) + 1
        max_rank = bisect_right(sorted_margins, margin + 1e-12)
        assert n == len(sorted_margins) and min_rank <= max_rank
        assert min_rank - (0.002 * n + 1) <= n * pct / 100 <= max_rank + (0.002 * n + 1)


def test_small_holdout_is_evaluated_without_sampling(spark, data_dir):
    exact_df = snapshots.snapshot_error_curve(spark, data_dir).select(
        "step", "n", "n", "error_rate"
    )
    assert_rows_equal(
        snapshots.sampled_holdout_error(spark, data_dir), exact_df.collect()
    )


def test_sample_has_exact_size_and_is_unbiased(spark, large_dir):
    training_df = read_training(spark, large_dir).select("example_id", "shard")
    population = training_df.collect()

    def collect_sample(df, seed):
        return set(
            sketches.sample_exact_size(df, len(population), 10_000, seed).collect()
        )

    sample = collect_sample(training_df, 1)
    assert len(sample) == 10_000 and sample == collect_sample(
        training_df.repartition(5), 1
    ) != collect_sample(training_df, 2)
    shard_fraction = brute.mean(row.shard == 7 for row in population)
    assert brute.mean(row.shard == 7 for row in sample) == pytest.approx(
        shard_fraction, abs=0.012
    )
