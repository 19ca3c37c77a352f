"""Tests for epoch training, model extension and feed prediction: brute-force comparisons and rerun behavior."""

from itertools import chain

import pytest
from pyspark.sql.functions import col, lit, to_date

from gradloom.plans.daily_predictions import predict_feed
from gradloom.plans.epoch_training import train_epochs
from gradloom.plans.ingest import ingest_record_files
from gradloom.queries import graphs, scoring, training, updates
from gradloom.sources.tables import read_table
from tests import brute_force as brute
from tests.compare import assert_rows_equal


def test_epoch_training_follows_file_order_after_resume(spark, standard_dir, tmp_path):
    files_df = read_table(spark, standard_dir, "record_files")
    schedule = {"epochs": 2, "steps_per_epoch": 2}
    first_run_rows = train_epochs(
        files_df, str(tmp_path), stop_after=1, **schedule
    ).collect()
    rows = train_epochs(files_df, str(tmp_path), **schedule).collect()
    assert set(first_run_rows) == {row for row in rows if row.step == 1}

    examples = brute.read_valid_record_examples(standard_dir)
    by_file = brute.group_rows(brute.training(examples), lambda row: row["file_id"])
    by_worker_epoch = brute.group_rows(
        sorted(rows, key=lambda row: row.place), lambda row: (row.worker, row.epoch)
    )
    assert len(rows) == 2 * len(by_file)
    assert [row.file_id for row in by_worker_epoch[0, 0]] != [
        row.file_id for row in by_worker_epoch[0, 1]
    ]
    for (_, epoch), epoch_rows in by_worker_epoch.items():
        assert [(r.place, r.step) for r in epoch_rows] == [
            (p, 1 + 2 * epoch + 2 * p // len(epoch_rows))
            for p in range(len(epoch_rows))
        ]
    weights = {}
    for _, step_rows in sorted(brute.group_rows(rows, lambda row: row.step).items()):
        batches = [by_file[row.file_id] for row in step_rows]
        assert [row.n_examples for row in step_rows] == list(map(len, batches))
        assert [row.train_loss for row in step_rows] == pytest.approx(
            [brute.loss(weights, batch) for batch in batches]
        )
        brute.update(weights, list(chain(*batches)))
        assert {row.test_errors for row in step_rows} == {
            brute.errors(weights, brute.holdout(examples), 1e-12)
        }
    with pytest.raises(ValueError, match="other input or settings"):
        train_epochs(files_df, str(tmp_path), seed=1, **schedule)


def test_ingestion_rejects_rerun_with_changed_file_contents(
    spark, awkward_dir, tmp_path
):
    files_df = read_table(spark, awkward_dir, "record_files")
    ingest_record_files(files_df, str(tmp_path))
    with pytest.raises(ValueError, match="other input or settings"):
        ingest_record_files(files_df.withColumn("file_bytes", lit(b"")), str(tmp_path))


def test_extended_model_trains_on_recovered_examples(spark, awkward_dir):
    rows = brute.table(awkward_dir, "examples")
    accepted_rows = [row for row in rows if brute.verdict(row, 40_000_000) == "valid"]
    weights = brute.train(
        [brute.training(accepted_rows)] * 5,
        start=brute.to_finite_weights(brute.table(awkward_dir, "model_weights")),
    )
    scored = {
        row["example_id"]: (
            "valid" if brute.is_valid(row) else "recovered",
            brute.margin(weights, row),
        )
        for row in accepted_rows
    }
    expected = [
        (
            row["example_id"],
            row["shard"],
            *scored.get(row["example_id"], ("rejected", None)),
        )
        for row in rows
    ]
    assert {row[2] for row in expected} == {"valid", "recovered", "rejected"}
    assert_rows_equal(training.extend_model_job(spark, awkward_dir), expected)


def test_daily_predictions_use_model_slice_and_overwrite_only_their_partition(
    spark, awkward_dir, tmp_path
):
    feed_df, model_df = (
        read_table(spark, awkward_dir, name)
        for name in ("example_feed", "model_weights")
    )
    weights, expected = (
        brute.to_finite_weights(brute.table(awkward_dir, "model_weights")),
        [],
    )
    valid_by_id = {
        r["message_id"]: r
        for r in brute.table(awkward_dir, "example_feed")
        if brute.is_valid(r | {"label": 1})
    }
    predictions_df = predict_feed(feed_df, model_df, str(tmp_path))
    for day, rows in brute.group_rows(
        valid_by_id.values(), lambda row: row["received_at"].date()
    ).items():
        active_weights = {
            i: weights[i] for row in rows for i in row["feat_index"] if i in weights
        }
        assert (
            brute.read_written_weights(tmp_path / f"slices/day={day}") == active_weights
        )
        margins = {row["message_id"]: brute.margin(active_weights, row) for row in rows}
        expected += [
            (key, day, margin, (margin > 0) - (margin < 0), len(active_weights))
            for key, margin in margins.items()
        ]
    assert_rows_equal(predictions_df, expected)

    rerun_df = predict_feed(
        feed_df.where(to_date("received_at") == day), model_df.limit(0), str(tmp_path)
    )
    assert_rows_equal(rerun_df, [(row["message_id"], day, 0.0, 0, 0) for row in rows])
    assert not (tmp_path / f"slices/day={day}").exists()
    other_days_df = (
        spark.read.parquet(str(tmp_path / "predictions"))
        .where(col("day") != day)
        .select(*rerun_df.columns)
    )
    assert_rows_equal(other_days_df, [row for row in expected if row[1] != day])


@pytest.mark.parametrize(
    "query",
    [
        training.epoch_training_job,
        training.extend_model_job,
        scoring.predict_feed_job,
        updates.push_staleness_report,
        graphs.relation_components_job,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
