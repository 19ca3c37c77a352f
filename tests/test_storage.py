"""Tests that version stores, logs, the live model and scratch space never lose, duplicate or overwrite data."""

from types import SimpleNamespace

import pytest
from gradloom.plans import serving
from gradloom.plans.local_sgd import refresh_model
from gradloom.queries import scoring, updates
from gradloom.queries.inputs import read_model
from gradloom.sources.csv_log import CsvLog
from gradloom.sources.files import SharedPath
from gradloom.sources.scratch import scratch_root
from gradloom.sources.tables import read_table, create_local_dataframe, write_table
from gradloom.sources.versions import MODEL_SCHEMA, VersionStore
from gradloom.streaming.upserts import UpsertTable
from tests import brute_force as brute
from tests.compare import assert_rows_equal


@pytest.fixture
def folder(spark, tmp_path):
    return SharedPath(spark, tmp_path / "store")


def test_published_version_is_immutable(spark, folder):
    store = VersionStore(folder)
    assert (
        store.latest() is None
        and store.read(None).collect() == store.read_many().collect() == []
    )
    store.publish(
        10, create_local_dataframe(spark, [(1, 0.5)], MODEL_SCHEMA), counter=3
    )
    store.publish(
        10, create_local_dataframe(spark, [(1, 9.0)], MODEL_SCHEMA), counter=4
    )
    store.publish_many(
        create_local_dataframe(
            spark, [(1, 7.0, 10), (2, 2.0, 9)], f"{MODEL_SCHEMA}, step bigint"
        )
    )
    assert (store.versions(), store.latest(before=10), store.note(10)) == (
        [9, 10],
        9,
        {"counter": 3},
    )
    assert_rows_equal(store.read_many(), [(1, 0.5, 10), (2, 2.0, 9)])
    assert_rows_equal(spark.read.parquet(str(folder)), [(1, 0.5, 10), (2, 2.0, 9)])


def test_failed_write_is_not_visible_to_readers(spark, folder):
    store = VersionStore(folder)
    store.publish(1, create_local_dataframe(spark, [(1, 0.5)], MODEL_SCHEMA))
    failing_df = spark.range(9).selectExpr(
        "id AS feature", "IF(id = 8, raise_error('made-up failure'), 1D) AS weight"
    )
    with pytest.raises(Exception, match="made-up failure"):
        store.publish(2, failing_df)
    assert store.versions() == [1]
    assert_rows_equal(spark.read.parquet(str(folder)), [(1, 0.5, 1)])


def test_write_table_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(Exception, match="already exists"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "keep.txt").read_text() == "mine"


@pytest.mark.parametrize(
    "master", ["spark://cluster:7077", "yarn", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_model_evaluation_appends_to_log(spark, data_dir, folder):
    weights = brute.to_finite_weights(brute.table(data_dir, "model_weights"))
    holdout = brute.holdout(brute.read_valid_record_examples(data_dir))
    errors = brute.errors(weights, holdout)
    sq_norm = brute.mean(brute.sq_norm(weights, row) for row in holdout)
    error_rate = errors / len(holdout) if holdout else None
    assert_rows_equal(
        scoring.evaluate_stored_model(spark, data_dir),
        [(len(holdout), errors, error_rate, sq_norm)],
    )

    log = CsvLog(folder)
    log.append([(123,)])
    serving.evaluate_on_records(
        read_table(spark, data_dir, "record_files"), read_model(spark, data_dir), log
    )
    assert log.lines() == [(123,), (errors,)]
    assert_rows_equal(spark.read.csv(str(folder), "errors int"), [(123,), (errors,)])


def test_pushes_in_overlapping_batches_are_applied_exactly_once(
    spark, awkward_dir, folder
):
    pushes_df = read_table(spark, awkward_dir, "gradient_pushes")
    model_df = read_table(spark, awkward_dir, "model_weights")
    initial_weights_df = serving.LiveModel(folder, model_df).weights()
    initial_rows = initial_weights_df.collect()
    for batch_df in (pushes_df.where("push_id % 3 = 0"), pushes_df, pushes_df):
        weights_df = serving.LiveModel(folder, model_df).apply(batch_df)
    expected_df = updates.apply_gradient_pushes(spark, awkward_dir)
    assert_rows_equal(
        weights_df.drop("change_kind"), expected_df.drop("change_kind").collect()
    )
    assert_rows_equal(initial_weights_df, initial_rows)
    processed_ids_df = spark.read.parquet(
        f"{folder}/*/pushes", f"{folder}/*/quarantine"
    ).select("push_id")
    assert_rows_equal(
        processed_ids_df, pushes_df.select("push_id").distinct().collect()
    )


def test_refresh_preserves_previous_version_and_unaffected_weights(
    spark, awkward_dir, folder
):
    store = VersionStore(folder, "version")
    old_weights = dict(store.publish(0, read_model(spark, awkward_dir)).collect())
    new_weights = dict(
        store.read(
            refresh_model(store, read_table(spark, awkward_dir, "example_feed"))
        ).collect()
    )
    feed_features = {
        index for row in brute.messages(awkward_dir) for index in row["feat_index"]
    }
    assert dict(store.read(0).collect()) == old_weights
    assert {
        feature
        for feature in new_weights
        if new_weights[feature] != old_weights.get(feature)
    } == feed_features


def test_upserts_are_idempotent_across_replays_and_compaction(spark, folder):
    schema = "key int, total bigint, latest int"
    table = UpsertTable(
        folder, schema, {"total": "sum", "latest": "max"}, compact_every=2
    )
    for batch_id in (0, 1, 1, 2, 4, 5, 5):
        table.upsert(
            batch_id,
            create_local_dataframe(
                spark, [(0, 1, batch_id), (batch_id % 2 + 1, 10, batch_id)], schema
            ),
        )
    assert_rows_equal(table.read(), [(0, 5, 5), (1, 30, 4), (2, 20, 5)])
