"""Streaming jobs produce the same tables regardless of batch boundaries, late duplicates and failures."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, pmod, xxhash64

from gradloom.queries import streams, streams_sql
from gradloom.queries.inputs import read_holdout, read_model
from gradloom.sources import tables
from gradloom.sources.files import SharedPath
from gradloom.sources.record_files import stream_record_folder
from gradloom.sources.tables import read_table, stream_table, stream_parquet_folder
from gradloom.streaming.graph import FactCounter
from gradloom.streaming.ingest import RecordIngester
from gradloom.streaming.job import count_replay_batches, assign_replay_batches_by_time
from gradloom.streaming.matrix import RunningTrace
from gradloom.streaming.monitoring import HourlyErrorMonitor, SnapshotEvaluator
from gradloom.streaming.pushes import PushApplier
from gradloom.streaming.repeats import deduplicate_within_batches
from gradloom.streaming.training import DailyTrainer, OnlineTrainer
from tests import brute_force as brute
from tests import records
from tests.compare import assert_rows_equal, assert_tables_equal, run_sql


@pytest.fixture
def run_with_failures(spark, tmp_path):
    """Stream the input parts one at a time, failing each batch once before commit so that Spark replays it."""

    def run(create_job, parts):
        input_dir = SharedPath(spark, tmp_path / "inbox")
        output_dir = str(tmp_path / "job")
        for part in parts:
            part.write.mode("append").parquet(str(input_dir))
            failing_job = create_job(output_dir)

            def process_then_fail(batch, batch_id, process=failing_job.process):
                process(batch, batch_id)
                raise ConnectionError("made-up failure before the batch is committed")

            failing_job.process = process_then_fail
            try:
                failing_job.run(stream_parquet_folder(input_dir, part.schema))
            except StreamingQueryException as error:
                assert "made-up failure" in str(error)
            create_job(output_dir).run(stream_parquet_folder(input_dir, part.schema))
        return create_job(output_dir)

    return run


def hash_bucket(n_buckets, *key_cols):
    return pmod(xxhash64(*key_cols), lit(n_buckets))


def split_with_late_duplicates(df, *key_cols):
    return [df.where(hash_bucket(2, *key_cols) == 0), df]


def expected_daily_weights(data_dir):
    by_day = defaultdict(list)
    for row in brute.messages(data_dir):
        by_day[row["received_at"].date()].append(row)
    last_day = {
        index: day
        for day in sorted(by_day)
        for row in by_day[day]
        for index in row["feat_index"]
    }
    weights = brute.train(by_day[day] for day in sorted(by_day))
    return [(feature, weight, last_day[feature]) for feature, weight in weights.items()]


def shard_totals(data_dir):
    file_counts = Counter(
        file["shard"] for file in brute.table(data_dir, "record_files")
    )
    totals = Counter()
    for row in records.read_decoded_frames(data_dir):
        status = (
            "damaged"
            if row["frame"] != "ok"
            else "valid" if brute.is_valid(row) else "rejected"
        )
        totals[row["shard"], status] += 1
        totals[row["shard"], "entries"] += (
            len(row["feat_index"]) if status == "valid" else 0
        )
    metrics = ("damaged", "valid", "rejected", "entries")
    return [
        (shard, n_files, *(totals[shard, metric] for metric in metrics))
        for shard, n_files in file_counts.items()
    ]


def test_daily_training(spark, data_dir):
    assert_rows_equal(
        streams.stream_train_daily(spark, data_dir), expected_daily_weights(data_dir)
    )


def test_streaming_ingestion(spark, data_dir):
    assert_rows_equal(
        streams.stream_ingest_record_files(spark, data_dir), shard_totals(data_dir)
    )


def test_online_training_counts_each_valid_message_once(spark, data_dir):
    n_messages = len(brute.messages(data_dir))
    expected = (
        (row["example_id"], row["label"], n_messages)
        for row in brute.holdout(brute.examples(data_dir))
    )
    assert_rows_equal(
        streams.stream_train_online(spark, data_dir).select(
            "example_id", "label", "iteration"
        ),
        expected,
    )


def test_online_training_is_accurate(spark, large_dir):
    rows = streams.stream_train_online(spark, large_dir).collect()
    assert brute.mean(
        row.prediction != row.label for row in rows
    ) <= 0.8 * brute.minority_class_fraction(rows)


def test_online_training_and_logging_are_idempotent_on_replay(
    spark, awkward_dir, tmp_path, run_with_failures
):
    feed = read_table(spark, awkward_dir, "example_feed")

    def create_job(output_dir):
        return OnlineTrainer(
            spark, output_dir, read_holdout(spark, awkward_dir), test_every=150
        )

    job = run_with_failures(create_job, split_with_late_duplicates(feed, "message_id"))
    baseline_job = create_job(str(tmp_path / "undisturbed"))
    baseline_job.backfill(feed, hash_bucket(2, "message_id"))
    assert_rows_equal(job.model(), baseline_job.model().collect())
    errors = brute.errors(
        dict(job.snapshots.read(200).collect()),
        brute.holdout(brute.examples(awkward_dir)),
    )
    assert (job.iteration(), job.log.lines()) == (200, [(200, errors)])
    assert (
        job.quarantine.read_many().count()
        == feed.select("message_id").distinct().count() - 200
    )


def test_daily_training_is_idempotent_on_replay(spark, awkward_dir, run_with_failures):
    feed = read_table(spark, awkward_dir, "example_feed")
    early_messages = feed.where(
        assign_replay_batches_by_time(2, feed, "received_at") == 0
    )
    job = run_with_failures(
        lambda output: DailyTrainer(spark, output), [early_messages, feed]
    )
    job.close()
    job.close()
    assert_rows_equal(job.model(), expected_daily_weights(awkward_dir))
    assert len(job.snapshots.versions()) == 3


def test_late_messages_trigger_retraining_of_affected_days(
    spark, awkward_dir, tmp_path
):
    feed = read_table(spark, awkward_dir, "example_feed")
    job = DailyTrainer(spark, str(tmp_path))
    job.backfill(feed, hash_bucket(2, "message_id"))
    job.close()
    assert_rows_equal(job.model(), expected_daily_weights(awkward_dir))


def test_daily_training_handles_unordered_files_across_batches(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_BATCH_BYTES_PER_PARTITION", 1)
    read_table(spark, awkward_dir, "example_feed").repartition(2).write.parquet(
        str(tmp_path / "example_feed.parquet")
    )
    job = DailyTrainer(spark, str(tmp_path / "job"))
    job.run(stream_table(spark, str(tmp_path), "example_feed"))
    job.close()
    assert len(list(tmp_path.glob("job/receipts/batch-*"))) == 2
    assert_rows_equal(job.model(), expected_daily_weights(awkward_dir))


def test_batch_count_scales_with_feed_size_and_old_models_are_pruned(
    spark, awkward_dir, tmp_path, monkeypatch
):
    feed = read_table(spark, awkward_dir, "example_feed")
    feed_path = SharedPath(spark, awkward_dir) / "example_feed.parquet"
    monkeypatch.setattr(
        "gradloom.streaming.job.batch_bytes", lambda _: feed_path.n_bytes() // 3 + 1
    )
    job = OnlineTrainer(
        spark, str(tmp_path), read_holdout(spark, awkward_dir), keep_models=2
    )
    job.backfill(feed, hash_bucket(count_replay_batches(feed_path), "message_id"))
    assert (job.models.versions(), job.iteration()) == ([1, 2], 200)
    with pytest.raises(ValueError, match="other input or settings"):
        OnlineTrainer(spark, str(tmp_path), job.holdout, rate=0.1)


def test_hourly_error_counts_are_idempotent_on_replay(
    spark, awkward_dir, run_with_failures
):
    parts = split_with_late_duplicates(
        read_table(spark, awkward_dir, "example_feed"), "message_id"
    )
    job = run_with_failures(
        lambda output: HourlyErrorMonitor(
            spark, output, read_model(spark, awkward_dir)
        ),
        parts,
    )
    assert_tables_equal(
        job.hours().toArrow(), run_sql(streams_sql.STREAM_HOURLY_ERRORS, awkward_dir)
    )


def test_replayed_pushes_are_applied_once(spark, awkward_dir, run_with_failures):
    pushes = read_table(spark, awkward_dir, "gradient_pushes")
    parts = [*split_with_late_duplicates(pushes, "push_id"), pushes]
    job = run_with_failures(lambda output: PushApplier(spark, output), parts)
    assert_tables_equal(
        job.model().toArrow(), run_sql(streams_sql.STREAM_APPLY_PUSHES, awkward_dir)
    )
    rejected_ids = [row.push_id for row in job.quarantine.read_many().collect()]
    assert rejected_ids and len(rejected_ids) == len(set(rejected_ids))


def test_replayed_tile_pairs_are_added_once(spark, awkward_dir, run_with_failures):
    tiles = read_table(spark, awkward_dir, "matrix_tiles")
    parts = [tiles.where("bi >= bj"), tiles.where("bi < bj"), tiles]
    job = run_with_failures(lambda output: RunningTrace(spark, output), parts)
    assert_tables_equal(
        job.totals().toArrow(), run_sql(streams_sql.STREAM_MATRIX_TRACE, awkward_dir)
    )
    assert job.history.read(0).drop("trace").collect() == [(3, 5)]


def test_replayed_snapshots_are_logged_once(
    spark, awkward_dir, tmp_path, run_with_failures
):
    snapshots = read_table(spark, awkward_dir, "model_snapshots")
    parts = [snapshots.where("step > 10"), snapshots.where("step <= 10")]
    holdout = read_holdout(spark, awkward_dir)
    job = run_with_failures(
        lambda output: SnapshotEvaluator(
            spark, output, holdout, str(tmp_path / "inbox")
        ),
        parts,
    )
    assert_tables_equal(
        job.results().toArrow(),
        run_sql(streams_sql.STREAM_SNAPSHOT_ERRORS, awkward_dir),
    )


def test_snapshot_split_across_batches_is_evaluated_in_full(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_BATCH_BYTES_PER_PARTITION", 1)
    snapshots_path = str(tmp_path / "model_snapshots.parquet")
    read_table(spark, awkward_dir, "model_snapshots").repartition(2).write.parquet(
        snapshots_path
    )
    job = SnapshotEvaluator(
        spark, str(tmp_path / "job"), read_holdout(spark, awkward_dir), snapshots_path
    )
    job.run(stream_table(spark, str(tmp_path), "model_snapshots"))
    assert_tables_equal(
        job.results().toArrow(),
        run_sql(streams_sql.STREAM_SNAPSHOT_ERRORS, awkward_dir),
    )


def test_replayed_edges_are_counted_once(spark, awkward_dir, run_with_failures):
    vertices, edges = (
        read_table(spark, awkward_dir, name)
        for name in ("graph_vertices", "graph_edges")
    )
    parts = [edges.distinct(), edges.exceptAll(edges.distinct())]
    job = run_with_failures(lambda output: FactCounter(spark, output, vertices), parts)
    assert_tables_equal(
        job.facts().toArrow(), run_sql(streams_sql.STREAM_GRAPH_FACTS, awkward_dir)
    )


def test_ingestion_is_exactly_once_after_failure_between_shards(
    spark, awkward_dir, tmp_path, monkeypatch
):
    files = read_table(spark, awkward_dir, "record_files")
    job = RecordIngester(spark, str(tmp_path))

    def fail_at_shard_seven(source, target, rename_to=SharedPath.rename_to):
        if "examples/shard=7/" in str(target):
            raise ConnectionError("made-up failure after some shards are in place")
        rename_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(SharedPath, "rename_to", fail_at_shard_seven)
        job.backfill(files, lit(0))
    job.run(stream_parquet_folder(job.folder / "inbox", files.schema))
    assert_rows_equal(job.shard_totals(), shard_totals(awkward_dir))


def test_large_table_is_streamed_in_multiple_batches(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_BATCH_BYTES_PER_PARTITION", 1)
    read_table(spark, awkward_dir, "matrix_tiles").repartition(3).write.parquet(
        str(tmp_path / "matrix_tiles.parquet")
    )
    job = RunningTrace(spark, str(tmp_path / "job"))
    job.run(stream_table(spark, str(tmp_path), "matrix_tiles"))
    assert job.history.versions() == [0, 1, 2]
    assert_tables_equal(
        job.totals().toArrow(), run_sql(streams_sql.STREAM_MATRIX_TRACE, awkward_dir)
    )


def test_resume_rejects_different_job_or_settings(spark, tmp_path):
    RunningTrace(spark, str(tmp_path))
    with pytest.raises(ValueError, match="other input or settings"):
        RunningTrace(spark, str(tmp_path), tile_size=64)
    with pytest.raises(ValueError, match="other input or settings"):
        PushApplier(spark, str(tmp_path))


def test_new_file_with_old_modification_time_is_ingested(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = RecordIngester(spark, str(tmp_path / "job"))
    input_dir.mkdir()
    frame = records.frame(records.payload(label=[1], index=[3], value=[1.0]))
    (input_dir / "shard00-1.rec").write_bytes(frame)
    job.run(stream_record_folder(spark, str(input_dir), inline_bytes=len(frame)))
    (input_dir / "shard00-2.rec").write_bytes(2 * frame)
    os.utime(input_dir / "shard00-2.rec", (10**9, 10**9))
    job.run(stream_record_folder(spark, str(input_dir), inline_bytes=len(frame)))
    assert_rows_equal(job.shard_totals(), [(0, 2, 0, 3, 0, 3)])


def test_empty_files_in_watched_folder_are_counted_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = RecordIngester(spark, str(tmp_path / "job"))
    input_dir.mkdir()
    (input_dir / "shard00 1.rec").write_bytes(
        records.frame(records.payload(label=[1], index=[3], value=[1.0]))
    )
    (input_dir / "shard00 2.rec").touch()
    job.watch(str(input_dir))
    (input_dir / "shard05 1.rec").touch()
    job.watch(str(input_dir))
    assert_rows_equal(job.shard_totals(), [(0, 2, 0, 1, 0, 1), (5, 1, 0, 0, 0, 0)])


def test_hot_key_is_deduplicated_before_shuffle(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "array(key) AS content"
    )
    deduplicated = deduplicate_within_batches(df, "key")
    assert deduplicated.where("key = -1").count() == 8
    assert_rows_equal(deduplicated.distinct(), df.distinct().collect())
