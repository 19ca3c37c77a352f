"""Command-line interface: ``python -m gradloom <job> ...`` or ``spark-submit gradloom/__main__.py <job> ...``."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gradloom.functions.validity import NUM_FEATURES
from gradloom.layout import DEFAULT_HOLDOUT_SHARDS, DEFAULT_WORKER_SHARDS, ShardLayout
from gradloom.operators import cells, random_matrix, tile_products, tiles
from gradloom.operators.examples import filter_valid_examples
from gradloom.operators.models import to_dense_vector, filter_finite_weights
from gradloom.operators.pagerank import converged_pagerank
from gradloom.operators.scoring import predict
from gradloom.operators.snapshots import Snapshots
from gradloom.plans import (
    epoch_training,
    full_batch,
    graphs,
    ingest,
    local_sgd,
    matrices,
    serving,
    sgd_jobs,
)
from gradloom.plans.daily_predictions import predict_feed
from gradloom.sources.csv_log import CsvLog
from gradloom.sources.files import SharedPath
from gradloom.sources.frames import scan_frames
from gradloom.sources.record_files import RECORDS_PER_FILE, read_record_folder
from gradloom.sources.tables import (
    SCHEMAS,
    stream_parquet_folder,
    write_table,
    write_tiles,
)
from gradloom.sources.versions import VersionStore
from gradloom.streaming.graph import FactCounter
from gradloom.streaming.ingest import RecordIngester
from gradloom.streaming.job import StreamJob
from gradloom.streaming.matrix import RunningTrace
from gradloom.streaming.monitoring import (
    HourlyErrorMonitor,
    SnapshotEvaluator,
    stream_snapshots,
)
from gradloom.streaming.pushes import PushApplier
from gradloom.streaming.training import DailyTrainer, OnlineTrainer

Args = argparse.Namespace
Job = Callable[[SparkSession, Args], DataFrame | None]

_POSITIONALS = {
    "name": "a function in gradloom.queries, such as graphs.vertex_degrees",
    "tables": "folder of the standard tables",
    "records": "folder of record files",
    "examples": "Parquet table of decoded examples, such as the one that ingest writes",
    "feed": "Parquet table of newly arrived examples",
    "model": "Parquet table of features and weights",
    "snapshots": "snapshot store with one folder per step",
    "pushes": "Parquet table of gradient pushes",
    "tiles": "Parquet table of matrix tiles",
    "cells": "Parquet table of matrix cells",
    "vertices": "Parquet table of users",
    "edges": "Parquet table of relationships",
    "inbox": "folder in which new Parquet files arrive",
    "output": "folder for the results",
}
_OPTIONS = {
    "workers": {
        "default": DEFAULT_WORKER_SHARDS,
        "help": "shards per worker (default: %(default)s)",
    },
    "holdout": {
        "default": DEFAULT_HOLDOUT_SHARDS,
        "help": "hold-out shards (default: %(default)s)",
    },
    "num-features": {
        "type": int,
        "default": NUM_FEATURES,
        "help": "length of the model (default: %(default)s)",
    },
    "new-length": {
        "type": int,
        "required": True,
        "help": "length of the extended model",
    },
    "mode": {"choices": sorted(sgd_jobs.MODES), "required": True},
    "rate": {"type": float, "help": "learning rate"},
    "steps": {
        "type": int,
        "help": "updates per worker (default: enough to draw every example)",
    },
    "test-every": {"type": int, "help": "counter values between tests"},
    "test-size": {"type": int, "help": "examples per test"},
    "batch-size": {"type": int, "help": "examples per worker and update"},
    "lanes": {
        "type": int,
        "help": "copies of the weights that each asynchronous worker trains at once (default: 1)",
    },
    "run-length": {
        "type": int,
        "help": "examples that such a copy takes between two merges (default: 4000)",
    },
    "epochs": {
        "type": int,
        "help": "passes over the files, each in a new order (default: 3)",
    },
    "steps-per-epoch": {
        "type": int,
        "help": "synchronous steps in an epoch (default: 5)",
    },
    "keep-models": {
        "type": int,
        "help": "how many of the per-batch models that this run writes stay (default: 10)",
    },
    "reshuffle-files": {
        "action": "store_true",
        "help": "visit the files in a new random order in every epoch",
    },
    "pooled": {
        "action": "store_true",
        "help": "score each batch as one example under its first label",
    },
    "stop-after": {
        "type": int,
        "help": "stop at this counter value; rerun without it to resume",
    },
    "passes": {"type": int, "help": "passes over the training set"},
    "seed": {"type": int, "default": 0},
    "records-per-file": {"type": int, "default": RECORDS_PER_FILE},
    "side": {
        "type": int,
        "default": 100_000,
        "help": "rows and columns (default: %(default)s)",
    },
    "splits": {
        "type": int,
        "default": 10,
        "help": "blocks along each side (default: %(default)s)",
    },
    "tile-size": {
        "type": int,
        "default": tiles.TILE_SIZE,
        "help": "side of a full tile (default: %(default)s)",
    },
    "panel-side": {
        "type": int,
        "default": tile_products.PANEL_SIDE,
        "help": "side of the squares a task has room for",
    },
    "new-size": {"type": int, "required": True, "help": "side of the new tiles"},
    "iterations": {"type": int, "default": 10},
    "tolerance": {
        "type": float,
        "help": "iterate to this relative error instead, and normalise the scores",
    },
    "close": {
        "action": "store_true",
        "help": "after catching up, declare the last day over and train on it",
    },
    "every": {
        "help": "keep running and poll this often, such as '1 minute' (default: catch up and stop)"
    },
}
_JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def _job(name: str, arguments: str) -> Callable[[Job], Job]:
    """Register a job under ``name`` with the keys of its positional arguments and options."""

    def register(job: Job) -> Job:
        _JOBS[name] = job, arguments.split()
        return job

    return register


@_job("query", "name tables output")
def _query(spark: SparkSession, args: Args) -> None:
    """Run a predefined query on the standard tables and write the result."""
    query = pkgutil.resolve_name(f"gradloom.queries.{args.name}")
    write_table(query(spark, args.tables), args.output)


@_job("scan", "records")
def _scan(spark: SparkSession, args: Args) -> DataFrame:
    """Verify record file checksums and count frames by shard and status."""
    frames = scan_frames(read_record_folder(spark, args.records))
    return frames.groupBy("shard", "status").count().orderBy("shard", "status")


@_job("ingest", "records output num-features")
def _ingest(spark: SparkSession, args: Args) -> DataFrame:
    """Ingest record files into a validated table partitioned by shard, and count the quarantined records."""
    result = ingest.ingest_record_files(
        read_record_folder(spark, args.records), args.output, args.num_features
    )
    return result.quarantine.groupBy("failed_at", "reason").count()


@_job("export", "examples output records-per-file num-features")
def _export(spark: SparkSession, args: Args) -> None:
    """Write the valid examples of a table as record files."""
    ingest.export_record_files(
        _examples(spark, args), args.output, args.records_per_file, args.num_features
    )


@_job("validate", "examples output num-features")
def _validate(spark: SparkSession, args: Args) -> DataFrame:
    """Validate examples, quarantine the invalid ones and count them by reason."""
    result = ingest.validate_examples(
        _examples(spark, args), args.output, args.num_features
    )
    return result.quarantine.groupBy("verdict").count()


@_job("split", "examples output workers holdout num-features")
def _split(spark: SparkSession, args: Args) -> None:
    """Write training, hold-out and unused examples to separate directories."""
    ingest.split_examples(_examples(spark, args), args.output, _parse_layout(args))


@_job(
    "train",
    "records output mode workers holdout num-features rate batch-size steps test-every test-size pooled seed stop-after"
    " lanes run-length reshuffle-files",
)
def _train(spark: SparkSession, args: Args) -> DataFrame:
    """Train from record files in one of the four SGD modes, logging hold-out errors."""
    overrides = _get_provided_options(
        args,
        "rate",
        "batch_size",
        "steps",
        "test_every",
        "pooled",
        "seed",
        "lanes",
        "run_length",
    )
    if args.mode.startswith("sync") and _get_provided_options(
        args, "lanes", "run_length"
    ):
        raise ValueError("only the asynchronous modes have lanes and runs")
    overrides |= {
        "cover_data": args.steps is None,
        "reshuffle_files": args.reshuffle_files,
    }
    trainer = replace(sgd_jobs.MODES[args.mode], **overrides)
    files = read_record_folder(spark, args.records)
    limits = _get_provided_options(args, "test_size", "stop_after")
    return sgd_jobs.train_from_records(
        files, args.output, trainer, _parse_layout(args), **limits
    )


@_job(
    "train-epochs",
    "records output workers holdout num-features rate epochs steps-per-epoch seed stop-after",
)
def _train_epochs(spark: SparkSession, args: Args) -> DataFrame:
    """Train from record files in large synchronous steps, reshuffling the file order every epoch."""
    options = _get_provided_options(
        args, "rate", "epochs", "steps_per_epoch", "seed", "stop_after"
    )
    files = read_record_folder(spark, args.records)
    report = epoch_training.train_epochs(
        files, args.output, _parse_layout(args), **options
    )
    return report.select("epoch", "step", "test_errors").distinct().orderBy("step")


@_job("train-pass", "examples output workers holdout num-features steps stop-after")
def _train_pass(spark: SparkSession, args: Args) -> DataFrame:
    """Run one resumable training pass over a table of examples in large synchronous steps."""
    examples = _examples(spark, args)
    limits = _get_provided_options(args, "steps", "stop_after")
    return sgd_jobs.train_restartably(
        examples, args.output, layout=_parse_layout(args), **limits
    )


@_job("fit", "examples output workers holdout num-features passes rate seed")
def _fit(spark: SparkSession, args: Args) -> None:
    """Fit a model on all training shards using local SGD."""
    examples = _examples(spark, args)
    options = _get_provided_options(args, "passes", "rate", "seed")
    local_sgd.fit_classifier(
        examples, args.output, layout=_parse_layout(args), **options
    )


@_job("refresh", "model feed output passes rate seed num-features")
def _refresh(spark: SparkSession, args: Args) -> None:
    """Warm-start a new model version from the latest one in the output directory, initially the given model."""
    store = VersionStore(SharedPath(spark, args.output), key="version")
    store.publish(0, filter_finite_weights(spark.read.parquet(args.model)))
    options = _get_provided_options(args, "passes", "rate", "seed", "num_features")
    local_sgd.refresh_model(
        store, _read_table(spark, "example_feed", args.feed), **options
    )


@_job("extend", "examples model output workers holdout num-features new-length steps")
def _extend(spark: SparkSession, args: Args) -> DataFrame:
    """Extend a model to a larger feature space, continue training with the newly valid examples, and count them."""
    inputs = (_examples(spark, args), spark.read.parquet(args.model))
    options = _get_provided_options(args, "new_length", "steps")
    return (
        full_batch.extend_model(
            *inputs, args.output, layout=_parse_layout(args), **options
        )
        .groupBy("status")
        .count()
    )


@_job("export-dense", "model output num-features")
def _export_dense(spark: SparkSession, args: Args) -> None:
    """Write a model as a dense weight vector, including zeros."""
    write_table(
        to_dense_vector(spark.read.parquet(args.model), args.num_features), args.output
    )


@_job("score", "examples model output num-features")
def _score(spark: SparkSession, args: Args) -> None:
    """Write the margin and prediction of every valid example."""
    examples = filter_valid_examples(_examples(spark, args), args.num_features)
    write_table(
        predict(examples, filter_finite_weights(spark.read.parquet(args.model))),
        args.output,
    )


@_job("predict-feed", "feed model output num-features")
def _predict_feed(spark: SparkSession, args: Args) -> DataFrame:
    """Score each day of the feed using that day's slice of the model, and count the predictions."""
    feed = _read_table(spark, "example_feed", args.feed)
    model = spark.read.parquet(args.model)
    return (
        predict_feed(feed, model, args.output, args.num_features)
        .groupBy("day", "slice_size")
        .count()
        .orderBy("day")
    )


@_job("test", "records model output workers holdout num-features")
def _test(spark: SparkSession, args: Args) -> DataFrame:
    """Evaluate a model on the hold-out record files and append the result to the log in the output directory."""
    files = read_record_folder(spark, args.records)
    log = CsvLog(SharedPath(spark, args.output))
    return serving.evaluate_on_records(
        files, spark.read.parquet(args.model), log, _parse_layout(args)
    )


@_job("apply-pushes", "model pushes output num-features")
def _apply_pushes(spark: SparkSession, args: Args) -> DataFrame:
    """Apply new gradient pushes to the live model in the output directory, initialized from the given model."""
    live_model = serving.LiveModel(
        SharedPath(spark, args.output), spark.read.parquet(args.model)
    )
    return (
        live_model.apply(
            _read_table(spark, "gradient_pushes", args.pushes), args.num_features
        )
        .groupBy("change_kind")
        .count()
    )


@_job("error-curve", "examples snapshots output workers holdout num-features")
def _error_curve(spark: SparkSession, args: Args) -> DataFrame:
    """Evaluate every snapshot on the hold-out set and append the results to the log in the output directory."""
    snapshots = Snapshots(spark.read.parquet(args.snapshots))
    log = CsvLog(SharedPath(spark, args.output))
    return serving.log_error_curve(_read_holdout(spark, args), snapshots, log)


@_job("promote", "examples snapshots output workers holdout num-features")
def _promote(spark: SparkSession, args: Args) -> DataFrame:
    """Publish the snapshot with the fewest hold-out errors."""
    snapshots = Snapshots(spark.read.parquet(args.snapshots))
    published = serving.promote_best_snapshot(
        _read_holdout(spark, args), snapshots, args.output
    )
    return published.groupBy("step", "errors").count()


@_job("random-trace", "side splits seed")
def _random_trace(spark: SparkSession, args: Args) -> DataFrame:
    """Compute the trace of a random matrix's square, block by block."""
    return random_matrix.block_traces(spark, args.side, args.splits, args.seed).orderBy(
        "bi", "bj"
    )


@_job("random-tiles", "output side tile-size seed")
def _random_tiles(spark: SparkSession, args: Args) -> None:
    """Generate a random matrix and write it as tiles."""
    write_tiles(
        random_matrix.random_tiles(spark, args.side, args.tile_size, args.seed),
        args.output,
        args.tile_size,
    )


@_job("tile-trace", "tiles output tile-size")
def _tile_trace(spark: SparkSession, args: Args) -> DataFrame:
    """Validate a tiled matrix and compute the trace of its square."""
    return matrices.write_validated_trace(
        spark.read.parquet(args.tiles), args.output, args.tile_size
    )


@_job("retile", "tiles output tile-size new-size")
def _retile(spark: SparkSession, args: Args) -> None:
    """Rewrite a tiled matrix with a different tile size."""
    retiled = tiles.retile(
        spark.read.parquet(args.tiles), args.new_size, args.tile_size
    )
    write_tiles(retiled, args.output, args.new_size)


@_job("square-tiles", "tiles output tile-size panel-side")
def _square_tiles(spark: SparkSession, args: Args) -> None:
    """Multiply a tiled matrix by itself."""
    product = tile_products.square(
        spark.read.parquet(args.tiles), args.tile_size, args.panel_side
    )
    write_tiles(product, args.output, args.tile_size)


@_job("square-cells", "cells output")
def _square_cells(spark: SparkSession, args: Args) -> None:
    """Multiply a sparse matrix by itself."""
    write_table(cells.square(spark.read.parquet(args.cells)), args.output)


@_job("graph-facts", "vertices edges output")
def _graph_facts(spark: SparkSession, args: Args) -> None:
    """Write every relationship as a sentence."""
    graphs.write_facts(*_read_graph(spark, args), args.output)


@_job("build-graph", "vertices edges output")
def _build_graph(spark: SparkSession, args: Args) -> None:
    """Write a graph in which every edge endpoint matches exactly one vertex."""
    graphs.build_graph(*_read_graph(spark, args), args.output)


@_job("components", "vertices edges output")
def _components(spark: SparkSession, args: Args) -> None:
    """Write the connected components for each relationship type."""
    graphs.write_connected_components(*_read_graph(spark, args), args.output)


@_job("pagerank", "vertices edges output iterations tolerance")
def _pagerank(spark: SparkSession, args: Args) -> None:
    """Rank the users by PageRank."""
    if args.tolerance is None:
        graphs.rank_users(*_read_graph(spark, args), args.output, args.iterations)
    else:
        write_table(
            converged_pagerank(*_read_graph(spark, args), args.tolerance), args.output
        )


@_job("stream-ingest", "records output every num-features")
def _stream_ingest(spark: SparkSession, args: Args) -> DataFrame:
    """Incrementally append the examples from new record files to a table."""
    job = RecordIngester(spark, args.output, args.num_features)
    job.watch(args.records, args.every)
    return job.shard_totals().orderBy("shard")


@_job(
    "stream-train",
    "inbox examples output workers holdout num-features rate test-every seed keep-models every",
)
def _stream_train(spark: SparkSession, args: Args) -> None:
    """Train online on the streaming feed, evaluating on the hold-out set."""
    options = _get_provided_options(
        args, "rate", "test_every", "seed", "num_features", "keep_models"
    )
    _run_streaming_job(
        OnlineTrainer(spark, args.output, _read_holdout(spark, args), **options),
        "example_feed",
        args,
    )


@_job("stream-train-daily", "inbox output close every num-features")
def _stream_train_daily(spark: SparkSession, args: Args) -> None:
    """Run one training step per completed day of the feed."""
    job = DailyTrainer(spark, args.output, args.num_features)
    _run_streaming_job(job, "example_feed", args)
    if args.close:
        job.close()


@_job("stream-hourly-errors", "inbox model output every num-features")
def _stream_hourly_errors(spark: SparkSession, args: Args) -> None:
    """Track a model's hourly error rate on the feed."""
    _run_streaming_job(
        HourlyErrorMonitor(
            spark, args.output, spark.read.parquet(args.model), args.num_features
        ),
        "example_feed",
        args,
    )


@_job("stream-pushes", "inbox output every num-features")
def _stream_pushes(spark: SparkSession, args: Args) -> None:
    """Apply each incoming gradient push to the shared model exactly once."""
    _run_streaming_job(
        PushApplier(spark, args.output, args.num_features), "gradient_pushes", args
    )


@_job("stream-test", "snapshots examples output workers holdout num-features every")
def _stream_test(spark: SparkSession, args: Args) -> DataFrame:
    """Evaluate each snapshot as a trainer publishes it."""
    job = SnapshotEvaluator(
        spark, args.output, _read_holdout(spark, args), args.snapshots
    )
    job.run(stream_snapshots(spark, args.snapshots), args.every)
    return job.results()


@_job("stream-trace", "inbox output tile-size every")
def _stream_trace(spark: SparkSession, args: Args) -> DataFrame:
    """Incrementally update the trace of a matrix's square as its tiles arrive."""
    job = RunningTrace(spark, args.output, args.tile_size)
    _run_streaming_job(job, "matrix_tiles", args)
    return job.totals()


@_job("stream-facts", "inbox vertices output every")
def _stream_facts(spark: SparkSession, args: Args) -> None:
    """Count the fact sentences generated from incoming relationships."""
    _run_streaming_job(
        FactCounter(
            spark, args.output, _read_table(spark, "graph_vertices", args.vertices)
        ),
        "graph_edges",
        args,
    )


def _read_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a table with its declared schema. Raise on missing columns, which Spark would otherwise read as nulls."""
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    if missing := set(df.columns) - set(spark.read.parquet(path).columns):
        raise ValueError(
            f"{path} is no table of {table}: it lacks {', '.join(sorted(missing))}"
        )
    return df


def _examples(spark: SparkSession, args: Args) -> DataFrame:
    """Read an examples table. If it is the output of ``ingest``, assign example ids to its records."""
    columns = spark.read.parquet(args.examples).columns
    if "example_id" not in columns and "record_no" in columns:
        return ingest.with_example_ids(
            spark.read.schema(ingest.RECORD_SCHEMA).parquet(args.examples)
        )
    return _read_table(spark, "examples", args.examples)


def _parse_layout(args: Args) -> ShardLayout:
    return ShardLayout.parse(args.workers, args.holdout, args.num_features)


def _read_holdout(spark: SparkSession, args: Args) -> DataFrame:
    return _parse_layout(args).holdout(
        filter_valid_examples(_examples(spark, args), args.num_features)
    )


def _read_graph(spark: SparkSession, args: Args) -> tuple[DataFrame, DataFrame]:
    return _read_table(spark, "graph_vertices", args.vertices), _read_table(
        spark, "graph_edges", args.edges
    )


def _get_provided_options(args: Args, *names: str) -> dict:
    return {name: value for name in names if (value := getattr(args, name)) is not None}


def _run_streaming_job(job: StreamJob, table: str, args: Args) -> None:
    job.run(
        stream_parquet_folder(SharedPath(job.spark, args.inbox), SCHEMAS[table]),
        args.every,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print its report, if any."""
    parser = argparse.ArgumentParser(prog="gradloom")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, (job, arguments) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for argument in arguments:
            if argument in _POSITIONALS:
                subparser.add_argument(argument, help=_POSITIONALS[argument])
            else:
                subparser.add_argument(f"--{argument}", **_OPTIONS[argument])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gradloom").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"gradloom {args.job}").getOrCreate()
    report = _JOBS[args.job][0](spark, args)
    if report is not None:
        report.show(1000, truncate=False)
