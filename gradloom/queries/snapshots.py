"""Queries that create, evaluate, compare and promote model snapshots."""

from pyspark.sql import DataFrame, SparkSession

from gradloom.operators.draws import TEST_WINDOW
from gradloom.operators.evaluation import compute_auc_and_loss, summarize_predictions
from gradloom.operators.ordering import number_rows
from gradloom.operators.pushes import CHECKPOINT_INTERVAL
from gradloom.operators.sketches import sample_exact_size
from gradloom.operators.snapshots import Snapshots
from gradloom.plans import serving
from gradloom.queries.inputs import SEED, read_holdout, read_model
from gradloom.sources.csv_log import CsvLog
from gradloom.sources.files import SharedPath
from gradloom.sources.scratch import new_scratch_path
from gradloom.sources.tables import read_table
from gradloom.sources.versions import VersionStore


def freeze_model_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the live model, then apply gradient pushes and join the snapshot and live weights."""
    output_dir = SharedPath(spark, new_scratch_path(spark, "frozen"))
    store = VersionStore(output_dir / "snapshots")
    store.publish_many(read_table(spark, data_dir, "model_snapshots"))
    live_model = serving.LiveModel(output_dir / "live", read_model(spark, data_dir))
    step = (store.latest() or 0) + CHECKPOINT_INTERVAL
    snapshot = live_model.freeze(store, step).selectExpr(
        "feature", f"{step}L AS step", "weight AS frozen_weight"
    )
    updated_model = live_model.apply(read_table(spark, data_dir, "gradient_pushes"))
    return snapshot.join(
        updated_model.selectExpr("feature", "weight AS live_weight"), "feature"
    )


def snapshot_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each snapshot on the full holdout set and append the results to an error log."""
    error_log = CsvLog(SharedPath(spark, new_scratch_path(spark, "errors")))
    return serving.log_error_curve(
        read_holdout(spark, data_dir), _read_snapshots(spark, data_dir), error_log
    )


def windowed_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each snapshot on the next window of 10,000 holdout examples."""
    return _read_snapshots(spark, data_dir).windowed_errors(
        number_rows(read_holdout(spark, data_dir), ["example_id"])
    )


def promote_best_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the snapshot with the fewest holdout errors and read it back."""
    holdout = read_holdout(spark, data_dir)
    snapshots = _read_snapshots(spark, data_dir)
    return serving.promote_best_snapshot(
        holdout, snapshots, new_scratch_path(spark, "published")
    )


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weight and holdout prediction drift between consecutive snapshots to assess convergence."""
    return _read_snapshots(spark, data_dir).drift(read_holdout(spark, data_dir))


def snapshot_auc_and_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot's AUC and log loss on the holdout set."""
    return compute_auc_and_loss(
        _read_snapshots(spark, data_dir).margins(read_holdout(spark, data_dir)), "step"
    )


def sampled_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot's error rate on the same random sample of 10,000 holdout examples."""
    holdout = read_holdout(spark, data_dir)
    n_holdout = holdout.count()
    scored = _read_snapshots(spark, data_dir).margins(
        sample_exact_size(holdout, n_holdout, TEST_WINDOW, SEED)
    )
    return summarize_predictions(scored, "step").selectExpr(
        "step", f"{n_holdout}L AS population", "n", "error_rate"
    )


def _read_snapshots(spark: SparkSession, data_dir: str) -> Snapshots:
    return Snapshots(read_table(spark, data_dir, "model_snapshots"))
