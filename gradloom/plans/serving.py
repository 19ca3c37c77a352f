"""Manage the live model: apply the workers' gradient pushes, evaluate it, and promote the best snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gradloom.functions.validity import NUM_FEATURES
from gradloom.layout import DEFAULT_LAYOUT, ShardLayout
from gradloom.operators.draws import RECORD_ORDER
from gradloom.operators.evaluation import summarize_predictions
from gradloom.operators.models import filter_finite_weights, fill_invalid_weights
from gradloom.operators.pushes import (
    explode_push_deltas,
    get_rejected_pushes,
    get_valid_pushes,
)
from gradloom.operators.scoring import margins
from gradloom.operators.snapshots import Snapshots
from gradloom.plans.ingest import decode_records
from gradloom.sources.csv_log import CsvLog
from gradloom.sources.files import SharedPath
from gradloom.sources.tables import read_folder, create_local_dataframe, write_table
from gradloom.sources.versions import MODEL_SCHEMA, VersionStore


class LiveModel:
    """The shared model table that the workers' gradient pushes are applied to.

    Each ``version=N`` folder contains the ``weights``, the ``pushes`` applied in that version and a
    ``quarantine`` of invalid pushes. They are published atomically, so readers see either the old or
    the new model, and a push is recorded as applied if and only if its deltas are in the weights.
    """

    def __init__(self, folder: SharedPath, start: DataFrame) -> None:
        """Open the table, publishing ``start`` as the initial version if none exists."""
        self._store = VersionStore(folder, key="version")
        initial_weights = fill_invalid_weights(start).selectExpr(
            "feature", "weight", "'kept' AS change_kind"
        )
        self._store.publish_with(
            0, lambda staging: write_table(initial_weights, staging / "weights")
        )

    def weights(self) -> DataFrame:
        """Return the latest weights, each marked as ``inserted``, ``updated`` or ``kept`` by the last merge."""
        return read_folder(
            self._store.path(self._store.latest()) / "weights",
            f"{MODEL_SCHEMA}, change_kind string",
        )

    def apply(self, pushes: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
        """Subtract the deltas of valid pushes that have not been processed yet, and return the new weights."""
        _, *merge_versions = self._store.versions()
        if merge_versions:
            processed_paths = (
                self._store.path(version) / table
                for version in merge_versions
                for table in ("pushes", "quarantine")
            )
            processed_ids = pushes.sparkSession.read.schema("push_id bigint").parquet(
                *map(str, processed_paths)
            )
            pushes = pushes.dropDuplicates(["push_id"]).join(
                processed_ids, "push_id", "left_anti"
            )

        def write_version(staging: SharedPath) -> None:
            write_table(
                get_rejected_pushes(pushes, num_features), staging / "quarantine"
            )
            deltas = explode_push_deltas(
                write_table(get_valid_pushes(pushes, num_features), staging / "pushes")
            )
            weights_and_deltas = (
                self.weights()
                .drop("change_kind")
                .unionByName(deltas, allowMissingColumns=True)
            )
            change_kind_sql = "CASE WHEN count(weight) = 0 THEN 'inserted' WHEN count(delta) > 0 THEN 'updated' ELSE 'kept' END"
            merged_df = weights_and_deltas.groupBy("feature").agg(
                expr("coalesce(sum(weight), 0D) - coalesce(sum(delta), 0D) AS weight"),
                expr(f"{change_kind_sql} AS change_kind"),
            )
            write_table(merged_df, staging / "weights")

        self._store.publish_with(self._store.next_version(), write_version)
        return self.weights()

    def freeze(self, snapshots: VersionStore, step: int) -> DataFrame:
        """Save the weights as a snapshot unaffected by later pushes. An existing step is not overwritten."""
        return snapshots.publish(step, self.weights())


def evaluate_on_records(
    files: DataFrame,
    model: DataFrame,
    log: CsvLog,
    layout: ShardLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Evaluate a stored model on the hold-out record files, and append its error count to the log."""
    holdout = decode_records(layout.holdout(files), layout.num_features).where(
        "reason IS NULL"
    )
    summary = summarize_predictions(
        margins(holdout, filter_finite_weights(model), RECORD_ORDER, prune=True)
    )
    report = summary.select("n", "errors", "error_rate", "mean_sq_norm")
    return _log_report(report, log, "errors")


def log_error_curve(holdout: DataFrame, snapshots: Snapshots, log: CsvLog) -> DataFrame:
    """Evaluate every snapshot on the full hold-out set, and append each step and its error count to the log."""
    summary = summarize_predictions(snapshots.margins(holdout), "step")
    report = summary.select(
        "step", "n", "errors", "error_rate", "mean_label_margin", "mean_sq_norm"
    )
    return _log_report(report, log, "step", "errors")


def promote_best_snapshot(
    holdout: DataFrame, snapshots: Snapshots, output: str
) -> DataFrame:
    """Publish the snapshot with the fewest hold-out errors as the serving model, breaking ties by latest step.

    It becomes the highest ``version=N`` in ``output`` and fully replaces the previous model.
    """
    schema = f"feature bigint, weight {dict(snapshots.rows.dtypes)['weight']}, step bigint, errors bigint"
    store = VersionStore(SharedPath(holdout.sparkSession, output), "version", schema)
    error_counts = snapshots.error_counts(holdout)
    if not error_counts:
        return store.read(store.latest())
    best_step = min(error_counts, key=lambda step: (error_counts[step].errors, -step))
    best_model = filter_finite_weights(snapshots.rows.where(f"step = {best_step}"))
    return store.publish(
        store.next_version(),
        best_model.selectExpr("*", f"{error_counts[best_step].errors}L AS errors"),
    )


def _log_report(report: DataFrame, log: CsvLog, *columns: str) -> DataFrame:
    """Log and return a report with one row per evaluated model, collecting it to avoid recomputation."""
    rows = sorted(report.collect())
    log.append([row[column] for column in columns] for row in rows)
    return create_local_dataframe(report.sparkSession, rows, report.schema)
