"""Monitor model quality over streams of examples and snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from gradloom.functions.clock import hour_start
from gradloom.functions.validity import NUM_FEATURES
from gradloom.operators.examples import filter_valid_examples
from gradloom.operators.models import filter_finite_weights
from gradloom.operators.scoring import margins
from gradloom.operators.snapshots import Snapshots
from gradloom.sources.csv_log import CsvLog
from gradloom.sources.files import SharedPath
from gradloom.sources.scratch import checkpoint_dataframe
from gradloom.sources.tables import create_local_dataframe, stream_parquet_folder
from gradloom.sources.versions import MODEL_SCHEMA, VersionStore
from gradloom.streaming.job import StreamJob
from gradloom.streaming.repeats import deduplicate_stream
from gradloom.streaming.upserts import UpsertTable


class HourlyErrorMonitor(StreamJob):
    """Score each message once with a frozen model and aggregate errors by event-time hour.

    Totals are upserted into a table with no watermark, so late messages still count toward the
    correct hour. The model is copied on the first run so that restarts score with the same weights.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model: DataFrame,
        num_features: int = NUM_FEATURES,
    ) -> None:
        super().__init__(spark, output, num_features=num_features)
        self.num_features = num_features
        self.model = VersionStore(self.folder / "model").publish(
            0, filter_finite_weights(model)
        )
        self._hours = UpsertTable(
            self.folder / "hours",
            "hour_start timestamp_ntz, n bigint, errors bigint, late bigint",
            {"n": "sum", "errors": "sum", "late": "sum"},
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        time_cols = {
            "hour_start": hour_start("coalesce(logged_at, received_at)"),
            "is_late": expr("(received_at > logged_at + INTERVAL 1 HOUR) IS TRUE"),
        }
        return deduplicate_stream(
            filter_valid_examples(stream_df, self.num_features), "message_id"
        ).withColumns(time_cols)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = margins(
            batch_df, self.model, ["message_id", "hour_start", "is_late"], prune=True
        )
        hourly_df = scored_df.groupBy("hour_start").agg(
            expr("count(*) AS n"),
            expr("count_if(label * margin <= 0) AS errors"),
            expr("count_if(is_late) AS late"),
        )
        self._hours.upsert(batch_id, hourly_df)

    def hours(self) -> DataFrame:
        return self._hours.read().selectExpr(
            "hour_start", "n", "errors", "errors / n AS error_rate", "late"
        )


class SnapshotEvaluator(StreamJob):
    """Evaluate each newly published snapshot, independently of the training job, and log its error count.

    Each step's rows must appear atomically in ``store_path``, for example through a directory rename.
    A micro-batch may hold only part of a step, so it is used only to discover steps, which are then read in full.
    """

    def __init__(
        self, spark: SparkSession, output: str, holdout: DataFrame, store_path: str
    ) -> None:
        super().__init__(spark, output)
        self.store = store_path
        self.holdout = checkpoint_dataframe(holdout)
        self.log = CsvLog(self.folder / "errors")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("step")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        pending_steps = [
            step for (step,) in batch_df.distinct().collect() if step not in self.log
        ]
        snapshots = Snapshots(
            self.spark.read.parquet(self.store).where(col("step").isin(pending_steps))
        )
        for step, result in snapshots.error_counts(self.holdout).items():
            self.log.append_once(step, [(step, result.errors)])

    def results(self) -> DataFrame:
        """Return each evaluated step with the best step up to that point. Ties go to the later step."""
        n_examples = self.holdout.count()
        rows = []
        best = None
        for step, errors in sorted(self.log.lines()):
            if best is None or errors <= best[1]:
                best = step, errors
            rows.append((step, n_examples, errors, best[0]))
        return create_local_dataframe(
            self.spark, rows, "step bigint, n bigint, errors bigint, best_step bigint"
        )


def stream_snapshots(spark: SparkSession, store_path: str) -> DataFrame:
    """Stream published model snapshots from a store partitioned by step."""
    step_expr = (
        "bigint(regexp_extract(_metadata.file_path, '/step=(-?[0-9]+)/[^/]+$')) AS step"
    )
    return stream_parquet_folder(
        SharedPath(spark, store_path), MODEL_SCHEMA
    ).selectExpr(step_expr, "*")
