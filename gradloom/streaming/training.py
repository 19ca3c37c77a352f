"""Train models incrementally on the streaming example feed.

The feed has at-least-once delivery and duplicates can arrive days later, so messages are
deduplicated by ID without a watermark.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gradloom.functions.validity import NUM_FEATURES, VALID, example_validation_status
from gradloom.operators.evaluation import summarize_predictions
from gradloom.operators.examples import EXAMPLE_COLUMNS, filter_valid_examples
from gradloom.operators.gradients import logistic_gradients, scale_learning_rate
from gradloom.operators.local_runs import Merge, Runs
from gradloom.operators.scoring import margins
from gradloom.plans.local_sgd import (
    FIT_BATCH_SIZE,
    FIT_RATE,
    get_count_and_normalized_rate,
)
from gradloom.sources.csv_log import CsvLog
from gradloom.sources.files import TemporaryFolder, archive_folder
from gradloom.sources.scratch import checkpoint_dataframe
from gradloom.sources.tables import SCHEMAS, read_folder
from gradloom.sources.versions import MODEL_SCHEMA, VersionStore
from gradloom.streaming.job import StreamJob, append_partitions
from gradloom.streaming.repeats import deduplicate_stream

_MESSAGE_KEY = ["message_id"]


class OnlineTrainer(StreamJob):
    """Train on each valid message exactly once and evaluate a snapshot every ``test_every`` messages.

    ``models/batch=N`` stores the weights and iteration count after each batch; a run retains the
    last ``keep_models`` versions it wrote. ``snapshots``, ``errors`` and ``quarantine`` store the
    evaluated models, their error counts and the invalid messages, respectively.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        holdout: DataFrame,
        rate: float = FIT_RATE,
        test_every: int = 2000,
        seed: int = 0,
        num_features: int = NUM_FEATURES,
        keep_models: int = 10,
    ) -> None:
        if keep_models < 2:
            raise ValueError(
                "a replayed batch needs the model before it, so keep_models must be at least 2"
            )
        super().__init__(
            spark,
            output,
            rate=rate,
            test_every=test_every,
            seed=seed,
            num_features=num_features,
        )
        self.holdout = checkpoint_dataframe(holdout)
        self.rate = rate
        self.test_every = test_every
        self.seed = seed
        self.num_features = num_features
        self.models = VersionStore(self.folder / "models", "batch", keep=keep_models)
        self.snapshots = VersionStore(self.folder / "snapshots")
        quarantine_schema = f"{SCHEMAS['example_feed']}, verdict string"
        self.quarantine = VersionStore(
            self.folder / "quarantine", "batch", quarantine_schema
        )
        self.log = CsvLog(self.folder / "errors")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(stream_df, *_MESSAGE_KEY).withColumn(
            "verdict", example_validation_status(self.num_features)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.publish(batch_id, batch_df.where(f"verdict != '{VALID}'"))
        valid_df = batch_df.where(f"verdict = '{VALID}'")
        previous_batch_id = self.models.latest(before=batch_id)
        previous_iteration = self._counter(previous_batch_id)
        n_messages, learning_rate = get_count_and_normalized_rate(valid_df, self.rate)
        iteration = previous_iteration + n_messages
        if batch_id not in self.models:
            runs = Runs.at_random(
                valid_df, n_messages, _MESSAGE_KEY, FIT_BATCH_SIZE, self.seed
            )
            initial_df = (
                None
                if previous_batch_id is None
                else self.models.read(previous_batch_id)
            )
            self.models.publish(
                batch_id,
                runs.train(initial_df, learning_rate, Merge.DAMPED),
                iteration=iteration,
            )
        if (
            iteration // self.test_every > previous_iteration // self.test_every
            and iteration not in self.log
        ):
            model_df = self.snapshots.publish(iteration, self.models.read(batch_id))
            [(errors,)] = (
                summarize_predictions(margins(self.holdout, model_df, prune=True))
                .select("errors")
                .collect()
            )
            self.log.append_once(iteration, [(iteration, errors)])

    def model(self) -> DataFrame:
        return self.models.read(self.models.latest())

    def iteration(self) -> int:
        """Return the number of messages trained on so far."""
        return self._counter(self.models.latest())

    def _counter(self, batch_id: int | None) -> int:
        return 0 if batch_id is None else self.models.note(batch_id)["iteration"]


class DailyTrainer(StreamJob):
    """Run one synchronous gradient step per ingestion date, regardless of micro-batch boundaries.

    Messages may arrive in any order and are written to ``arrivals``, partitioned by day. Once the backlog
    is processed, all days but the latest are trained; ``close`` trains that one too. Each step is written to
    ``snapshots/day=N``, where N is days since the Unix epoch. A late message for an already trained day
    archives the snapshots from that day onward, and those days are retrained.
    """

    def __init__(
        self, spark: SparkSession, output: str, num_features: int = NUM_FEATURES
    ) -> None:
        super().__init__(spark, output, num_features=num_features)
        self.num_features = num_features
        self.snapshots = VersionStore(
            self.folder / "snapshots", "day", f"{MODEL_SCHEMA}, last_day date"
        )
        self._arrivals = self.folder / "arrivals"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            filter_valid_examples(stream_df, self.num_features), *_MESSAGE_KEY
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_marker = self.folder / f"receipts/batch-{batch_id}"
        if not commit_marker.exists():
            messages_df = batch_df.selectExpr(
                *_MESSAGE_KEY, *EXAMPLE_COLUMNS, "unix_date(date(received_at)) AS day"
            )
            with TemporaryFolder(self.folder / ".incoming") as temp_dir:
                staging_dir = temp_dir / "messages"
                messages_df.write.partitionBy("day").parquet(str(staging_dir))
                for day in reversed(
                    self.snapshots.versions(
                        after=min(staging_dir.partitions("day")) - 1
                    )
                ):
                    archive_folder(self.snapshots.path(day))
                append_partitions(staging_dir, "day", self._arrivals, batch_id)
            commit_marker.write_text("")

    def caught_up(self) -> None:
        for day in self._waiting_days()[:-1]:
            self._train(day)

    def close(self) -> None:
        """Train on all pending days, treating the latest as complete."""
        for day in self._waiting_days():
            self._train(day)

    def model(self) -> DataFrame:
        """Return the latest weights, each with the day it was last updated."""
        return self.snapshots.read(self.snapshots.latest())

    def _waiting_days(self) -> list[int]:
        last_trained_day = self.snapshots.latest()
        return [
            day
            for day in self._arrivals.partitions("day")
            if last_trained_day is None or day > last_trained_day
        ]

    def _train(self, day: int) -> None:
        messages_df = read_folder(
            self._arrivals / f"day={day}", SCHEMAS["example_feed"]
        )
        model_df = self.model()
        learning_rate = scale_learning_rate(messages_df.count())
        deltas_df = logistic_gradients(
            messages_df,
            model_df.drop("last_day"),
            learning_rate,
            _MESSAGE_KEY,
            prune=True,
        )
        changes_df = deltas_df.selectExpr(
            "feature", "-delta", f"date_from_unix_date({day})"
        )
        agg_exprs = expr("sum(weight) AS weight"), expr("max(last_day) AS last_day")
        self.snapshots.publish(
            day, model_df.union(changes_df).groupBy("feature").agg(*agg_exprs)
        )
