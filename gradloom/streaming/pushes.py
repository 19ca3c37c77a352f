"""Maintain the shared model from the workers' stream of sparse gradients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gradloom.functions.validity import NUM_FEATURES, VALID, push_validation_status
from gradloom.operators.pushes import explode_push_deltas
from gradloom.sources.tables import SCHEMAS
from gradloom.sources.versions import MODEL_SCHEMA, VersionStore
from gradloom.streaming.job import StreamJob
from gradloom.streaming.repeats import deduplicate_stream
from gradloom.streaming.upserts import UpsertTable


class PushApplier(StreamJob):
    """Subtract each valid push from the weights exactly once, even if late or retried; quarantine invalid pushes."""

    def __init__(
        self, spark: SparkSession, output: str, num_features: int = NUM_FEATURES
    ) -> None:
        super().__init__(spark, output, num_features=num_features)
        self.num_features = num_features
        quarantine_schema = f"{SCHEMAS['gradient_pushes']}, verdict string"
        self.quarantine = VersionStore(
            self.folder / "quarantine", "batch", quarantine_schema
        )
        self._model = UpsertTable(
            self.folder / "model",
            f"{MODEL_SCHEMA}, n_pushes bigint, last_pushed_at timestamp_ntz",
            {"weight": "sum", "n_pushes": "sum", "last_pushed_at": "max"},
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(stream_df, "push_id").withColumn(
            "verdict", push_validation_status(self.num_features)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.publish(batch_id, batch_df.where(f"verdict != '{VALID}'"))
        valid_df = batch_df.where(f"verdict = '{VALID}'")
        # Deltas are summed per entry but pushes are counted per distinct feature, so explode them separately.
        deltas_df = explode_push_deltas(valid_df).select("feature", "delta")
        push_features_df = valid_df.selectExpr(
            "explode(array_distinct(feat_index)) AS feature", "pushed_at"
        )
        changes_df = (
            deltas_df.unionByName(push_features_df, allowMissingColumns=True)
            .groupBy("feature")
            .agg(
                expr("sum(-delta) AS weight"),
                expr("count(pushed_at) AS n_pushes"),
                expr("max(pushed_at) AS last_pushed_at"),
            )
        )
        self._model.upsert(batch_id, changes_df)

    def model(self) -> DataFrame:
        """Return the weight, push count and latest push timestamp for each feature."""
        return self._model.read()
