"""Score each day's new examples against a persisted model slice containing only that day's active weights."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from gradloom.functions.validity import NUM_FEATURES, VALID, entries_validation_status
from gradloom.operators.examples import distinct_features
from gradloom.operators.models import filter_finite_weights
from gradloom.operators.scoring import margins
from gradloom.sources.files import SharedPath, TemporaryFolder, archive_folder
from gradloom.sources.scratch import materialize_to_parquet
from gradloom.sources.tables import read_folder, create_local_dataframe, write_table

_TABLES = ("quarantine", "slices", "predictions")
_PREDICTION_SCHEMA = (
    "message_id bigint, day date, margin double, prediction int, slice_size bigint"
)


def predict_feed(
    feed: DataFrame, model: DataFrame, output: str, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Write ``slices``, ``predictions`` and ``quarantine``, each partitioned by day, and return the predictions.

    Messages are deduplicated by ID, and labels are ignored. Partitions for days in the feed are overwritten,
    with the previous output archived under a hidden name; all other partitions are left unchanged.
    """
    spark = feed.sparkSession
    folder = SharedPath(spark, output)
    derived_columns = {
        "day": expr("date(received_at)"),
        "verdict": entries_validation_status(num_features),
    }
    messages = materialize_to_parquet(
        feed.dropDuplicates(["message_id"]).withColumns(derived_columns)
    )
    days = [day for (day,) in messages.select("day").distinct().collect()]
    valid_messages = messages.where(f"verdict = '{VALID}'")

    with TemporaryFolder(folder / ".incoming") as staging:
        write_table(
            messages.where(f"verdict != '{VALID}'"), staging / "quarantine", ["day"]
        )
        active_weights = distinct_features(valid_messages, "day").join(
            filter_finite_weights(model), "feature"
        )
        slices = write_table(active_weights, staging / "slices", ["day"])
        slice_sizes = create_local_dataframe(
            spark, slices.groupBy("day").count().collect(), "day date, size bigint"
        )
        # Offset feature indices into a disjoint range per day, so one join scores every day against its own slice.
        offset = f"unix_date(day) * {num_features}L"
        shifted = valid_messages.withColumn(
            "feat_index", expr(f"transform(feat_index, feature -> feature + {offset})")
        )
        scored = margins(
            shifted,
            slices.selectExpr(f"feature + {offset} AS feature", "weight"),
            ["message_id", "day"],
        )
        predictions = scored.join(broadcast(slice_sizes), "day", "left").selectExpr(
            "message_id",
            "day",
            "margin",
            "int(signum(margin)) AS prediction",
            "coalesce(size, 0L) AS slice_size",
        )
        write_table(predictions, staging / "predictions", ["day"])

        for table in _TABLES:
            (folder / table).make_folder()
            for partition in (f"{table}/day={day}" for day in days):
                archive_folder(folder / partition)
                if (staging / partition).exists():
                    (staging / partition).rename_to(folder / partition)
    return read_folder(folder / "predictions", _PREDICTION_SCHEMA).where(
        col("day").isin(days)
    )
