"""Linear models as sparse ``(feature, weight)`` tables. A feature without a row has weight 0.

One table can hold multiple models in the columns ``weight_0``, ``weight_1`` and so on. Scoring and
training then handle all of them with a single join, and each output column takes the suffix of its
weight column.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from gradloom.execution import repartition_by_keys
from gradloom.functions.arrays import assemble_dense_array
from gradloom.functions.seeded import normal
from gradloom.functions.validity import NUM_FEATURES, is_finite
from gradloom.operators.examples import distinct_features

DENSE_ROW_LENGTH = 250


def get_weight_suffixes(model: DataFrame) -> list[str]:
    """Return the suffix of each ``weight`` column, or ``[""]`` for a single model."""
    return [
        name.removeprefix("weight")
        for name in model.columns
        if name.startswith("weight")
    ]


def zero_model(spark: SparkSession, suffixes: Sequence[str] = ("",)) -> DataFrame:
    """Create an all-zero model: an empty DataFrame with one weight column per suffix."""
    weight_exprs = (f"0D AS weight{suffix}" for suffix in suffixes)
    return spark.sql(f"SELECT 0L AS feature, {', '.join(weight_exprs)} LIMIT 0")


def random_normal_model(examples: DataFrame, seed: int) -> DataFrame:
    """Draw independent N(0, 1) weights for the features in ``examples``, determined only by seed and feature."""
    return distinct_features(examples).withColumn("weight", normal(seed, "feature"))


def filter_finite_weights(model: DataFrame) -> DataFrame:
    """Drop null, NaN and infinite weights from a stored model, so they count as 0."""
    return model.where(is_finite("weight"))


def fill_invalid_weights(model: DataFrame) -> DataFrame:
    """Cast a stored model's weights to double and replace null, NaN and infinite ones with 0, keeping all rows."""
    return model.withColumn(
        "weight", when(is_finite("weight"), expr("double(weight)")).otherwise(0.0)
    )


def pivot_snapshots(snapshots: DataFrame, steps: Sequence[int]) -> DataFrame:
    """Pivot the snapshots at ``steps`` into the columns ``weight_0``, ``weight_1``... of one table."""
    weight_aggs = (
        expr(f"max(IF(step = {step}, weight, NULL)) AS weight_{k}")
        for k, step in enumerate(steps)
    )
    snapshots_in_range = snapshots.where(f"step BETWEEN {min(steps)} AND {max(steps)}")
    return (
        filter_finite_weights(snapshots_in_range).groupBy("feature").agg(*weight_aggs)
    )


def to_dense_vector(
    model: DataFrame,
    num_features: int = NUM_FEATURES,
    row_length: int = DENSE_ROW_LENGTH,
) -> DataFrame:
    """Convert a model to a zero-filled dense vector, as rows of consecutive ``weights`` from ``first_feature``."""
    sparse_weights = (
        filter_finite_weights(model)
        .where(f"feature >= 0 AND feature < {num_features}")
        .selectExpr(
            f"feature - feature % {row_length} AS first_feature",
            f"struct(int(feature % {row_length}) AS start, array(weight) AS cells) AS piece",
        )
    )
    row_offsets = model.sparkSession.range(0, num_features, row_length).toDF(
        "first_feature"
    )
    partitioned = repartition_by_keys(
        sparse_weights.unionByName(row_offsets, allowMissingColumns=True),
        "first_feature",
    )
    length_expr = f"least({row_length}, {num_features} - first_feature)"
    return (
        partitioned.groupBy("first_feature")
        .agg(expr("sort_array(collect_list(piece)) AS pieces"))
        .select(
            "first_feature",
            assemble_dense_array(
                "pieces", length_expr, dict(model.dtypes)["weight"]
            ).alias("weights"),
        )
    )


def dense_block_sums(vector: DataFrame, block_size: int) -> DataFrame:
    """Compute counts and sums per block of a dense vector, for use as checksums when validating a copy."""
    weights = vector.selectExpr("first_feature", "posexplode(weights) AS (pos, weight)")
    return weights.groupBy(
        expr(f"int((first_feature + pos) div {block_size}) AS block_no")
    ).agg(
        expr("count(*) AS n_weights"),
        expr("count_if(weight != 0) AS n_nonzero"),
        expr("sum(double(weight)) AS weight_sum"),
        expr("sum(double(weight) * weight) AS sq_sum"),
    )
