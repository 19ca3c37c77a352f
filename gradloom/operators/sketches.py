"""Approximations with documented error bounds, for queries whose exact result requires a large shuffle."""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx

from gradloom.functions.seeded import uniform
from gradloom.operators.scoring import EXAMPLE_KEY
from gradloom.sources.scratch import checkpoint_dataframe


def approx_feature_counts(training: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Count entries (exact) and distinct features (approximate) per shard, per worker and overall.

    One HyperLogLog sketch is built per shard and merged for the higher levels. Its standard error is about
    ``1.04 / sqrt(2 ** precision_bits)``, 0.8% by default.
    """
    shard_sketches = (
        training.selectExpr("worker", "shard", "explode_outer(feat_index) AS feature")
        .groupBy("worker", "shard")
        .agg(
            expr("count(feature) AS n_entries"),
            expr(f"hll_sketch_agg(feature, {precision_bits}) AS sketch"),
        )
        .selectExpr(
            "stack(3, 'shard', shard, 'worker', worker, 'all', 0) AS (scope, group_no)",
            "n_entries",
            "sketch",
        )
    )
    empty_total = training.sparkSession.sql("SELECT 'all', 0, 0L, binary(NULL)")
    return (
        shard_sketches.union(empty_total)
        .groupBy("scope", "group_no")
        .agg(
            expr("sum(n_entries) AS n_entries"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS n_features"),
        )
    )


def approx_hot_features(
    examples: DataFrame, min_support: float = 0.01, max_error: float = 0.001
) -> DataFrame:
    """Find features present in at least ``min_support`` of the ``n`` examples, with their estimated ``n_examples``.

    Each Arrow batch emits only the features present in more than ``max_error`` of its examples, so the
    long tail is never shuffled. Counts are therefore underestimated by at most ``max_error * n``: every
    hot feature is found, and none with support below ``min_support - max_error`` is reported.
    """

    def count_frequent_features(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, counts = pc.value_counts(batch["features"].flatten()).flatten()
            is_frequent = np.asarray(counts) > max_error * len(batch)
            yield pa.record_batch([features, counts], ["feature", "count"]).filter(
                is_frequent
            )
            yield pa.record_batch(
                [pa.nulls(1, pa.int64()), pa.array([len(batch)])], ["feature", "count"]
            )

    batch_counts = examples.selectExpr(
        "array_distinct(feat_index) AS features"
    ).mapInArrow(count_frequent_features, "feature bigint, count bigint")
    # The row with a null feature holds the total number of examples.
    totals = checkpoint_dataframe(
        batch_counts.groupBy("feature").agg(expr("sum(count) AS n_examples"))
    )
    n = sum(row.n_examples for row in totals.where("feature IS NULL").collect())
    hot_features = totals.where(
        f"feature IS NOT NULL AND n_examples >= {(min_support - max_error) * n!r}D"
    )
    return hot_features.selectExpr("*", f"{n}L AS n")


def approx_margin_quantiles(
    scored: DataFrame, percentiles: Sequence[int], accuracy: int = 2000
) -> DataFrame:
    """Estimate the given margin percentiles per label, with a rank error of at most ``n / accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    per_label = scored.groupBy("label").agg(
        expr("count(*) AS n"),
        percentile_approx("margin", fractions, accuracy).alias("margins"),
    )
    exploded = per_label.selectExpr("label", "n", "posexplode(margins) AS (k, margin)")
    return exploded.selectExpr(
        "label", f"array({', '.join(map(str, percentiles))})[k] AS pct", "n", "margin"
    )


def sample_exact_size(
    df: DataFrame,
    population_size: int,
    sample_size: int,
    seed: int,
    keys: Sequence[str] = EXAMPLE_KEY,
) -> DataFrame:
    """Sample ``sample_size`` rows uniformly without replacement by taking the smallest seeded random values.

    Values more than ten standard deviations above the expected cutoff are filtered out first, so the final
    top-k processes little more than ``sample_size`` rows regardless of the number of partitions.
    """
    if population_size <= sample_size:
        return df
    random_value = uniform(seed, *keys)
    threshold = (sample_size + 10 * math.sqrt(sample_size) + 50) / population_size
    return checkpoint_dataframe(
        df.where(random_value < threshold)
        .orderBy(random_value, *keys)
        .limit(sample_size)
    )
