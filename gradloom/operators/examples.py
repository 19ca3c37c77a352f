"""Sparse labelled examples: a ``label`` and the parallel arrays ``feat_index`` and ``feat_value``.

Indices are unsorted and may contain duplicates, all of which count. Examples are stored as a pair of
arrays because Spark's sparse vectors and maps both reject duplicate indices.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gradloom.execution import repartition_by_keys
from gradloom.functions.validity import NUM_FEATURES, VALID, example_validation_status

EXAMPLE_COLUMNS = ("label", "feat_index", "feat_value")


def filter_valid_examples(
    examples: DataFrame, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Keep the examples that are valid for training. All other operators assume valid input."""
    return examples.where(example_validation_status(num_features) == VALID)


def explode_entries(
    df: DataFrame, *columns: str, values: str = "feat_value", keep_empty: bool = False
) -> DataFrame:
    """Explode into one row per entry, with ``columns``, ``pos``, ``feature`` and its value ``x`` as a double.

    With ``keep_empty``, a row without entries produces one row with null ``pos``, ``feature`` and ``x``.
    """
    # Avoid an inner explode: Spark infers a size filter, assumes it is selective, and builds Bloom filters from it.
    exploded = df.selectExpr("*", "posexplode_outer(feat_index) AS (pos, feature)")
    entries = exploded.selectExpr(
        *columns, "pos", "feature", f"double({values}[pos]) AS x"
    )
    return entries if keep_empty else entries.where("pos IS NOT NULL")


def distinct_features(examples: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct features in the examples, overall or per ``keys``."""
    return examples.selectExpr(*keys, "explode(feat_index) AS feature").distinct()


def active_features(
    batches: DataFrame, keys: Sequence[str] = ("worker", "step")
) -> DataFrame:
    """Return the features used by each batch, the only ones whose weights it needs to fetch.

    Examples are repartitioned before they are exploded, which shuffles far fewer rows. Sorting the
    indices makes duplicates adjacent, so the examples containing a feature can be counted without
    a second, distinct aggregation.
    """
    sorted_features = repartition_by_keys(
        batches.selectExpr(*keys, "sort_array(feat_index) AS features"), *keys
    )
    return (
        sorted_features.selectExpr("*", "posexplode_outer(features) AS (pos, feature)")
        .where("pos IS NOT NULL")
        .groupBy(*keys, "feature")
        .agg(
            expr("count(*) AS occurrences"),
            expr(
                "count_if(feature IS DISTINCT FROM get(features, pos - 1)) AS n_examples"
            ),
        )
    )


def pool_batches(
    batches: DataFrame, keys: Sequence[str] = ("worker", "step")
) -> DataFrame:
    """Concatenate each batch's examples in ``slot`` order into one example with the first example's label."""
    members = expr(
        "sort_array(collect_list(struct(slot, label, feat_index, feat_value))) AS members"
    )
    return (
        repartition_by_keys(batches, *keys)
        .groupBy(*keys)
        .agg(members)
        .selectExpr(
            *keys,
            "size(members) AS n_examples",
            "members[0].label AS label",
            "flatten(members.feat_index) AS feat_index",
            "flatten(members.feat_value) AS feat_value",
        )
    )


def summarize_worker_load(train_df: DataFrame) -> DataFrame:
    """Count each worker's shards, examples, entries and distinct features, and the ``passes`` it makes
    over its data during one pass of the worker with the most examples."""
    per_feature = (
        explode_entries(train_df, "worker", "shard", keep_empty=True)
        .groupBy("worker", "shard", "feature")
        .agg(
            expr("count_if(coalesce(pos, 0) = 0) AS n_examples"),
            expr("count(feature) AS n_entries"),
        )
    )
    per_worker = per_feature.groupBy("worker").agg(
        expr("count(DISTINCT shard) AS n_shards"),
        expr("sum(n_examples) AS n_examples"),
        expr("sum(n_entries) AS n_entries"),
        expr("count(DISTINCT feature) AS n_features"),
    )
    # An unpartitioned window is safe here because there is only one row per worker.
    return per_worker.selectExpr("*", "max(n_examples) OVER () / n_examples AS passes")
