"""Evaluation metrics from margins and labels. An example is an error unless ``label * margin`` is positive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from gradloom.functions.logistic import loss, probability
from gradloom.operators.ordering import with_running_total
from gradloom.operators.scoring import EXAMPLE_KEY, join_entry_weights
from gradloom.sources.scratch import checkpoint_dataframe

# When newly trained weights cancel to a margin of about this size, rounding error makes its sign unreliable.
ROUNDING_MARGIN = 1e-12


def summarize_predictions(
    scored: DataFrame, *group_cols: str, tolerance: float = 0.0
) -> DataFrame:
    """Compute error counts and mean scores, overall or per ``group_cols``. Spark prunes unselected metrics.

    A margin that is 0 or smaller in magnitude than ``tolerance`` is undecided and counts as an error.
    """
    is_decided = f"margin != 0 AND abs(margin) >= {tolerance!r}D"
    metrics = scored.groupBy(*group_cols).agg(
        expr("count(*) AS n"),
        expr(f"count_if({is_decided} AND label < 0 AND margin > 0) AS false_positives"),
        expr(f"count_if({is_decided} AND label > 0 AND margin < 0) AS false_negatives"),
        expr(f"count_if(NOT ({is_decided})) AS undecided"),
        expr("avg(label * margin) AS mean_label_margin"),
        expr("avg(sq_norm) AS mean_sq_norm"),
        avg(loss()).alias("log_loss"),
    )
    errors = "false_positives + false_negatives + undecided"
    return metrics.selectExpr(
        "*", f"{errors} AS errors", f"try_divide({errors}, n) AS error_rate"
    )


def compute_auc_and_loss(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the exact ROC AUC and the mean log loss, using ranks instead of pairwise comparisons.

    Each positive outranks all negatives with a lower margin and ties with those with the same margin.
    """
    # Checkpoint because a recomputed sum may differ in its last bit, sending a retried row to another partition.
    checkpointed = checkpoint_dataframe(scored.select(*group_cols, "label", "margin"))
    per_margin = checkpointed.groupBy(*group_cols, "margin").agg(
        expr("count_if(label > 0) AS positives"),
        expr("count_if(label < 0) AS negatives"),
        F.sum(loss()).alias("loss"),
    )
    ranked = with_running_total(
        per_margin, "negatives", "negatives_so_far", ["margin"], group_cols
    )
    u_statistic = "sum(positives * (negatives_so_far - negatives / 2D))"
    return ranked.groupBy(*group_cols).agg(
        expr("sum(positives) AS positives"),
        expr("sum(negatives) AS negatives"),
        expr(
            f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives)) AS auc"
        ),
        expr("sum(loss) / sum(positives + negatives) AS log_loss"),
    )


def compute_calibration(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Count observed labels per bin of predicted probability.

    ``errors_at_cut`` is the number of errors if this bin and all higher bins were classified as positive.
    """
    bins = (
        scored.withColumn("p", probability())
        .groupBy(expr(f"int(least({n_bins - 1}, floor({n_bins} * p))) AS bin"))
        .agg(
            expr("count(*) AS n"),
            expr("count_if(label > 0) AS positives"),
            expr("avg(p) AS mean_probability"),
        )
    )
    # Unpartitioned windows are safe here because there is only one row per bin.
    false_negatives = "sum(positives) OVER (ORDER BY bin) - positives"
    false_positives = "sum(n - positives) OVER (ORDER BY bin DESC)"
    return bins.selectExpr(
        "*", f"{false_negatives} + {false_positives} AS errors_at_cut"
    )


def errors_by_unseen_features(
    examples: DataFrame, model: DataFrame, keys: Sequence[str] = EXAMPLE_KEY
) -> DataFrame:
    """Count errors, grouped by how many of an example's distinct features have no weight in the model."""
    per_example = (
        join_entry_weights(examples, model, *keys, "label")
        .groupBy(*keys, "label")
        .agg(
            expr("coalesce(sum(weight * x), 0D) AS margin"),
            expr("size(collect_set(IF(weight IS NULL, feature, NULL))) AS unseen"),
        )
    )
    return per_example.groupBy("unseen").agg(
        expr("count(*) AS n"),
        expr("count_if(label * margin <= 0) AS errors"),
        expr("count_if(margin = 0) AS zero_margins"),
    )
