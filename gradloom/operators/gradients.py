"""Synchronous gradient descent for logistic regression: scoring, gradient aggregation and weight updates."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from gradloom.execution import repartition_by_keys
from gradloom.functions.logistic import probability
from gradloom.operators.examples import EXAMPLE_COLUMNS, explode_entries, pool_batches
from gradloom.operators.lookup import KeyFrequencySampler
from gradloom.operators.models import get_weight_suffixes
from gradloom.operators.scoring import (
    EXAMPLE_KEY,
    ModelJoinStrategy,
    build_feature_sampler,
    margins,
)

# A single learning rate, or one per model suffix in a multi-model table. A Column allows per-example rates.
Rate = float | Mapping[str, float | Column]


def scale_learning_rate(
    n_examples: int, learning_rate: float = 0.1, scaling_threshold: int = 500
) -> float:
    """Return the learning rate for a step that sums ``n_examples`` gradients.

    Above ``scaling_threshold`` examples, the rate is inversely proportional to the batch size, so a
    larger batch improves the gradient estimate without increasing the step size.
    """
    return learning_rate * min(1.0, scaling_threshold / max(n_examples, 1))


def compute_entry_gradients(
    examples: DataFrame,
    scores: DataFrame,
    learning_rate: Rate,
    keys: Sequence[str] = EXAMPLE_KEY,
) -> DataFrame:
    """Compute each entry's ``delta`` (learning rate times loss gradient), to be subtracted from its weight.

    ``scores`` holds the margins of ``examples``. The output includes each example's ``margin`` and ``coef``
    (the loss derivative). If the examples are already partitioned by ``keys``, the join does not shuffle them.
    """
    return gradients_from_scored(
        _join_scores(examples, scores, _rates_by_suffix(learning_rate), keys),
        learning_rate,
        keys,
    )


def score_for_gradients(
    examples: DataFrame,
    model: DataFrame,
    keys: Sequence[str] = EXAMPLE_KEY,
    prune: bool = False,
    traffic: KeyFrequencySampler | None = None,
) -> DataFrame:
    """Return the examples with each model's ``margin`` and ``miss`` (the predicted probability of the wrong label).

    The examples are read and shuffled once: by ``keys`` if the model is broadcast, and otherwise into blocks.
    """
    strategy = ModelJoinStrategy(model, examples, prune, traffic)
    suffixes = get_weight_suffixes(model)
    if strategy.is_broadcast:
        # Both sides of the join need the same columns, so they share this shuffle.
        partitioned = repartition_by_keys(
            examples.select(*keys, *EXAMPLE_COLUMNS), *keys
        )
        return _join_scores(
            partitioned, strategy.margins(partitioned, keys), suffixes, keys
        )
    terms = {
        suffix: f"zip_with(weight{suffix}, feat_value, (w, x) -> coalesce(double(w) * x, 0D))"
        for suffix in suffixes
    }
    margin_exprs = (
        f"aggregate({terms[suffix]}, 0D, (total, term) -> total + term) AS margin{suffix}"
        for suffix in suffixes
    )
    return _with_error_probabilities(
        strategy.lists(examples, *keys, "label").selectExpr(
            *keys, *EXAMPLE_COLUMNS, *margin_exprs
        ),
        suffixes,
    )


def gradients_from_scored(
    scored: DataFrame, learning_rate: Rate, keys: Sequence[str] = EXAMPLE_KEY
) -> DataFrame:
    """Compute the same rows as ``compute_entry_gradients`` from the output of ``score_for_gradients``."""
    example_columns = {}
    passthrough_columns = []
    delta_exprs = []
    for suffix, rate in _rates_by_suffix(learning_rate).items():
        example_columns |= {
            f"coef{suffix}": expr(f"-label * miss{suffix}"),
            f"rate{suffix}": lit(rate),
        }
        passthrough_columns += [f"margin{suffix}", f"coef{suffix}", f"rate{suffix}"]
        delta_exprs.append(f"rate{suffix} * coef{suffix} * x AS delta{suffix}")
    return explode_entries(
        scored.withColumns(example_columns), *keys, *passthrough_columns
    ).selectExpr("*", *delta_exprs)


def logistic_gradients(
    examples: DataFrame,
    model: DataFrame,
    learning_rate: Rate,
    keys: Sequence[str] = EXAMPLE_KEY,
    prune: bool = False,
    traffic: KeyFrequencySampler | None = None,
) -> DataFrame:
    """Compute per-entry gradients against a fixed model. The examples are read and shuffled once."""
    return gradients_from_scored(
        score_for_gradients(examples, model, keys, prune, traffic), learning_rate, keys
    )


def pooled_gradients(
    batches: DataFrame,
    model: DataFrame,
    learning_rate: float,
    keys: Sequence[str] = ("worker", "step"),
) -> DataFrame:
    """Compute gradients per batch and feature, scoring each batch as a single example with its first label."""
    # Pooling already partitions the batches for the gradient aggregation, so the join only shuffles their margins.
    pooled = pool_batches(batches, keys)
    gradients = compute_entry_gradients(
        pooled,
        margins(pooled, model, keys, traffic=build_feature_sampler(batches)),
        learning_rate,
        keys,
    )
    return gradients.groupBy(*keys, "feature").agg(
        expr("max(margin) AS margin"), expr("sum(delta) AS delta")
    )


def merge_gradients(gradients: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum (never average) ``delta`` per feature and compute any ``extra_aggs``."""
    return gradients.groupBy("feature").agg(expr("sum(delta) AS delta"), *extra_aggs)


def apply_updates(model: DataFrame, updates: DataFrame) -> DataFrame:
    """Subtract each ``delta`` from its feature's weight. Repeated features are summed and new ones start at 0.

    Uses a single aggregation instead of a merge followed by an outer join. Map-side partial aggregation
    reduces a hot feature to one row per task.
    """
    suffixes = get_weight_suffixes(model)
    weights = model.selectExpr(
        "feature", *(f"double(weight{suffix}) AS weight{suffix}" for suffix in suffixes)
    )
    negated_deltas = updates.selectExpr(
        "feature", *(f"-delta{suffix}" for suffix in suffixes)
    )
    weight_aggs = (
        expr(f"sum(weight{suffix}) AS weight{suffix}") for suffix in suffixes
    )
    return weights.union(negated_deltas).groupBy("feature").agg(*weight_aggs)


def gradient_step(
    model: DataFrame,
    examples: DataFrame,
    learning_rate: Rate,
    keys: Sequence[str] = EXAMPLE_KEY,
    prune: bool = False,
    traffic: KeyFrequencySampler | None = None,
) -> DataFrame:
    """Return the model after one synchronous gradient descent step over ``examples``."""
    return apply_updates(
        model, logistic_gradients(examples, model, learning_rate, keys, prune, traffic)
    )


def _rates_by_suffix(learning_rate: Rate) -> Mapping[str, float | Column]:
    return learning_rate if isinstance(learning_rate, Mapping) else {"": learning_rate}


def _with_error_probabilities(scored: DataFrame, suffixes: Iterable[str]) -> DataFrame:
    return scored.withColumns(
        {
            f"miss{suffix}": probability(f"(-label * margin{suffix})")
            for suffix in suffixes
        }
    )


def _join_scores(
    examples: DataFrame, scores: DataFrame, suffixes: Iterable[str], keys: Sequence[str]
) -> DataFrame:
    # Unlike a broadcast join, a sort-merge join can spill to disk and does not need a separate job.
    scores_with_errors = (
        _with_error_probabilities(scores, suffixes).drop("label").hint("merge")
    )
    return examples.select(*keys, *EXAMPLE_COLUMNS).join(scores_with_errors, list(keys))
