"""Full-batch training, where every step uses all training examples.

The examples are partitioned and cached once and are not shuffled again, regardless of model size.
Jobs that train several models train them jointly, so the models share each pass over the data.
"""

import logging
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, when

from gradloom.execution import cached
from gradloom.functions.logistic import loss
from gradloom.functions.validity import VALID, example_validation_status
from gradloom.layout import DEFAULT_LAYOUT, ShardLayout
from gradloom.operators.descent import GradientDescent, LearningRates, descend
from gradloom.operators.evaluation import ROUNDING_MARGIN, summarize_predictions
from gradloom.operators.examples import filter_valid_examples
from gradloom.operators.gradients import gradient_step, scale_learning_rate
from gradloom.operators.models import fill_invalid_weights, zero_model
from gradloom.operators.scoring import (
    EXAMPLE_KEY,
    ModelJoinStrategy,
    margins,
    unpivot_model_scores,
)
from gradloom.sources.files import SharedPath, claim_folder
from gradloom.sources.scratch import materialize_to_parquet
from gradloom.sources.tables import (
    SCHEMAS,
    compute_fingerprint,
    create_local_dataframe,
    write_table,
)
from gradloom.sources.versions import VersionStore

SWEEP_RATES = tuple(map(Decimal, ("0.001", "0.010", "0.030", "0.100", "0.300")))

_logger = logging.getLogger(__name__)


def run_training_step(
    examples: DataFrame,
    model: DataFrame,
    output: str,
    layout: ShardLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Apply one gradient step to a stored model, then write and return the updated model."""
    train_df = layout.training(filter_valid_examples(examples, layout.num_features))
    learning_rate = scale_learning_rate(train_df.count())
    return write_table(
        gradient_step(fill_invalid_weights(model), train_df, learning_rate), output
    )


def extend_model(
    examples: DataFrame,
    model: DataFrame,
    output: str,
    new_length: int,
    steps: int = 5,
    layout: ShardLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Extend a model to ``new_length`` features, continue training on the examples valid at that length, and score.

    The old and new weights are written to ``models`` as versions 0 and 1, each with its length. Examples that are
    still invalid are written to ``quarantine``. Every example is returned with a ``status``: ``valid`` at both
    lengths, ``recovered`` if valid only at the new length, or ``rejected`` with a null ``margin``.
    """
    if new_length < layout.num_features:
        raise ValueError(f"the new length must be at least {layout.num_features}")
    fingerprints = {
        "examples": compute_fingerprint(examples, "*"),
        "model": compute_fingerprint(model, "feature", "weight"),
    }
    folder = claim_folder(
        SharedPath(examples.sparkSession, output),
        settings=(layout, new_length, steps),
        **fingerprints,
    )
    validated_df = examples.withColumn("verdict", example_validation_status(new_length))
    valid_df = validated_df.where(f"verdict = '{VALID}'")
    rejected_df = validated_df.where(f"verdict != '{VALID}'")
    quarantine_store = VersionStore(
        folder / "quarantine", "version", f"{SCHEMAS['examples']}, verdict string"
    )
    model_store = VersionStore(folder / "models", "version")
    initial_model = model_store.publish(
        0, fill_invalid_weights(model), length=layout.num_features
    )
    status = when(
        example_validation_status(layout.num_features) == VALID, VALID
    ).otherwise("recovered")
    to_score_df = valid_df.withColumn("status", status)
    keys = ["example_id", "shard", "status"]
    scored_dfs = []
    if 1 not in model_store:
        train_df = layout.training(to_score_df)
        with descend(train_df, initial_model, keys, steps) as descent:
            _train_models_jointly(
                descent, {"": scale_learning_rate(train_df.count())}, steps
            )
            extended_model = model_store.publish(1, descent.model(), length=new_length)
            # A model too large to broadcast is joined by block, so reuse the training examples' existing blocks.
            if not ModelJoinStrategy(extended_model, to_score_df).is_broadcast:
                scored_dfs.append(
                    materialize_to_parquet(
                        descent.margins(descent.fetch()).select(*keys, "margin")
                    )
                )
                to_score_df = layout.split(to_score_df).where("split != 'train'")
    scored_dfs.append(
        margins(to_score_df, model_store.read(1), keys).select(*keys, "margin")
    )
    unscored_df = quarantine_store.publish(1, rejected_df).selectExpr(
        "example_id", "shard", "'rejected'", "double(NULL)"
    )
    return reduce(DataFrame.union, [*scored_dfs, unscored_df])


def train_until_converged(
    examples: DataFrame,
    output: str,
    min_gain: float = 0.01,
    max_steps: int = 30,
    layout: ShardLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Train until the relative improvement in training loss is below ``min_gain``, and return the loss curve.

    Each step's margins are used for both its losses and its gradient. The final model is written to ``output``.
    """
    spark = examples.sparkSession
    train_test_df = layout.split(
        layout.used(filter_valid_examples(examples, layout.num_features))
    )
    loss_curve = []
    with descend(
        train_test_df, zero_model(spark), ["example_id", "split"], max_steps
    ) as descent:
        for step in count():
            with cached(descent.fetch()) as fetched_df:
                stats = (
                    descent.margins(fetched_df)
                    .groupBy("split")
                    .agg(F.count("*"), avg(loss()))
                    .collect()
                )
                stats_by_split = {
                    split: (n, mean_loss) for split, n, mean_loss in stats
                }
                if "train" not in stats_by_split:
                    break
                n_train, train_loss = stats_by_split["train"]
                loss_curve.append(
                    (step, train_loss, stats_by_split.get("test", (0, None))[1])
                )
                _logger.info(
                    "step %d: training loss %s, hold-out loss %s", *loss_curve[-1]
                )
                if step == max_steps or (
                    step and train_loss > (1 - min_gain) * loss_curve[-2][1]
                ):
                    break
                descent.step(
                    fetched_df, {"": scale_learning_rate(n_train)}, "split = 'train'"
                )
        write_table(descent.model(), output)
    return create_local_dataframe(
        spark, loss_curve, "step int, train_loss double, test_loss double"
    )


def sweep_learning_rates(
    examples: DataFrame,
    output: str,
    rates: Sequence[Decimal] = SWEEP_RATES,
    steps: int = 5,
    layout: ShardLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Train one model per learning rate (up to three decimals) and write the one with the lowest hold-out loss."""
    valid_df = filter_valid_examples(examples, layout.num_features)
    train_df = layout.training(valid_df)
    n_train = train_df.count()
    scaled_rates = {
        f"_{k}": scale_learning_rate(n_train, float(rate))
        for k, rate in enumerate(rates)
    }
    with descend(
        train_df,
        zero_model(examples.sparkSession, list(scaled_rates)),
        EXAMPLE_KEY,
        steps,
    ) as descent:
        _train_models_jointly(descent, scaled_rates, steps)
        models = descent.model()
    scored_df = unpivot_model_scores(
        margins(layout.holdout(valid_df), models),
        "k",
        [str(k) for k in range(len(rates))],
    )
    metrics_df = summarize_predictions(
        scored_df, "k", tolerance=ROUNDING_MARGIN
    ).select("k", "n", "errors", "log_loss")
    results = sorted(
        metrics_df.collect() if n_train else [],
        key=lambda row: (row.log_loss, rates[row.k]),
    )
    if results:
        write_table(
            models.selectExpr("feature", f"weight_{results[0].k} AS weight"), output
        )
    rows = sorted((rates[k], *metrics, k == results[0].k) for k, *metrics in results)
    schema = (
        "rate decimal(4,3), n bigint, errors bigint, log_loss double, is_best boolean"
    )
    return create_local_dataframe(examples.sparkSession, rows, schema)


def cross_validate_by_worker(
    examples: DataFrame, steps: int = 5, layout: ShardLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Run leave-one-worker-out cross-validation, with each worker's examples as one ``fold``."""
    train_df = layout.training(filter_valid_examples(examples, layout.num_features))
    fold_sizes = dict(train_df.groupBy("worker").count().collect())
    n_train = {
        fold: sum(fold_sizes.values()) - size for fold, size in fold_sizes.items()
    }
    # A learning rate of 0 excludes each example from training the model that is evaluated on it.
    rates = {
        f"_{k}": expr(
            f"IF(worker = {fold}, 0D, {scale_learning_rate(n_train[fold])!r}D)"
        )
        for k, fold in enumerate(fold_sizes)
    }
    rows = []
    if fold_sizes:
        initial_model = zero_model(examples.sparkSession, list(rates))
        with descend(
            train_df, initial_model, ["example_id", "worker"], steps
        ) as descent:
            _train_models_jointly(descent, rates, steps)
            scored_df = unpivot_model_scores(
                descent.margins(descent.fetch()),
                "fold",
                [str(fold) for fold in fold_sizes],
            )
            metrics_df = summarize_predictions(
                scored_df.where("worker = fold"), "fold", tolerance=ROUNDING_MARGIN
            )
            rows = metrics_df.select("fold", "n", "errors", "log_loss").collect()
    schema = "fold int, n_train bigint, n_test bigint, errors bigint, log_loss double"
    return create_local_dataframe(
        examples.sparkSession,
        sorted((fold, n_train[fold], *metrics) for fold, *metrics in rows),
        schema,
    )


def _train_models_jointly(
    descent: GradientDescent, rates: LearningRates, steps: int
) -> None:
    for _ in range(steps):
        descent.step(descent.fetch(), rates)
