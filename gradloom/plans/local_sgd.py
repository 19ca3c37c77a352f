"""Local SGD training: each run updates its own copy of the weights, and the updates are merged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gradloom.functions.validity import NUM_FEATURES
from gradloom.layout import DEFAULT_LAYOUT, ShardLayout
from gradloom.operators.draws import number_by_worker
from gradloom.operators.examples import filter_valid_examples
from gradloom.operators.local_runs import RUN_LENGTH, Merge, Runs
from gradloom.sources.files import SharedPath
from gradloom.sources.scratch import checkpoint_dataframe, materialize_to_parquet
from gradloom.sources.tables import write_table
from gradloom.sources.versions import VersionStore

# With the learning rate divided by the examples' mean squared norm, a batch does not overshoot any margin's optimum.
FIT_RATE = 0.8
FIT_BATCH_SIZE = 10


def train_local_sgd(
    examples: DataFrame,
    output: str,
    rate: float,
    batch_size: int = 1,
    passes: int = 1,
    merge: Merge = Merge.SUM,
    run_length: int = RUN_LENGTH,
    pooled: bool = False,
    layout: ShardLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Split each worker's examples into consecutive runs, then train and merge ``passes`` times from zero weights.

    The merged model is written to ``<output>/pass=N`` after each pass, and the final model is returned.
    With ``pooled``, each batch is scored as a single example using its first label.
    """
    _validate_passes(passes)
    store = VersionStore(SharedPath(examples.sparkSession, output), key="pass")
    if store.folder.exists():
        raise FileExistsError(f"{output} already exists")
    numbered = number_by_worker(
        layout.training(filter_valid_examples(examples, layout.num_features))
    )
    runs = Runs.in_order(numbered, batch_size, run_length, pooled)
    if passes == 1:
        return store.publish(1, runs.train(None, rate, merge))
    model = None
    with runs.cached() as cached_runs:
        for pass_number in range(1, passes + 1):
            model = store.publish(pass_number, cached_runs.train(model, rate, merge))
    return model


def get_count_and_normalized_rate(
    examples: DataFrame, rate: float
) -> tuple[int, float]:
    """Return the example count and ``rate`` divided by the mean squared norm, for invariance to feature scale."""
    sq_norm_sql = "aggregate(feat_value, 0D, (total, x) -> total + double(x) * x)"
    [(n_examples, mean_sq_norm)] = examples.selectExpr(
        "count(*)", f"avg({sq_norm_sql})"
    ).collect()
    return n_examples, rate / (mean_sq_norm or 1.0)


def continue_training(
    model: DataFrame | None,
    examples: DataFrame,
    keys: Sequence[str],
    passes: int,
    rate: float = FIT_RATE,
    seed: int = 0,
) -> DataFrame:
    """Continue training ``model`` (``None`` for zero weights) on valid examples uniquely identified by ``keys``.

    Examples are randomly assigned to runs, so each run samples the whole distribution regardless
    of storage order. Weights of features absent from the examples are unchanged.
    """
    _validate_passes(passes)
    n_examples, rate = get_count_and_normalized_rate(examples, rate)
    with Runs.at_random(
        examples, n_examples, keys, FIT_BATCH_SIZE, seed
    ).cached() as runs:
        for _ in range(passes):
            model = materialize_to_parquet(runs.train(model, rate, Merge.DAMPED))
    return model


def fit_classifier(
    examples: DataFrame,
    output: str,
    passes: int = 5,
    rate: float = FIT_RATE,
    seed: int = 0,
    layout: ShardLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Fit a model on all training shards, write it, and return the written table.

    A few passes of local SGD match the hold-out loss of dozens of full-batch steps, and stopping
    early avoids overfitting rare features.
    """
    train_df = layout.training(filter_valid_examples(examples, layout.num_features))
    return write_table(
        continue_training(None, train_df, ["example_id"], passes, rate, seed), output
    )


def refresh_model(
    store: VersionStore,
    feed: DataFrame,
    passes: int = 2,
    rate: float = FIT_RATE,
    seed: int = 0,
    num_features: int = NUM_FEATURES,
) -> int:
    """Train the store's latest model on the deduplicated feed messages and publish it as a new version."""
    messages = checkpoint_dataframe(
        filter_valid_examples(feed, num_features).dropDuplicates(["message_id"])
    )
    version = store.next_version()
    store.publish(
        version,
        continue_training(
            store.read(store.latest()), messages, ["message_id"], passes, rate, seed
        ),
    )
    return version


def _validate_passes(passes: int) -> None:
    if passes < 1:
        raise ValueError("training needs at least one pass")
