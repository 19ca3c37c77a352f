"""Score examples against a model by joining their entries to its weights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, transform

from gradloom.operators.blocks import weight_types, with_weight_lists
from gradloom.operators.examples import distinct_features, explode_entries
from gradloom.operators.lookup import Lookup, KeyFrequencySampler, can_broadcast
from gradloom.operators.models import get_weight_suffixes
from gradloom.operators.pages import join_paged_weights, estimate_paged_bytes
from gradloom.sources.scratch import materialize_to_parquet

EXAMPLE_KEY = ("example_id",)

# Up to this size, broadcasting the full model is cheaper than running a job to find the active weights.
_NOT_WORTH_PRUNING_BYTES = 4 << 20


def weight_lookup(
    model: DataFrame, examples: DataFrame, prune: bool, n_lookups: int = 1
) -> Lookup:
    """Build the weight lookup. Set ``prune`` to keep only the active weights when examples use little of the model."""
    full_lookup = Lookup(model, "feature", n_lookups)
    if not prune or full_lookup.n_bytes <= _NOT_WORTH_PRUNING_BYTES:
        return full_lookup
    return Lookup(
        materialize_to_parquet(filter_active_weights(model, examples)),
        "feature",
        n_lookups,
    )


def filter_active_weights(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Filter a model, or several snapshots, to the features present in the examples."""
    return model.join(distinct_features(examples), "feature", "left_semi")


def build_feature_sampler(
    examples: DataFrame, n_lookups: int = 1
) -> KeyFrequencySampler:
    """Build a feature frequency sampler. Share it across the steps of a loop to sample the examples at most once."""
    return KeyFrequencySampler(explode_entries(examples), "feature", n_lookups)


class ModelJoinStrategy:
    """Join a model to the given examples, or a subset, by broadcasting rows or pages, or else with a block join."""

    def __init__(
        self,
        model: DataFrame,
        examples: DataFrame,
        prune: bool = False,
        traffic: KeyFrequencySampler | None = None,
    ) -> None:
        n_lookups = traffic.n_lookups if traffic else 1
        self._lookup = weight_lookup(model, examples, prune, n_lookups)
        self._model = self._lookup.table
        self._examples = examples
        self._traffic = traffic
        # Batches and test windows are looked up repeatedly, so their broadcast pages would accumulate on the driver.
        is_single_use = not prune and n_lookups == 1
        self.is_broadcast = self._lookup.fits or (
            is_single_use
            and can_broadcast(model.sparkSession, estimate_paged_bytes(model))
        )

    def lists(self, examples: DataFrame, *columns: str) -> DataFrame:
        """Shuffle the examples into blocks and add each weight column as an array aligned with the feature indices."""
        n_entries = (self._traffic or build_feature_sampler(self._examples)).n_facts
        return with_weight_lists(
            examples.select(*columns, "feat_index", "feat_value"),
            self._model,
            columns,
            n_entries,
        )

    def entries(self, examples: DataFrame, *columns: str) -> DataFrame:
        """Join each entry to its weight. See ``join_entry_weights``."""
        if self.is_broadcast:
            entries = explode_entries(examples, *columns, keep_empty=True)
            return (
                self._lookup.attach(entries)
                if self._lookup.fits
                else join_paged_weights(entries, self._model)
            )
        weight_columns = weight_types(self._model)
        entries = explode_entries(
            self.lists(examples, *columns), *columns, *weight_columns, keep_empty=True
        )
        return entries.withColumns(
            {name: expr(f"{name}[pos]") for name in weight_columns}
        )

    def margins(self, examples: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute each example's margin. See the module-level ``margins``."""
        # Aggregate the label instead of grouping by it, so the result stays partitioned for a join on ``keys``.
        aggregations = [expr("first(label) AS label")]
        for suffix in get_weight_suffixes(self._model):
            weight = f"double(weight{suffix})"
            aggregations.append(
                expr(f"coalesce(sum({weight} * x), 0D) AS margin{suffix}")
            )
            aggregations.append(
                expr(f"coalesce(sum({weight} * {weight}), 0D) AS sq_norm{suffix}")
            )
        return self.entries(examples, *keys, "label").groupBy(*keys).agg(*aggregations)


def join_entry_weights(
    examples: DataFrame,
    model: DataFrame,
    *columns: str,
    prune: bool = False,
    traffic: KeyFrequencySampler | None = None,
) -> DataFrame:
    """Join each entry to its weight, or null if it is missing from the model. An empty example keeps one row."""
    return ModelJoinStrategy(model, examples, prune, traffic).entries(
        examples, *columns
    )


def gather_weights(
    examples: DataFrame, model: DataFrame, keys: Sequence[str] = EXAMPLE_KEY
) -> DataFrame:
    """Return each example's ``weights``, aligned with its feature indices, and the number missing from the model."""
    lookup = Lookup(model, "feature")
    zero = lit(0).cast(model.schema["weight"].dataType)
    if not lookup.fits:
        joined = with_weight_lists(
            examples.select(*keys, "feat_index"),
            model,
            keys,
            build_feature_sampler(examples).n_facts,
        )
        weights = transform("weight", lambda weight: coalesce(weight, zero)).alias(
            "weights"
        )
        return joined.select(
            *keys,
            weights,
            expr("size(weight) - size(array_compact(weight)) AS n_missing"),
        )
    sorted_entries = "sort_array(collect_list(IF(pos IS NULL, NULL, struct(pos, coalesce(weight, zero) AS weight))))"
    return (
        lookup.attach(explode_entries(examples, *keys, keep_empty=True))
        .withColumn("zero", zero)
        .groupBy(*keys)
        .agg(
            expr(f"{sorted_entries}.weight AS weights"),
            expr("int(count(pos) - count(weight)) AS n_missing"),
        )
    )


def margins(
    examples: DataFrame,
    model: DataFrame,
    keys: Sequence[str] = EXAMPLE_KEY,
    prune: bool = False,
    traffic: KeyFrequencySampler | None = None,
) -> DataFrame:
    """Return ``keys``, ``label``, ``margin`` and ``sq_norm`` for each example.

    The margin is the sum of weight times value over the example's entries, and ``sq_norm`` is the sum
    of their squared weights. ``keys`` must uniquely identify an example and may include pass-through columns.
    Set ``prune`` for test sets, samples and batches to restrict the model to their active weights.
    """
    return ModelJoinStrategy(model, examples, prune, traffic).margins(examples, keys)


def unpivot_model_scores(
    scored: DataFrame, name: str, values: Sequence[str]
) -> DataFrame:
    """Unpivot the per-model score columns into one row per example and model.

    The new column ``name`` identifies each model by its SQL literal in ``values``.
    """
    id_columns = [
        column
        for column in scored.columns
        if not column.startswith(("margin_", "sq_norm_"))
    ]
    stack_args = ", ".join(
        f"{value}, margin_{k}, sq_norm_{k}" for k, value in enumerate(values)
    )
    return scored.selectExpr(
        *id_columns, f"stack({len(values)}, {stack_args}) AS ({name}, margin, sq_norm)"
    )


def predict(
    examples: DataFrame, model: DataFrame, keys: Sequence[str] = EXAMPLE_KEY
) -> DataFrame:
    """Compute margins and add their sign as ``prediction``. A zero margin predicts 0, which is never correct."""
    return margins(examples, model, keys).selectExpr(
        *keys,
        "label",
        "margin",
        "int(signum(margin)) AS prediction",
        "signum(margin) = label AS is_correct",
        "sq_norm",
    )
