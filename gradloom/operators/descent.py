"""Synchronous gradient descent over a fixed set of examples, which are partitioned once and never reshuffled."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, expr, lit
from pyspark.sql.types import DoubleType, StructField, StructType

from gradloom.execution import cached, repartition_by_keys
from gradloom.operators.blocks import (
    ExampleBlocks,
    Exchange,
    flat,
    lists_schema,
    index_features,
    split_by_block,
    split_by_part,
)
from gradloom.operators.examples import EXAMPLE_COLUMNS, explode_entries
from gradloom.operators.gradients import apply_updates, compute_entry_gradients
from gradloom.operators.lookup import can_broadcast, estimate_row_bytes
from gradloom.operators.models import get_weight_suffixes
from gradloom.operators.scoring import build_feature_sampler, margins
from gradloom.sources.buffers import sizes_to_offsets
from gradloom.sources.scratch import checkpoint_dataframe

# Learning rate for each model, keyed by weight column suffix. A Column rate may reference the example keys.
LearningRates = Mapping[str, float | Column]

# Maps each weight column to the source column shuffled in its place and the scale factor that reconstructs it.
_ModelSources = Mapping[str, tuple[str, float]]

# Larger blocks let more entries share each fetched weight. A task needs a few tens of bytes per entry.
_ENTRIES_PER_BLOCK = 13_000_000
_ENTRIES_PER_SLICE = 1 << 16


class GradientDescent(ABC):
    """Train one or more models together. The result of ``fetch`` is the input to both ``margins`` and ``step``."""

    @abstractmethod
    def fetch(self) -> DataFrame:
        """Fetch the data that the examples need from the current weights. Cache the result if it is used twice."""

    @abstractmethod
    def margins(self, fetched: DataFrame) -> DataFrame:
        """Return one row per example with its keys, ``label``, and each model's ``margin`` and ``sq_norm``."""

    @abstractmethod
    def step(
        self, fetched: DataFrame, rates: LearningRates, condition: str = "true"
    ) -> None:
        """Subtract the summed gradients, scaled by ``rates``, of examples whose keys match the SQL ``condition``."""

    @abstractmethod
    def model(self) -> DataFrame:
        """Return the current weights, with one row per feature in the initial model or seen in training."""


@contextmanager
def descend(
    examples: DataFrame, start: DataFrame, keys: Sequence[str], steps: int
) -> Iterator[GradientDescent]:
    """Partition and cache the examples, and yield an optimizer for up to ``steps`` steps from the model ``start``.

    Broadcasts go through the driver, so the model is broadcast only if the total size over all steps fits the budget.
    """
    data = examples.select(*keys, *EXAMPLE_COLUMNS)
    features = explode_entries(data).select("feature").union(start.select("feature"))
    [(n_features,)] = features.agg(approx_count_distinct("feature")).collect()
    if can_broadcast(data.sparkSession, steps * n_features * estimate_row_bytes(start)):
        with cached(repartition_by_keys(data, *keys)) as partitioned:
            yield _BroadcastGradientDescent(partitioned, start, keys)
        return
    blocks = ExampleBlocks(
        data, keys, build_feature_sampler(data).n_facts, _ENTRIES_PER_BLOCK
    )
    # Spark only uses the partitioning of a cached DataFrame once the cache is materialized.
    with cached(blocks.rows):
        blocks.rows.count()
        exchange = Exchange(blocks.rows.select("block", "feat_index"))
        with cached(exchange.requests):
            exchange.requests.count()
            yield _BlockGradientDescent(blocks, exchange, start, keys)


class _BroadcastGradientDescent(GradientDescent):
    """Broadcast-join the model to the entries, so that only per-task gradient sums are shuffled."""

    def __init__(
        self, partitioned: DataFrame, start: DataFrame, keys: Sequence[str]
    ) -> None:
        self._placed = partitioned
        self._model = start
        self._keys = keys

    def fetch(self) -> DataFrame:
        return margins(self._placed, self._model, self._keys)

    def margins(self, fetched: DataFrame) -> DataFrame:
        return fetched

    def step(
        self, fetched: DataFrame, rates: LearningRates, condition: str = "true"
    ) -> None:
        gradients = compute_entry_gradients(
            self._placed, fetched.where(condition), rates, self._keys
        )
        self._model = checkpoint_dataframe(apply_updates(self._model, gradients))

    def model(self) -> DataFrame:
        return self._model


class _BlockGradientDescent(GradientDescent):
    """Reuse cached blocks and requests, so that a step shuffles one value in each direction per block and feature.

    Each model part stores its requested weights as one list sorted by feature, with null for uninitialized weights.
    Zero-initialized models with constant learning rates are scalar multiples of each other until their second step,
    so only one of them is shuffled.
    """

    def __init__(
        self,
        blocks: ExampleBlocks,
        exchange: Exchange,
        start: DataFrame,
        keys: Sequence[str],
    ) -> None:
        self._blocks = blocks
        self._exchange = exchange
        self._start = start
        self._keys = keys
        self._names = weight_cols = [
            f"weight{suffix}" for suffix in get_weight_suffixes(start)
        ]
        self._lists = lists_schema(dict.fromkeys(weight_cols, "double"))
        self._all_zero = len(weight_cols) > 1 and start.isEmpty()
        self._sources = {
            name: (weight_cols[0] if self._all_zero else name, 1.0)
            for name in weight_cols
        }

        def init_weights(requests: pa.Table, model_rows: pa.Table) -> pa.Table:
            features = pa.array(np.unique(flat(requests["features"])))
            matched = model_rows.take(
                pc.index_in(features, model_rows["feature"].combine_chunks())
            )
            return _build_part_weights_row(
                requests,
                {
                    name: matched[name].combine_chunks().cast(pa.float64())
                    for name in weight_cols
                },
            )

        cogrouped = exchange.requests.groupBy("part").cogroup(
            exchange.by_part(start).groupBy("in_part")
        )
        self._weights = checkpoint_dataframe(
            cogrouped.applyInArrow(init_weights, self._lists)
        )

    def fetch(self) -> DataFrame:
        shuffled_cols = _shuffled_column_types(self._sources)

        def lookup_weights(requests: pa.Table, part_weights: pa.Table) -> pa.Table:
            _, indices = np.unique(flat(requests["features"]), return_inverse=True)
            return split_by_block(
                requests,
                {
                    name: flat(part_weights[name]).take(indices)
                    for name in shuffled_cols
                },
            )

        return self._blocks.deliver(
            self._at_parts(lookup_weights, lists_schema(shuffled_cols))
        )

    def margins(self, fetched: DataFrame) -> DataFrame:
        suffixes = get_weight_suffixes(self._start)
        n_parts = self._exchange.n_parts
        base_cols = [*self._keys, "label"]
        sources = self._sources

        def score_block(rows: pa.Table, weight_lists: pa.Table) -> pa.Table:
            entries = _BlockEntries(rows, n_parts)
            result = rows.select(base_cols)
            for suffix in suffixes:
                weights = entries.weights(weight_lists, *sources[f"weight{suffix}"])
                result = result.append_column(
                    f"margin{suffix}", [entries.per_example(weights, entries.values)]
                )
                result = result.append_column(
                    f"sq_norm{suffix}", [entries.per_example(weights * weights)]
                )
            return result

        score_fields = (
            StructField(name + suffix, DoubleType())
            for suffix in suffixes
            for name in ("margin", "sq_norm")
        )
        cogrouped = self._blocks.rows.groupBy("block").cogroup(
            fetched.groupBy("for_block")
        )
        return cogrouped.applyInArrow(
            score_block,
            StructType([*self._blocks.rows.select(*base_cols).schema, *score_fields]),
        )

    def step(
        self, fetched: DataFrame, rates: LearningRates, condition: str = "true"
    ) -> None:
        sources = self._sources
        n_parts = self._exchange.n_parts
        next_sources = (self._all_zero and _as_scaled_models(rates)) or {
            name: (name, 1.0) for name in self._names
        }
        weight_cols = self._names
        shuffled_cols = _shuffled_column_types(next_sources)

        def compute_deltas(rows: pa.Table, weight_lists: pa.Table) -> pa.Table:
            entries, deltas = _BlockEntries(rows, n_parts), {}
            labels = rows["label"].to_numpy()
            train_mask = rows["trains"].to_numpy()
            inactive_mask = entries.per_feature(train_mask.astype(np.float64)) == 0
            for name in shuffled_cols:
                suffix = name.removeprefix("weight")
                margin = entries.per_example(
                    entries.weights(weight_lists, *sources[name]), entries.values
                )
                with np.errstate(over="ignore"):
                    coefficients = rows[f"rate{suffix}"].to_numpy() * (
                        labels / (1.0 + np.exp(labels * margin))
                    )
                delta = entries.per_feature(
                    np.where(train_mask, coefficients, 0.0), entries.values
                )
                deltas[name] = pa.array(delta, pa.float64(), mask=inactive_mask)
            return split_by_part(
                rows["block"][0].as_py(), entries.features, n_parts, deltas
            )

        def apply_deltas(requests: pa.Table, lists: pa.Table) -> pa.Table:
            features, indices = np.unique(
                flat(requests.sort_by("for_block")["features"]), return_inverse=True
            )
            indices = np.append(np.arange(len(features)), indices)
            lists = lists.sort_by("for_block")
            new_weights = {}
            for name in weight_cols:
                source, scale = next_sources[name]
                terms = pa.concat_arrays(
                    [flat(lists[name][:1]), pc.multiply(flat(lists[source][1:]), scale)]
                )
                null_mask = np.bincount(indices, np.asarray(terms.is_valid())) == 0
                new_weights[name] = pa.array(
                    np.bincount(indices, terms.fill_null(0)), mask=null_mask
                )
            return _build_part_weights_row(requests, new_weights)

        rate_cols = {
            f"rate{suffix}": lit(rate).cast("double") for suffix, rate in rates.items()
        }
        with_rates = self._blocks.rows.withColumns(
            {**rate_cols, "trains": expr(f"({condition}) IS TRUE")}
        )
        cogrouped = with_rates.groupBy("block").cogroup(fetched.groupBy("for_block"))
        deltas = cogrouped.applyInArrow(compute_deltas, lists_schema(shuffled_cols))
        self._weights = checkpoint_dataframe(
            self._at_parts(apply_deltas, self._lists, deltas)
        )
        self._sources, self._all_zero = next_sources, False

    def model(self) -> DataFrame:
        weight_cols = self._names

        def unpack_weights(requests: pa.Table, part_weights: pa.Table) -> pa.Table:
            weights = {name: flat(part_weights[name]) for name in weight_cols}
            return pa.table(
                {"feature": np.unique(flat(requests["features"])), **weights}
            ).drop_null()

        schema = ", ".join(
            ["feature bigint", *(f"{name} double" for name in weight_cols)]
        )
        active = checkpoint_dataframe(self._at_parts(unpack_weights, schema))
        return active.union(
            self._start.join(active, "feature", "left_anti").select(*active.columns)
        )

    def _at_parts(
        self,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
        *updates: DataFrame,
    ) -> DataFrame:
        """Apply ``func`` to each part's requests, cogrouped with the union of its weights and any ``updates``.

        The weights are repartitioned separately, so that a step's fetch and update can reuse the same shuffle.
        """
        partitioned = (
            repartition_by_keys(df.withColumnRenamed("part", "in_part"), "in_part")
            for df in (self._weights, *updates)
        )
        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), partitioned
        )
        return (
            self._exchange.requests.groupBy("part")
            .cogroup(combined.groupBy("in_part"))
            .applyInArrow(func, schema)
        )


class _BlockEntries:
    """One block's entries as flat arrays. Products are computed for one slice of examples at a time."""

    def __init__(self, rows: pa.Table, n_parts: int) -> None:
        self.features, self._places = index_features(rows, n_parts)
        # Arrow's pool would otherwise retain the memory used for indexing, leaving it unavailable to NumPy.
        pa.default_memory_pool().release_unused()
        self.values = flat(rows["feat_value"]).to_numpy()
        self._lengths = pc.list_value_length(rows["feat_index"]).to_numpy()
        self._bounds = offsets = sizes_to_offsets(self._lengths)
        splits = [
            *np.flatnonzero(np.diff(offsets[:-1] // _ENTRIES_PER_SLICE, prepend=-1)),
            len(rows),
        ]
        self._slices = [
            (slice(start, end), slice(offsets[start], offsets[end]))
            for start, end in pairwise(splits)
        ]

    def weights(self, weight_lists: pa.Table, column: str, scale: float) -> np.ndarray:
        """Return one model's weights, aligned with ``features`` and multiplied by ``scale``."""
        return (
            scale
            * flat(weight_lists.select(["part", column]).sort_by("part")[column])
            .fill_null(0)
            .to_numpy()
        )

    def per_example(
        self, feature_factors: np.ndarray, entry_values: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum ``feature_factors`` over each example's entries, weighted by ``entry_values`` if given."""
        sums = np.zeros(len(self._lengths))
        for example_slice, entry_slice in self._slices:
            terms = feature_factors.take(self._places[entry_slice])
            non_empty = self._lengths[example_slice] > 0
            if entry_values is not None:
                terms *= entry_values[entry_slice]
            sums[example_slice][non_empty] = np.add.reduceat(
                terms, self._bounds[example_slice][non_empty] - entry_slice.start
            )
        return sums

    def per_feature(
        self, example_factors: np.ndarray, entry_values: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum ``example_factors`` over each feature's entries, weighted by ``entry_values`` if given."""
        sums = np.zeros(len(self.features))
        for example_slice, entry_slice in self._slices:
            terms = example_factors[example_slice].repeat(self._lengths[example_slice])
            if entry_values is not None:
                terms *= entry_values[entry_slice]
            np.add.at(sums, self._places[entry_slice], terms)
        return sums


def _as_scaled_models(rates: LearningRates) -> _ModelSources | None:
    """Express the models after one step from 0 as multiples of the largest-rate model, or ``None`` if not possible."""
    if any(isinstance(rate, Column) for rate in rates.values()) or not any(
        rates.values()
    ):
        return None
    base_suffix = max(rates, key=lambda suffix: abs(rates[suffix]))
    return {
        f"weight{suffix}": (f"weight{base_suffix}", rate / rates[base_suffix])
        for suffix, rate in rates.items()
    }


def _shuffled_column_types(sources: _ModelSources) -> dict[str, str]:
    """Map each shuffled weight column to its data type."""
    return {source: "double" for source, _ in sources.values()}


def _build_part_weights_row(
    requests: pa.Table, weights: Mapping[str, pa.Array]
) -> pa.Table:
    """Pack a part's weights into one row that sorts before all block rows, or no row if the part has no requests."""
    first_row = requests.slice(0, 1)
    lists = {
        name: pa.ListArray.from_arrays([0, len(values)], values)[: len(first_row)]
        for name, values in weights.items()
    }
    return pa.table(
        {
            "for_block": np.full(len(first_row), -1, np.int32),
            "part": first_row["part"],
            **lists,
        }
    )
