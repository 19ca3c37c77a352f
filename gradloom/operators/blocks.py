"""Fetch weights for blocks of examples from a model that is too large to broadcast.

A join would shuffle every entry by feature and then back by example. Instead, the model is hashed into buckets called
parts. Each block sends each part one list of distinct features and receives a list of weights in the same order. A hot
feature is therefore requested only once per block, and weights are shuffled without their keys.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import ArrayType, StructField, StructType

from gradloom.arithmetic import ceil_div
from gradloom.execution import get_shuffle_partitions, repartition_by_keys
from gradloom.operators.models import get_weight_suffixes
from gradloom.sources.buffers import sizes_to_offsets

_PARTS_PER_PARTITION = 4
# Take feature ids modulo a prime first, so that ids with a common factor do not skew toward a few parts.
_HASH_PRIME = 1_000_003
_WEIGHTS_PER_BLOCK = 1 << 21


class Exchange:
    """Feature requests from each ``block`` of examples to each ``part`` of the model."""

    def __init__(self, blocks: DataFrame, block_col: str = "block") -> None:
        self.n_parts = n_parts = _PARTS_PER_PARTITION * get_shuffle_partitions(
            blocks.sparkSession
        )

        def build_requests(rows: pa.Table) -> pa.Table:
            features, _ = index_features(rows, n_parts)
            return split_by_part(
                rows[block_col][0].as_py(), features, n_parts, {"features": features}
            )

        requests = blocks.groupBy(block_col).applyInArrow(
            build_requests, lists_schema({"features": "bigint"})
        )
        self.requests = repartition_by_keys(requests, "part")

    def by_part(self, model: DataFrame) -> DataFrame:
        """Add each model row's part as ``in_part`` and repartition by it."""
        part_expr = f"int(pmod(feature, {_HASH_PRIME}) % {self.n_parts}) AS in_part"
        return repartition_by_keys(
            model.selectExpr(
                "bigint(feature) AS feature", *weight_types(model), part_expr
            ),
            "in_part",
        )

    def fetch(self, model: DataFrame) -> DataFrame:
        """Return each weight column as a list per block and part, in request order, with null for missing features."""
        column_types = weight_types(model)

        def lookup_weights(requests: pa.Table, model_rows: pa.Table) -> pa.Table:
            matched = model_rows.take(
                pc.index_in(
                    flat(requests["features"]), model_rows["feature"].combine_chunks()
                )
            )
            return split_by_block(
                requests,
                {name: matched[name].combine_chunks() for name in column_types},
            )

        cogrouped = self.requests.groupBy("part").cogroup(
            self.by_part(model).groupBy("in_part")
        )
        return cogrouped.applyInArrow(lookup_weights, lists_schema(column_types))


class ExampleBlocks:
    """Examples hashed by ``keys`` into blocks of up to roughly ``size`` entries, with one block per partition."""

    def __init__(
        self, examples: DataFrame, keys: Sequence[str], n_entries: int, size: int
    ) -> None:
        self._count = max(
            examples.sparkSession.sparkContext.defaultParallelism,
            ceil_div(n_entries, size),
        )
        bucketed = examples.withColumn(
            "block", pmod(xxhash64(*keys), lit(self._count)).cast("int")
        )
        self.rows = bucketed.repartitionById(self._count, "block")

    def deliver(self, lists: DataFrame) -> DataFrame:
        """Co-partition ``lists`` with their destination blocks."""
        return lists.repartitionById(self._count, "for_block")


def with_weight_lists(
    examples: DataFrame, model: DataFrame, keys: Sequence[str], n_entries: int
) -> DataFrame:
    """Add each of the model's weight columns to the examples as a list aligned with ``feat_index``."""
    weight_cols = list(weight_types(model))
    example_cols = examples.columns
    blocks = ExampleBlocks(
        examples, keys, n_entries, _WEIGHTS_PER_BLOCK // len(weight_cols)
    )
    exchange = Exchange(blocks.rows)
    n_parts = exchange.n_parts

    def attach_weights(rows: pa.Table, fetched: pa.Table) -> pa.Table:
        _, inverse_indices = index_features(rows, n_parts)
        fetched = fetched.sort_by("part")
        result = rows.select(example_cols)
        for name in weight_cols:
            result = result.append_column(
                name,
                to_lists_like(
                    rows["feat_index"], flat(fetched[name]).take(inverse_indices)
                ),
            )
        return result

    weight_fields = (
        StructField(name, ArrayType(model.schema[name].dataType))
        for name in weight_cols
    )
    cogrouped = blocks.rows.groupBy("block").cogroup(
        blocks.deliver(exchange.fetch(model)).groupBy("for_block")
    )
    return cogrouped.applyInArrow(
        attach_weights, StructType([*examples.schema, *weight_fields])
    )


def weight_types(model: DataFrame) -> dict[str, str]:
    return {
        f"weight{suffix}": dict(model.dtypes)[f"weight{suffix}"]
        for suffix in get_weight_suffixes(model)
    }


def lists_schema(column_types: Mapping[str, str]) -> str:
    """Build the DDL schema for rows exchanged between a block and a part, with one array per given column."""
    return ", ".join(
        [
            "for_block int",
            "part int",
            *(f"{name} array<{dtype}>" for name, dtype in column_types.items()),
        ]
    )


def index_features(rows: pa.Table, n_parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct features in request order, and each entry's index into that array."""
    encoded = flat(rows["feat_index"]).dictionary_encode()
    features = encoded.dictionary.to_numpy().astype(np.int64)
    order = request_order(features, n_parts)
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    return features[order], ranks[encoded.indices.to_numpy()]


def request_order(features: np.ndarray, n_parts: int) -> np.ndarray:
    """Return the indices that sort by part and then by feature, making requests independent of input row order."""
    feature_order = np.argsort(features)
    return feature_order[
        np.argsort(_get_feature_part(features[feature_order], n_parts), kind="stable")
    ]


def split_by_part(
    block_id: int, features: np.ndarray, n_parts: int, columns: Mapping[str, Sequence]
) -> pa.Table:
    """Split a block's columns into one row per part. They must be aligned with ``features``, in request order."""
    part_ids = _get_feature_part(features, n_parts).astype(np.int32)
    starts = np.flatnonzero(np.diff(part_ids, prepend=-1))
    offsets = pa.array(np.append(starts, len(part_ids)), pa.int32())
    lists = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }
    return pa.table(
        {
            "for_block": np.full(len(starts), block_id, np.int32),
            "part": part_ids[starts],
            **lists,
        }
    )


def split_by_block(requests: pa.Table, columns: Mapping[str, pa.Array]) -> pa.Table:
    """Split a part's columns into one row per block. They must be aligned with the flattened requested features."""
    lists = {
        name: to_lists_like(requests["features"], values)
        for name, values in columns.items()
    }
    return pa.table(
        {"for_block": requests["for_block"], "part": requests["part"], **lists}
    )


def flat(lists: pa.ChunkedArray) -> pa.Array:
    # combine_chunks() copies the data even when there is only one chunk.
    return (
        lists.chunk(0) if lists.num_chunks == 1 else lists.combine_chunks()
    ).flatten()


def to_lists_like(template: pa.ChunkedArray, values: pa.Array) -> pa.Array:
    offsets = sizes_to_offsets(pc.list_value_length(template).to_numpy())
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _get_feature_part(features: np.ndarray, n_parts: int) -> np.ndarray:
    return (features % _HASH_PRIME % n_parts).astype(np.min_scalar_type(n_parts))
