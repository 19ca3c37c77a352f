"""Convert between serialized examples and typed columns using a declared schema.

A payload is the protobuf message ``Example{1: Features{1: map<string, Feature>}}``, where a feature
is a list of byte strings, floats or integers.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gradloom.sources.buffers import build_binary_array, sizes_to_offsets
from gradloom.sources.wire import (
    DELIMITED,
    FIXED32,
    VARINT,
    Fields,
    MessageBatch,
    encode_varints,
)

# Element type -> (field number of its list within a feature, wire type of an unpacked element).
_LIST_ENCODINGS = {
    "binary": (1, DELIMITED),
    "float": (2, FIXED32),
    "bigint": (3, VARINT),
}


class PayloadField(NamedTuple):
    """Maps a payload key to an output column.

    ``element_type`` is ``bigint``, ``float`` or ``binary``. Without a ``length`` the field is a
    variable-length list, and empty if missing. Otherwise it must have exactly ``length`` values, and a
    length of 1 produces a scalar.
    """

    key: str
    column: str
    element_type: str
    length: int | None = None


EXAMPLE_FIELDS = (
    PayloadField("label", "label", "bigint", length=1),
    PayloadField("index", "feat_index", "bigint"),
    PayloadField("value", "feat_value", "float"),
)


def parse_payloads(
    records: DataFrame,
    fields: Sequence[PayloadField] = EXAMPLE_FIELDS,
    keep_payload: bool = False,
) -> DataFrame:
    """Replace the ``payload`` column with a ``status`` and one column per declared field.

    The status is the first of ``malformed``, ``wrong_type`` and ``<key>_count`` that applies, or
    ``ok``. The fields are null unless it is ``ok``. Undeclared keys are ignored, and duplicate keys
    use the last value. With ``keep_payload``, the ``payload`` column is retained for failed rows.
    """
    if (
        unknown_types := {field.element_type for field in fields}
        - _LIST_ENCODINGS.keys()
    ):
        raise ValueError(
            f"payload fields are one of {sorted(_LIST_ENCODINGS)}, not {sorted(unknown_types)}"
        )
    columns = ["status string", *(["payload binary"] if keep_payload else [])]
    for field in fields:
        column_type = (
            field.element_type if field.length == 1 else f"array<{field.element_type}>"
        )
        columns.append(f"`{field.column}` {column_type}")
    schema = StructType(
        [*records.drop("payload").schema, *StructType.fromDDL(", ".join(columns))]
    )
    names = schema.names

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            status, values = decode_payloads(batch["payload"], fields)
            failed_payloads = (
                [pc.if_else(status == "ok", None, batch["payload"])]
                if keep_payload
                else []
            )
            passthrough = batch.drop_columns("payload").columns
            yield pa.record_batch(
                [
                    *passthrough,
                    pa.array(status, pa.string()),
                    *failed_payloads,
                    *values,
                ],
                names,
            )

    return records.mapInArrow(parse_batches, schema)


def decode_payloads(
    payloads: pa.Array, fields: Sequence[PayloadField]
) -> tuple[np.ndarray, list[pa.Array]]:
    """Decode a binary column into a status per payload and one column per field."""
    batch = MessageBatch(payloads)
    feature_maps = batch.children(batch.roots).tagged(1, DELIMITED)
    entries = batch.children(feature_maps).tagged(1, DELIMITED)
    # A map entry is a message with the key in field 1 and the feature in field 2.
    entry_fields = batch.children(entries)
    keys = entry_fields.tagged(1, DELIMITED).last_per_parent()
    key_names, _ = batch.strings(keys)
    # An extra slot after the entries holds an empty, untyped list as a sentinel for missing keys.
    sentinel_index = len(entries.row)
    list_numbers, lists = _read_lists(
        batch, entry_fields.tagged(2, DELIMITED), sentinel_index + 1
    )

    failures = {
        "malformed": batch.malformed,
        "wrong_type": np.zeros(len(payloads), bool),
    }
    columns = []
    for field in fields:
        matching_entries = keys.parent[
            pc.equal(key_names, field.key.encode()).to_numpy(zero_copy_only=False)
        ]
        last_match = np.full(len(payloads), -1)
        np.maximum.at(last_match, entries.row[matching_entries], matching_entries)
        entry_indices = np.where(last_match < 0, sentinel_index, last_match)
        columns.append(lists[field.element_type].take(entry_indices))
        failures["wrong_type"] |= ~np.isin(
            list_numbers[entry_indices], [0, _LIST_ENCODINGS[field.element_type][0]]
        )
        if field.length is not None:
            failures[f"{field.key}_count"] = (
                pc.list_value_length(columns[-1]).to_numpy() != field.length
            )

    status = np.select(list(failures.values()), list(failures), "ok")
    valid_indices = pa.array(np.arange(len(payloads)), mask=status != "ok")
    columns = [column.take(valid_indices) for column in columns]
    return status, [
        pc.list_element(c, 0) if field.length == 1 else c
        for field, c in zip(fields, columns)
    ]


def _read_lists(
    batch: MessageBatch, features: Fields, n_entries: int
) -> tuple[np.ndarray, dict]:
    """Return each map entry's list field number (0 if unset) and its values by element type."""
    lists = batch.children(features)
    lists = lists._replace(parent=features.parent[lists.parent])
    lists = lists.pick(
        (lists.wire_type == DELIMITED) & (lists.number <= len(_LIST_ENCODINGS))
    )
    last_lists = lists.last_per_parent()
    list_numbers = np.zeros(n_entries, np.int64)
    list_numbers[last_lists.parent] = last_lists.number
    # Protobuf oneof semantics: lists of the same type are concatenated; a different type replaces all earlier lists.
    replaced = lists.pick(lists.number != list_numbers[lists.parent])
    replaced_end_offsets = np.zeros(n_entries, np.int64)
    np.maximum.at(replaced_end_offsets, replaced.parent, replaced.end)

    readers = {"binary": batch.strings, "float": batch.floats, "bigint": batch.integers}
    by_type = {}
    for element_type, (field_number, unpacked_wire_type) in _LIST_ENCODINGS.items():
        typed_lists = lists.tagged(field_number, DELIMITED)
        chunks = batch.children(typed_lists).tagged(1, DELIMITED, unpacked_wire_type)
        values, counts = readers[element_type](chunks)
        entry_indices = typed_lists.parent[chunks.parent]
        keep_mask = chunks.start > replaced_end_offsets[entry_indices]
        offsets = sizes_to_offsets(
            np.bincount(entry_indices, counts * keep_mask, n_entries)
        )
        by_type[element_type] = pa.ListArray.from_arrays(
            offsets, values.filter(np.repeat(keep_mask, counts))
        )
    return list_numbers, by_type


def encode_payloads(
    batch: pa.RecordBatch, fields: Sequence[PayloadField] = EXAMPLE_FIELDS
) -> pa.Array:
    """Serialize the declared columns of a batch. These columns must not contain nulls."""
    entries = []
    for field in fields:
        column = batch[field.column]
        elements = column if field.length == 1 else column.flatten()
        if field.element_type == "bigint":
            body = encode_varints(elements.to_numpy())
        elif field.element_type == "float":
            body = build_binary_array(
                elements.to_numpy().astype("<f4"), 4 * np.arange(len(elements) + 1)
            )
        else:
            body = _encode_delimited_field(1, elements)
        if field.length != 1:
            offsets = sizes_to_offsets(pc.list_value_length(column).to_numpy())
            body = pc.binary_join(pa.ListArray.from_arrays(offsets, body), b"")
        values = (
            body if field.element_type == "binary" else _encode_delimited_field(1, body)
        )
        feature = _encode_delimited_field(
            _LIST_ENCODINGS[field.element_type][0], values
        )
        key = pa.repeat(field.key.encode(), len(batch))
        entries.append(
            _encode_delimited_field(
                1, _encode_delimited_field(1, key), _encode_delimited_field(2, feature)
            )
        )
    return _encode_delimited_field(1, *entries)


def _encode_delimited_field(field_number: int, *parts: pa.Array) -> pa.Array:
    """Concatenate ``parts`` row-wise and encode each result as a length-delimited field."""
    length = encode_varints(sum(pc.binary_length(part).to_numpy() for part in parts))
    return pc.binary_join_element_wise(
        bytes([field_number << 3 | DELIMITED]), length, *parts, b""
    )
