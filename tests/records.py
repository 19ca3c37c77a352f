"""A byte-by-byte reference implementation of the record format, built on the protobuf package."""

import struct
from collections.abc import Iterator
from functools import cache

import pyarrow.parquet as pq
import pytest

_PROTO = """
name: "example.proto" syntax: "proto3"
message_type { name: "Bytes" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_BYTES } }
message_type { name: "Floats" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_FLOAT } }
message_type { name: "Ints" field { name: "value" number: 1 label: LABEL_REPEATED type: TYPE_INT64 } }
message_type {
  name: "Feature" oneof_decl { name: "kind" }
  field { name: "bytes" number: 1 type: TYPE_MESSAGE type_name: ".Bytes" oneof_index: 0 }
  field { name: "floats" number: 2 type: TYPE_MESSAGE type_name: ".Floats" oneof_index: 0 }
  field { name: "ints" number: 3 type: TYPE_MESSAGE type_name: ".Ints" oneof_index: 0 }
}
message_type {
  name: "Entry"
  field { name: "key" number: 1 type: TYPE_BYTES }
  field { name: "feature" number: 2 type: TYPE_MESSAGE type_name: ".Feature" }
}
message_type {
  name: "Features"
  field { name: "entries" number: 1 label: LABEL_REPEATED type: TYPE_MESSAGE type_name: ".Entry" }
}
message_type { name: "Example" field { name: "features" number: 1 type: TYPE_MESSAGE type_name: ".Features" } }
"""


def _import_protobuf(module: str):
    return pytest.importorskip(f"google.protobuf.{module}")


@cache
def _build_example_message_class() -> type:
    descriptor = _import_protobuf("text_format").Parse(
        _PROTO, _import_protobuf("descriptor_pb2").FileDescriptorProto()
    )
    return _import_protobuf("message_factory").GetMessages([descriptor])["Example"]


def _crc_of_byte(value: int) -> int:
    for _ in range(8):
        value = value >> 1 ^ (0x82F63B78 if value & 1 else 0)
    return value


_CRC_TABLE = [_crc_of_byte(value) for value in range(256)]


def crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc = crc >> 8 ^ _CRC_TABLE[(crc ^ byte) & 255]
    return crc ^ 0xFFFFFFFF


def masked_crc32c(data: bytes) -> bytes:
    crc = crc32c(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + masked_crc32c(length) + payload + masked_crc32c(payload)


def payload(**features: list) -> bytes:
    example = _build_example_message_class()()
    for key, values in features.items():
        kind = (
            {int: "ints", float: "floats", bytes: "bytes"}[type(values[0])]
            if values
            else None
        )
        feature = example.features.entries.add(key=key.encode()).feature
        if kind:
            getattr(feature, kind).value.extend(values)
    return example.SerializeToString()


def frames(data: bytes) -> Iterator[tuple[int, str, bytes | None]]:
    """Yield each frame's offset, status and payload, stopping after a corrupt length or truncated frame."""
    offset = 0
    while offset < len(data):
        length = data[offset : offset + 8]
        length_crc = data[offset + 8 : offset + 12]
        end = offset + 12 + int.from_bytes(length, "little")
        if len(length_crc) == 4 and length_crc != masked_crc32c(length):
            yield offset, "bad_length", None
            return
        if end + 4 > len(data):
            yield offset, "truncated", None
            return
        body = data[offset + 12 : end]
        yield (
            (offset, "ok", body)
            if data[end : end + 4] == masked_crc32c(body)
            else (offset, "bad_payload", None)
        )
        offset = end + 4


def parse(data: bytes | None) -> tuple:
    """Parse a payload into a (status, label, indices, values) tuple."""
    try:
        features = {
            entry.key: entry.feature
            for entry in _build_example_message_class()
            .FromString(data)
            .features.entries
        }
    except (_import_protobuf("message").DecodeError, TypeError):
        return "malformed", None, None, None
    feature_lists = []
    for key, kind in ((b"label", "ints"), (b"index", "ints"), (b"value", "floats")):
        if key in features and features[key].WhichOneof("kind") not in (None, kind):
            return "wrong_type", None, None, None
        feature_lists.append(
            list(getattr(features[key], kind).value) if key in features else []
        )
    labels, indices, values = feature_lists
    return (
        ("ok", labels[0], indices, values)
        if len(labels) == 1
        else ("label_count", None, None, None)
    )


def read_decoded_frames(data_dir: str) -> list[dict]:
    """Return every frame of the ``record_files`` table in stored order, with its parsed payload fields."""
    files = pq.read_table(f"{data_dir}/record_files.parquet").to_pylist()
    rows = []
    for file in sorted(files, key=lambda file: (file["shard"], file["file_id"])):
        for record_no, (_, status, body) in enumerate(frames(file["file_bytes"])):
            parsed = dict(
                zip(("payload", "label", "feat_index", "feat_value"), parse(body))
            )
            location = {
                "file_id": file["file_id"],
                "record_no": record_no,
                "shard": file["shard"],
            }
            rows.append(location | parsed | {"frame": status})
    return rows
