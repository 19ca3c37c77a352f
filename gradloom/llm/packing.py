"""Compact serialization for matrices of mostly small integers, so that a shuffle row can hold thousands of n-grams."""

import struct

import numpy as np
import pyarrow as pa

_NUM_BYTE_PLANES = 3
_OVERFLOW_SENTINEL = (1 << 8 * _NUM_BYTE_PLANES) - 1
_HEADER_FORMAT = "<BII"
_HEADER_SIZE = struct.calcsize(_HEADER_FORMAT)


def pack(matrix: np.ndarray) -> bytes:
    """Compress non-negative 64-bit integers as byte planes, appending the few overflow values uncompressed."""
    clipped = np.minimum(matrix, _OVERFLOW_SENTINEL).astype("<u4", order="C")
    planes = clipped.view(np.uint8).reshape(-1, 4)[:, :_NUM_BYTE_PLANES].T
    body = pa.Codec("zstd", 1).compress(planes.tobytes(), asbytes=True)
    return (
        struct.pack(_HEADER_FORMAT, *matrix.shape, len(body))
        + body
        + matrix[clipped == _OVERFLOW_SENTINEL].astype("<i8").tobytes()
    )


def unpack(packed: bytes) -> np.ndarray:
    n_rows, n_cols, body_size = struct.unpack_from(_HEADER_FORMAT, packed)
    body_end = _HEADER_SIZE + body_size
    body = pa.Codec("zstd").decompress(
        packed[_HEADER_SIZE:body_end], _NUM_BYTE_PLANES * n_rows * n_cols
    )
    int64_bytes = np.zeros((n_rows * n_cols, 8), np.uint8)
    for byte_index, plane in enumerate(
        np.frombuffer(body, np.uint8).reshape(_NUM_BYTE_PLANES, n_rows * n_cols)
    ):
        int64_bytes[:, byte_index] = plane
    matrix = int64_bytes.view("<i8").reshape(n_rows, n_cols)
    matrix[matrix == _OVERFLOW_SENTINEL] = np.frombuffer(packed[body_end:], "<i8")
    return matrix
