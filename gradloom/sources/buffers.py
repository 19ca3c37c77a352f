"""Conversions between Arrow binary arrays and flat NumPy views for vectorized batch processing."""

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return Arrow list or binary array offsets: 0 followed by the cumulative sum of ``sizes``."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_byte_ranges(
    binary_array: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a binary array's data buffer and the start and end offsets of each row."""
    large_array = binary_array.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = large_array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_array.offset : large_array.offset + len(large_array) + 1
    ]
    return np.frombuffer(data_buffer or b"", np.uint8), offsets[:-1], offsets[1:]


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose row k holds the bytes of ``data`` from ``offsets[k]`` to ``offsets[k + 1]``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
