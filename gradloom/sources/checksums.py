"""Masked CRC-32C checksums for record files: the CRC rotated right by 15 bits, plus a constant."""

import numpy as np
import pyarrow as pa

from gradloom.sources.buffers import get_byte_ranges

# Defined by the file format: the reflected CRC-32C polynomial and the offset added to the rotated CRC.
_POLYNOMIAL = 0x82F63B78
_MASK_OFFSET = 0xA282EAD8

_UINT32_MASK = 0xFFFFFFFF

# Bytes consumed per vectorized iteration, largest first; smaller strides handle the remainder.
_STRIDES = (64, 8, 1)


def _build_crc_tables() -> np.ndarray:
    """Build slicing-by-N lookup tables, where row d holds each byte's CRC contribution when d bytes follow it."""
    crc_states = [np.arange(256, dtype=np.uint32)]
    for _ in range(8 * _STRIDES[0]):
        crc = crc_states[-1]
        crc_states.append((crc >> 1) ^ ((crc & 1) * np.uint32(_POLYNOMIAL)))
    return np.array(crc_states[8::8])


_CRC_TABLES = _build_crc_tables()
_LAST_BYTE_TABLE = _CRC_TABLES[0].tolist()


def compute_checksum(data: bytes) -> int:
    """Compute the masked CRC-32C of a short byte string, such as a frame's length field."""
    crc = _UINT32_MASK
    for byte in data:
        crc = (crc >> 8) ^ _LAST_BYTE_TABLE[(crc ^ byte) & 0xFF]
    return _mask_crc(crc ^ _UINT32_MASK)


def compute_checksums(binary_array: pa.Array) -> np.ndarray:
    """Compute the masked CRC-32C of each row in a binary array, vectorized across rows with bytes remaining."""
    data, starts, ends = get_byte_ranges(binary_array)
    cursor = starts.copy()
    crc = np.full(len(binary_array), _UINT32_MASK, "<u4")
    for stride in _STRIDES:
        byte_offsets = np.arange(stride)
        active_rows = np.flatnonzero(ends - cursor >= stride)
        while active_rows.size:
            # XOR the running CRC into the block's first four bytes. With stride 1, its upper three bytes carry over.
            block = data[cursor[active_rows, None] + byte_offsets]
            block[:, :4] ^= crc[active_rows].view(np.uint8).reshape(-1, 4)[:, :stride]
            carry = crc[active_rows] >> 8 if stride == 1 else 0
            crc[active_rows] = carry ^ np.bitwise_xor.reduce(
                _CRC_TABLES[byte_offsets[::-1], block], axis=1
            )
            cursor[active_rows] += stride
            active_rows = active_rows[ends[active_rows] - cursor[active_rows] >= stride]
    return _mask_crc(~crc)


def _mask_crc(crc: int | np.ndarray) -> int | np.ndarray:
    return (((crc >> 15) | (crc << 17)) + _MASK_OFFSET) & _UINT32_MASK
