"""Elias-Fano coding of sorted integers with random access and successor search (Vigna, "Quasi-succinct indices", 2013)."""

from functools import cached_property

import numpy as np

from gradloom.llm.text import read_int64_at

_MAX_LOW_BITS = 56


def encode(values: np.ndarray) -> np.ndarray:
    """Encode n sorted integers in [0, u] into 64-bit words, using about 2 + log2(u / n) bits per value.

    The low bits of all values are packed contiguously. Value k sets bit ``k + its high bits`` of a second bit vector.
    """
    n_values = len(values)
    max_value = int(values.max(initial=0))
    low_width = min(
        max((max_value // max(n_values, 1)).bit_length() - 1, 0), _MAX_LOW_BITS
    )
    low_bits = np.unpackbits(
        values.astype("<i8").view(np.uint8).reshape(-1, 8),
        axis=1,
        count=low_width,
        bitorder="little",
    )
    high_bits = np.zeros(n_values + (max_value >> low_width) + 1, np.uint8)
    high_bits[(values >> low_width) + np.arange(n_values)] = 1
    low_words = _words(low_bits)
    return np.concatenate(
        [np.array([low_width, len(low_words)], np.uint64), low_words, _words(high_bits)]
    )


class EliasFano:
    """A view over the output of ``encode``, which may be memory-mapped. All methods are vectorized.

    There are typically about as many queries as values, so every one and zero in the high bit vector is indexed
    on first use. The low bits, which make up most of the file, are read in place.
    """

    def __init__(self, words: np.ndarray) -> None:
        self._width, n_low_words = words[:2].tolist()
        self._low = words[2 : 2 + n_low_words].view(np.uint8)
        self._high = words[2 + n_low_words :].view(np.uint8)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones[indices] - indices) << self._width | self._low_bits(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value at or above each target, and whether it is an exact match."""
        target_high = np.minimum(targets >> self._width, len(self._zeros) - 1)
        target_low = targets & ((1 << self._width) - 1)
        # Values with the same high bits as the target form a bucket between two consecutive zeros.
        start = np.where(
            target_high > 0, self._zeros[target_high - 1] - target_high + 1, 0
        )
        bucket_end = self._zeros[target_high] - target_high
        end = bucket_end.copy()
        active = np.flatnonzero(start < end)
        while len(active):
            left, right = start[active], end[active]
            mid = (left + right) >> 1
            is_below = self._low_bits(mid) < target_low[active]
            start[active] = left = np.where(is_below, mid + 1, left)
            end[active] = right = np.where(is_below, right, mid)
            active = active[left < right]
        return start, (start < bucket_end) & (self._low_bits(start) == target_low)

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return read_int64_at(self._low, bit_offsets >> 3) >> (bit_offsets & 7) & (
            (1 << self._width) - 1
        )

    @cached_property
    def _ones(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self._high, bitorder="little").view(bool))

    @cached_property
    def _zeros(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(~self._high, bitorder="little").view(bool))


def _words(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, padded with at least one zero word so that reads near the end stay in bounds."""
    packed = np.packbits(bits, bitorder="little")
    return np.append(packed, np.zeros(8 + -len(packed) % 8, np.uint8)).view(np.uint64)
