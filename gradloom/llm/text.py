"""Vectorized extraction of words, lines and characters from a text column into flat NumPy arrays.

Words are delimited by space, tab, line feed, vertical tab, form feed and carriage return. Null text is treated
as empty. Words and shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradloom.sources.buffers import get_byte_ranges, sizes_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
).view(np.int64)


class RaggedArray(NamedTuple):
    """Flat values with per-text offsets. The values of text k are ``values[bounds[k]:bounds[k + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, one number or boolean per value, within each text."""
        totals = np.zeros(len(self.bounds) - 1, np.result_type(weights, np.int64))
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.bounds[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray(self.values[mask], sizes_to_offsets(self.totals(mask)))


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return each text's UTF-8 bytes plus a trailing line feed, so that no word or line spans two texts."""
    data, starts, ends = get_byte_ranges(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
    )
    return RaggedArray(data[: ends[-1]], np.append(starts, ends[-1]))


def code_points(texts: pa.Array) -> RaggedArray:
    """Return each text's code points plus a trailing line feed."""
    codepoints = np.frombuffer(
        utf8_bytes(texts).values.tobytes().decode().encode("utf-32-le"), np.int32
    )
    return RaggedArray(
        codepoints, sizes_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy() + 1)
    )


def build_alphabet(codepoints: np.ndarray) -> np.ndarray:
    """Return all characters up to the maximum of ``codepoints``, for building lookup tables indexed by code point."""
    return np.arange(codepoints.max(initial=0) + 1, dtype=np.uint32).view("U1")


def word_counts(texts: pa.Array) -> np.ndarray:
    data = utf8_bytes(texts)
    return np.diff(np.searchsorted(_word_boundaries(data.values)[::2], data.bounds))


def word_hashes(texts: pa.Array) -> RaggedArray:
    data = utf8_bytes(texts)
    starts, ends = _word_boundaries(data.values).reshape(-1, 2).T
    return RaggedArray(
        _span_hashes(data.values, starts, ends), np.searchsorted(starts, data.bounds)
    )


def line_hashes(texts: pa.Array) -> RaggedArray:
    """Hash each non-blank line."""
    data = utf8_bytes(texts)
    ends = np.flatnonzero(data.values == ord("\n")) + 1
    starts = np.append(0, ends[:-1])
    has_word = np.logical_or.reduceat(_is_word_byte(data.values), starts)
    starts, ends = starts[has_word], ends[has_word]
    return RaggedArray(
        _span_hashes(data.values, starts, ends), np.searchsorted(starts, data.bounds)
    )


def shingle_hashes(words: RaggedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the shingle starting at each word, and whether it has ``width`` words before its text ends."""
    remaining = np.repeat(words.bounds[1:], words.sizes) - np.arange(len(words.values))
    hashes = words.values
    for shift in range(1, width):
        hashes = mix(hashes) + np.roll(words.values, -shift) * (remaining > shift)
    return mix(hashes), remaining >= width


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    bits = values.astype(np.int64, copy=False).view(np.uint64) + _GOLDEN
    bits ^= bits >> 30
    bits *= _MIX_1
    bits ^= bits >> 27
    bits *= _MIX_2
    bits ^= bits >> 31
    return bits.view(np.int64)


def read_int64_at(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Read little-endian 64-bit integers from ``data`` at byte ``offsets``, which may be unaligned."""
    return np.ndarray((len(data) - 7,), "<i8", data, strides=(1,))[offsets]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the start and end offsets of every word, interleaved."""
    return np.flatnonzero(np.diff(_is_word_byte(data), prepend=False))


def _span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash non-empty byte spans in 8-byte blocks, mixing each block with its distance from the end of the span."""
    block_counts = (ends - starts + 7) >> 3
    block_bounds = sizes_to_offsets(block_counts)
    offsets = np.repeat(starts - 8 * block_bounds[:-1], block_counts) + np.arange(
        0, 8 * block_bounds[-1], 8
    )
    remaining = np.repeat(ends, block_counts) - offsets
    padded = np.append(data, np.zeros(8, np.uint8))
    hashes = mix(
        (read_int64_at(padded, offsets) & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
        ^ mix(remaining)
    )
    return np.diff(sizes_to_offsets(hashes)[block_bounds])
