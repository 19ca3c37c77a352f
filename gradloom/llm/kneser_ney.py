"""Interpolated Kneser-Ney character language models stored in sorted hash arrays (Chen and Goodman, 1999)."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from gradloom.llm.text import RaggedArray, build_alphabet, code_points

_SEPARATOR_CODE_POINT = ord(" ")
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D

# The lowest order backs off to a uniform distribution over an alphabet of this size.
_ALPHABET_SIZE = 1 << 14


def character_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, RaggedArray]:
    """Return the distinct n-grams as rows of code points, and each text as a sequence of indices into those rows.

    Letters are lowercased, and each run of non-letters after a letter collapses to one separator. A text has one
    n-gram per letter and separator, so a text without letters has none.
    """
    chars = code_points(pc.utf8_lower(texts))
    is_letter = np.strings.isalpha(build_alphabet(chars.values))[chars.values]
    symbols = RaggedArray(
        np.where(is_letter, chars.values, _SEPARATOR_CODE_POINT), chars.bounds
    ).where(is_letter | np.roll(is_letter, 1))
    if not len(symbols.values):
        return np.zeros((0, order), np.int32), symbols
    # Left-pad each text with separators as its initial context, then drop the n-grams that end in padding.
    pad_indices = np.repeat(symbols.bounds[:-1], order - 1)
    ngrams = sliding_window_view(
        np.insert(symbols.values, pad_indices, _SEPARATOR_CODE_POINT), order
    )
    valid_indices = np.flatnonzero(
        np.insert(np.ones(len(symbols.values), bool), pad_indices, False)[order - 1 :]
    )
    ngram_ids, unique_hashes = pd.factorize(
        _hash_ngrams(ngrams)[valid_indices], size_hint=1 << 15
    )
    unique_indices = np.empty(len(unique_hashes), np.int64)
    unique_indices[ngram_ids] = valid_indices
    return ngrams[unique_indices], RaggedArray(ngram_ids, symbols.bounds)


class NgramLevel(NamedTuple):
    """The n-grams of one order, possibly pruned, with their ``counts``.

    The other fields are computed before pruning: ``totals`` is the total count of each n-gram's context, and ``once``
    and ``twice`` are the numbers of n-grams with a count of 1 and 2.
    """

    ngrams: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    once: int
    twice: int


class CharacterModel:
    """A character model built from the counts of distinct n-grams. Lower orders use continuation counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        self._levels: list[tuple[_SortedHashTable, _SortedHashTable]] = []
        while ngrams.size:
            n_singletons = np.count_nonzero(counts == 1)
            n_doubletons = np.count_nonzero(counts == 2)
            _, context_ids = np.unique(
                _hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            context_totals = np.bincount(context_ids, counts)[context_ids]
            self._levels.insert(
                0,
                _smooth_level(
                    NgramLevel(
                        ngrams, counts, context_totals, n_singletons, n_doubletons
                    )
                ),
            )
            _, unique_indices, counts = np.unique(
                _hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[unique_indices, 1:]

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each n-gram's last character given its context."""
        probability = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
        for order, (discounted_probs, backoffs) in enumerate(self._levels, 1):
            suffixes = ngrams[:, -order:]
            probability = (
                discounted_probs.get(_hash_ngrams(suffixes), 0.0)
                + backoffs.get(_hash_ngrams(suffixes[:, :-1]), 1.0) * probability
            )
        return -np.log2(probability)


class PrunedCharacterModel(CharacterModel):
    """A model built from pruned levels, lowest order first. Pruned probability mass goes to the next lower order."""

    def __init__(self, levels: Iterable[NgramLevel]) -> None:
        self._levels = [_smooth_level(level) for level in levels]


class _SortedHashTable:
    """A lookup table sorted by hash and queried by binary search."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._values = values[order].astype(np.float32)

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self._hashes):
            return np.full(len(hashes), default)
        indices = np.minimum(
            np.searchsorted(self._hashes, hashes), len(self._hashes) - 1
        )
        return np.where(self._hashes[indices] == hashes, self._values[indices], default)


def _smooth_level(level: NgramLevel) -> tuple[_SortedHashTable, _SortedHashTable]:
    """Return each n-gram's discounted probability and each context's backoff weight (its remaining mass)."""
    discount = np.clip(level.once / max(level.once + 2 * level.twice, 1), 0.3, 0.9)
    discounted_probs = (level.counts - discount) / level.totals
    context_hashes, context_ids = np.unique(
        _hash_ngrams(level.ngrams[:, :-1]), return_inverse=True
    )
    return _SortedHashTable(
        _hash_ngrams(level.ngrams), discounted_probs
    ), _SortedHashTable(context_hashes, 1 - np.bincount(context_ids, discounted_probs))


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.int64)
    for characters in ngrams.T:
        hashes += characters
        hashes *= _HASH_MULTIPLIER
    return hashes
