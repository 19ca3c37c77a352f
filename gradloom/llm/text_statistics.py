"""Per-text statistics: word, character class and repetition counts."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from gradloom.llm.frames import with_computed_columns
from gradloom.llm.text import (
    RaggedArray,
    build_alphabet,
    code_points,
    line_hashes,
    mix,
    shingle_hashes,
    word_hashes,
)

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_upper",
    "n_digits",
    "n_punctuation",
)

_SYMBOLS = "#*$%&|<>"
_WHITESPACE = " \t\n\v\f\r"
_REPEAT_WINDOW = 5
_KINDS = _BLANK, _SYMBOL, _UPPER, _LETTER, _DIGIT, _PUNCTUATION = range(6)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns, computed over the full ``text``. All are 0 for null or empty text.

    ``word_chars`` counts the code points in words and ``n_symbols`` counts the characters ``#*$%&|<>``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered
    by a five-word shingle that occurs more than once in the text.
    """
    return with_computed_columns(
        docs, _compute_statistics, ", ".join(f"{name} bigint" for name in STATISTICS)
    )


def _compute_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = word_hashes(texts)
    lines = line_hashes(texts)
    char_counts = _count_character_kinds(code_points(texts))
    hashes, is_complete = shingle_hashes(words, _REPEAT_WINDOW)
    is_repeat_start = (
        _duplicate_mask(RaggedArray(hashes, words.bounds), keep=False) & is_complete
    )
    in_repeat = np.logical_or.reduce(
        [np.roll(is_repeat_start, shift) for shift in range(_REPEAT_WINDOW)]
    )
    return [
        words.sizes,
        char_counts.sum(axis=0) - char_counts[_BLANK],
        char_counts[_SYMBOL],
        lines.totals(_duplicate_mask(lines, keep="first")),
        words.totals(in_repeat),
        words.totals(~_duplicate_mask(words, keep="first")),
        char_counts[_UPPER],
        char_counts[_DIGIT],
        char_counts[_PUNCTUATION],
    ]


def _duplicate_mask(hashes: RaggedArray, keep: str | bool) -> np.ndarray:
    """Flag duplicate values within each text. ``keep`` works as in ``pandas.Index.duplicated``."""
    return pd.Index(hashes.values + mix(hashes.owners)).duplicated(keep)


def _count_character_kinds(codepoints: RaggedArray) -> np.ndarray:
    """Return character counts with one row per character kind and one column per text."""
    alphabet = build_alphabet(codepoints.values)
    kind_masks = {
        _BLANK: np.isin(alphabet, list(_WHITESPACE)),
        _SYMBOL: np.isin(alphabet, list(_SYMBOLS)),
        _UPPER: np.strings.isupper(alphabet),
        _LETTER: np.strings.isalpha(alphabet),
        _DIGIT: np.strings.isdigit(alphabet),
    }
    n_texts = len(codepoints.sizes)
    kind_offsets = (
        np.select(list(kind_masks.values()), list(kind_masks), _PUNCTUATION) * n_texts
    )
    return np.bincount(
        kind_offsets[codepoints.values] + codepoints.owners,
        minlength=len(_KINDS) * n_texts,
    ).reshape(-1, n_texts)
