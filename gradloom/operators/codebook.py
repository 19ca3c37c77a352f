"""Dictionary encoding of frequent strings to reduce shuffle size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    octet_length,
    when,
)

from gradloom.arithmetic import ceil_div
from gradloom.operators.lookup import KeyFrequencySampler

_MAX_DICTIONARY_SIZE = 100
_MAX_TEXT_LENGTH = 256

# Spark's row format is word-aligned. A code takes one word, and a string takes as many as its bytes require.
_WORD_BYTES = 8


class DictionaryEncoder:
    """Encode a column's most frequent strings as integers. Other values are kept as is, so decoding is lossless.

    If encoding would increase the average row size, the dictionary stays empty and the encoder is a no-op.
    """

    def __init__(self, df: DataFrame, column: str) -> None:
        self.texts: list[str] = []
        # Skip collated strings (the collation is part of the type name), as distinct values could share a code.
        if dict(df.dtypes)[column] == "string":
            most_frequent = KeyFrequencySampler(df, column).commonest(
                _MAX_DICTIONARY_SIZE
            )
            frequencies = dict(
                most_frequent.where(octet_length(column) <= _MAX_TEXT_LENGTH).collect()
            )
            words_saved = sum(
                freq * ceil_div(len(text.encode()), _WORD_BYTES)
                for text, freq in frequencies.items()
            )
            if words_saved >= 1:
                self.texts = list(frequencies)

    def encode(self, df: DataFrame, column: str) -> DataFrame:
        """Replace ``column`` with 1-based codes. Values not in the dictionary get 0 and move to a separate column."""
        if not self.texts:
            return df
        code = array_position(lit(self.texts), col(column))
        return df.withColumns(
            {column: code, f"_rare_{column}": when(code == 0, col(column))}
        )

    def decode(self, df: DataFrame, column: str) -> DataFrame:
        """Restore the original values of a column produced by ``encode``."""
        if not self.texts:
            return df
        decoded = get(lit(self.texts), col(column).cast("int") - 1)
        return df.withColumn(column, coalesce(decoded, f"_rare_{column}")).drop(
            f"_rare_{column}"
        )
