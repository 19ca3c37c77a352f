"""Deterministic random numbers that depend only on a seed and integer keys.

``rand()`` depends on partitioning and row order. These functions are hash-based, so they produce
the same values across task retries and cluster sizes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    expr,
    ln,
    radians,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

# A float has a 24-bit significand, so 24 random bits scale to an exactly representable float below 1.
FLOAT_BITS = 24
_DOUBLE_BITS = 52


def shuffle_key(seed: int, *keys: Column | str) -> Column:
    """Return a 64-bit hash of the seed and keys. Sorting by it gives a uniform random permutation."""
    bigint_keys = (
        expr(f"bigint({key})") if isinstance(key, str) else key.cast("bigint")
        for key in keys
    )
    return xxhash64(expr(f"{seed}L"), *bigint_keys)


def random_bits(num_bits: int, seed: int, *keys: Column | str) -> Column:
    """Return a uniform integer from 0 to ``2 ** num_bits - 1``."""
    return shiftrightunsigned(shuffle_key(seed, *keys), 64 - num_bits)


def uniform_float(seed: int, *keys: Column | str) -> Column:
    """Return a uniform float in [0, 1)."""
    return (random_bits(FLOAT_BITS, seed, *keys) * 2.0**-FLOAT_BITS).cast("float")


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform double strictly between 0 and 1."""
    return (random_bits(_DOUBLE_BITS, seed, *keys) + 0.5) * 2.0**-_DOUBLE_BITS


def normal(seed: int, *keys: Column | str) -> Column:
    """Return a standard normal double using the Box-Muller transform."""
    radius = sqrt(ln(uniform(seed, *keys, "0")) * -2.0)
    return radius * cos(radians(uniform(seed, *keys, "1") * 360.0))
