"""Exact integer arithmetic for sizes that may be too large to represent exactly as floats."""

import math


def ceil_div(numerator: int, denominator: int) -> int:
    return -(-numerator // denominator)


def ceil_sqrt(value: int) -> int:
    return math.isqrt(value - 1) + 1 if value else 0
