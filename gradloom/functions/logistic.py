"""The logistic loss ln(1 + exp(-label * margin)) for labels -1 and 1, and related functions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def loss(margin: str = "margin", label: str = "label") -> Column:
    """Return the logistic loss in a numerically stable form that stays finite for extreme margins."""
    return expr(f"greatest(-{label} * {margin}, 0D) + log1p(exp(-abs({margin})))")


def probability(margin: str = "margin") -> Column:
    """Return the predicted probability of label 1."""
    return expr(f"1D / (1D + exp(-{margin}))")
