"""Validation rules for examples, gradient pushes, matrix tiles and matrix cells."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Default length of the weight vector: feature indices range from 0 to NUM_FEATURES - 1.
NUM_FEATURES = 33_762_578

VALID = "valid"


def is_finite(value: str) -> Column:
    """Return whether the value is finite: false for null, NaN and positive or negative infinity."""
    return expr(_is_finite_sql(value))


def example_validation_status(num_features: int = NUM_FEATURES) -> Column:
    """Return ``'valid'``, or the first reason an example cannot be used for training."""
    return _first_failed_check(
        {
            "bad_label": "label IN (-1, 1)",
            **_sparse_vector_checks("feat_value", num_features),
        }
    )


def entries_validation_status(num_features: int = NUM_FEATURES) -> Column:
    """Return ``'valid'``, or the first reason an example cannot be scored. The label is not checked."""
    return _first_failed_check(_sparse_vector_checks("feat_value", num_features))


def push_validation_status(num_features: int = NUM_FEATURES) -> Column:
    """Return ``'valid'``, or the first reason a gradient push cannot be applied."""
    return _first_failed_check(
        {"no_updates": "n_updates >= 1", **_sparse_vector_checks("delta", num_features)}
    )


def tile_validation_status(tile_size: int) -> Column:
    """Return ``'valid'``, or the first reason a tile is invalid."""
    return _first_failed_check(
        {
            "bad_position": "bi >= 0 AND bj >= 0",
            "bad_shape": f"n_rows BETWEEN 1 AND {tile_size} AND n_cols BETWEEN 1 AND {tile_size}",
            "cell_count": "size(cells) = bigint(n_rows) * n_cols",
            "bad_cell": _all_finite_sql("cells"),
        }
    )


def is_usable_cell() -> Column:
    """Return whether a coordinate-format row ``(i, j, v)`` has non-negative indices and a finite value."""
    return expr(f"(i >= 0 AND j >= 0) IS TRUE AND {_is_finite_sql('v')}")


def _first_failed_check(checks: dict[str, str]) -> Column:
    cases = (
        f"WHEN ({check}) IS NOT TRUE THEN '{reason}'"
        for reason, check in checks.items()
    )
    return expr(f"CASE {' '.join(cases)} ELSE '{VALID}' END")


def _is_finite_sql(value: str) -> str:
    return f"(abs({value}) < double('inf')) IS TRUE"


# The array checks avoid higher-order functions, which would disable whole-stage codegen for the entire filter.
# They detect null elements with array_contains, which returns null instead of false if the array contains a null.
def _sparse_vector_checks(values_col: str, num_features: int) -> dict[str, str]:
    return {
        "null_list": f"feat_index IS NOT NULL AND {values_col} IS NOT NULL",
        "length_mismatch": f"size(feat_index) = size({values_col})",
        "bad_index": "size(feat_index) = 0 OR (NOT array_contains(feat_index, -1L)"
        f" AND array_min(feat_index) >= 0 AND array_max(feat_index) < {num_features})",
        "bad_value": _all_finite_sql(values_col),
    }


def _all_finite_sql(values_col: str) -> str:
    # Spark sorts NaN above infinity, so the array_max check also catches NaN.
    return f"size({values_col}) = 0 OR (NOT array_contains({values_col}, float('-inf')) AND array_max({values_col}) < float('inf'))"
