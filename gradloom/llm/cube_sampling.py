"""Balanced sampling with the cube method (Deville and Tillé, 2004), for strata of any size.

The flight phase randomly updates inclusion probabilities, preserving the expected row count and expected total size,
until nearly all are 0 or 1. Each stratum is partitioned into cells that run this phase independently; undecided rows
are then pooled and processed again (Chauvet, 2009). The landing phase rounds the last few rows of each stratum to
minimize the balancing error.
"""

import math
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from gradloom.llm.frames import materialize, join_lookup

LANDING_ROWS = 10

_ROUNDING_TOLERANCE = 1e-9

# In the landing phase, a count error of one row costs as much as a size error of this fraction of the mean row size.
_ROW_COUNT_WEIGHT = 0.05


def balanced_sample(
    units_df: DataFrame, max_stratum_rows: int, seed: int = 0, rows_per_cell: int = 2048
) -> DataFrame:
    """Round every ``probability`` to 0 or 1, approximately preserving each stratum's expected count and ``size``.

    ``units_df`` must also contain ``stratum``, its row count ``stratum_rows`` and a hash ``key``; other columns pass
    through. Each task holds about ``rows_per_cell`` rows at a time. The result is deterministic for a given seed, up
    to ties between rows with the same key and size. The exception is skewed keys with more than ``rows_per_cell``
    rows, which are salted by input partition ID.
    """
    if rows_per_cell < 2 * LANDING_ROWS:
        raise ValueError(f"cell_rows must be at least {2 * LANDING_ROWS}")

    def sample_cell(cell: pa.Table) -> pa.Table:
        sizes = cell["size"].to_numpy()
        keys = cell["key"].to_numpy()
        order = np.lexsort((keys, -sizes))
        rng = np.random.default_rng([seed, len(cell), int(keys.min()) % (1 << 63)])
        probabilities = run_flight_phase(
            cell["probability"].to_numpy()[order], sizes[order], rng
        )
        if cell["stratum_rows"][0].as_py() <= rows_per_cell:
            probabilities = run_landing_phase(probabilities, sizes[order], rng)
        return cell.set_column(
            cell.column_names.index("probability"),
            "probability",
            [probabilities[order.argsort()]],
        )

    skewed_keys_df = materialize(
        units_df.groupBy("key")
        .agg(expr(f"count(*) > {rows_per_cell} AS salt"))
        .where("salt")
    )
    flagged_df = join_lookup(units_df, col("key"), skewed_keys_df, "key")
    pending_df = flagged_df.withColumn(
        "salt", expr("IF(salt, spark_partition_id(), 0)")
    )
    decided_dfs = []
    for level in count():
        n_cells_expr = f"ceil(stratum_rows / {rows_per_cell})"
        bucketed_df = pending_df.withColumn(
            "cell", expr(f"pmod(xxhash64({level}, key, salt), {n_cells_expr})")
        )
        sampled_df = materialize(
            bucketed_df.groupBy("stratum", "cell").applyInArrow(
                sample_cell, bucketed_df.schema
            )
        )
        decided_dfs.append(
            sampled_df.where("probability IN (0, 1)").select(*units_df.columns)
        )
        if max_stratum_rows <= rows_per_cell:
            break
        pending_df = sampled_df.where("probability NOT IN (0, 1)").withColumn(
            "stratum_rows", expr(n_cells_expr) * LANDING_ROWS
        )
        max_stratum_rows = math.ceil(max_stratum_rows / rows_per_cell) * LANDING_ROWS
    return reduce(DataFrame.union, decided_dfs)


def run_flight_phase(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most ``LANDING_ROWS`` probabilities, preserving both totals and each row's expected value.

    Each vectorized step updates triples of adjacent undecided rows and rounds at least one row per triple to 0 or 1.
    """
    probabilities = probabilities.copy()
    while len(undecided := _snap_and_find_undecided(probabilities)) > LANDING_ROWS:
        triples = undecided[
            : 3 * min(len(undecided) // 3, len(undecided) - LANDING_ROWS)
        ].reshape(-1, 3)
        # The null space of the two constraints is orthogonal to both the sizes and (1, 1, 1).
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)
        current = probabilities[triples]
        with np.errstate(divide="ignore"):
            max_forward = (
                np.where(direction > 0, 1 - current, current) / np.abs(direction)
            ).min(axis=1)
            max_backward = (
                np.where(direction > 0, current, 1 - current) / np.abs(direction)
            ).min(axis=1)
        step = np.where(
            rng.random(len(triples)) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        probabilities[triples] = current + step[:, None] * direction
    return probabilities


def run_landing_phase(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Enumerate all roundings of the few undecided rows and pick one that minimizes the count and size error."""
    probabilities = probabilities.copy()
    undecided = _snap_and_find_undecided(probabilities)
    if len(undecided):
        candidates = (
            rng.permutation(1 << len(undecided))[:, None] >> np.arange(len(undecided))
            & 1
        )
        errors = candidates - probabilities[undecided]
        count_weight = _ROW_COUNT_WEIGHT * max(sizes.mean(), 1)
        probabilities[undecided] = candidates[
            np.argmin(
                np.hypot(errors @ sizes[undecided], count_weight * errors.sum(axis=1))
            )
        ]
    return probabilities


def _snap_and_find_undecided(probabilities: np.ndarray) -> np.ndarray:
    """Round values within floating-point tolerance of 0 or 1 in place, and return the indices of the rest."""
    rounded = np.rint(probabilities)
    is_decided = np.abs(probabilities - rounded) < _ROUNDING_TOLERANCE
    probabilities[is_decided] = np.abs(rounded[is_decided])
    return np.flatnonzero(~is_decided)
