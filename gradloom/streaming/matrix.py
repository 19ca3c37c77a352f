"""Incrementally compute the trace of a squared matrix from tiles that arrive in any order."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gradloom.functions.validity import VALID, tile_validation_status
from gradloom.operators.tiles import TILE_SIZE
from gradloom.sources.versions import VersionStore
from gradloom.streaming.job import StreamJob
from gradloom.streaming.repeats import deduplicate_within_batches

_TOTAL_COLUMNS = ("trace", "paired_tiles", "waiting_tiles")
_TOTALS_SCHEMA = "trace double, paired_tiles bigint, waiting_tiles bigint"

# Tracks every tile seen so far. Cell values are retained only for unmatched tiles.
_STATE_SCHEMA = "tiles array<struct<bi bigint, bj bigint, n_cols int, cells binary>>"

# Region side length in cells. A region and its transpose share a state key, as one call per small tile is too costly.
_REGION_SIDE = 256


class RunningTrace(StreamJob):
    """Add each pair of tiles (i, j) and (j, i) to the trace exactly once, when both have arrived.

    State holds only unmatched tiles, plus a marker per matched tile to detect late duplicates.
    ``totals/batch=N`` stores the result after each batch that contains a valid tile.
    """

    def __init__(
        self, spark: SparkSession, output: str, tile_size: int = TILE_SIZE
    ) -> None:
        super().__init__(spark, output, tile_size=tile_size)
        self.tile_size = tile_size
        self.history = VersionStore(self.folder / "totals", "batch", _TOTALS_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        span = max(1, _REGION_SIDE // self.tile_size)
        valid_df = deduplicate_within_batches(
            stream_df.where(tile_validation_status(self.tile_size) == VALID), "bi", "bj"
        )
        keyed_df = valid_df.selectExpr(
            "*",
            f"least(bi, bj) div {span} AS low",
            f"greatest(bi, bj) div {span} AS high",
        )
        return keyed_df.groupBy("low", "high").applyInPandasWithState(
            _update_pair_state,
            _TOTALS_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_totals_df = self.history.read(self.history.latest(before=batch_id))
        self.history.publish(batch_id, _sum_changes(previous_totals_df.union(batch_df)))

    def totals(self) -> DataFrame:
        """Return one row with the running trace and the counts of matched and unmatched tiles."""
        return _sum_changes(self.history.read(self.history.latest()))


def _sum_changes(changes_df: DataFrame) -> DataFrame:
    return changes_df.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in _TOTAL_COLUMNS)
    )


def _update_pair_state(
    _area: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a region's state with incoming tiles and yield the resulting changes to the totals."""
    seen = {
        (bi, bj): (n_cols, cells)
        for bi, bj, n_cols, cells in (state.get[0] if state.exists else [])
    }
    trace, n_matched, n_unmatched = 0.0, 0, 0
    for pdf in arrivals:
        for bi, bj, n_cols, cells in zip(
            pdf["bi"], pdf["bj"], pdf["n_cols"], pdf["cells"]
        ):
            if (bi, bj) in seen:
                continue
            seen[bi, bj] = n_cols, np.asarray(cells, np.float64).tobytes()
            n_unmatched += 1
            if (bj, bi) in seen:
                n_tiles = 1 if bi == bj else 2
                trace += n_tiles * _trace_of_product(
                    _decode_matrix(*seen[bi, bj]), _decode_matrix(*seen[bj, bi])
                )
                n_matched = n_matched + n_tiles
                n_unmatched = n_unmatched - n_tiles
                seen[bi, bj] = seen[bj, bi] = None, None
    state.update(([(*position, *tile) for position, tile in seen.items()],))
    yield pd.DataFrame([(trace, n_matched, n_unmatched)], columns=_TOTAL_COLUMNS)


def _decode_matrix(n_cols: int, cells: bytes) -> np.ndarray:
    return np.frombuffer(cells, np.float64).reshape(-1, n_cols)


def _trace_of_product(left: np.ndarray, right: np.ndarray) -> float:
    height, width = np.minimum(left.shape, right.T.shape)
    return np.sum(left[:height, :width] * right.T[:height, :width])
