"""Assignment of shards to per-worker training sets and the hold-out set."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gradloom.functions.validity import NUM_FEATURES


@dataclass(frozen=True)
class ShardLayout:
    """Disjoint groups of shards: one per worker, and one for testing. Any other shard is unused.

    A worker is a logical group of data that produces its own gradients. It is a column value, not a
    machine: one worker's examples can span any number of tasks. ``num_features`` is the length of
    the weight vector, and therefore the exclusive upper bound on valid feature indices.
    """

    worker_shards: tuple[tuple[int, ...], ...]
    holdout_shards: tuple[int, ...]
    num_features: int = NUM_FEATURES

    def __post_init__(self) -> None:
        if not (self.worker_shards and all(self.worker_shards) and self.holdout_shards):
            raise ValueError(
                "a layout needs at least one worker, and shards in every group"
            )
        shard_counts = Counter([*self.training_shards, *self.holdout_shards])
        overlapping = sorted(
            shard for shard, count in shard_counts.items() if count > 1
        )
        if overlapping:
            raise ValueError(f"shards {overlapping} belong to more than one group")

    @classmethod
    def parse(
        cls, workers: str, holdout: str, num_features: int = NUM_FEATURES
    ) -> ShardLayout:
        """Parse a layout from shard ranges, e.g. ``parse("0-4/5,7-9", "23")``, where a slash separates workers."""
        return cls(
            tuple(_parse_shards(group) for group in workers.split("/")),
            _parse_shards(holdout),
            num_features,
        )

    @property
    def training_shards(self) -> list[int]:
        return [shard for group in self.worker_shards for shard in group]

    def split(self, df: DataFrame) -> DataFrame:
        """Add the columns ``split`` (train, test or unused) and ``worker``, which is null for non-training rows."""
        return df.selectExpr(
            "*",
            f"CASE WHEN {_shard_filter_sql(self.training_shards)} THEN 'train'"
            f" WHEN {_shard_filter_sql(self.holdout_shards)} THEN 'test' ELSE 'unused' END AS split",
            self._worker(),
        )

    def training(self, df: DataFrame) -> DataFrame:
        """Filter to the training shards and add the ``worker`` column."""
        return df.where(_shard_filter_sql(self.training_shards)).selectExpr(
            "*", self._worker()
        )

    def holdout(self, df: DataFrame) -> DataFrame:
        """Filter to the hold-out shards."""
        return df.where(_shard_filter_sql(self.holdout_shards))

    def used(self, df: DataFrame) -> DataFrame:
        """Filter to the training and hold-out shards."""
        return df.where(
            _shard_filter_sql([*self.training_shards, *self.holdout_shards])
        )

    def _worker(self) -> str:
        cases = (
            f"WHEN {_shard_filter_sql(group)} THEN {worker}"
            for worker, group in enumerate(self.worker_shards)
        )
        return f"CASE {' '.join(cases)} END AS worker"


def _shard_filter_sql(shards: Sequence[int]) -> str:
    return f"shard IN ({', '.join(map(str, shards))})"


def _parse_shards(spec: str) -> tuple[int, ...]:
    shards: list[int] = []
    for shard_range in spec.split(","):
        first, _, last = shard_range.partition("-")
        shards.extend(range(int(first), int(last or first) + 1))
    return tuple(shards)


DEFAULT_WORKER_SHARDS = "0-4/5-9/10-14/15-19/20-21"
DEFAULT_HOLDOUT_SHARDS = "23"
DEFAULT_LAYOUT = ShardLayout.parse(DEFAULT_WORKER_SHARDS, DEFAULT_HOLDOUT_SHARDS)
