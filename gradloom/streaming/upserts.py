"""A keyed table that supports streaming upserts on plain Parquet."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gradloom.sources.files import SharedPath
from gradloom.sources.versions import VersionStore


class UpsertTable:
    """Merge-on-read table that aggregates ``merge`` columns by ``sum`` or ``max``, keyed on all other columns.

    Each batch writes only its own ``changes``, so write cost is independent of table size. Changes are
    compacted into a new ``base`` every ``compact_every`` batches to limit read amplification.
    """

    def __init__(
        self,
        path: SharedPath,
        schema: str,
        merge: Mapping[str, str],
        compact_every: int = 16,
    ) -> None:
        self._changes = VersionStore(path / "changes", "batch", schema)
        self._bases = VersionStore(path / "base", "batch", schema)
        self._merge = merge
        self._compact_every = compact_every

    def upsert(self, batch_id: int, changes_df: DataFrame) -> None:
        """Merge ``changes_df`` into the table, unless this batch is already committed."""
        self._changes.publish(batch_id, changes_df)
        if (
            len(self._changes.versions(after=self._bases.latest()))
            >= self._compact_every
        ):
            self._bases.publish(batch_id, self.read())

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        base_version = self._bases.latest()
        changes_df = self._changes.read_many(
            self._changes.versions(after=base_version)
        ).drop("batch")
        combined_df = (
            changes_df
            if base_version is None
            else changes_df.union(self._bases.read(base_version))
        )
        keys = [name for name in combined_df.columns if name not in self._merge]
        agg_exprs = (
            expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in self._merge.items()
        )
        return combined_df.groupBy(*keys).agg(*agg_exprs)
