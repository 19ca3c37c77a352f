"""Deduplicate streams from sources with at-least-once delivery."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate rows by ``keys``, regardless of how late the duplicates arrive."""
    return deduplicate_within_batches(stream_df, *keys).dropDuplicates(list(keys))


def deduplicate_within_batches(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Drop duplicates within each Arrow batch, without state or a shuffle.

    Spark's stateful operators have no map-side combine. Without this step, a producer stuck in a
    retry loop would cause skew by sending all its duplicates to one task.
    """

    def keep_first_per_key(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream_df.mapInArrow(keep_first_per_key, stream_df.schema)
