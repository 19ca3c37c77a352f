"""Row numbers and running totals for groups of any size.

A window partitioned by worker would sort a fifth of the data in one task. These operators instead
range-partition the data, compute within each partition, and add an offset from the preceding partitions.
The partitioned data is checkpointed because the sampled range boundaries differ between evaluations.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, spark_partition_id

from gradloom.sources.scratch import checkpoint_dataframe
from gradloom.sources.tables import create_local_dataframe


@dataclass(frozen=True)
class NumberedRows:
    """Rows with their zero-based ``position`` and ``group_size``, plus the row count of each group."""

    rows: DataFrame
    sizes: dict[int | None, int]

    @property
    def largest(self) -> int:
        return max(self.sizes.values(), default=0)


def number_rows(
    df: DataFrame, order_by: Sequence[str], group_key: str | None = None
) -> NumberedRows:
    """Number rows by the unique key ``order_by``, globally or within each of a few groups such as workers or shards."""
    group_keys = [group_key] if group_key else []
    partitioned = checkpoint_dataframe(
        df.repartitionByRange(*group_keys, *order_by)
        .sortWithinPartitions(*group_keys, *order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _row",
        )
    )
    # A span is one group's rows within one partition, and its ``_row`` values are consecutive. The rows are
    # sorted by group, so there are fewer spans than partitions plus groups.
    spans = partitioned.groupBy("_range", *group_keys).agg(F.min("_row"), count("*"))
    group_sizes: Counter = Counter()
    offsets = []
    for *span, first_row_id, n_rows in sorted(spans.collect()):
        group = span[1] if group_key else None
        offsets.append((span, group, group_sizes[group] - first_row_id))
        group_sizes[group] += n_rows
    span_offsets = create_local_dataframe(
        df.sparkSession,
        ((*span, offset, group_sizes[group]) for span, group, offset in offsets),
        spans.schema,
    )
    with_offsets = partitioned.join(
        broadcast(span_offsets.toDF("_range", *group_keys, "_shift", "group_size")),
        ["_range", *group_keys],
    )
    return NumberedRows(
        with_offsets.selectExpr(*df.columns, "_row + _shift AS position", "group_size"),
        dict(group_sizes),
    )


def with_running_total(
    df: DataFrame,
    value_col: str,
    output_col: str,
    order_by: Sequence[str],
    group_keys: Sequence[str] = (),
    large_groups: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col``: the inclusive running sum of ``value_col`` within each group, ordered by ``order_by``.

    Supports any number of groups, but group keys must not be null. If ``large_groups`` lists the few skewed
    groups, only those are range-partitioned, and the others take one shuffle instead of two.
    In that case ``df`` is read more than once, so it should be materialised.
    """
    if large_groups is not None:
        large_group_rows, small_group_rows = (
            df.join(broadcast(large_groups), list(group_keys), how)
            for how in ("left_semi", "left_anti")
        )
        running_window = (
            Window.partitionBy(*group_keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        totals = small_group_rows.select(
            *df.columns, F.sum(value_col).over(running_window).alias(output_col)
        )
        return totals.unionByName(
            with_running_total(
                large_group_rows, value_col, output_col, order_by, group_keys
            )
        )
    partial_aggs = _running_aggregate(
        df, F.sum, value_col, order_by, group_keys, Window.currentRow
    )
    return partial_aggs.selectExpr(
        *df.columns, f"_within + coalesce(_carry, 0) AS {output_col}"
    )


def with_previous_value(
    df: DataFrame, value_col: str, output_col: str, group_keys: Sequence[str]
) -> DataFrame:
    """Add ``output_col``: the group's next smaller ``value_col``, or null if none. Values must be unique per group."""
    partial_aggs = _running_aggregate(df, F.max, value_col, [value_col], group_keys, -1)
    return partial_aggs.selectExpr(
        *df.columns, f"coalesce(_within, _carry) AS {output_col}"
    )


def _running_aggregate(
    df: DataFrame,
    agg_func: Callable[[str], Column],
    value_col: str,
    order_by: Sequence[str],
    group_keys: Sequence[str],
    frame_end: int,
) -> DataFrame:
    """Aggregate per group over preceding partitions (``_carry``) and the current one up to ``frame_end`` (``_within``)."""
    partitioned = checkpoint_dataframe(
        df.repartitionByRange(*group_keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    carry_window = (
        Window.partitionBy(*group_keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can continue from an earlier partition, so each has at most one carry row.
    carries = (
        partitioned.groupBy("_range", *group_keys)
        .agg(agg_func(value_col).alias("_carry"))
        .withColumn("_carry", agg_func("_carry").over(carry_window))
        .where("_carry IS NOT NULL")
    )
    partition_window = (
        Window.partitionBy("_range", *group_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    aggregated = partitioned.withColumn(
        "_within", agg_func(value_col).over(partition_window)
    )
    return aggregated.join(broadcast(carries), ["_range", *group_keys], "left")
