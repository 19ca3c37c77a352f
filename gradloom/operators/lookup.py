"""Join a skewed fact table to a lookup table with unique keys, such as entries to weights or edges to vertices."""

import logging
import re
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lit,
    spark_partition_id,
    when,
)

from gradloom.execution import is_local_mode
from gradloom.sources.scratch import checkpoint_dataframe
from gradloom.sources.tables import row_count_upper_bound

BROADCAST_BYTES_SETTING = "spark.gradloom.lookup.broadcastBytes"

# Building and sending a broadcast takes a few times its size in memory, and a loop may hold several at once.
_BROADCAST_MEMORY_FRACTION = 1 / 16
_MAX_DEFAULT_BROADCAST_BYTES = 4 << 30

# Estimated row size in a broadcast hash table, excluding string and array contents.
_BYTES_PER_ROW = 32
_BYTES_PER_COLUMN = 8

_SAMPLE_FRACTION = 0.01

_logger = logging.getLogger(__name__)


class KeyFrequencySampler:
    """Estimates key frequencies in a fact table. The sample is drawn lazily and reused across lookups.

    The sample only affects the query plan, so sampling a similar DataFrame gives the same join result.
    """

    def __init__(self, facts: DataFrame, key: str, n_lookups: int = 1) -> None:
        self._facts = facts
        self._key = key
        self.n_lookups = n_lookups

    @property
    def n_facts(self) -> int:
        """The estimated row count of the fact table."""
        return round(self._sample[1] / _SAMPLE_FRACTION)

    def hot_keys(self, max_keys: int) -> DataFrame:
        """Return the keys whose share of the sample exceeds 1/``max_keys``. Fewer than ``max_keys`` can qualify."""
        counts, sample_size = self._sample
        return counts.where(f"count > {sample_size // max(max_keys, 1)}").select(
            self._key
        )

    def commonest(self, n_keys: int) -> DataFrame:
        """Return the ``n_keys`` most frequent keys with their ``share`` of the sample, in descending order."""
        counts, sample_size = self._sample
        return (
            counts.selectExpr(self._key, f"count / {sample_size} AS share")
            .orderBy(desc("share"))
            .limit(n_keys)
        )

    @cached_property
    def _sample(self) -> tuple[DataFrame, int]:
        counts = checkpoint_dataframe(
            self._facts.select(self._key)
            .sample(_SAMPLE_FRACTION, seed=0)
            .groupBy(self._key)
            .count()
        )
        [(sample_size,)] = counts.selectExpr("coalesce(sum(count), 0)").collect()
        return counts, sample_size


class Lookup:
    """A lookup table with one row per key, whose size is estimated once to choose a join strategy.

    A table within the broadcast budget is broadcast in full. For a larger table, only the rows for
    hot keys are broadcast, up to the budget, and the rest use a shuffle join. Fact rows already
    matched by the broadcast are salted in that join to avoid skew. Either way, the join reads the
    fact table once.

    The lookup table is read more than once, so it should be materialised or checkpointed. The ``n_lookups``
    lookups in a loop share one budget, because each broadcast passes through the driver. If the table
    ``is_partitioned`` by an integer key, only the fact table is shuffled.
    """

    def __init__(
        self,
        table: DataFrame,
        key: str,
        n_lookups: int = 1,
        is_partitioned: bool = False,
    ) -> None:
        self.table = table
        self.key = key
        self._is_partitioned = is_partitioned
        spark = table.sparkSession
        budget = broadcast_budget(spark)
        fixed_bytes = estimate_row_bytes(table)
        string_sizes = [
            f"octet_length({name})" for name, dtype in table.dtypes if dtype == "string"
        ]
        array_sizes = [
            f"{_BYTES_PER_COLUMN}L * array_size({name})"
            for name, dtype in table.dtypes
            if dtype[:5] == "array"
        ]
        if (
            not (string_sizes or array_sizes)
            and (n_rows := row_count_upper_bound(table)) is not None
        ):
            total_bytes = n_rows * fixed_bytes
            max_row_bytes = fixed_bytes
        else:
            row_bytes_expr = " + ".join(
                [
                    str(fixed_bytes),
                    *(f"coalesce({size}, 0L)" for size in string_sizes + array_sizes),
                ]
            )
            [(total_bytes, max_row_bytes)] = table.selectExpr(
                f"sum({row_bytes_expr})", f"max({row_bytes_expr})"
            ).collect()
        self.n_bytes = total_bytes or 0
        self.fits = can_broadcast(spark, n_lookups * self.n_bytes)
        self._most_hot_rows = budget // n_lookups // (max_row_bytes or fixed_bytes)

    def attach(
        self,
        facts: DataFrame,
        on: str | None = None,
        prefix: str = "",
        traffic: KeyFrequencySampler | None = None,
    ) -> DataFrame:
        """Left join ``facts`` to the lookup table. The added columns are null for unmatched keys.

        ``on`` is the join key in ``facts``, and ``prefix`` is prepended to the added column names. Pass
        ``traffic`` to detect hot keys from an existing sample or from a DataFrame that is cheaper to sample.
        """
        on = on or self.key
        table = self.table
        if on != self.key or prefix:
            table = table.toDF(
                *(on if name == self.key else prefix + name for name in table.columns)
            )
        if self.fits:
            return facts.join(broadcast(table), on, "left")

        _logger.info(
            "lookup by %s broadcasts only hot rows; see %s",
            self.key,
            BROADCAST_BYTES_SETTING,
        )
        # Unmatched hot keys are broadcast too, and null keys never match, so both are salted.
        hot_keys = (
            (traffic or KeyFrequencySampler(facts, on))
            .hot_keys(self._most_hot_rows)
            .toDF(on)
        )
        salt_col = f"_salt_{uuid.uuid4().hex[:8]}"
        matched_rows = table.join(broadcast(hot_keys), on, "left_semi")
        hot_rows = checkpoint_dataframe(
            hot_keys.join(matched_rows, on, "left").withColumn(salt_col, lit(True))
        )
        if self._is_partitioned and _integer_columns(facts.select(on)):
            return _join_prepartitioned(facts, table, hot_rows, on, salt_col)
        with_hot_rows = facts.join(broadcast(hot_rows), on, "left")
        nonzero_salt = F.hash(spark_partition_id(), *_integer_columns(facts)).bitwiseOR(
            1
        )
        salted = with_hot_rows.withColumn(
            salt_col, when(col(salt_col) | isnull(on), nonzero_salt).otherwise(0)
        )
        cold_aliases = {name: salt_col + name for name in table.columns if name != on}
        # The lookup side's salt is always 0. Avoid a literal, which Spark would optimise out of the shuffle keys.
        unsalted = table.withColumnsRenamed(cold_aliases).withColumn(
            salt_col, expr("spark_partition_id() * 0")
        )
        joined = salted.join(unsalted, [on, salt_col], "left")
        return joined.withColumns(
            {name: coalesce(name, cold_aliases[name]) for name in cold_aliases}
        ).drop(salt_col, *cold_aliases.values())


def _join_prepartitioned(
    facts: DataFrame, table: DataFrame, hot_rows: DataFrame, on: str, salt_col: str
) -> DataFrame:
    """Join to a table already partitioned by ``on``, shuffling only ``facts``. ``salt_col`` is true in ``hot_rows``.

    Adding a salt to the join key would reshuffle the table. Fact rows with a hot or null key instead join on a hashed
    surrogate key and ignore any match. Hot rows are joined afterwards, which keeps their columns out of the shuffle.
    """
    flagged = facts.join(broadcast(hot_rows.select(on, salt_col)), on, "left")
    partition_salt = when(col(salt_col) | isnull(on), spark_partition_id())
    salted = flagged.select(
        partition_salt.alias(salt_col),
        *(f"`{name}`" for name in flagged.columns if name != salt_col),
    )
    is_cold = isnull(salt_col)
    join_key = when(is_cold, col(on)).otherwise(F.hash(*_integer_columns(salted)))
    aliased_table = table.toDF(*(salt_col + name for name in table.columns))
    joined = salted.join(aliased_table, join_key == col(salt_col + on), "left").join(
        broadcast(hot_rows.drop(salt_col)), on, "left"
    )
    resolved_columns = {
        name: when(is_cold, col(salt_col + name)).otherwise(col(name))
        for name in table.columns
        if name != on
    }
    return joined.withColumns(resolved_columns).drop(salt_col, *aliased_table.columns)


def _integer_columns(df: DataFrame) -> list[str]:
    return [f"`{name}`" for name, dtype in df.dtypes if dtype in ("int", "bigint")]


def estimate_row_bytes(table: DataFrame) -> int:
    """Estimate the broadcast size of one row in bytes, excluding string and array contents."""
    return _BYTES_PER_ROW + _BYTES_PER_COLUMN * len(table.columns)


def can_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Return whether the session allows full-table broadcasts and ``n_bytes`` fits the broadcast budget."""
    is_enabled = not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    )
    return is_enabled and n_bytes <= broadcast_budget(spark)


def broadcast_budget(spark: SparkSession) -> int:
    """Return a lookup's broadcast limit in bytes: the configured value, or a fraction of the smallest JVM heap."""
    if (configured_size := spark.conf.get(BROADCAST_BYTES_SETTING, None)) is not None:
        return _parse_bytes(configured_size)
    memory_settings = (
        ["spark.driver.memory"]
        if is_local_mode(spark)
        else ["spark.driver.memory", "spark.executor.memory"]
    )
    min_heap_bytes = min(
        _parse_bytes(spark.conf.get(name, "1g"), unit="m") for name in memory_settings
    )
    max_result_bytes = (
        _parse_bytes(spark.conf.get("spark.driver.maxResultSize", "1g"))
        or _MAX_DEFAULT_BROADCAST_BYTES
    )
    return min(
        int(min_heap_bytes * _BROADCAST_MEMORY_FRACTION),
        max_result_bytes,
        _MAX_DEFAULT_BROADCAST_BYTES,
    )


def _parse_bytes(size: str, unit: str = "b") -> int:
    """Parse a Spark size string such as ``512m`` into bytes, using ``unit`` if it has no suffix."""
    number, suffix = re.match(r"(\d+)([bkmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(suffix or unit)
