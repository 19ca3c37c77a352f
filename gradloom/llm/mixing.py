"""Mix sources to target weights by including each whole document an integer number of times."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, least, lit, struct, when, xxhash64

from gradloom.llm.cube_sampling import balanced_sample
from gradloom.llm.frames import with_computed_columns, materialize
from gradloom.llm.text import word_counts
from gradloom.operators.lookup import Lookup

_OUTPUT_COLUMNS = ("source_size", "target", "copies", "taken")


def with_sizes(docs: DataFrame) -> DataFrame:
    """Add or replace ``size``: the word count of the full ``text``, or 0 if it is null."""
    return with_computed_columns(
        docs, lambda texts: [word_counts(texts)], "size bigint"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    most_repeats: int = 2,
    seed: int = 0,
    cell_rows: int = 2048,
) -> DataFrame:
    """Add ``source_size``, the source's ``target`` size, each document's ``copies`` and their total size, ``taken``.

    ``docs`` has ``doc_id``, ``source`` and ``size``, and ``weights`` has ``source`` and ``weight``. A budget of
    ``scale`` times the total size is split across sources by weight. Each source is capped at ``most_repeats`` times
    its size, and any shortfall is redistributed to the others where possible. For example, a source with a target of
    1.3 times its size contributes every document once, plus a balanced sample of 30% of its documents and 30% of its
    size.

    A null source is treated as a separate source. Sources with no positive weight or with zero size contribute nothing.
    A null size counts as 0. Rows with null or duplicate ids are sampled individually. All input columns are preserved,
    except that those with the output names are replaced. Empty input gives empty output, and the result is
    deterministic for a given seed.
    """
    units = docs.drop(*_OUTPUT_COLUMNS).select(
        struct("*").alias("row"),
        _stratum_key(),
        expr("coalesce(bigint(size), 0L) AS size"),
        xxhash64(lit(seed), "doc_id", "size").alias("key"),
    )
    totals = units.groupBy("stratum").agg(
        expr("count(*) AS stratum_rows"), expr("sum(size) AS source_size")
    )
    source_weights = weights.groupBy(_stratum_key()).agg(
        expr("double(sum(weight)) AS weight")
    )
    sources = materialize(
        totals.join(source_weights, "stratum", "left").withColumn(
            "weight", expr("greatest(weight, 0D)")
        )
    )
    [(total_size, max_stratum_rows)] = sources.selectExpr(
        "coalesce(sum(source_size), 0)", "coalesce(max(stratum_rows), 0)"
    ).collect()

    size_cap = col("source_size") * float(most_repeats)
    share = col("weight") * _solve_size_per_weight(
        sources.where("weight > 0"), size_cap, scale * total_size
    )
    targets = sources.withColumn(
        "target", when(col("weight") > 0, least(share, size_cap)).otherwise(0.0)
    )
    with_rates = (
        Lookup(targets, "stratum")
        .attach(units)
        .selectExpr("*", "nvl(try_divide(target, source_size), 0D) AS rate")
    )
    sample = balanced_sample(
        with_rates.selectExpr("*", "rate - floor(rate) AS probability"),
        max_stratum_rows,
        seed,
        cell_rows,
    )
    copies = "bigint(floor(rate) + probability)"
    return sample.selectExpr(
        "row.*",
        "source_size",
        "target",
        f"{copies} AS copies",
        f"{copies} * size AS taken",
    )


def _stratum_key() -> Column:
    return xxhash64("source", isnull("source")).alias("stratum")


def _solve_size_per_weight(
    sources: DataFrame, size_cap: Column, budget: float
) -> float:
    """Find the size allocated per unit of weight by water-filling, redistributing the excess of capped sources."""
    size_per_weight = 0.0
    while True:
        is_capped = size_cap <= col("weight") * size_per_weight
        sums = F.sum(when(is_capped, size_cap)), F.sum(when(~is_capped, col("weight")))
        [(capped_size, uncapped_weight)] = sources.select(*sums).collect()
        if not uncapped_weight:
            return math.inf
        next_size_per_weight = (budget - (capped_size or 0.0)) / uncapped_weight
        if next_size_per_weight <= size_per_weight:
            return size_per_weight
        size_per_weight = next_size_per_weight
