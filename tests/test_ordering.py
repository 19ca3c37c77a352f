"""Tests for row numbering and running totals on skewed data, where one key has at least a third of the rows."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from gradloom.operators.ordering import number_rows, with_running_total
from gradloom.sources.tables import create_local_dataframe
from tests.compare import assert_rows_equal


@pytest.fixture
def skewed_rows():
    rng = random.Random(1)
    keys = rng.sample(range(-(2**60), 2**60), 900)
    return [
        (
            rng.choice([5, rng.randrange(3), rng.randrange(40)]),
            key,
            rng.randrange(-3, 9),
        )
        for key in keys
    ]


def test_row_numbers_continue_across_range_partitions(
    spark, skewed_rows, cluster_plans
):
    numbered = number_rows(
        create_local_dataframe(spark, skewed_rows, "g int, k bigint, v int"), ["k"], "g"
    )
    group_sizes = Counter(g for g, _, _ in skewed_rows)
    next_row_number = Counter()
    expected = []
    for g, k, v in sorted(skewed_rows):
        expected.append((g, k, v, next_row_number[g], group_sizes[g]))
        next_row_number[g] += 1
    assert_rows_equal(numbered.rows, expected)
    assert numbered.sizes == group_sizes
    assert (
        numbered.rows.where("g = 5").select(spark_partition_id()).distinct().count() > 1
    )


@pytest.mark.parametrize("groups", [["g"], []])
def test_running_totals_continue_across_range_partitions(
    spark, skewed_rows, cluster_plans, groups
):
    totals, expected = Counter(), []
    for g, k, v in sorted(skewed_rows, key=lambda row: row[1]):
        totals[g if groups else None] += v
        expected.append((g, k, v, totals[g if groups else None]))
    df = create_local_dataframe(spark, skewed_rows, "g int, k bigint, v int")
    assert_rows_equal(with_running_total(df, "v", "total", ["k"], groups), expected)
