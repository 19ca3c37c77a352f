"""Tests that lookups respect the broadcast budget and avoid shuffling hot keys when a table exceeds it."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from gradloom.operators.lookup import BROADCAST_BYTES_SETTING, Lookup, broadcast_budget
from gradloom.operators.scoring import build_feature_sampler, margins
from gradloom.plans.full_batch import train_until_converged
from gradloom.sources.tables import read_table, row_count_upper_bound, write_table
from tests.compare import assert_rows_equal
from tests.costs import make_long_examples


@pytest.mark.parametrize(
    "hot_key", ["7", "-1", "NULL"], ids=["listed", "unlisted", "null"]
)
def test_avoids_hot_key_skew_when_table_is_too_large_to_broadcast(
    spark, cluster_plans, hot_key
):
    facts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_key}, id % 5000) AS key"
    )
    lookup_df = spark.range(4000).selectExpr(
        "id AS key", "IF(id = 8, NULL, id * 2) AS value"
    )
    lookup = Lookup(lookup_df, "key")
    joined_df = lookup.attach(facts_df)
    assert not lookup.fits
    assert_rows_equal(joined_df, facts_df.join(lookup_df, "key", "left").collect())
    assert (
        max(n for _, n in joined_df.groupBy(spark_partition_id()).count().collect())
        < 60_000 / 6
    )


def test_training_loop_samples_hot_features_once(
    spark, awkward_dir, tmp_path, monkeypatch, request
):
    examples_df = read_table(spark, awkward_dir, "examples")
    sample_calls = []

    def sample_spy(df, *args, original_sample=type(examples_df).sample, **kwargs):
        sample_calls.append(df)
        return original_sample(df, *args, **kwargs)

    def run_training(run_name):
        return train_until_converged(
            examples_df, str(tmp_path / run_name), min_gain=float("-inf"), max_steps=2
        )

    monkeypatch.setattr(type(examples_df), "sample", sample_spy)
    expected = run_training("broadcast").collect()
    assert (len(expected), len(sample_calls)) == (3, 0)
    request.getfixturevalue("cluster_plans")
    assert_rows_equal(run_training("shuffled"), expected)
    assert len(sample_calls) == 1


@pytest.mark.parametrize(
    ("master", "conf", "megabytes"),
    [
        ("local[8]", {}, 64),
        ("local[8]", {"spark.driver.memory": "8G"}, 512),
        ("yarn", {"spark.driver.memory": "8g", "spark.executor.memory": "2048"}, 128),
        ("yarn", {"spark.driver.memory": "64gb", "spark.executor.memory": "64g"}, 1024),
        (
            "local",
            {"spark.driver.memory": "1t", "spark.driver.maxResultSize": "0"},
            4096,
        ),
        ("yarn", {BROADCAST_BYTES_SETTING: "2g"}, 2048),
    ],
)
def test_broadcast_budget_uses_smallest_memory_limit(master, conf, megabytes):
    assert (
        broadcast_budget(
            SimpleNamespace(sparkContext=SimpleNamespace(master=master), conf=conf)
        )
        == megabytes << 20
    )


@pytest.mark.parametrize(("n_lookups", "is_broadcast"), [(2, True), (45, False)])
def test_lookups_in_loop_share_broadcast_budget(
    spark, settings, capsys, n_lookups, is_broadcast
):
    settings(BROADCAST_BYTES_SETTING, 100_000)
    examples_df = make_long_examples(spark, 50)
    model_df = spark.range(1000).selectExpr("id AS feature", "1D AS weight")
    margins(
        examples_df, model_df, traffic=build_feature_sampler(examples_df, n_lookups)
    ).explain()
    assert ("BroadcastExchange" in capsys.readouterr().out) == is_broadcast


def test_string_size_counts_toward_broadcast_budget(spark, settings):
    settings(BROADCAST_BYTES_SETTING, 10_000)
    assert Lookup(
        spark.range(10).selectExpr("id", "repeat('x', 10) AS name"), "id"
    ).fits
    assert not Lookup(
        spark.range(10).selectExpr("id", "repeat('x', 2000) AS name"), "id"
    ).fits


def test_size_estimate_uses_parquet_footers_unless_plan_adds_rows(spark, tmp_path):
    stored_df = write_table(spark.range(0, 100, 1, 2), tmp_path / "a table")
    assert Lookup(stored_df, "id").n_bytes == Lookup(spark.range(100), "id").n_bytes
    assert row_count_upper_bound(stored_df.where("id > 9")) == 100
    assert (
        row_count_upper_bound(stored_df.selectExpr("explode(array(id, -id))")) is None
    )
