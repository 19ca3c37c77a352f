"""Tests for the physical plan properties that queries need to scale to large inputs."""

import re

import pytest

from gradloom.operators.scoring import predict, weight_lookup
from gradloom.queries import batching, graphs, matrices, records, scoring, updates
from gradloom.queries.inputs import read_holdout, read_model, read_valid_examples


@pytest.fixture
def plan_of(spark, standard_dir, capsys):
    def explain(query):
        query(spark, standard_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (batching.explode_features, 0),
        (batching.batch_active_features, 1),
        (batching.pool_batches, 1),
        (scoring.gather_weights, 1),
        (scoring.normal_model_init, 1),
        (scoring.error_count_by_shard, 2),
        (updates.logistic_gradients, 2),
        (matrices.pair_tiles, 1),
        (matrices.tile_pair_traces, 1),
        (matrices.sparse_matrix_trace, 2),
        (graphs.graph_triplets, 0),
        (graphs.adjacency_square_trace, 2),
    ],
)
def test_query_runs_in_jvm_with_expected_shuffle_count(plan_of, query, n_shuffles):
    operators = parse_operators(plan_of(query))
    assert operators.count("Exchange") == n_shuffles
    assert not [
        name
        for name in operators
        if re.search("Python|Pandas|Arrow|Cartesian|NestedLoop|Window", name)
    ]


def test_frame_scan_does_not_shuffle(plan_of):
    assert "Exchange" not in parse_operators(plan_of(records.scan_record_frames))


def test_holdout_filter_is_pushed_down(plan_of):
    assert "EqualTo(shard,23)" in plan_of(scoring.holdout_calibration)


def test_vertex_degrees_prunes_string_columns(plan_of):
    schemas = re.findall(r"ReadSchema: (.*)", plan_of(graphs.vertex_degrees))
    assert schemas == ["struct<src:bigint,dst:bigint>"]


def get_executed_plan(df):
    """Run the query and return its final physical plan, in which reused exchanges have no child operators."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_gradients_use_single_scan_multiple_tasks_and_no_shuffled_hash_join(
    spark, standard_dir
):
    gradients_df = updates.logistic_gradients(spark, standard_dir).selectExpr(
        "spark_partition_id() AS task", "delta"
    )
    task_totals_df = gradients_df.groupBy("task").sum("delta")
    plan = get_executed_plan(task_totals_df)
    assert len(re.findall("FileScan.*feat_index", plan)) == 1
    assert "ShuffledHashJoin" not in plan
    assert len(task_totals_df.collect()) > 1


def predictions(spark, data_dir):
    return predict(read_valid_examples(spark, data_dir), read_model(spark, data_dir))


@pytest.mark.parametrize(
    ("query", "column"), [(predictions, "feat_index"), (graphs.graph_triplets, "dst")]
)
def test_fact_table_is_scanned_once_when_broadcast_budget_is_exceeded(
    spark, standard_dir, cluster_plans, query, column
):
    assert (
        len(
            re.findall(
                f"FileScan.*{column}", get_executed_plan(query(spark, standard_dir))
            )
        )
        == 1
    )


def test_unused_weights_do_not_increase_broadcast_size(spark, standard_dir):
    holdout_df = read_holdout(spark, standard_dir)
    model_df = read_model(spark, standard_dir)
    padded_df = model_df.union(spark.range(-1_000_000, 0).selectExpr("id", "1F"))
    assert (
        0
        < weight_lookup(padded_df, holdout_df, prune=True).n_bytes
        <= weight_lookup(model_df, holdout_df, prune=True).n_bytes
    )
