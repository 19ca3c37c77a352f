"""Test that dictionary encoding shuffles frequent strings as numeric codes and round-trips all strings exactly."""

import pytest

from gradloom.operators.codebook import DictionaryEncoder
from gradloom.operators.graph import UserLookup
from gradloom.queries.graphs import graph_triplets
from gradloom.sources.tables import write_table
from tests.compare import assert_tables_equal
from tests.costs import costs

# Synthetic test strings, some intentionally malformed.
COMMON_VALUE_EXPRS = [
    "'colleague'",
    "'Colleague'",
    "'colleague '",
    "'protégé'",
    "'protégé'",
]
EDGE_CASE_EXPRS = ["NULL", "''", "'1'", "concat('rare ', id)", "repeat('long ', 100)"]


def hash_choice_expr(exprs):
    return f"array({', '.join(exprs)})[pmod(hash(id), {len(exprs)})]"


def test_encoding_reduces_shuffle_bytes_without_changing_triplets(
    spark, cluster_plans, tmp_path
):
    text_expr = hash_choice_expr(10 * COMMON_VALUE_EXPRS + EDGE_CASE_EXPRS)
    vertices = spark.range(5000).selectExpr(
        "id % 4500 AS vertex_id", "string(id) AS user_name", f"{text_expr} AS user_role"
    )
    endpoint_exprs = (
        "nullif(id % 4600, 9) AS src",
        "IF(id % 5 = 0, 7, nullif(id * 7 % 4601, 9)) AS dst",
    )
    edges = (
        spark.range(60_000)
        .selectExpr("id % 59000 AS id")
        .selectExpr(*endpoint_exprs, f"{text_expr} AS relation")
    )
    vertices = write_table(vertices, str(tmp_path / "graph_vertices.parquet"))
    edges = write_table(edges, str(tmp_path / "graph_edges.parquet"))
    with costs(spark) as encoded_metrics:
        result = graph_triplets(spark, str(tmp_path)).toArrow()
    with costs(spark) as baseline_metrics:
        assert_tables_equal(
            result,
            UserLookup(vertices).triplets(edges).select(*result.column_names).toArrow(),
        )
    assert len(result) == 60_000
    assert encoded_metrics["shuffled_bytes"] < 0.95 * baseline_metrics["shuffled_bytes"]


def test_null_empty_rare_long_and_malformed_strings_round_trip(spark):
    text_expr = hash_choice_expr(
        [*3 * COMMON_VALUE_EXPRS, *EDGE_CASE_EXPRS, "string(X'61FFC3')"]
    )
    df = spark.range(30_000).selectExpr(
        f"{text_expr} AS text", f"hex({text_expr}) AS original"
    )
    encoder = DictionaryEncoder(df, "text")
    assert "colleague" in encoder.texts
    decoded_df = encoder.decode(encoder.encode(df, "text").repartition(3), "text")
    assert decoded_df.dtypes == df.dtypes
    assert decoded_df.where("hex(text) <=> original").count() == 30_000


def test_dictionary_size_is_bounded(spark):
    df = spark.range(100_000).selectExpr(
        "IF(id % 4 = 0, string(id), 'colleague') AS text"
    )
    assert len(DictionaryEncoder(df, "text").texts) == 100


@pytest.mark.parametrize(
    ("n_rows", "text"),
    [
        (0, "'colleague'"),
        (50_000, "string(NULL)"),
        (50_000, "string(id)"),
        (50_000, "'colleague' COLLATE UTF8_LCASE"),
    ],
    ids=["no rows", "null", "distinct", "collated"],
)
def test_encoding_is_noop_for_unsuitable_columns(spark, n_rows, text):
    df = spark.range(n_rows).selectExpr(f"{text} AS text")
    encoder = DictionaryEncoder(df, "text")
    assert encoder.encode(df, "text") is encoder.decode(df, "text") is df
