"""Test that every operator returns the same result when tasks fail and are retried. All failures are injected."""

import random

import pytest
from pyspark.sql import DataFrameReader

import corpus_pipeline
from gradloom.llm import queries
from gradloom.sources.tables import create_local_dataframe
from tests.compare import assert_rows_equal
from tests.failures import fail_first_task_attempt
from tests.llm.corpus import documents, generate_text

# A recurring line containing synthetic PII and a synthetic password.
SENSITIVE_FOOTER = "\nwrite to desk{0}@example.org with password = Winter20{0}!x"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tables")
    rng = random.Random(0)
    languages = ["aa", "bb"] * 30
    texts = [
        generate_text(i % 50, 90, lang)
        + (SENSITIVE_FOOTER.format(i) if i % 4 == 0 else "")
        for i, lang in enumerate(languages)
    ]
    rows = [(i, text, languages[i], f"source{i % 3}") for i, text in enumerate(texts)]
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    vectors = ((i, [rng.gauss(0, 1) for _ in range(6)]) for i in range(300))
    embeddings_df = create_local_dataframe(
        spark, vectors, "vec_id bigint, embedding array<float>"
    )
    embeddings_df.coalesce(2).write.parquet(str(data_dir / "embeddings.parquet"))
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.language_model_scores,
        queries.quality_verdicts,
        queries.nearest_neighbours,
        queries.personal_data_spans,
        queries.secret_spans,
        corpus_pipeline.run,
    ],
)
def test_task_retries_do_not_change_results(spark, tables, monkeypatch, query):
    """Fail the first attempt of every task that reads Parquet, including reads of intermediate results."""
    expected = query(spark, tables).collect()
    read_parquet = DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda reader, *paths: fail_first_task_attempt(read_parquet(reader, *paths)),
    )
    assert expected
    assert_rows_equal(query(spark, tables), expected)
