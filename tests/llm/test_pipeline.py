"""Test each pipeline stage on a corpus with known dirty rows and edge cases."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

CONFLICTING_COLUMNS = "rest rejected score n_dropped size copies copy member ids"
CLEAN_ROWS = [
    (i, generate_text(i, 120, lang), lang, f"source{i % 3}")
    for i, lang in enumerate(["aa", "bb"] * 30)
]
DIRTY_ROWS = [
    (100, "это выдуманный текст " * 30, None, "source0"),
    (101, CLEAN_ROWS[0][1] + " the end", "aa", "source0"),
    *(
        (110 + i, f"{generate_text(-i - 1, 120)}\nthe wher {i} ouly", "aa", "source0")
        for i in range(6)
    ),
    (120, "the wher 9 ouly", "aa", "source0"),
]


def apply(spark, stage):
    docs = documents(
        spark, CLEAN_ROWS + DIRTY_ROWS + make_edge_case_rows(), CONFLICTING_COLUMNS
    ).withColumn("n_chars", length("text").cast("long"))
    result_df = stage(spark, docs, "")
    assert result_df.dtypes == docs.dtypes
    rows = result_df.collect()
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS.split()} == {
        "mine"
    }
    assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)
    return rows


def count_dropped_ids(rows):
    return Counter(
        row[0] for row in CLEAN_ROWS + DIRTY_ROWS + make_edge_case_rows()
    ) - Counter(row.doc_id for row in rows)


def test_drops_documents_with_unknown_language_or_no_letters(spark):
    assert set(count_dropped_ids(apply(spark, corpus_pipeline.filter_languages))) - {
        9004
    } == {100, 9000, 9001, 9002, 9003, None}


def test_recurring_line_is_kept_only_in_first_document(spark):
    rows = apply(spark, corpus_pipeline.drop_recurring_lines)
    assert count_dropped_ids(rows) == {120: 1}
    assert [row.doc_id for row in rows if "\nthe wher " in (row.text or "")] == [110]


def test_deduplication_keeps_one_document_per_cluster(spark):
    assert count_dropped_ids(apply(spark, corpus_pipeline.drop_near_duplicates)) == {
        101: 1,
        9006: 1,
    }


def test_mixing_emits_at_most_two_copies_per_document(spark):
    copy_counts = Counter(
        row.doc_id for row in apply(spark, corpus_pipeline.mix_to_weights)
    )
    assert max(copy_counts[row[0]] for row in CLEAN_ROWS) == 2


def test_pipeline_end_to_end(spark, folder_of):
    rows = corpus_pipeline.run(
        spark,
        folder_of(CLEAN_ROWS + DIRTY_ROWS + make_edge_case_rows(), CONFLICTING_COLUMNS),
    ).collect()
    output_ids = {row.doc_id for row in rows}
    assert output_ids >= {row[0] for row in CLEAN_ROWS} and not output_ids & {
        100,
        101,
        120,
        9000,
    }
    assert all(row.n_tokens == len(row.ids) > 0 for row in rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, name, stage):
    assert stage(spark, documents(spark, []), "").collect() == []
