"""Test that lines matching recurring templates are removed and all other lines are preserved."""

import math
import random
from collections import Counter

import pytest

from gradloom.llm import line_templates, queries
from gradloom.llm.line_templates import LineTemplates, TemplateTree
from tests.compare import assert_rows_equal
from tests.costs import costs
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    make_documents_from_texts,
)

# Synthetic names for the variable field of a boilerplate line.
NAMES = "Ada Bo Cy Di Ed Flo".split()


def reference_templates(lines, tree):
    masked = {
        line: tuple("<*>" if token.isdigit() else token for token in line.split())
        for line in lines
    }
    templates = {}
    for line, tokens in masked.items():
        leaf = {
            other
            for other in masked.values()
            if (len(other), other[: tree.depth]) == (len(tokens), tokens[: tree.depth])
        }
        token_counts = [
            sum(other[position] == token for other in leaf)
            for position, token in enumerate(tokens)
        ]
        suffix_counts = sorted(token_counts[tree.depth :], reverse=True)
        support = (
            suffix_counts[math.ceil(tree.similarity * len(suffix_counts)) - 1]
            if suffix_counts
            else 0
        )
        templates[line] = " ".join(
            token if 2 * count > support else "<*>"
            for token, count in zip(tokens, token_counts)
        )
    return templates


def test_templates_match_reference_on_random_lines(spark):
    rng = random.Random(0)
    tree = TemplateTree(min_documents=3)
    tokens = [*"abcdefghij", "7", "42"]
    weights = [12, 4, *[1] * 10]

    def generate_line():
        return " ".join(
            [rng.choice("xy"), *rng.choices(tokens, weights, k=rng.randint(0, 7))]
        )

    doc_lines = [[generate_line() for _ in range(6)] for _ in range(150)]
    template_by_line = reference_templates(
        {line for lines in doc_lines for line in lines}, tree
    )
    doc_counts = Counter(
        template
        for lines in doc_lines
        for template in {template_by_line[line] for line in lines}
    )
    recurring = {
        template: n for template, n in doc_counts.items() if n >= tree.min_documents
    }
    templates = LineTemplates(
        make_documents_from_texts(spark, ["\n".join(lines) for lines in doc_lines]),
        tree,
    )
    assert_rows_equal(templates.recurring(), list(recurring.items()))
    expected = [
        "\n".join(line for line in lines if template_by_line[line] not in recurring)
        for lines in doc_lines
    ]
    assert_rows_equal(
        templates.drop_recurring().select("doc_id", "text"), list(enumerate(expected))
    )


def test_templates_mask_variable_fields_and_preserve_edge_case_rows(spark):
    def make_boilerplate(i):
        return [
            f"Posted by {NAMES[i]} in the news section",
            f" Page {i}/9\t of  results\r",
            "All rights reserved.",
        ]

    def make_content(i):
        return [
            generate_text(i, 12),
            "",
            f"{i} {i + 1}",
            "Seen in four documents" if i < 4 else "Posted by " + generate_text(-i, 5),
        ]

    rows = [
        (
            i,
            "\n".join(
                make_boilerplate(i)[:1] + make_content(i) + make_boilerplate(i)[1:]
            ),
            "aa",
            "web",
        )
        for i in range(6)
    ]
    rows += [
        (6, "All rights reserved.", None, None),
        (7, "\n".join(["again and again"] * 9), None, None),
        *make_edge_case_rows(),
    ]
    templates = LineTemplates(
        documents(spark, rows, "n_lines document line lines shape")
    )
    assert_rows_equal(
        templates.recurring(),
        [
            ("Posted by <*> in the news section", 6),
            ("Page <*> of results", 6),
            ("All rights reserved.", 7),
        ],
    )
    expected = [(i, "\n".join(make_content(i)), 7, 3) for i in range(6)] + [
        (6, "", 1, 1)
    ]
    expected += [
        (doc_id, text, 0 if text is None else text.count("\n") + 1, 0)
        for doc_id, text, *_ in rows[7:]
    ]
    cleaned_rows = templates.drop_recurring().collect()
    assert Counter(
        (row.doc_id, row.text, row.n_lines, row.n_dropped) for row in cleaned_rows
    ) == Counter(expected)
    assert {(row.document, row.line, row.lines, row.shape) for row in cleaned_rows} == {
        ("mine",) * 4
    }


def test_keep_first_retains_first_occurrence_in_large_leaf(spark, cluster_plans):
    texts = [
        f"Sent from {generate_text(i, 3).replace(' ', '')} by a phone\n{generate_text(i, 9)}"
        for i in range(1500)
    ]
    cleaned_df = LineTemplates(
        make_documents_from_texts(spark, texts), TemplateTree(min_documents=3)
    ).drop_recurring(keep_first=True)
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"),
        [(i, generate_text(i, 9) if i else texts[0]) for i in range(1500)],
    )


@pytest.mark.parametrize("keep_first", [False, True])
def test_long_line_shared_by_distinct_texts_is_kept_only_in_first(spark, keep_first):
    passage = generate_text("passage", 60)
    boundary_line = generate_text("edge", 10)
    short_line = generate_text("short", 9)
    duplicate = generate_text("copied", 30)
    notices = [f"{generate_text('notice', 20)} {name}" for name in NAMES[:3]]
    numeric_lines = [
        "Total " + " ".join(str(step * n) for n in range(20)) for step in (1, 2)
    ]
    first_doc = [passage, short_line, notices[0], numeric_lines[0]]
    cases = [
        (first_doc, first_doc),
        (first_doc, first_doc),
        (
            [boundary_line, passage, short_line, numeric_lines[1]],
            [boundary_line, short_line, numeric_lines[1]],
        ),
        ([notices[1], "own", boundary_line], ["own"]),
        ([notices[2]], []),
        ([duplicate], [duplicate]),
        ([duplicate], [duplicate]),
    ]
    cleaned_df = LineTemplates(
        make_documents_from_texts(spark, ["\n".join(lines) for lines, _ in cases])
    ).drop_recurring(keep_first)
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"),
        [(i, "\n".join(expected)) for i, (_, expected) in enumerate(cases)],
    )


def test_unrelated_lines_in_small_leaf_avoid_per_token_shuffle(spark):
    texts = [
        f"{generate_text(f'start {i // 2}', 2)} {generate_text(i, 98)}"
        for i in range(200)
    ]
    with costs(spark) as metrics:
        cleaned_df = LineTemplates(
            make_documents_from_texts(spark, texts)
        ).drop_recurring()
        assert_rows_equal(cleaned_df.select("doc_id", "text"), list(enumerate(texts)))
    assert metrics["shuffled"] < 10 * len(texts)


@pytest.mark.parametrize("leaf_bytes", [0, 300, 1 << 20])
def test_templates_are_independent_of_leaf_size_threshold(
    spark, settings, monkeypatch, leaf_bytes
):
    monkeypatch.setattr(line_templates, "_LEAF_BYTES", leaf_bytes)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(1)
    tree = TemplateTree(min_documents=2)
    tokens = [*"abcdefghié", "7"]
    weights = [12, 4, *[1] * 9]
    lines = [
        " ".join([rng.choice("xy"), *rng.choices(tokens, weights, k=rng.randint(0, 7))])
        for _ in range(900)
    ]
    template_by_line = reference_templates(set(lines), tree)
    recurring = [
        (template, n)
        for template, n in Counter(map(template_by_line.get, lines)).items()
        if n > 1
    ]
    assert_rows_equal(
        LineTemplates(make_documents_from_texts(spark, lines), tree).recurring(),
        recurring,
    )


def test_empty_input_returns_no_rows(spark, folder_of):
    assert queries.without_recurring_lines(spark, folder_of([])).collect() == []
