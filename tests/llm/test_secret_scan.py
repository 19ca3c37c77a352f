"""Test guess costs against exhaustive segmentation, and secret scanning against regexes. Credentials are synthetic."""

import hashlib
import math
import random
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradloom.llm import queries
from gradloom.llm.guess_cost import PasswordStrengthModel, character_cost
from gradloom.llm.secret_scan import get_common_words, find_secrets
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_edge_case_rows, make_documents_from_texts

MODEL = PasswordStrengthModel(["horse", "staple", "required"])
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}


def reference_secret_scan(text):
    matches = {
        kind: [m for m in re.finditer(pattern, text or "") if len(m[1]) >= min_length]
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
    }
    spans = sorted(
        ((match, kind) for kind in matches for match in matches[kind]),
        key=lambda span: span[0].start(),
    )
    serialised_spans = ",".join(
        f"{kind}:{match.start()}:{match.end()}" for match, kind in spans
    )
    return (
        *map(len, matches.values()),
        hashlib.sha256(serialised_spans.encode()).hexdigest(),
    )


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("H0rseStaple", "word word"),
        ("p@ssword1987", "common date"),
        ("zxcvbnm,24.12.1999", "walk date"),
        ("k7Qk7Qk7Qhorse", "repeat word"),
        ("J8#vQ2mX", "brute"),
        ("", ""),
    ],
)
def test_min_cost_segmentation_has_expected_patterns(value, patterns):
    assert [segment.pattern for segment in MODEL.cheapest(value)[1]] == patterns.split()


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(["horse", "asdf", "1999", "aa", "Q", "7", "é", "-", "123"]),
        min_size=1,
        max_size=5,
    )
)
def test_segmentation_cost_matches_exhaustive_search(parts):
    value = "".join(parts)
    matches = list(MODEL.matches(value))

    @cache
    def min_suffix_cost(start):
        steps = [
            (end, sum(map(character_cost, value[start:end])))
            for end in range(start + 1, len(value) + 1)
        ]
        steps += [(match.end, match.cost) for match in matches if match.start == start]
        return min(
            (cost + math.log10(5) + min_suffix_cost(end) for end, cost in steps),
            default=-math.log10(5),
        )

    cost, segments = MODEL.cheapest(value)
    assert cost == pytest.approx(min_suffix_cost(0))
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


def test_pattern_based_spans_match_reference(spark, folder_of):
    parts = [
        "ToKeN",
        "api_key",
        "ſecret",
        "toKen",
        " ",
        "=",
        ": ",
        '"',
        "AKIA",
        "0123456789",
        "abcdef",
        "Z",
        "😀",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(400)] + [
        "token=" + "ab0" * 5000
    ]
    rows = [
        (i, text, None, None) for i, text in enumerate(texts)
    ] + make_edge_case_rows()
    report_df = queries.secret_spans(spark, folder_of(rows, "spans word"))
    assert_rows_equal(
        report_df.drop("spans"),
        [(row[0], *reference_secret_scan(row[1])) for row in rows],
    )


def test_credential_values_are_classified_by_guess_cost(spark):
    cases = {
        "é pwd = 'J8#vQ2 mX!'": [("J8#vQ2 mX!", "strong")],
        "My password is Horse1987, really.": [("Horse1987", "weak")],
        "db://pat:qwerty@example.com/x --token Zk3vR9xLq2": [
            ("qwerty", "weak"),
            ("Zk3vR9xLq2", "strong"),
        ],
        "A password is required. password: ******** token=${TOKEN} secret = read(file) pwd: null": [],
    }
    for row in find_secrets(
        make_documents_from_texts(spark, list(cases), "spans"), ["horse", "required"]
    ).collect():
        assert [
            (row.text[span.start : span.end], span.kind) for span in row.spans
        ] == cases[row.text]


def test_get_common_words_returns_most_frequent_words(spark):
    assert get_common_words(
        make_documents_from_texts(
            spark, ["Zebra, zebra! a a a 123 123", None, "yak emu"]
        ),
        2,
    ) == ["zebra", "emu"]


def test_empty_input_returns_no_rows(spark, folder_of):
    assert queries.secret_spans(spark, folder_of([])).collect() == []
