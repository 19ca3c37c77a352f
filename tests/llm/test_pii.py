"""Test PII detection against reference regular expressions and hand-written sentences. All data is synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from gradloom.llm import queries
from gradloom.llm.boosting import BoostedTrees
from gradloom.llm.pii import PersonalDataDetector, redact
from gradloom.llm.pii_examples import generate_labelled_examples
from gradloom.sources.tables import create_local_dataframe
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_edge_case_rows, make_documents_from_texts


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def proven(text):
    matches = {
        kind: [m for m in re.finditer(pattern, text or "") if is_valid(m[0])]
        for kind, (pattern, is_valid) in PII_RULES.items()
    }
    serialised_spans = ",".join(
        f"{kind}:{match.start()}:{match.end()}"
        for kind in matches
        for match in matches[kind]
    )
    return (
        *map(len, matches.values()),
        hashlib.sha256(serialised_spans.encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def detector(spark):
    return PersonalDataDetector.train(generate_labelled_examples(spark))


def test_boosted_trees_learn_xor_and_sql_predictions_match(spark):
    features = np.random.default_rng(0).integers(0, 8, (600, 3))
    labels = ((features[:, 0] > 2) != (features[:, 1] > 4)).astype(float)
    model = BoostedTrees.fit(features[:400], labels[:400], 10, 3).calibrated(
        features[400:500], labels[400:500]
    )
    scores = model.probabilities(features[500:])
    assert (scores > 0.5).tolist() == labels[500:].tolist()
    df = create_local_dataframe(spark, zip(features[500:].tolist()), "x array<int>")
    assert [
        score for (score,) in df.selectExpr(model.sql("x")).collect()
    ] == pytest.approx(scores)


def test_rule_based_spans_match_reference_without_python_udfs_or_shuffle(
    spark, folder_of, capsys
):
    parts = "a@b.co @ . x_ - + +1 (20) 555-0100 4111111111111111 10.0.0.255 1.2.3.256 007 é 😀 % 9".split() + [
        " ",
        "\n",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(300)]
    texts += ["a@b.c_d@e.f", "1 " * 50_000, "a@" + "b." * 20_000, "é 10.0.0.1, " * 3000]
    rows = [
        (i, text, None, None) for i, text in enumerate(texts)
    ] + make_edge_case_rows()
    report_df = queries.personal_data_spans(spark, folder_of(rows, "spans span x"))
    assert_rows_equal(
        report_df.drop("spans"), [(row[0], *proven(row[1])) for row in rows]
    )
    report_df.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_redaction_depends_on_format_and_context(spark, detector):
    cases = {
        "😀 Call (415) 555-0132 or mail jörg.ü@example.org.": "😀 Call [PHONE] or mail [EMAIL].",
        "Write to pat [at] example [dot] com soon": "Write to [EMAIL] soon",
        "SSN 078-05-1120, IBAN DE89 3704 0044 0532 0130 00.": "SSN [SSN], IBAN [IBAN].",
        "Amex 3782 822463 10005 from 2001:db8::ff00:42:8329 and 192.0.2.7": "Amex [CARD] from [IP] and [IP]",
        "+1 (415) 555-0132 192.0.2.170": "[PHONE] [IP]",
        "phone: 9125550132; order 9125550132": "phone: [PHONE]; order 9125550132",
    }
    non_pii_texts = [
        "On 2021-03-14 at 12:30:05, 1 250 000 people saw 3.1415926",
        "ISBN 978-3-161-48410-0",
        "",
        None,
    ]
    cases |= dict(zip(non_pii_texts, non_pii_texts))
    redacted_df = redact(
        detector.find(
            make_documents_from_texts(spark, list(cases), "spans span x found members")
        )
    )
    assert_rows_equal(redacted_df.select("doc_id", "text"), enumerate(cases.values()))
    assert redact(detector.find(make_documents_from_texts(spark, []))).collect() == []


def test_obfuscated_emails_are_redacted(spark, detector):
    # Synthetic email addresses, one per document.
    addresses = [
        "pat at example[dot]com",
        "pat at example (dot) com",
        "Pat [At] example.com",
        "pat AT example Dot org",
        "pat(at]example.net",
    ]
    redacted_df = redact(
        detector.find(
            make_documents_from_texts(
                spark, [f"Write to {address} soon" for address in addresses]
            )
        )
    )
    assert [row.text for row in redacted_df.collect()] == [
        "Write to [EMAIL] soon"
    ] * len(addresses)


def test_word_at_before_domain_or_number_is_not_redacted(spark, detector):
    # Synthetic sentences that are false positives for the obfuscated email pattern.
    texts = [
        "The slides are available at example.com now",
        "Have a look at www.example.org",
        "We meet at 10.30 in the hall",
        "It sold at 3.50 each",
        "They left at noon.Then it rained",
        "It failed at main.py again",
    ]
    assert_rows_equal(
        redact(detector.find(make_documents_from_texts(spark, texts))).select(
            "doc_id", "text"
        ),
        enumerate(texts),
    )


def test_recall_and_precision_on_held_out_sentences(spark, detector):
    rows = detector.find(
        generate_labelled_examples(spark, 1500, seed=1).withColumnRenamed(
            "spans", "truth"
        )
    ).collect()
    true_positives = sum(
        any(s.start <= t.start and t.end <= s.end for s in row.spans for t in row.truth)
        for row in rows
    )
    assert true_positives >= 0.9 * sum(bool(row.truth) for row in rows)
    assert true_positives >= 0.95 * sum(bool(row.spans) for row in rows)


def test_empty_training_set_falls_back_to_rules(spark):
    detector = PersonalDataDetector.train(generate_labelled_examples(spark, 0))
    [row] = redact(
        detector.find(
            make_documents_from_texts(spark, ["a@example.com, call (415) 555-0132"])
        )
    ).collect()
    assert row.text == "[EMAIL], call (415) 555-0132"
