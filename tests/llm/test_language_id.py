"""Test character models against a reference Kneser-Ney recursion, and language identification on held-out data."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gradloom.llm import queries
from gradloom.llm.kneser_ney import CharacterModel, character_ngrams
from gradloom.llm.language_id import LanguageIdentifier
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    make_documents_from_texts,
)

LABELLED_ROWS = [
    (i, generate_text(i, 80, lang), lang, "web")
    for i, lang in enumerate(["aa", "bb"] * 60)
]


def kneser_ney(counts, ngram):
    if not ngram:
        return 2.0**-14
    lower_order_prob = kneser_ney(Counter(gram[1:] for gram in counts), ngram[1:])
    successor_counts = [
        count for gram, count in counts.items() if gram[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = min(max(n1 / max(n1 + 2 * n2, 1), 0.3), 0.9)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def pruned_kneser_ney(counts, ngram, max_ngrams):
    if len(ngram) == 1:
        return kneser_ney(counts, ngram)
    lower_order_prob = pruned_kneser_ney(
        Counter(gram[1:] for gram in counts), ngram[1:], max_ngrams
    )
    total = sum(count for gram, count in counts.items() if gram[:-1] == ngram[:-1])
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = min(max(n1 / max(n1 + 2 * n2, 1), 0.3), 0.9)
    top_ngrams = sorted(counts, key=lambda gram: (-counts[gram], gram))[:max_ngrams]
    discounted_probs = {
        gram: (counts[gram] - discount) / total
        for gram in top_ngrams
        if gram[:-1] == ngram[:-1]
    }
    return (
        discounted_probs.get(ngram, 0)
        + (1 - sum(discounted_probs.values())) * lower_order_prob
    )


def test_ngrams_ignore_case_and_non_letters_and_respect_text_boundaries():
    ngrams, sequences = character_ngrams(pa.array(["1. Ab, É!", None, "?", "c"]), 3)
    decoded = ["".join(map(chr, row)) for row in ngrams[sequences.values]]
    assert decoded == ["  a", " ab", "ab ", "b é", " é ", "  c", " c "]
    assert sequences.sizes.tolist() == [5, 0, 0, 2]


def test_probabilities_match_interpolated_kneser_ney():
    ngrams, sequences = character_ngrams(pa.array([generate_text(0, 300)]), 3)
    counts = np.bincount(sequences.values)
    query_ngrams, _ = character_ngrams(
        pa.array([generate_text(1, 10), generate_text(2, 10, "bb")]), 3
    )
    reference_counts = Counter(dict(zip(map(tuple, ngrams), counts)))
    expected = [
        -math.log2(kneser_ney(reference_counts, tuple(ngram))) for ngram in query_ngrams
    ]
    assert CharacterModel(ngrams, counts).bits(query_ngrams) == pytest.approx(
        expected, abs=1e-5
    )


def test_pruning_preserves_rare_characters_and_probability_mass(spark):
    # Synthetic text whose last characters occur only in rare n-grams.
    text = generate_text(0, 300) + " 末尾𠀀"
    docs = documents(spark, [(0, text, "aa", "web")])
    [model] = LanguageIdentifier.train(docs, most_ngrams=20).models

    def predict_probs(context, characters):
        return np.exp2(
            -model.bits(
                np.array([list(map(ord, context + char)) for char in characters])
            )
        )

    assert (predict_probs("the ", "末尾𠀀") > predict_probs("the ", "龍")).all()
    ngrams, sequences = character_ngrams(pa.array([text]), 4)
    reference_counts = Counter(map(tuple, ngrams[sequences.values]))
    alphabet = set(text)
    for context in {"".join(map(chr, ngram[:-1])) for ngram in reference_counts}:
        unseen_mass = (2**14 - len(alphabet)) * predict_probs(context, "龍")[0]
        assert predict_probs(context, alphabet).sum() + unseen_mass == pytest.approx(
            1, abs=1e-5
        )
    unigram_probs = [
        kneser_ney(reference_counts, tuple(map(ord, "龍龍龍" + char)))
        for char in alphabet
    ]
    assert predict_probs("龍龍龍", alphabet) == pytest.approx(unigram_probs, rel=1e-5)
    expected = [
        -math.log2(pruned_kneser_ney(reference_counts, ngram, 20))
        for ngram in reference_counts
    ]
    assert model.bits(np.array(list(reference_counts))) == pytest.approx(
        expected, abs=1e-5
    )


def test_predictions_on_held_out_and_edge_case_rows(spark, folder_of):
    rows = LABELLED_ROWS + make_edge_case_rows()
    predictions = queries.language_predictions(
        spark, folder_of(rows, "score rate calibrates")
    ).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(row[0] for row in rows)
    assert all(0 <= row.score <= 1 for row in predictions)
    held_out = [row for row in predictions if row.held_out and row.doc_id < 9000]
    assert held_out and all(
        row.lang_pred == rows[row.doc_id][2] and not row.rejected for row in held_out
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        9000,
        9001,
        9002,
        9003,
        None,
    }
    assert {
        (row.score, row.rejected) for row in predictions if row.lang_pred == "und"
    } == {(0, True)}


def test_model_trained_on_small_sample_rejects_unknown_languages(spark):
    identifier = LanguageIdentifier.train(
        documents(spark, LABELLED_ROWS), sample_documents=40
    )
    texts = [
        generate_text("new", 3),
        generate_text("new", 900, "bb"),
        "это выдуманный текст " * 9,
        "qxj kkvq zzxo pqm " * 20,
    ]
    rows = sorted(
        identifier.predict(
            make_documents_from_texts(spark, texts, "rejected")
        ).collect()
    )
    assert [(row.rejected, row.score > 0.5) for row in rows] == [(False, True)] * 2 + [
        (True, False)
    ] * 2


def test_heavy_duplication_does_not_affect_minority_language_model(spark):
    docs = documents(spark, LABELLED_ROWS)
    duplicates_df = spark.range(300_000).selectExpr(
        "id", f"'{LABELLED_ROWS[1][1]}'", "'bb'", "'web'"
    )
    baseline = LanguageIdentifier.train(docs)
    skewed = LanguageIdentifier.train(docs.union(duplicates_df))
    assert skewed.languages == ["aa", "bb"]
    assert np.isfinite(skewed.tolerated).all()
    assert (skewed.usual, skewed.tolerated) == (
        pytest.approx(baseline.usual),
        pytest.approx(baseline.tolerated),
    )
    texts = pa.array([generate_text("new", 50), generate_text("new", 50, "bb")])
    assert skewed.identify(texts)[0].tolist() == ["aa", "bb"]
    assert skewed.identify(texts)[2].to_pylist() == pytest.approx(
        baseline.identify(texts)[2].to_pylist()
    )


def test_language_ties_break_alphabetically(spark):
    identifier = LanguageIdentifier.train(
        documents(spark, [(0, "same", "yy", ""), (1, "same", "xx", "")])
    )
    assert identifier.identify(pa.array(["same"]))[0].tolist() == ["xx"]


def test_empty_training_set_predicts_undetermined_without_rejecting(spark):
    identifier = LanguageIdentifier.train(documents(spark, []))
    assert identifier.predict(documents(spark, [])).collect() == []
    [row] = identifier.predict(make_documents_from_texts(spark, ["word"])).collect()
    assert (row.lang_pred, row.rejected) == ("und", False)
