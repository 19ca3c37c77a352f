"""Test the trigram model against a dictionary-based reference, and its compact encodings against plain arrays."""

import math
import random
import string
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradloom.llm import elias_fano, queries
from gradloom.llm.ngram_model import NgramModel, _TrigramKeyCodec
from gradloom.llm.ngram_trie import PROBABILITY_OF_CODE, quantise
from gradloom.llm.packing import pack, unpack
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_documents_from_texts,
    split_words,
)

INTEGER_LISTS = st.lists(st.integers(0, 300) | st.integers(0, 2**62))


def tokens(text):
    return [
        *split_words(
            (text or "").translate(
                str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
            )
        ),
        None,
    ]


@cache
def stored_form(probability):
    return (
        PROBABILITY_OF_CODE[quantise(np.array(probability))] if probability > 0 else 0.0
    )


class ReferenceNgramModel:
    def __init__(self, texts, discounts=(0.8, 0.95)):
        self.discounts = discounts
        self.counts = Counter()
        self.totals = Counter()
        self.fan_out = Counter()
        for text in texts:
            padded = [None, *tokens(text)]
            self.counts.update(
                [
                    *zip(padded[1:]),
                    *zip(padded, padded[1:]),
                    *zip(padded, padded[1:], padded[2:]),
                ]
            )
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.fan_out[ngram[:-1]] += 1

    def score(self, text):
        padded = [None, *tokens(text)]
        n_known = 0
        unigram_log_prob = 0.0
        log_prob = 0.0
        for position, token in enumerate(padded[1:], 1):
            probability = (self.counts[token,] + 0.5) / (
                self.totals[()] + 0.5 * (self.fan_out[()] + 1)
            )
            n_known = n_known + (self.counts[token,] > 0)
            unigram_log_prob = unigram_log_prob + math.log10(probability)
            for length, discount in zip(range(1, position + 1), self.discounts):
                context = tuple(padded[position - length : position])
                if context_count := self.totals[context]:
                    probability *= stored_form(
                        discount * self.fan_out[context] / context_count
                    )
                    probability += stored_form(
                        (self.counts[*context, token] - discount) / context_count
                    )
            log_prob += math.log10(min(probability, 1))
        return len(padded) - 1, n_known, unigram_log_prob, log_prob


def generate_markov_texts(n_texts):
    """Yield document rows in which each word is largely determined by the previous word."""
    rng = random.Random(1)
    for doc_id in range(n_texts):
        word_id = rng.randrange(40)
        text = " ".join(
            f"W{(word_id := (3 * word_id + rng.choice([1, 1, 2, doc_id])) % 97)}"
            for _ in range(doc_id % 30)
        )
        yield doc_id, text, "aa", "web"


@settings(deadline=None)
@given(INTEGER_LISTS, INTEGER_LISTS)
def test_elias_fano_access_and_successor(values, extra_targets):
    values, targets = np.array(sorted(values), np.int64), np.array(
        values + extra_targets, np.int64
    )
    sequence = elias_fano.EliasFano(elias_fano.encode(values))
    positions, is_exact_match = sequence.successor(targets)
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    assert positions.tolist() == np.searchsorted(values, targets).tolist()
    assert is_exact_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_overhead_is_about_two_bits_per_value():
    assert 8 * elias_fano.encode(np.arange(10_000) * 300).nbytes < 10_000 * (
        2.1 + math.log2(300)
    )


@settings(deadline=None)
@given(INTEGER_LISTS)
def test_pack_unpack_round_trip(values):
    matrix = np.array([values, values[::-1]], np.int64)
    assert unpack(pack(matrix)).tolist() == matrix.tolist()


def test_trigram_keys_support_large_vocabularies():
    trigrams = np.random.default_rng(0).integers(0, 1 << 25, (3, 50))
    codec = _TrigramKeyCodec(*trigrams, 1 << 25)
    assert list(zip(*codec.trigrams(np.sort(codec.values)))) == sorted(zip(*trigrams))


def test_quantisation_relative_error_is_bounded():
    probabilities = 10.0 ** -np.linspace(0, 6, 1000)
    assert PROBABILITY_OF_CODE[quantise(probabilities)] == pytest.approx(
        probabilities, rel=0.09
    )


def test_scores_match_reference_with_edge_case_rows(spark, folder_of):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1

    rows = [*generate_markov_texts(150), *make_edge_case_rows()]
    reference = ReferenceNgramModel(row[1] for row in rows if not is_held_out(row[0]))
    scores_df = queries.language_model_scores(
        spark, folder_of(rows, "score block shard tokens")
    )
    columns = "doc_id held_out train_tokens n_tokens n_known base_score score".split()
    assert_rows_equal(
        scores_df.select(columns),
        (
            (
                row[0],
                is_held_out(row[0]),
                reference.totals[()],
                *reference.score(row[1]),
            )
            for row in rows
        ),
    )


def test_sharded_model_matches_reference_and_beats_unigram_baseline(spark, tmp_path):
    rows = list(generate_markov_texts(300))
    path = str(tmp_path / "model")
    NgramModel.train(
        documents(spark, rows[:250]), path, frequent_words=20, shard_tokens=300
    )
    reference = ReferenceNgramModel(row[1] for row in rows[:250])
    held_out_rows = [*rows[250:], (300, "W1 never seen W4 W13", None, None)]
    expected = [(row[0], *reference.score(row[1])) for row in held_out_rows]
    assert_rows_equal(
        NgramModel(spark, path).score(documents(spark, held_out_rows)), expected
    )
    assert sum(row[4] for row in expected) > 0.7 * sum(row[3] for row in expected)
    with pytest.raises(FileExistsError):
        NgramModel.train(documents(spark, rows), path)


def test_training_and_scoring_handle_empty_input(spark):
    model = NgramModel.train(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert_rows_equal(
        model.score(make_documents_from_texts(spark, ["a b"])), [(0, 3, 0, 0.0, 0.0)]
    )
