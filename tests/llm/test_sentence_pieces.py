"""Test encoding parity with the SentencePiece library, lossless round trips, and streaming lookahead."""

import os
import random
from collections import Counter
from itertools import count, cycle, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from gradloom.llm import lockstep_viterbi, queries
from gradloom.llm.sentence_pieces import DEFAULT_MODEL, SentencePieceTokenizer
from gradloom.llm.viterbi import StreamingViterbi
from gradloom.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    make_documents_from_texts,
)


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def make_mixed_texts():
    rng = random.Random(0)
    parts = [
        " ",
        " " * 7,
        "\n",
        "the",
        "ing",
        "é",
        "末",
        "🦑",
        "12",
        "--",
        "<s>",
        "aaa",
        "\t",
        ".",
    ]
    return ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(300)] + [
        "a" * 3000,
        " " * 500,
    ]


def encode_batch(viterbi, texts):
    ids = lockstep_viterbi.VectorizedViterbi(viterbi).encode(
        pa.array([" " + text for text in texts])
    )
    return [text_ids.tolist() for text_ids in np.split(ids.values, ids.bounds[1:-1])]


def test_ids_match_sentencepiece_and_all_texts_round_trip(spark, folder_of, model_file):
    reference = SentencePieceProcessor(model_file=str(model_file))
    rows = [
        (k, text, None, None) for k, text in enumerate(make_mixed_texts())
    ] + make_edge_case_rows()
    encoded = queries.sentence_piece_ids(
        spark, folder_of(rows, "ids decoded")
    ).collect()
    assert all(row.round_trip and row.n_tokens == len(row.ids or []) for row in encoded)
    # Exclude row 9004 because SentencePiece would treat its literal U+2581 as a space.
    expected = Counter(
        (k, text is None, *reference.encode(text or ""))
        for k, text, *_ in rows
        if k != 9004
    )
    assert (
        Counter(
            (row.doc_id, row.ids is None, *(row.ids or []))
            for row in encoded
            if row.doc_id != 9004
        )
        == expected
    )


def test_encode_verified_flags_failed_round_trip(spark, model_file, tmp_path):
    model = sentencepiece_model_pb2.ModelProto.FromString(model_file.read_bytes())
    for piece in model.pieces:
        if piece.type == piece.BYTE:
            piece.type = piece.CONTROL
    (tmp_path / "no-bytes.model").write_bytes(model.SerializeToString())
    documents_df = make_documents_from_texts(
        spark, ["a squid", "a 🦑", "", None], "ids round_trip"
    )
    verified_df = SentencePieceTokenizer(tmp_path / "no-bytes.model").encode_verified(
        documents_df
    )
    assert [row.round_trip for row in sorted(verified_df.collect())] == [
        True,
        False,
        True,
        True,
    ]


def test_unigram_segmentation_matches_sentencepiece(model_file, tmp_path):
    model = sentencepiece_model_pb2.ModelProto.FromString(model_file.read_bytes())
    rng = random.Random(0)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece in model.pieces:
        piece.score = -rng.randrange(256, 1024) / 64
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    reference = SentencePieceProcessor(model_proto=model.SerializeToString())
    tokenizer = SentencePieceTokenizer(tmp_path / "unigram.model")
    for text in make_mixed_texts():
        assert list(tokenizer.viterbi.encode(" " + text)) == reference.encode(text)
    assert encode_batch(tokenizer.viterbi, make_mixed_texts()) == reference.encode(
        make_mixed_texts()
    )


@pytest.mark.parametrize("slots", [4, 1 << 16])
def test_concatenated_pieces_match_sentencepiece_regardless_of_cache_size(
    model_file, monkeypatch, slots
):
    monkeypatch.setattr(lockstep_viterbi, "_REMEMBERED_STEPS", slots)
    viterbi = SentencePieceTokenizer(model_file).viterbi
    reference = SentencePieceProcessor(model_file=str(model_file))
    pieces, rng = list(viterbi.ids), random.Random(0)
    texts = pieces + ["".join(rng.choices(pieces, k=3)) for _ in range(5000)]
    assert encode_batch(viterbi, texts) == reference.encode(texts)


def test_out_of_vocabulary_character_maps_to_one_unknown_id_without_byte_fallback():
    viterbi = StreamingViterbi(
        {" ": 1, "a": 2, "aa": 3},
        {" ": -1.0, "a": -2.0, "aa": -3.0},
        False,
        unknown_id=0,
    )
    assert encode_batch(viterbi, ["aa🦑a", ""]) == [[1, 3, 0, 2], [1]]
    assert list(viterbi.encode(" aa🦑a")) == [1, 3, 0, 2]


def test_encodes_infinite_stream_with_bounded_lookahead(model_file):
    viterbi = SentencePieceTokenizer(model_file).viterbi
    reference = SentencePieceProcessor(model_file=str(model_file))
    text, chars_read = generate_text(0, 1000), count()
    ids = list(
        islice(
            viterbi.encode(
                character for character, _ in zip(cycle(" " + text), chars_read)
            ),
            500,
        )
    )
    assert ids == reference.encode(text)[:500]
    assert next(chars_read) <= len(reference.decode(ids)) + 3 * viterbi.longest_piece


def test_handles_edge_case_ids_and_empty_input(spark, model_file):
    tokenizer = SentencePieceTokenizer(model_file)
    with_bos_eos = [1, 272, 2]
    unknown_ids = [None, -1, 10**6]
    truncated_utf8 = [3 + 0xC3]
    ids_df = create_local_dataframe(
        spark,
        enumerate([with_bos_eos, unknown_ids, truncated_utf8, [], None]),
        "k int, ids array<int>",
    )
    assert [row.text for row in tokenizer.decode(ids_df).orderBy("k").collect()] == [
        "the",
        "⁇  ⁇  ⁇ ",
        "�",
        "",
        None,
    ]
    assert (
        tokenizer.decode(
            tokenizer.encode(make_documents_from_texts(spark, []))
        ).collect()
        == []
    )
    assert [
        row.ids
        for row in tokenizer.encode(
            make_documents_from_texts(spark, [None, ""], "ids")
        ).collect()
    ] == [None, []]
