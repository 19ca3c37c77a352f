"""Encode text to SentencePiece token ids and decode ids back to text."""

import os
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from gradloom.llm.frames import (
    BATCH_BYTES,
    with_computed_columns,
    broadcast,
    to_list_column,
)
from gradloom.llm.lockstep_viterbi import VectorizedViterbi
from gradloom.llm.viterbi import StreamingViterbi
from gradloom.sources.buffers import (
    build_binary_array,
    get_byte_ranges,
    sizes_to_offsets,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "\u2581"

# Larger text chunks deduplicate more segments, but the Viterbi search is fastest when its input fits in the CPU cache.
_TEXT_BYTES_PER_CHUNK = BATCH_BYTES * 5 // 4
_SEGMENTS_PER_CHUNK = 8192


class SentencePieceTokenizer:
    """Tokenizer for a unigram or BPE model file, by default ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

    Only the driver reads the file. Models that normalise text or have user-defined pieces are rejected.
    Ids match the SentencePiece library with one exception: the library treats a literal U+2581 as a space, whereas
    this tokenizer encodes it as bytes, so that with byte fallback every text round-trips exactly.
    """

    def __init__(self, model_path: str | None = None) -> None:
        self._encoder, self._decoder = _load_model(
            Path(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        )
        self.viterbi = self._encoder.viterbi

    def encode(
        self, docs: DataFrame, input_col: str = "text", output_col: str = "ids"
    ) -> DataFrame:
        """Add or replace ``output_col`` with the token ids of each text, without truncation or BOS/EOS tokens.

        Null text yields null and empty text yields an empty array. Rows are processed independently, and empty input
        produces empty output.
        """
        encoder = broadcast(docs.sparkSession, self._encoder)
        return with_computed_columns(
            docs,
            lambda texts: [encoder.value.encode(texts)],
            f"{output_col} array<int>",
            input_col,
            _TEXT_BYTES_PER_CHUNK,
        )

    def decode(
        self, docs: DataFrame, input_col: str = "ids", output_col: str = "text"
    ) -> DataFrame:
        """Add or replace ``output_col`` with the decoded text of each id array, or null for a null array.

        Control ids are skipped, null and out-of-range ids are treated as unknown, and invalid UTF-8 becomes U+FFFD.
        """
        decoder = broadcast(docs.sparkSession, self._decoder)
        return with_computed_columns(
            docs,
            lambda ids: [decoder.value.decode(ids)],
            f"{output_col} string",
            input_col,
        )

    def encode_verified(self, docs: DataFrame, input_col: str = "text") -> DataFrame:
        """Add or replace ``ids``, as in ``encode``, and ``round_trip``, which is true if they decode to the exact text.

        Null text passes the check. Encoding and decoding run in one Python worker, so the ids are serialized only once.
        """
        codec = broadcast(docs.sparkSession, (self._encoder, self._decoder))

        def encode_and_verify(texts: pa.Array) -> list:
            encoder, decoder = codec.value
            ids = encoder.encode(texts)
            return [
                ids,
                [
                    decoded == text
                    for decoded, text in zip(decoder.decode(ids), texts.to_pylist())
                ],
            ]

        return with_computed_columns(
            docs,
            encode_and_verify,
            "ids array<int>, round_trip boolean",
            input_col,
            _TEXT_BYTES_PER_CHUNK,
        )


class _Encoder:
    """Splits texts between any two bytes that are never adjacent within a piece. All Viterbi paths converge at these
    split points, so only a batch's distinct segments need encoding. Segments that fit the window use the vectorized
    search; longer ones are encoded one at a time by the streaming search.
    """

    def __init__(
        self, viterbi: StreamingViterbi, pieces: list[str], prefix: str
    ) -> None:
        self.viterbi = viterbi
        self._prefix = prefix
        self._lockstep = VectorizedViterbi(viterbi)
        self._is_cut = np.ones((256, 256), bool)
        self._is_cut[:, 0x80:0xC0] = False
        byte_pairs = {
            pair for piece in map(str.encode, pieces) for pair in zip(piece, piece[1:])
        }
        self._is_cut[
            [left for left, _ in byte_pairs], [right for _, right in byte_pairs]
        ] = False

    def encode(self, texts: pa.Array) -> pa.Array:
        filled = texts.cast(pa.string()).fill_null("")
        prefixed = pc.if_else(
            pc.equal(filled, ""),
            "",
            pc.binary_join_element_wise(self._prefix, filled, ""),
        )
        data, starts, ends = get_byte_ranges(prefixed)
        data = data[: ends[-1]]
        text_offsets = np.append(starts, ends[-1])
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = self._is_cut.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_split[text_offsets] = True
        split_offsets = np.flatnonzero(is_split)
        segments = build_binary_array(data, split_offsets).dictionary_encode()
        distinct = segments.dictionary.cast(pa.string())
        chunks = (
            distinct.slice(start, _SEGMENTS_PER_CHUNK)
            for start in range(0, len(distinct), _SEGMENTS_PER_CHUNK)
        )
        encoded = pa.chunked_array(
            map(self._search, chunks), pa.binary()
        ).combine_chunks()
        ids, _, id_ends = get_byte_ranges(encoded.take(segments.indices))
        id_offsets = np.append(0, id_ends)[np.searchsorted(split_offsets, text_offsets)]
        id_lists = to_list_column(ids[: id_offsets[-1]].view(np.int32), id_offsets // 4)
        return (
            pc.if_else(texts.is_valid(), id_lists, pa.scalar(None, id_lists.type))
            if texts.null_count
            else id_lists
        )

    def _search(self, segments: pa.Array) -> pa.Array:
        """Return each segment's ids packed as binary, which Arrow copies faster than lists."""
        is_long = pc.greater(pc.utf8_length(segments), self._lockstep.window)
        ids = self._lockstep.encode(pc.if_else(is_long, "", segments))
        streamed = [
            array("i", self.viterbi.encode(text)).tobytes()
            for text in segments.filter(is_long).to_pylist()
        ]
        packed = build_binary_array(ids.values.view(np.uint8), 4 * ids.bounds)
        return pc.replace_with_mask(packed, is_long, pa.array(streamed, pa.binary()))


class _Decoder:
    def __init__(self, surfaces: list[bytes], unknown_id: int, prefix: str) -> None:
        self._surfaces = pa.array(surfaces, pa.binary())
        self._unknown_id = unknown_id
        self._prefix = prefix

    def decode(self, id_lists: pa.Array) -> list[str | None]:
        ids = pc.list_flatten(id_lists).fill_null(self._unknown_id).to_numpy()
        surfaces = self._surfaces.take(
            np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        )
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        joined = pc.if_else(
            id_lists.is_valid(),
            pc.binary_join(to_list_column(surfaces, offsets), b""),
            None,
        )
        return [
            (
                None
                if text is None
                else text.decode(errors="replace").removeprefix(self._prefix)
            )
            for text in joined.to_pylist()
        ]


def _load_model(path: Path) -> tuple[_Encoder, _Decoder]:
    model = sentencepiece_model_pb2.ModelProto.FromString(path.read_bytes())
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    piece_types = model.SentencePiece
    if (
        trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
        or trainer.treat_whitespace_as_suffix
    ):
        raise ValueError(f"{path} is no unigram or BPE model with spaces before words")
    if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces:
        raise ValueError(
            f"{path} normalises text, so its ids cannot be decoded exactly"
        )
    ids, scores, byte_ids, surfaces = {}, {}, {}, []
    for piece_id, entry in enumerate(model.pieces):
        if entry.type == piece_types.NORMAL:
            piece = entry.piece.replace(_SPACE_MARKER, " ")
            ids[piece], scores[piece] = piece_id, entry.score
            surfaces.append(piece.encode())
        elif entry.type == piece_types.BYTE:
            surfaces.append(bytes.fromhex(entry.piece[3:5]))
            byte_ids[surfaces[-1]] = piece_id
        elif entry.type in (piece_types.UNKNOWN, piece_types.CONTROL):
            surfaces.append(
                trainer.unk_surface.encode()
                if entry.type == piece_types.UNKNOWN
                else b""
            )
        else:
            raise ValueError(f"{path} has user-defined or unused pieces")
    prefix = " " if normalizer.add_dummy_prefix else ""
    fallback_ids = [piece_id for _, piece_id in sorted(byte_ids.items())]
    viterbi = StreamingViterbi(
        ids, scores, trainer.model_type == trainer.BPE, trainer.unk_id, fallback_ids
    )
    return _Encoder(viterbi, list(ids), prefix), _Decoder(
        surfaces, trainer.unk_id, prefix
    )
