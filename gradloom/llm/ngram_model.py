"""A word trigram model of any size, trained and queried as Spark jobs over sharded Elias-Fano tries.

The model is not pruned, so it grows with the corpus and is never broadcast. Instead, each block of documents looks
up its distinct trigrams in the shards through a shuffle. Trigrams are sharded by their first word or, if that word
is in a bounded list of frequent words, by their first two words, which spreads hot keys across all shards.

A text is tokenized into its words, with A-Z lowercased, plus one end token. The end token also serves as the context
of the first word. N-gram orders are interpolated with absolute discounting, down to an add-half unigram model.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from gradloom.execution import repartition_by_keys
from gradloom.llm.frames import (
    BATCH_BYTES,
    broadcast,
    to_list_column,
    map_batches,
    map_slices,
    materialize,
)
from gradloom.llm.ngram_trie import PROBABILITY_OF_CODE, Trie, quantise
from gradloom.llm.packing import pack, unpack
from gradloom.llm.text import mix, run_starts, word_hashes
from gradloom.sources.files import SharedPath, resolve_arrow_file_system
from gradloom.sources.scratch import new_scratch_path

SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double"
)

# The end token's hash and code are both 0. Frequent words are encoded by rank, rare words by hash with the flag set.
_END_TOKEN = 0
_RARE_WORD_FLAG = 1 << 62

_FREQUENT_WORDS_FILE = "frequent-words.parquet"

# Arrow batches slightly exceed their size limit, so leave headroom for a whole batch to fit in one block.
_BLOCK_BYTES = BATCH_BYTES * 5 // 4
_PACKETS_PER_BATCH = 64


@dataclass(frozen=True)
class ModelMetadata:
    """Model statistics and parameters required by every task."""

    train_tokens: int
    distinct_tokens: int
    frequent_words: int
    shards: int
    discounts: tuple[float, float]


class NgramModel:
    """A trained model stored in a shared directory as metadata, a frequent-word table and one trie file per shard."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = SharedPath(spark, path)
        self.shape = ModelMetadata(
            **json.loads((self.folder / "shape.json").read_text())
        )

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        path: str | None = None,
        discounts: tuple[float, float] = (0.8, 0.95),
        frequent_words: int = 1 << 20,
        shard_tokens: int = 1 << 20,
    ) -> NgramModel:
        """Train on the ``text`` column and save to a new directory, by default under the shared checkpoint directory.

        ``discounts`` apply to bigrams and trigrams. ``frequent_words`` limits the only list that is collected and
        broadcast; like ``shard_tokens``, it affects performance but not scores. Duplicate rows are all counted, null
        text is treated as empty, and empty input produces a model in which every token has probability 1.
        """
        if not all(0 < discount < 1 for discount in discounts):
            raise ValueError("discounts must lie between 0 and 1")
        spark = docs.sparkSession
        model_dir = SharedPath(spark, path or new_scratch_path(spark, "ngram-model"))
        if model_dir.names():
            raise FileExistsError(f"{model_dir} is not empty")
        texts_df = docs.select("text")
        partial_counts_df = map_slices(
            texts_df, _count_words, "word bigint, n bigint", slice_bytes=_BLOCK_BYTES
        )
        word_counts_df = materialize(
            partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))
        )
        [(n_tokens, vocab_size)] = word_counts_df.selectExpr(
            "coalesce(sum(n), 0)", "count(*)"
        ).collect()
        frequent_table = (
            _select_frequent_words(word_counts_df, frequent_words)
            if n_tokens
            else pa.table({"word": [_END_TOKEN], "n": [0]})
        )
        n_shards = max(
            math.ceil(n_tokens / shard_tokens), spark.sparkContext.defaultParallelism
        )
        metadata = ModelMetadata(
            n_tokens, vocab_size, len(frequent_table), n_shards, discounts
        )

        model_dir.make_folder()
        fan_out = _write_shards(
            texts_df, frequent_table, metadata, model_dir.qualified()
        )
        counts = frequent_table["n"].to_numpy()
        backoff = quantise(
            np.where(counts > 0, discounts[0] * fan_out / np.maximum(counts, 1), 1.0)
        )
        fs, file_path = resolve_arrow_file_system(
            f"{model_dir.qualified()}/{_FREQUENT_WORDS_FILE}"
        )
        pq.write_table(
            frequent_table.append_column("backoff", [backoff]), file_path, filesystem=fs
        )
        (model_dir / "shape.json").write_text(json.dumps(asdict(metadata)))
        return cls(spark, str(model_dir))

    def score(self, docs: DataFrame, n_passes: int = 2) -> DataFrame:
        """Score the full text of each document, returning one ``SCORE_SCHEMA`` row per input row.

        ``score`` and ``unigram_score`` are log10 probabilities, and ``n_known`` counts tokens seen in training.
        Null or empty text is scored as a single end token. Null and duplicate IDs pass through unchanged, other
        columns are ignored, and empty input returns no rows. Documents are split across ``n_passes`` passes, each
        releasing its shuffle data before the next starts, so more passes use less disk but read the model more often.
        """
        spark = docs.sparkSession
        metadata = self.shape
        model_uri = self.folder.qualified()
        fs, file_path = resolve_arrow_file_system(f"{model_uri}/{_FREQUENT_WORDS_FILE}")
        frequent_words_bc = broadcast(
            spark, _FrequentWords(pq.read_table(file_path, filesystem=fs))
        )

        def encode_batch(batch: pa.RecordBatch) -> list:
            return [
                to_list_column(batch["doc_id"], [0, len(batch)]),
                [pack(frequent_words_bc.value.codes(batch["text"])[None])],
            ]

        def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for row in _iter_rows(batches):
                block = _TrigramBlock(unpack(row["tokens"])[0], metadata)
                yield [
                    np.full(len(block.shards), row["block"]),
                    block.shards,
                    block.packets(),
                ]

        def look_up_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for shard, rows in groupby(_iter_rows(batches), itemgetter("shard")):
                trie = Trie.open(_shard_path(model_uri, shard))
                while requests := list(islice(rows, _PACKETS_PER_BATCH)):
                    responses = [
                        pack(trie.look_up(_decode_packet(row["packet"])))
                        for row in requests
                    ]
                    yield [
                        [row["block"] for row in requests],
                        [shard] * len(requests),
                        responses,
                    ]

        def compute_scores(block: pa.Table, responses: pa.Table) -> pa.Table:
            return _score_block(block, responses, frequent_words_bc.value, metadata)

        def run_scoring_pass(pass_df: DataFrame) -> DataFrame:
            requests_df = map_batches(
                pass_df.select("block", "tokens"),
                build_requests,
                "block bigint, shard int, packet binary",
            )
            by_shard = requests_df.hint("rebalance", "shard").sortWithinPartitions(
                "shard"
            )
            responses_df = materialize(
                map_batches(
                    by_shard, look_up_trigrams, "asker bigint, shard int, packet binary"
                )
            )
            by_block = (
                repartition_by_keys(pass_df, "block")
                .groupBy("block")
                .cogroup(repartition_by_keys(responses_df, "asker").groupBy("asker"))
            )
            return materialize(by_block.applyInArrow(compute_scores, SCORE_SCHEMA))

        input_df = docs.select(col("doc_id").cast("bigint"), "text")
        encoded_df = map_slices(
            input_df,
            encode_batch,
            "doc_ids array<bigint>, tokens binary",
            slice_bytes=_BLOCK_BYTES,
        )
        # Materialize so that block IDs and contents stay stable when a downstream task is retried.
        blocks_df = materialize(
            encoded_df.withColumn("block", monotonically_increasing_id())
        )
        pass_id = pmod(xxhash64("block"), lit(n_passes))
        return reduce(
            DataFrame.union,
            (run_scoring_pass(blocks_df.where(pass_id == i)) for i in range(n_passes)),
        )


class _FrequentWords:
    """Lookup table of the end token and the most frequent words, ordered by code."""

    def __init__(self, table: pa.Table) -> None:
        self.table = table.combine_chunks()
        self._index = pd.Index(table["word"].to_numpy())

    def codes(self, texts: pa.Array) -> np.ndarray:
        hashes = _hash_tokens(texts)
        ranks = self._index.get_indexer(hashes)
        return np.where(
            ranks >= 0, ranks, hashes & (_RARE_WORD_FLAG - 1) | _RARE_WORD_FLAG
        )


class _TrigramKeyCodec:
    """Encodes trigrams of word IDs as single integer keys that preserve their sort order."""

    def __init__(
        self, first: np.ndarray, second: np.ndarray, third: np.ndarray, n_words: int
    ) -> None:
        self._bits = n_words.bit_length()
        self._pairs, bigram_keys = None, first << self._bits | second
        if 3 * self._bits > 63:
            self._pairs, bigram_keys = np.unique(bigram_keys, return_inverse=True)
        self.values = bigram_keys << self._bits | third

    def trigrams(self, keys: np.ndarray) -> list[np.ndarray]:
        mask = (1 << self._bits) - 1
        bigram_keys = keys >> self._bits
        if self._pairs is not None:
            bigram_keys = self._pairs[bigram_keys]
        return [bigram_keys >> self._bits, bigram_keys & mask, keys & mask]


class _TrigramBlock:
    """The distinct trigrams starting at each token in a block of documents, sorted by shard and then by words."""

    def __init__(self, codes: np.ndarray, metadata: ModelMetadata) -> None:
        first = codes.copy()
        self._n_frequent = metadata.frequent_words
        self._rare = _number_rare_words(first, self._n_frequent)
        second = np.roll(first, -1)
        third = np.where(second == _END_TOKEN, _END_TOKEN, np.roll(first, -2))
        self._keys = _TrigramKeyCodec(
            first, second, third, self._n_frequent + len(self._rare)
        )
        self._distinct, self._counts = np.unique(self._keys.values, return_counts=True)
        first_codes, second_codes = map(
            self._codes, self._keys.trigrams(self._distinct)[:2]
        )
        shard_hashes = (
            mix(mix(first_codes) + second_codes * (first_codes < self._n_frequent))
            & 0xFFFFFFFF
        )
        shard_ids = (shard_hashes * metadata.shards >> 32).astype(
            np.min_scalar_type(metadata.shards)
        )
        self._order = np.argsort(shard_ids, kind="stable")
        self._starts = run_starts(shard_ids[self._order])
        self.shards = shard_ids[self._order[self._starts]].astype(np.int32)

    def packets(self, counted: bool = False) -> list[bytes]:
        """Serialize one packet per entry in ``shards``. First words are sorted, so they are delta-encoded."""
        first, *rest = map(
            self._codes, self._keys.trigrams(self._distinct[self._order])
        )
        deltas = np.diff(first, prepend=0)
        deltas[self._starts] = first[self._starts]
        matrix = np.stack(
            [deltas, *rest, *([self._counts[self._order]] if counted else [])]
        )
        return [
            pack(matrix[:, start:end])
            for start, end in pairwise([*self._starts, len(first)])
        ]

    def places(self) -> np.ndarray:
        """Return the position of each token's trigram in the concatenated packets."""
        trigram_positions = np.empty_like(self._order)
        token_positions = np.empty_like(self._keys.values)
        trigram_positions[self._order] = np.arange(len(self._order))
        token_positions[np.argsort(self._keys.values)] = np.repeat(
            trigram_positions, self._counts
        )
        return token_positions

    def _codes(self, word_ids: np.ndarray) -> np.ndarray:
        rare_indices = np.flatnonzero(word_ids >= self._n_frequent)
        word_ids[rare_indices] = self._rare[word_ids[rare_indices] - self._n_frequent]
        return word_ids


def _number_rare_words(codes: np.ndarray, n_frequent: int) -> np.ndarray:
    """Replace rare-word codes in place with dense IDs from ``n_frequent`` up, and return the sorted distinct codes."""
    is_rare = codes >= n_frequent
    rare_codes, inverse = np.unique(codes[is_rare], return_inverse=True)
    codes[is_rare] = n_frequent + inverse
    return rare_codes


def _decode_packet(packet: bytes) -> np.ndarray:
    matrix = unpack(packet)
    np.cumsum(matrix[0], out=matrix[0])
    return matrix


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _shard_path(model_uri: str, shard: int) -> str:
    return f"{model_uri}/shard-{shard:07d}.arrow"


def _hash_tokens(texts: pa.Array) -> np.ndarray:
    """Return the word hashes with an end token before each text. With wraparound, one also follows each text."""
    hashes = word_hashes(pc.ascii_lower(texts))
    return np.insert(hashes.values, hashes.bounds[:-1], _END_TOKEN)


def _count_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(_hash_tokens(batch["text"]), return_counts=True)


def _select_frequent_words(word_counts_df: DataFrame, max_words: int) -> pa.Table:
    """Return the end token, then words by descending count above the lowest power-of-two cutoff that fits ``max_words``."""
    word_counts_df = word_counts_df.withColumn("octave", ceil(log2("n")))
    histogram = word_counts_df.groupBy("octave").count().collect()
    excluded_buckets = [
        cutoff
        for cutoff, _ in histogram
        if sum(size for bucket, size in histogram if bucket >= cutoff) > max_words
    ]
    frequent_df = word_counts_df.where(
        (col("octave") > max(excluded_buckets, default=-1))
        | (col("word") == _END_TOKEN)
    )
    table = frequent_df.select("word", "n").toArrow()
    hashes = table["word"].to_numpy()
    counts = table["n"].to_numpy()
    return table.take(np.lexsort((hashes, -counts, hashes != _END_TOKEN)))


def _write_shards(
    texts_df: DataFrame,
    frequent_table: pa.Table,
    metadata: ModelMetadata,
    model_uri: str,
) -> np.ndarray:
    """Write one trie per shard and return the number of distinct successors of each frequent word."""
    spark = texts_df.sparkSession
    frequent_words_bc = broadcast(spark, _FrequentWords(frequent_table))

    def count_trigrams(batch: pa.RecordBatch) -> list:
        block = _TrigramBlock(frequent_words_bc.value.codes(batch["text"]), metadata)
        return [block.shards, block.packets(counted=True)]

    def write_shard(packets: pa.Table) -> pa.Table:
        matrix = np.concatenate(
            [_decode_packet(packet.as_py()) for packet in packets["packet"]], axis=1
        )
        rare_codes = _number_rare_words(matrix[:3], metadata.frequent_words)
        codec = _TrigramKeyCodec(*matrix[:3], metadata.frequent_words + len(rare_codes))
        distinct_keys, counts = np.unique(codec.values, return_counts=True)
        repeated_indices = np.flatnonzero(matrix[3] > 1)
        np.add.at(
            counts,
            np.searchsorted(distinct_keys, codec.values[repeated_indices]),
            matrix[3][repeated_indices] - 1,
        )
        first, second, _ = trigrams = codec.trigrams(distinct_keys)
        trie = Trie.build(
            rare_codes,
            trigrams,
            counts,
            frequent_words_bc.value.table["n"].to_numpy(),
            metadata.discounts,
        )
        trie.save(_shard_path(model_uri, packets["shard"][0].as_py()))
        bigram_contexts = first[run_starts(first, second)]
        return pa.table(
            list(
                np.unique_counts(
                    bigram_contexts[bigram_contexts < metadata.frequent_words]
                )
            ),
            ["code", "fan_out"],
        )

    packets_df = map_slices(
        texts_df, count_trigrams, "shard int, packet binary", slice_bytes=_BLOCK_BYTES
    )
    # Add an empty packet per shard so that shards with no trigrams still get a file.
    empty_packets_df = spark.range(metadata.shards).select(
        col("id").cast("int"), lit(pack(np.zeros((4, 0), np.int64)))
    )
    by_shard = repartition_by_keys(packets_df.union(empty_packets_df), "shard").groupBy(
        "shard"
    )
    partial_fan_out_df = by_shard.applyInArrow(
        write_shard, "code bigint, fan_out bigint"
    )
    totals = materialize(
        partial_fan_out_df.groupBy("code").agg(F.sum("fan_out").alias("fan_out"))
    ).toArrow()
    fan_out = np.zeros(metadata.frequent_words, np.int64)
    fan_out[totals["code"].to_numpy()] = totals["fan_out"].to_numpy()
    return fan_out


def _score_block(
    block: pa.Table,
    responses: pa.Table,
    frequent_words: _FrequentWords,
    metadata: ModelMetadata,
) -> pa.Table:
    """Interpolate shard lookups into scores. Position i predicts token i + 1 from the trigrams at i - 1, i and i + 1."""
    codes = unpack(block["tokens"][0].as_py())[0]
    positions = _TrigramBlock(codes, metadata).places()
    values = np.concatenate(
        [unpack(packet.as_py()) for packet in responses.sort_by("shard")["packet"]],
        axis=1,
    )
    counts = values[0][positions]
    word_backoff = values[1][positions]

    frequent_counts = frequent_words.table["n"].to_numpy()
    frequent_backoff = frequent_words.table["backoff"].to_numpy()
    is_frequent = codes < metadata.frequent_words
    counts[is_frequent], word_backoff[is_frequent] = (
        frequent_counts[codes[is_frequent]],
        frequent_backoff[codes[is_frequent]],
    )

    counts = np.roll(counts, -1)
    unigram_probs = (counts + 0.5) / (
        metadata.train_tokens + 0.5 * (metadata.distinct_tokens + 1)
    )
    bigram_probs = (
        PROBABILITY_OF_CODE[values[2][positions]]
        + PROBABILITY_OF_CODE[word_backoff] * unigram_probs
    )
    prev_positions = np.roll(positions, 1)
    trigram_probs = (
        PROBABILITY_OF_CODE[values[4][prev_positions]]
        + PROBABILITY_OF_CODE[values[3][prev_positions]] * bigram_probs
    )
    doc_starts = np.flatnonzero(codes == _END_TOKEN)
    trigram_probs[doc_starts] = bigram_probs[doc_starts]
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_tokens": np.diff(doc_starts, append=len(codes)),
            "n_known": np.add.reduceat(counts > 0, doc_starts, dtype=np.int64),
            "unigram_score": np.add.reduceat(np.log10(unigram_probs), doc_starts),
            "score": np.add.reduceat(
                np.log10(np.minimum(trigram_probs, 1.0)), doc_starts
            ),
        }
    )
