"""One shard of a trigram model, stored as an Elias-Fano trie in a memory-mapped file.

The layout follows Pibiri and Venturini, "Efficient data structures for massive n-gram datasets" (2017). Each level
has monotonic pointers from a context to its successors. A successor is stored as its word ID plus the last value
before its context's range, so the whole level is also monotonic and a word lookup takes a single successor search.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem

from gradloom.llm import elias_fano
from gradloom.llm.elias_fano import EliasFano
from gradloom.llm.frames import to_list_column
from gradloom.llm.text import run_starts
from gradloom.sources.buffers import sizes_to_offsets
from gradloom.sources.files import resolve_arrow_file_system

# Probabilities are quantised to one byte: code 0 means 1, the last code means 0, and resolution is highest near 1.
ZERO_CODE = 255
_LOG10_RANGE = 14
PROBABILITY_OF_CODE = np.append(
    10.0 ** (-_LOG10_RANGE * np.linspace(0, 1, ZERO_CODE) ** 2), 0.0
)

_ORDERS = (2, 3)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Map positive probabilities to their nearest one-byte codes."""
    scaled = np.sqrt(np.clip(-np.log10(probabilities) / _LOG10_RANGE, 0, 1))
    return np.rint(scaled * (ZERO_CODE - 1)).astype(np.uint8)


class Trie:
    """Stores unigram counts, plus discounted probabilities and back-off weights for the bigram and trigram levels.

    A frequent word's ID is its code. The shard's rare words take the subsequent IDs, in code order.
    """

    def __init__(self, arrays: Mapping[str, np.ndarray]) -> None:
        self._arrays = arrays
        self._rare = arrays["rare"]
        self._n_frequent = int(arrays["n_frequent"][0])
        self._counts = EliasFano(arrays["counts"])
        self._pointers = {
            order: EliasFano(arrays[f"pointers{order}"]) for order in _ORDERS
        }
        self._successors = {
            order: EliasFano(arrays[f"successors{order}"]) for order in _ORDERS
        }

    @classmethod
    def build(
        cls,
        rare_codes: np.ndarray,
        trigrams: Sequence[np.ndarray],
        counts: np.ndarray,
        frequent_counts: np.ndarray,
        discounts: Sequence[float],
    ) -> Trie:
        """Build a trie from sorted, distinct trigrams, given as three arrays of word IDs.

        A frequent word's bigrams span many shards, so its total count is passed in, and this shard stores neither
        its count nor its back-off weight.
        """
        first, second, third = trigrams
        n_frequent = len(frequent_counts)
        bigram_starts = run_starts(first, second)
        bigram_counts = np.add.reduceat(counts, bigram_starts)
        trigram_contexts = np.repeat(
            np.arange(len(bigram_starts)), np.diff(bigram_starts, append=len(counts))
        )
        word_counts = np.bincount(first, counts, n_frequent + len(rare_codes)).astype(
            np.int64
        )
        word_counts[:n_frequent] = frequent_counts
        arrays = {
            "n_frequent": np.array([n_frequent]),
            "rare": rare_codes,
            "counts": elias_fano.encode(sizes_to_offsets(word_counts[n_frequent:])),
            **_build_level(
                2,
                first[bigram_starts],
                second[bigram_starts],
                bigram_counts,
                word_counts,
                discounts[0],
            ),
            **_build_level(
                3, trigram_contexts, third, counts, bigram_counts, discounts[1]
            ),
        }
        return cls(arrays | {"backoff2": arrays["backoff2"][n_frequent:]})

    @classmethod
    def open(cls, uri: str) -> Trie:
        """Memory-map a saved shard, or read it into memory if it is not on the local file system."""
        fs, path = resolve_arrow_file_system(uri)
        with (
            pa.memory_map(path)
            if isinstance(fs, LocalFileSystem)
            else fs.open_input_file(path)
        ) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        return cls({name: batch[name].values.to_numpy() for name in batch.schema.names})

    def save(self, uri: str) -> None:
        """Write to a unique temporary file and rename it, so that task retries produce the same complete file."""
        fs, path = resolve_arrow_file_system(uri)
        batch = pa.record_batch(
            {
                name: to_list_column(array, [0, len(array)])
                for name, array in self._arrays.items()
            }
        )
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with fs.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write_batch(batch)
        fs.move(temp_path, path)

    def look_up(self, trigrams: np.ndarray) -> np.ndarray:
        """Return five rows for trigram codes (a, b, c): count(a), then the quantised back-off(a), p(b | a),
        back-off(a b) and p(c | a b). Missing entries default to count 0, back-off weight 1 and probability 0.
        """
        results = np.zeros((5, trigrams.shape[1]), np.int64)
        counts, word_backoff, bigram_probs, bigram_backoff, trigram_probs = results
        bigram_probs[:] = trigram_probs[:] = ZERO_CODE
        nodes, is_known = self._number(trigrams[0])
        indices = np.flatnonzero(is_known & (nodes >= self._n_frequent))
        rare_ids = nodes[indices] - self._n_frequent
        counts[indices], word_backoff[indices] = (
            self._counts[rare_ids + 1] - self._counts[rare_ids],
            self._arrays["backoff2"][rare_ids],
        )

        indices = np.flatnonzero(is_known)
        nodes, found = self._descend(2, nodes[indices], trigrams[1][indices])
        indices, nodes = indices[found], nodes[found]
        bigram_probs[indices], bigram_backoff[indices] = (
            self._arrays["probability2"][nodes],
            self._arrays["backoff3"][nodes],
        )
        nodes, found = self._descend(3, nodes, trigrams[2][indices])
        trigram_probs[indices[found]] = self._arrays["probability3"][nodes[found]]
        return results

    def _number(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's shard-local ID and a mask of the words that have one."""
        word_ids = codes.copy()
        is_known = codes < self._n_frequent
        if len(self._rare):
            indices = np.flatnonzero(~is_known)
            positions = np.minimum(
                np.searchsorted(self._rare, codes[indices]), len(self._rare) - 1
            )
            word_ids[indices], is_known[indices] = (
                self._n_frequent + positions,
                self._rare[positions] == codes[indices],
            )
        return word_ids * is_known, is_known

    def _descend(
        self, order: int, contexts: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the child node for each context and word, and a mask of the nodes that exist."""
        pointers = self._pointers[order]
        successors = self._successors[order]
        word_ids, is_known = self._number(codes)
        # The sequence begins with an extra 0, so position p holds the last value before node p.
        positions, is_exact = successors.successor(
            successors[pointers[contexts]] + word_ids + 1
        )
        return positions - 1, is_known & is_exact & (
            positions <= pointers[contexts + 1]
        )


def _build_level(
    order: int,
    contexts: np.ndarray,
    word_ids: np.ndarray,
    counts: np.ndarray,
    context_counts: np.ndarray,
    discount: float,
) -> dict[str, np.ndarray]:
    """Build one trie level. ``discount`` is subtracted from each n-gram count and reassigned to the next lower order."""
    fan_out = np.bincount(contexts, minlength=len(context_counts))
    deltas = np.diff(word_ids, prepend=0)
    starts = run_starts(contexts)
    deltas[starts] = word_ids[starts] + 1
    seen_contexts = contexts[starts]
    backoff = np.zeros(len(context_counts), np.uint8)
    backoff[seen_contexts] = quantise(
        discount * fan_out[seen_contexts] / context_counts[seen_contexts]
    )
    return {
        f"pointers{order}": elias_fano.encode(sizes_to_offsets(fan_out)),
        f"successors{order}": elias_fano.encode(sizes_to_offsets(deltas)),
        f"probability{order}": quantise((counts - discount) / context_counts[contexts]),
        f"backoff{order}": backoff,
    }
