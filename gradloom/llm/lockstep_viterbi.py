"""The ``StreamingViterbi`` search, vectorized over many text segments that each advance one character per step.

All paths converge at the end of a segment, where its token ids are committed. Segments are at most ``window``
characters long, so each needs backpointers for at most twice the length of the longest piece.
"""

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from gradloom.llm.text import RaggedArray, code_points, mix, utf8_bytes
from gradloom.llm.viterbi import StreamingViterbi

_ROOT = 0
_NO_PIECE = 0
_CODE_POINT_BITS = 21
_REMEMBERED_STEPS = 1 << 21


class VectorizedViterbi:
    """Viterbi search over an array-backed vocabulary trie. Pieces are identified by node; the root means no piece."""

    def __init__(self, viterbi: StreamingViterbi) -> None:
        self.window = 2 * viterbi.longest_piece
        self._viterbi = viterbi
        self._spellings = ["", *sorted(viterbi.prefixes)]
        node_ids = {text: node for node, text in enumerate(self._spellings)}
        self._edges = pd.Index(
            [
                node_ids[text[:-1]] << _CODE_POINT_BITS | ord(text[-1])
                for text in self._spellings[1:]
            ]
        )
        self._ids = np.array(
            [viterbi.ids.get(text, (-1,))[0] for text in self._spellings], np.int32
        )
        self._scores = np.array(
            [viterbi.scores.get(text, -np.inf) for text in self._spellings]
        )
        self._fallback = np.array(
            viterbi.byte_ids or [viterbi.unknown_id] * 256, np.int32
        )

    def encode(self, segments: pa.Array) -> RaggedArray:
        """Return the token ids of the best path through each segment. Requires at least one segment."""
        characters = code_points(segments)
        backpointers, pieces = self._search(characters)
        on_path = np.zeros(len(backpointers), bool)
        boundaries = characters.bounds[1:] - 1
        while len(boundaries := boundaries[backpointers[boundaries] >= 0]):
            on_path[boundaries] = True
            boundaries = backpointers[boundaries]

        data = utf8_bytes(segments)
        is_first_byte = data.values & 0xC0 != 0x80
        boundary_after = np.cumsum(is_first_byte)
        ids = self._ids[pieces[boundary_after]]
        emits_id = (
            is_first_byte | (ids < 0) if self._viterbi.byte_ids else is_first_byte
        )
        ids_per_byte = RaggedArray(
            np.where(ids < 0, self._fallback[data.values], ids), data.bounds
        )
        return ids_per_byte.where(on_path[boundary_after] & emits_id)

    def _search(self, characters: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the backpointer and last piece of the best path to the boundary before each character."""
        size = len(characters.values) + 1
        backpointers = np.full(size, -1)
        pieces = np.full(size, _NO_PIECE)
        scores = np.zeros(size)
        has_next = np.ones(size, bool)
        has_next[characters.bounds[1:] - 1] = False
        cursors = characters.bounds[:-1]
        starts = ends = nodes = cursors[:0]
        while len(cursors := cursors[has_next[cursors]]):
            starts = np.append(starts, cursors)
            ends = np.append(ends, cursors)
            edges = (
                np.append(nodes, np.full(len(cursors), _ROOT)) << _CODE_POINT_BITS
                | characters.values[ends]
            )
            nodes = self._edges.get_indexer(edges) + 1
            ends = ends + 1
            cursors = cursors + 1
            is_piece = self._ids[nodes] >= 0
            steps = np.flatnonzero(is_piece)
            if self._viterbi.is_bpe:
                steps = steps[self._allowed(pieces[starts[steps]], nodes[steps])]
            else:
                scores[cursors] = np.where(
                    is_piece[-len(cursors) :],
                    -np.inf,
                    scores[cursors - 1] + self._viterbi.unknown_score,
                )
                path_scores = scores[starts[steps]] + self._scores[nodes[steps]]
                np.maximum.at(scores, ends[steps], path_scores)
                steps = steps[path_scores == scores[ends[steps]]]
            # Break ties in favour of the longest piece; if no piece applies, fall back to the single character.
            backpointers[cursors] = cursors - 1
            np.minimum.at(backpointers, ends[steps], starts[steps])
            steps = steps[backpointers[ends[steps]] == starts[steps]]
            pieces[ends[steps]] = nodes[steps]
            active = np.flatnonzero((nodes != _ROOT) & has_next[ends])
            starts = starts[active]
            ends = ends[active]
            nodes = nodes[active]
        return backpointers, pieces

    def _allowed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE leaves each pair of adjacent pieces unchanged."""
        steps = left * len(self._spellings) + right
        entries = self._verdicts[_cache_slots(steps)]
        misses = np.flatnonzero(entries >> 1 != steps)
        new_steps, inverse = np.unique(steps[misses], return_inverse=True)
        texts = (
            map(self._spellings.__getitem__, nodes.tolist())
            for nodes in np.divmod(new_steps, len(self._spellings))
        )
        new_entries = new_steps << 1 | np.fromiter(
            map(self._viterbi.stays_apart, *texts), bool, len(new_steps)
        )
        self._verdicts[_cache_slots(new_steps)], entries[misses] = (
            new_entries,
            new_entries[inverse],
        )
        return entries & 1 == 1

    @cached_property
    def _verdicts(self) -> np.ndarray:
        """Fixed-size per-worker cache. Each slot holds the last step hashed to it, with its result in the low bit."""
        return np.zeros(_REMEMBERED_STEPS, np.int64)


def _cache_slots(steps: np.ndarray) -> np.ndarray:
    return mix(steps) & _REMEMBERED_STEPS - 1
