"""Streaming Viterbi segmentation into the pieces of a SentencePiece vocabulary.

A path stays active only while some piece could still extend it, so active paths end within the maximum piece length
of the last character read. Once they all share a common ancestor, the ids up to that node are final and are committed.

A unigram model scores a path as the sum of its piece scores. BPE scores are merge ranks, which are not additive.
However, BPE produces exactly the path in which every adjacent pair of pieces, encoded in isolation, yields the same
two pieces (Berglund and van der Merwe, 2023). Allowing only those transitions lets the same search reproduce BPE ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

_UNKNOWN_PENALTY = 10.0
_NO_PIECE_SCORE = float("-inf")
_MAX_CACHED_TRANSITIONS = 400_000


@dataclass(slots=True, eq=False)
class _PathNode:
    """The best path ending at ``position``: its score, its last piece and that piece's ids, and a backpointer."""

    position: int
    score: float
    piece: str
    ids: Sequence[int]
    previous: _PathNode | None


class StreamingViterbi:
    """``ids`` and ``scores`` are keyed by piece. Unknown characters use ``byte_ids`` if given, else ``unknown_id``."""

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: Mapping[str, float],
        is_bpe: bool,
        unknown_id: int,
        byte_ids: Sequence[int] = (),
    ) -> None:
        self.ids = {piece: (piece_id,) for piece, piece_id in ids.items()}
        self.scores = scores
        self.is_bpe = is_bpe
        self.unknown_id = unknown_id
        self.byte_ids = byte_ids
        self.unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self.prefixes = {
            piece[:length] for piece in ids for length in range(1, len(piece) + 1)
        }
        self._allowed_steps: dict[int, bool] = {}
        self.longest_piece = max(map(len, ids))

    def encode(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield the ids of the best path shortly after they become final. The input may be unbounded."""
        current = _PathNode(0, 0.0, "", (), None)
        active_paths: list[tuple[str, _PathNode]] = []
        step_fn = self._merge_step if self.is_bpe else self._unigram_step
        prefixes = self.prefixes
        for position, character in enumerate(characters, 1):
            active_paths.append(("", current))
            active_paths = [
                (extended, start)
                for text, start in active_paths
                if (extended := text + character) in prefixes
            ]
            best = step_fn(active_paths, position)
            if character not in self.ids and (
                best is None or current.score + self.unknown_score > best.score
            ):
                best = _PathNode(
                    position,
                    current.score + self.unknown_score,
                    "",
                    self._spell(character),
                    current,
                )
            current = best
            if position % self.longest_piece == 0:
                yield from _commit(
                    _find_common_ancestor(
                        {current, *(start for _, start in active_paths)}
                    )
                )
        yield from _commit(current)

    def stays_apart(self, left: str, right: str) -> bool:
        """Return whether the BPE encoding of ``left + right`` ends with the piece ``right``. ``left`` may be empty."""
        return self._merge(left + right)[-1] == right

    def _unigram_step(
        self, active_paths: list[tuple[str, _PathNode]], position: int
    ) -> _PathNode | None:
        """Return the best path with a piece ending at ``position``, breaking ties by the longest last piece."""
        best = None
        for piece, start in active_paths:
            if (score := start.score + self.scores.get(piece, _NO_PIECE_SCORE)) > (
                best.score if best else _NO_PIECE_SCORE
            ):
                best = _PathNode(position, score, piece, self.ids[piece], start)
        return best

    def _merge_step(
        self, active_paths: list[tuple[str, _PathNode]], position: int
    ) -> _PathNode | None:
        """Return the unique path that reaches ``position`` through a valid BPE transition, if any."""
        for piece, start in active_paths:
            if ids := self.ids.get(piece):
                transition_key = (start.ids[0] + 1 if start.piece else 0) << 32 | ids[0]
                if (allowed := self._allowed_steps.get(transition_key)) is None:
                    if len(self._allowed_steps) >= _MAX_CACHED_TRANSITIONS:
                        self._allowed_steps.clear()
                    allowed = self._allowed_steps[transition_key] = self.stays_apart(
                        start.piece, piece
                    )
                if allowed:
                    return _PathNode(position, 0.0, piece, ids, start)
        return None

    def _merge(self, text: str) -> list[str]:
        """Run BPE on the text of two pieces: repeatedly merge the highest-scoring adjacent pair, leftmost on ties."""
        get_score, parts = self.scores.get, list(text)
        scores = [
            get_score(left + right, _NO_PIECE_SCORE)
            for left, right in zip(text, text[1:])
        ]
        while scores and (best_score := max(scores)) > _NO_PIECE_SCORE:
            i = scores.index(best_score)
            parts[i] += parts.pop(i + 1)
            del scores[i]
            if i:
                scores[i - 1] = get_score(parts[i - 1] + parts[i], _NO_PIECE_SCORE)
            if i < len(scores):
                scores[i] = get_score(parts[i] + parts[i + 1], _NO_PIECE_SCORE)
        return parts

    def _spell(self, character: str) -> list[int]:
        return (
            [self.byte_ids[byte] for byte in character.encode()]
            if self.byte_ids
            else [self.unknown_id]
        )


def _find_common_ancestor(paths: set[_PathNode]) -> _PathNode:
    """Return the last node shared by all paths."""
    while len(paths) > 1:
        furthest = max(paths, key=lambda node: node.position)
        paths.remove(furthest)
        paths.add(furthest.previous)
    return paths.pop()


def _commit(end_node: _PathNode) -> list[int]:
    """Return the ids since the last commit and clear the backpointer so that earlier nodes can be freed."""
    ids, node = [], end_node
    while node.previous is not None:
        ids += reversed(node.ids)
        node = node.previous
    end_node.previous = None
    return ids[::-1]
