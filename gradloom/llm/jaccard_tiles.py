"""Exact Jaccard verification of candidate pairs per tile: two bounded blocks of texts, or one paired with itself."""

from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gradloom.llm.frames import list_column_to_matrix
from gradloom.llm.minhash import shingles

LINK_SCHEMA = "member bigint, n_links bigint, linked_to bigint"

_SHINGLES_PER_CHUNK = 2048
_LINKS_PER_BATCH = 10_000


class _TileMember(NamedTuple):
    """A distinct text in a tile. ``owned`` lists the bands for which this tile verifies the text's candidate pairs."""

    tile: tuple[int, int, int]
    block: int
    member: int
    copies: int
    bands: np.ndarray
    owned: list[int]
    shingles: np.ndarray


def verify_tiles(
    batches: Iterator[pa.RecordBatch], shingle_size: int, threshold: float
) -> Iterator[list]:
    """Yield ``LINK_SCHEMA`` columns with one row per tile and matched member. The input must be sorted by tile.

    ``n_links`` counts the member's matches, including their exact duplicates, and ``linked_to`` is the root of its
    connected component within the tile. A near-duplicate cluster thus produces one row per member, not per pair.
    """
    members = (
        member
        for batch in batches
        for member in _parse_tile_members(batch, shingle_size)
    )
    links = (
        link
        for _, tile in groupby(members, attrgetter("tile"))
        for link in _find_links(list(tile), threshold)
    )
    while link_batch := list(islice(links, _LINKS_PER_BATCH)):
        yield list(zip(*link_batch))


def _parse_tile_members(
    batch: pa.RecordBatch, shingle_size: int
) -> Iterator[_TileMember]:
    shingle_sets = shingles(batch["text"], shingle_size)
    return map(
        _TileMember,
        zip(*(batch[name].to_pylist() for name in ("anchor", "low", "high"))),
        *(batch[name].to_pylist() for name in ("block", "member", "copies")),
        list_column_to_matrix(batch["bands"]),
        batch["owned"].to_pylist(),
        np.split(shingle_sets.values, shingle_sets.bounds[1:-1]),
    )


def _find_links(
    members: Sequence[_TileMember], threshold: float
) -> Iterator[tuple[int, int, int]]:
    left, right = _find_candidate_pairs(members)
    if not len(left):
        return
    is_similar = _compute_jaccard(members, left, right) >= threshold
    left, right = left[is_similar], right[is_similar]
    copies = np.array([member.copies for member in members])
    n_links = np.bincount(left, copies[right], len(members)) + np.bincount(
        right, copies[left], len(members)
    )
    roots = np.arange(len(members))
    while np.any(roots[left] != roots[right]):
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        roots = roots[roots]
    for index in np.flatnonzero(n_links):
        yield members[index].member, int(n_links[index]), members[roots[index]].member


def _find_candidate_pairs(
    members: Sequence[_TileMember],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs whose first matching band this tile owns, so each pair appears exactly once across tiles."""
    _, low_block, high_block = members[0].tile
    blocks = np.array([member.block for member in members])
    bands = np.stack([member.bands for member in members])
    left = np.flatnonzero(blocks == low_block)
    right = np.flatnonzero(blocks == high_block)
    n_bands = bands.shape[1]
    is_owned = np.zeros((len(members), n_bands + 1), bool)
    for row, member in zip(is_owned, members):
        row[member.owned] = True
    first_match = np.full(
        (len(left), len(right)), n_bands, np.int16
    )  # n_bands is the sentinel for no match
    left_bands = bands[left].T[:, :, None]
    right_bands = np.ascontiguousarray(bands[right].T)
    for band in reversed(range(n_bands)):
        np.copyto(first_match, band, where=left_bands[band] == right_bands[band])
    is_candidate = np.take_along_axis(is_owned[left], first_match, axis=1)
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if low_block == high_block else is_candidate
    )
    return left[rows], right[columns]


def _compute_jaccard(
    members: Sequence[_TileMember], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact Jaccard similarity of each pair.

    Intersection sizes are products of binary incidence matrices over the shingles that occur in more than one text.
    """
    is_left, is_right = (
        np.bincount(side, minlength=len(members)) > 0 for side in (left, right)
    )
    shingle_sets = [np.unique_counts(member.shingles).values for member in members]
    sizes = np.array([len(values) for values in shingle_sets])
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = (doc_freqs > 1)[shingle_ids]
    rows = np.repeat(np.arange(len(members)), sizes)[is_shared]
    columns = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
    n_columns = np.count_nonzero(doc_freqs > 1)
    intersection_matrix = np.zeros((is_left.sum(), is_right.sum()))
    for start in range(0, n_columns, _SHINGLES_PER_CHUNK):
        in_chunk = (columns >= start) & (columns < start + _SHINGLES_PER_CHUNK)
        incidence = np.zeros(
            (len(members), min(n_columns - start, _SHINGLES_PER_CHUNK)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection_matrix += incidence[is_left] @ incidence[is_right].T
    intersection_sizes = intersection_matrix[
        (np.cumsum(is_left) - 1)[left], (np.cumsum(is_right) - 1)[right]
    ]
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
