"""Vectorized voting on the constant tokens of masked lines, across many small parse-tree leaves at once."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradloom.llm.frames import to_list_column
from gradloom.sources.buffers import sizes_to_offsets

WILDCARD = "<*>"


def vote_by_leaf(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    """Yield the leaf, shape, constant positions and constant tokens of each distinct line with support above one.

    Input must be sorted by ``leaf`` and ``shape``. The last leaf of each batch is buffered, since it may continue in
    the next batch.
    """
    pending = None
    for batch in batches:
        lines = batch if pending is None else pa.concat_batches([pending, batch])
        leaves = lines["leaf"].to_numpy()
        last_leaf_start = int(np.searchsorted(leaves, leaves[-1]))
        yield _vote_on_constant_tokens(lines[:last_leaf_start])
        pending = lines[last_leaf_start:]
    if pending is not None:
        yield _vote_on_constant_tokens(pending)


def _vote_on_constant_tokens(lines: pa.RecordBatch) -> list:
    lines = lines.take(np.unique(lines["shape"], return_index=True)[1])
    _, leaf_idx, n_lines = np.unique(
        lines["leaf"], return_inverse=True, return_counts=True
    )
    in_multiline_leaf = n_lines[leaf_idx] > 1
    lines = lines.filter(in_multiline_leaf)
    leaf_idx = leaf_idx[in_multiline_leaf]

    token_lists = pc.split_pattern(lines["masked"], " ")
    tokens = token_lists.flatten()
    widths = pc.list_value_length(token_lists).to_numpy()
    starts = sizes_to_offsets(widths)[:-1]
    line_idx = np.arange(len(lines)).repeat(widths)
    positions = np.arange(len(tokens)) - starts[line_idx]
    # All lines in a leaf have the same token count, so any one line's token offsets can index the leaf's positions.
    leaf_start = np.zeros(len(n_lines), np.int64)
    leaf_start[leaf_idx] = starts
    keys = (leaf_start[leaf_idx][line_idx] + positions) * len(
        tokens
    ) + tokens.dictionary_encode().indices.to_numpy()
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    votes = counts[inverse]

    votes_desc = votes[np.argsort(line_idx * (len(lines) + 1) - votes)]
    support = votes_desc[starts + lines["must_agree"].to_numpy() - 1]
    is_supported = support > 1
    is_constant = (
        is_supported[line_idx]
        & (2 * votes > support[line_idx])
        & np.asarray(pc.not_equal(tokens, WILDCARD))
    )
    offsets = sizes_to_offsets(
        np.bincount(line_idx[is_constant], minlength=len(lines))[is_supported]
    )
    supported = lines.filter(is_supported)
    return [
        supported["leaf"],
        supported["shape"],
        to_list_column(positions[is_constant], offsets),
        to_list_column(tokens.filter(is_constant), offsets),
    ]
