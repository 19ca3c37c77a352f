"""Tiled matrix multiplication. Spark co-locates the operands, and NumPy multiplies them within each task."""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from gradloom.arithmetic import ceil_div
from gradloom.execution import get_shuffle_partitions, repartition_by_keys
from gradloom.operators.lookup import Lookup
from gradloom.operators.tile_pairs import explode_tile_pairs
from gradloom.operators.tiles import TILE_SIZE, sound_tiles
from gradloom.sources.buffers import sizes_to_offsets
from gradloom.sources.scratch import checkpoint_dataframe

_PRODUCT_SCHEMA = "bi bigint, bj bigint, n_rows int, n_cols int, cells array<double>"

# Per-task memory budget: enough to multiply two square matrices with this many cells per side (8 MB per operand).
PANEL_SIDE = 1024

_STRIPS_PER_PANEL = 8


def multiply_tile_pairs(pairs: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Multiply each valid tile from ``pair_transposed_tiles`` by its valid partner, zero-padding as needed."""
    chunk_size = max(1, PANEL_SIDE**2 // tile_size**2)

    def multiply_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                left, right = (
                    pa.RecordBatch.from_struct_array(chunk[side])
                    for side in ("tile", "partner")
                )
                products = _pad_tiles(left, tile_size) @ _pad_tiles(right, tile_size)
                yield _crop_tiles(
                    chunk["bi"], chunk["bj"], left["n_rows"], right["n_cols"], products
                )

    valid_pairs = pairs.where("upper.cells IS NOT NULL AND lower.cells IS NOT NULL")
    return explode_tile_pairs(valid_pairs).mapInArrow(multiply_batches, _PRODUCT_SCHEMA)


def square(
    tiles: DataFrame, tile_size: int = TILE_SIZE, panel_side: int = PANEL_SIDE
) -> DataFrame:
    """Multiply the matrix by itself and return the product as tiles of doubles.

    The product is split into square panels, and a tile is replicated once per panel that needs it, so larger
    panels mean a smaller shuffle. Each task therefore reserves its memory for the panel and streams the
    operands in order, one pair of narrow strips at a time. Doubling ``panel_side`` halves the shuffle size
    and quadruples memory use.
    """
    valid_tiles = checkpoint_dataframe(sound_tiles(tiles, tile_size))
    span = _choose_panel_span(valid_tiles, panel_side // tile_size)
    depth = _strip_depth(span)

    # Panel (pi, pj) of the product is the sum over pk of strip (pi, pk) times strip (pk, pj).
    left = valid_tiles.selectExpr(
        f"bi div {span} AS pi", f"bj div {depth} AS pk", "true AS is_left", "*"
    )
    right = valid_tiles.selectExpr(
        f"bi div {depth} AS pk", f"bj div {span} AS pj", "false AS is_left", "*"
    )
    strips = left.unionByName(right, allowMissingColumns=True).groupBy("pk")
    nonempty_panels = strips.agg(
        expr("collect_set(pi) AS panel_rows"), expr("collect_set(pj) AS panel_columns")
    )
    panel_lookup = Lookup(checkpoint_dataframe(nonempty_panels), "pk")
    replicated_left = panel_lookup.attach(left).withColumn(
        "pj", explode("panel_columns")
    )
    replicated_right = panel_lookup.attach(right).withColumn(
        "pi", explode("panel_rows")
    )
    operands = replicated_left.unionByName(replicated_right).drop(
        "panel_rows", "panel_columns"
    )

    def multiply_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strip_pairs = _iter_sorted_groups(batches, ["pi", "pj", "pk"])
        for (pi, pj), group in groupby(strip_pairs, key=lambda item: item[0][:2]):
            yield from _compute_product_panel(
                pi, pj, (batch for _, batch in group), span, tile_size
            )

    sorted_operands = repartition_by_keys(
        operands, "pi", "pj", evenly=True
    ).sortWithinPartitions("pi", "pj", "pk")
    return sorted_operands.mapInArrow(multiply_batches, _PRODUCT_SCHEMA)


def _choose_panel_span(valid_tiles: DataFrame, budget_span: int) -> int:
    """Choose the panel side in tiles, given task memory to multiply two matrices of ``budget_span`` tiles per side."""
    [(n_tiles, max_index)] = valid_tiles.selectExpr(
        "count(*)", "coalesce(max(greatest(bi, bj)), 0)"
    ).collect()
    # Narrow operands leave enough memory to double the span, unless the tiles are too large for narrow strips.
    max_span = 2 * budget_span if 2 * budget_span >= _STRIPS_PER_PANEL else budget_span
    # Use smaller panels for a small matrix, so there is at least one for every two shuffle partitions.
    span = max(
        1,
        min(
            max_span,
            math.isqrt(2 * n_tiles // get_shuffle_partitions(valid_tiles.sparkSession)),
        ),
    )
    # Evening out the sizes while keeping the panel count saves memory without extra replication.
    return ceil_div(max_index + 1, ceil_div(max_index + 1, span))


def _strip_depth(span: int) -> int:
    return max(1, span // _STRIPS_PER_PANEL)


def _compute_product_panel(
    pi: int, pj: int, strip_pairs: Iterable[pa.RecordBatch], span: int, tile_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield one product panel's tiles. A tile exists where operand tiles match, and is sized to fit all their products.

    The panel is accumulated and emitted in chunks of tile rows to avoid allocating a second panel-sized array.
    """
    panel = np.zeros((span, span, tile_size, tile_size))
    n_rows, n_cols = np.zeros((2, span, span), np.int32)
    chunk_rows = _strip_depth(span)
    for operands in strip_pairs:
        is_left = operands["is_left"].to_numpy(zero_copy_only=False)
        left_tiles = operands.filter(is_left)
        right_tiles = operands.filter(~is_left)
        # Skip empty tile rows and columns to keep sparse panels cheap.
        rows = np.unique(left_tiles["bi"])
        inner = np.union1d(left_tiles["bj"], right_tiles["bi"])
        columns = np.unique(right_tiles["bj"])
        left, heights = _assemble_panel(left_tiles, rows, inner, "n_rows", tile_size)
        right, widths = _assemble_panel(
            right_tiles, inner, columns, "n_cols", tile_size
        )

        for start in range(0, len(rows), chunk_rows):
            product = (
                left[start * tile_size : (start + chunk_rows) * tile_size] @ right
            ).reshape(-1, tile_size, len(columns), tile_size)
            panel[
                np.ix_(rows[start : start + chunk_rows] % span, columns % span)
            ] += product.swapaxes(1, 2)
        # Free memory before reading the next pair of strips.
        del left_tiles, right_tiles, left, right, product

        targets = np.ix_(rows % span, columns % span)
        has_both = (heights[:, :, None] > 0) & (widths[None, :, :] > 0)
        n_rows[targets] = np.maximum(
            n_rows[targets], (has_both * heights[:, :, None]).max(axis=1)
        )
        n_cols[targets] = np.maximum(
            n_cols[targets], (has_both * widths[None, :, :]).max(axis=1)
        )
    positions = np.argwhere(n_rows)
    for start in range(0, len(positions), chunk_rows * span):
        i, j = positions[start : start + chunk_rows * span].T
        yield _crop_tiles(
            pi * span + i, pj * span + j, n_rows[i, j], n_cols[i, j], panel[i, j]
        )


def _assemble_panel(
    tiles: pa.RecordBatch,
    rows: np.ndarray,
    columns: np.ndarray,
    extent_column: str,
    tile_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the given tile rows and columns as one matrix, and each tile's ``extent_column`` value (0 if missing)."""
    i = np.searchsorted(rows, tiles["bi"])
    j = np.searchsorted(columns, tiles["bj"])
    matrix = np.zeros((len(rows), tile_size, len(columns), tile_size))
    extents = np.zeros((len(rows), len(columns)), np.int32)
    matrix[i, :, j, :] = _pad_tiles(tiles, tile_size)
    extents[i, j] = tiles[extent_column].to_numpy()
    return matrix.reshape(len(rows) * tile_size, len(columns) * tile_size), extents


def _iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[list, pa.RecordBatch]]:
    """Regroup batches that are sorted by ``keys`` into one batch per key."""

    def iter_key_slices() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            key_values = np.column_stack([batch[key] for key in keys])
            boundaries = np.flatnonzero(np.diff(key_values, axis=0).any(axis=1)) + 1
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield key_values[start].tolist(), batch.slice(start, end - start)

    for key, group in groupby(iter_key_slices(), key=lambda item: item[0]):
        yield key, pa.concat_batches([batch for _, batch in group])


def _occupancy_mask(
    n_rows: Sequence[int], n_cols: Sequence[int], tile_size: int
) -> np.ndarray:
    """Return a mask of the cells each tile occupies within a full-size square tile."""
    indices = np.arange(tile_size)
    return (indices[:, None] < np.asarray(n_rows)[:, None, None]) & (
        indices < np.asarray(n_cols)[:, None, None]
    )


def _pad_tiles(tiles: pa.RecordBatch, tile_size: int) -> np.ndarray:
    """Zero-pad the tiles to full size and stack them into a 3D array."""
    padded = np.zeros((len(tiles), tile_size, tile_size))
    padded[_occupancy_mask(tiles["n_rows"], tiles["n_cols"], tile_size)] = (
        tiles["cells"].flatten().to_numpy()
    )
    return padded


def _crop_tiles(
    bi: Sequence[int],
    bj: Sequence[int],
    n_rows: Sequence[int],
    n_cols: Sequence[int],
    padded: np.ndarray,
) -> pa.RecordBatch:
    """Crop stacked, padded tiles into a record batch of tiles with the given positions and shapes."""
    offsets = sizes_to_offsets(np.multiply(n_rows, n_cols))
    cells = pa.ListArray.from_arrays(
        offsets, padded[_occupancy_mask(n_rows, n_cols, padded.shape[-1])]
    )
    return pa.record_batch(
        {"bi": bi, "bj": bj, "n_rows": n_rows, "n_cols": n_cols, "cells": cells}
    )
