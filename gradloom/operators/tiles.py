"""Dense matrices stored as tiles ``(bi, bj, n_rows, n_cols, cells)``, with cells in row-major order.

Cell (r, c) of a tile is ``A[size * bi + r][size * bj + c]``. Tiles may be smaller than the full
size, duplicated or invalid; any cell not covered by a valid tile is 0.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gradloom.execution import repartition_by_keys
from gradloom.functions.arrays import assemble_dense_array
from gradloom.functions.validity import VALID, is_usable_cell, tile_validation_status
from gradloom.operators.cells import sum_duplicate_cells

TILE_SIZE = 32


def sound_tiles(tiles: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Return the valid tiles, deduplicated by position."""
    return tiles.where(tile_validation_status(tile_size) == VALID).dropDuplicates(
        ["bi", "bj"]
    )


def unsound_tiles(tiles: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Return the invalid tiles, deduplicated by position, with their validation status in ``verdict``."""
    with_status = tiles.withColumn("verdict", tile_validation_status(tile_size))
    return with_status.where(f"verdict != '{VALID}'").dropDuplicates(["bi", "bj"])


def tiles_to_cells(tiles: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Explode the valid tiles into one ``(i, j, v)`` row per cell, including zeros."""
    cells = sound_tiles(tiles, tile_size).selectExpr(
        "bi", "bj", "n_cols", "posexplode(cells) AS (p, v)"
    )
    return cells.selectExpr(
        f"{tile_size} * bi + p div n_cols AS i",
        f"{tile_size} * bj + p % n_cols AS j",
        "double(v) AS v",
    )


def cells_to_tiles(cells: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Assemble coordinate rows into dense tiles. Tiles with no valid input rows are omitted."""
    [(matrix_size,)] = (
        cells.where(is_usable_cell()).selectExpr("max(greatest(i, j)) + 1").collect()
    )
    slices = sum_duplicate_cells(cells).selectExpr("i", "j", "array(v) AS cells")
    return _assemble_tiles(slices, matrix_size or 0, tile_size)


def retile(tiles: DataFrame, new_size: int, tile_size: int = TILE_SIZE) -> DataFrame:
    """Convert the matrix to tiles of ``new_size``.

    Each row of a tile is split at the new tile boundaries, so slices are shuffled instead of individual cells.
    """
    extent = f"max(greatest({tile_size} * bi + n_rows, {tile_size} * bj + n_cols))"
    [(matrix_size,)] = (
        tiles.where(tile_validation_status(tile_size) == VALID)
        .selectExpr(extent)
        .collect()
    )
    # Each range covers the columns of a source tile that map to one column of new tiles.
    column_ranges = (
        sound_tiles(tiles, tile_size)
        .selectExpr("*", f"{tile_size} * bj AS first_j", "first_j + n_cols AS end_j")
        .selectExpr(
            "*",
            f"explode(sequence(first_j div {new_size}, (end_j - 1) div {new_size})) AS new_bj",
        )
        .selectExpr(
            "*",
            f"greatest(first_j, new_bj * {new_size}) AS j",
            f"int(least(end_j, (new_bj + 1) * {new_size}) - j) AS width",
        )
    )
    slices = column_ranges.selectExpr(
        "*", "explode(sequence(0, n_rows - 1)) AS r"
    ).selectExpr(
        f"{tile_size} * bi + r AS i",
        "j",
        "slice(cells, int(r * n_cols + j - first_j + 1), width) AS cells",
    )
    return _assemble_tiles(slices, matrix_size or 0, new_size)


def _assemble_tiles(slices: DataFrame, matrix_size: int, tile_size: int) -> DataFrame:
    """Assemble tiles from disjoint row slices ``(i, j, cells)``, each contained in a single tile."""
    n_rows, n_cols = (
        f"int(least({tile_size}, {matrix_size} - {tile_size} * {axis}))"
        for axis in ("bi", "bj")
    )
    start = f"int(i % {tile_size} * {n_cols} + j % {tile_size})"
    keyed_slices = slices.selectExpr(
        "*", f"i div {tile_size} AS bi", f"j div {tile_size} AS bj"
    ).selectExpr("bi", "bj", f"struct({start} AS start, cells) AS piece")
    element_type = slices.schema["cells"].dataType.elementType.simpleString()
    return (
        repartition_by_keys(keyed_slices, "bi", "bj")
        .groupBy("bi", "bj")
        .agg(expr("sort_array(collect_list(piece)) AS pieces"))
        .selectExpr("bi", "bj", f"{n_rows} AS n_rows", f"{n_cols} AS n_cols", "pieces")
        .withColumn(
            "cells", assemble_dense_array("pieces", "n_rows * n_cols", element_type)
        )
        .drop("pieces")
    )
