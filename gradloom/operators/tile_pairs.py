"""Pair each tile with the one at its transposed position, and compute the trace of the squared matrix.

trace(A * A) is the sum of A[i][j] * A[j][i], so it needs one multiplication per cell rather than a
full matrix product.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gradloom.functions.seeded import shuffle_key
from gradloom.functions.validity import VALID, tile_validation_status
from gradloom.operators.ordering import with_running_total
from gradloom.operators.tiles import TILE_SIZE
from gradloom.sources.scratch import checkpoint_dataframe

_PAIR_POSITION = ("least(bi, bj) AS low", "greatest(bi, bj) AS high")


def pair_transposed_tiles(tiles: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Return one row per unordered position, with tile ``upper`` at (low, high) and ``lower`` at (high, low).

    A missing tile is null, an invalid tile has null cells, and a diagonal tile appears in both columns.
    A single shuffle pairs and deduplicates the tiles, whereas ``distinct`` and a self-join would need three.
    """
    tile = f"struct(n_rows, n_cols, IF(verdict = '{VALID}', cells, NULL) AS cells)"
    return (
        tiles.withColumn("verdict", tile_validation_status(tile_size))
        .selectExpr(
            *_PAIR_POSITION,
            f"IF(bi <= bj, {tile}, NULL) AS upper",
            f"IF(bi >= bj, {tile}, NULL) AS lower",
        )
        .groupBy("low", "high")
        .agg(expr("first(upper, true) AS upper"), expr("first(lower, true) AS lower"))
    )


def explode_tile_pairs(pairs: DataFrame) -> DataFrame:
    """Explode ``pair_transposed_tiles`` output into one row per ``tile``, with its position and ``partner``."""
    stack_expr = "stack(2, low, high, upper, lower, high, low, IF(low = high, NULL, lower), upper)"
    return pairs.selectExpr(f"{stack_expr} AS (bi, bj, tile, partner)").where(
        "tile IS NOT NULL"
    )


def pairing_report(pairs: DataFrame) -> DataFrame:
    """Report each tile's pairing status: ``unsound``, ``no_partner``, ``shape_mismatch`` or ``paired``."""
    status = (
        "CASE WHEN tile.cells IS NULL THEN 'unsound' WHEN partner.cells IS NULL THEN 'no_partner'"
        " WHEN tile.n_rows != partner.n_cols OR tile.n_cols != partner.n_rows THEN 'shape_mismatch'"
        " ELSE 'paired' END"
    )
    return explode_tile_pairs(pairs).selectExpr(
        "bi",
        "bj",
        f"{status} AS status",
        "IF(status = 'paired', tile.cells, NULL) AS left_cells",
        "IF(status = 'paired', partner.cells, NULL) AS right_cells",
    )


def tile_traces(pairs: DataFrame) -> DataFrame:
    """Return each tile's validity flag ``is_sound`` and the ``trace`` of its product with its partner.

    The sum is computed once per pair, over the overlapping cells, and needs no additional shuffle.
    """
    # Cell p of the upper tile is at (r, c) and is multiplied by cell (c, r) of the lower tile, if present.
    r, c = "int(p div width)", "p % width"
    transposed_cell = (
        f"IF({r} < lower.n_cols, get(lower.cells, {c} * lower.n_cols + {r}), NULL)"
    )
    validity_flags = (
        f"IF({side} IS NULL, NULL, {side}.cells IS NOT NULL) AS {side}_sound"
        for side in ("upper", "lower")
    )
    stack_expr = (
        "stack(2, low, high, upper_sound, high, low, IF(low = high, NULL, lower_sound))"
    )
    return (
        pairs.selectExpr(
            "low",
            "high",
            "lower",
            "upper.n_cols AS width",
            "upper.cells",
            *validity_flags,
        )
        .selectExpr("*", "posexplode_outer(cells) AS (p, cell)")
        .groupBy("low", "high", "upper_sound", "lower_sound")
        .agg(expr(f"coalesce(sum(double(cell) * {transposed_cell}), 0D) AS trace"))
        .selectExpr(f"{stack_expr} AS (bi, bj, is_sound)", "trace")
        .where("is_sound IS NOT NULL")
    )


def trace_of_square(tiles: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Return one row with the ``trace`` of the squared matrix and the distinct valid and invalid tile counts."""
    return tile_traces(pair_transposed_tiles(tiles, tile_size)).selectExpr(
        "coalesce(sum(trace), 0D) AS trace",
        "count_if(is_sound) AS sound_tiles",
        "count_if(NOT is_sound) AS unsound_tiles",
    )


def approx_trace_of_square(
    tiles: DataFrame,
    seed: int,
    downsample_factor: int = 10,
    min_tiles: int = 150,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Estimate the trace from a random sample of pairs covering ``1 / downsample_factor`` of the tiles.

    The sample is planned from positions and shapes alone, so only the sampled tiles' cells are shuffled.
    Its sum is scaled by overlapping area rather than by tile count, so small tiles add no variance.
    ``tiles_used`` counts the sampled tiles that contribute to the sum: valid tiles with a valid partner.
    """
    pair_stats = checkpoint_dataframe(
        _pair_areas(tiles, tile_size).withColumn(
            "draw", shuffle_key(seed, "low", "high")
        )
    )
    [(n_tiles, total_area)] = pair_stats.selectExpr(
        "coalesce(sum(n_tiles), 0)", "coalesce(sum(area), 0)"
    ).collect()

    # Select pairs in random key order while the running tile count stays within the sample size.
    ranked = with_running_total(
        pair_stats.where("area > 0"), "n_tiles", "tiles_so_far", ["draw", "low", "high"]
    )
    sampled_pairs = ranked.where(
        f"tiles_so_far <= {max(n_tiles // downsample_factor, min_tiles)}"
    )
    [(sampled_area, max_key)] = sampled_pairs.selectExpr(
        "coalesce(sum(area), 0)", "coalesce(max(draw), 0)"
    ).collect()

    sample = tiles.where(
        shuffle_key(seed, "least(bi, bj)", "greatest(bi, bj)") <= max_key
    )
    scale = total_area / sampled_area if sampled_area else 0.0
    valid_pairs = pair_transposed_tiles(sample, tile_size).where(
        "upper.cells IS NOT NULL AND lower.cells IS NOT NULL"
    )
    return tile_traces(valid_pairs).selectExpr(
        f"{n_tiles}L AS n_tiles",
        "count(*) AS tiles_used",
        f"coalesce(sum(trace), 0D) * {scale!r}D AS trace",
    )


def _pair_areas(tiles: DataFrame, tile_size: int) -> DataFrame:
    """Return each pair's distinct tile count and ``area``, the number of trace terms implied by the tile shapes."""
    has_both = "min(bi) < max(bi)"
    overlap = (
        "bigint(min(IF(bi <= bj, n_rows, n_cols))) * min(IF(bi <= bj, n_cols, n_rows))"
    )
    diagonal_overlap = "bigint(min(least(n_rows, n_cols))) * min(least(n_rows, n_cols))"
    is_in_bounds = f"low >= 0 AND every(least(n_rows, n_cols) >= 1 AND greatest(n_rows, n_cols) <= {tile_size})"
    area = (
        f"CASE WHEN NOT ({is_in_bounds}) THEN 0 WHEN low = high THEN {diagonal_overlap}"
        f" WHEN {has_both} THEN 2 * {overlap} ELSE 0 END"
    )
    return (
        tiles.selectExpr("bi", "bj", "n_rows", "n_cols", *_PAIR_POSITION)
        .groupBy("low", "high")
        .agg(expr(f"IF({has_both}, 2, 1) AS n_tiles"), expr(f"{area} AS area"))
    )
