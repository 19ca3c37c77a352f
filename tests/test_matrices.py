"""Tests for tiled, sparse and random matrix operations, using NumPy as the reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from gradloom.operators import cells, random_matrix, tile_pairs, tile_products, tiles
from gradloom.plans.matrices import write_validated_trace
from gradloom.queries import matrices
from gradloom.sources.tables import (
    SCHEMAS,
    read_table,
    create_local_dataframe,
    write_tiles,
)
from tests import brute_force as brute
from tests.compare import assert_rows_equal


def matrix_to_cells(spark, matrix):
    rows = ((i, j, float(v)) for (i, j), v in np.ndenumerate(matrix) if v)
    return create_local_dataframe(spark, rows, SCHEMAS["matrix_cells"])


def tiles_to_array(tiles_df, side, tile_size):
    matrix = np.zeros((side, side))
    for bi, bj, n_rows, n_cols, values in tiles_df.collect():
        matrix[bi * tile_size :, bj * tile_size :][:n_rows, :n_cols] = np.reshape(
            values, (n_rows, n_cols)
        )
    return matrix


def test_tile_products_and_traces_match_hand_computed_values(spark):
    pairs_df = tile_pairs.pair_transposed_tiles(
        tiles.cells_to_tiles(matrix_to_cells(spark, np.arange(1, 17).reshape(4, 4)), 2),
        2,
    )
    products = [
        [11, 14, 35, 46],
        [79, 86, 167, 182],
        [97, 116, 137, 164],
        [301, 324, 405, 436],
    ]
    assert_rows_equal(
        tile_products.multiply_tile_pairs(pairs_df, 2),
        ((k // 2, k % 2, 2, 2, p) for k, p in enumerate(products)),
    )
    assert_rows_equal(
        tile_pairs.tile_traces(pairs_df),
        ((k // 2, k % 2, True, t) for k, t in enumerate([57, 261, 261, 737])),
    )


@pytest.mark.parametrize("tile_size", [1, 2, 3, 32])
def test_trace_is_independent_of_tile_size(spark, tile_size):
    tiles_df = tiles.cells_to_tiles(
        matrix_to_cells(spark, np.arange(1, 10).reshape(3, 3)), tile_size
    )
    assert tile_pairs.trace_of_square(tiles_df, tile_size).first().trace == 261


def test_trace_is_zero_for_cell_without_transposed_entry(spark):
    assert_rows_equal(
        cells.trace_of_square(matrix_to_cells(spark, np.array([[0, 5], [0, 0]]))),
        [(0.0, 1, 0)],
    )


@pytest.mark.parametrize("new_size", [3, 7, 10, 64])
def test_retile_preserves_matrix_values(spark, new_size):
    tiles_df = random_matrix.random_tiles(spark, 45, 7, seed=1)
    assert (
        tiles_to_array(tiles.retile(tiles_df, new_size, 7), 45, new_size)
        == tiles_to_array(tiles_df, 45, 7)
    ).all()


def test_large_tiles_span_multiple_row_groups_and_multiply_correctly(spark, tmp_path):
    tiles_df = write_tiles(
        random_matrix.random_tiles(spark, 1300, 500, seed=4).coalesce(1),
        str(tmp_path / "a"),
        500,
    )
    [parquet_file] = (tmp_path / "a").glob("*.parquet")
    assert pq.read_metadata(parquet_file).num_row_groups == 5
    matrix = tiles_to_array(tiles_df, 1300, 500)
    assert tile_pairs.trace_of_square(tiles_df, 500).first().trace == pytest.approx(
        np.sum(matrix * matrix.T), rel=1e-12
    )
    np.testing.assert_allclose(
        tiles_to_array(tile_products.square(tiles_df, 500), 1300, 500),
        matrix @ matrix,
        rtol=1e-12,
    )


def test_dense_square_across_panels_with_missing_tiles(spark, cluster_plans):
    tiles_df = random_matrix.random_tiles(spark, 70, 4, seed=2).where(
        "(bi * 7 + bj) % 5 != 0 AND bi != 3"
    )
    matrix = tiles_to_array(tiles_df, 70, 4)
    np.testing.assert_allclose(
        tiles_to_array(tile_products.square(tiles_df, 4), 70, 4),
        matrix @ matrix,
        rtol=1e-12,
    )


def test_sparse_square_with_dense_row_and_column(spark, cluster_plans):
    rng = np.random.default_rng(3)
    matrix = rng.integers(1, 9, (60, 60)) * (rng.random((60, 60)) < 0.05)
    matrix[:, 7], matrix[7, :], matrix[:, 9], matrix[9, :] = 2, 3, 1, 0
    product = matrix @ matrix
    term_counts = np.sign(matrix) @ np.sign(matrix)
    expected = (
        (i, j, float(product[i, j]), int(n))
        for (i, j), n in np.ndenumerate(term_counts)
        if n
    )
    assert_rows_equal(
        cells.square(matrix_to_cells(spark, matrix), piece_cells=8), expected
    )


def test_invalid_tiles_are_quarantined_once_with_reason(spark, awkward_dir, tmp_path):
    write_validated_trace(read_table(spark, awkward_dir, "matrix_tiles"), str(tmp_path))
    reason_counts_df = (
        spark.read.parquet(str(tmp_path / "quarantine")).groupBy("verdict").count()
    )
    assert dict(reason_counts_df.collect()) == {
        "bad_position": 2,
        "bad_shape": 4,
        "cell_count": 2,
        "bad_cell": 2,
    }


def test_random_tiles_are_uniform_and_independent(spark, large_dir):
    side = 2 * math.ceil(math.sqrt(len(brute.table(large_dir, "matrix_cells"))))
    tiles_df = matrices.random_matrix_tiles(spark, large_dir)
    tile_indices = range(math.ceil(side / 32))
    shapes = (
        (bi, bj, min(32, side - 32 * bi), min(32, side - 32 * bj))
        for bi in tile_indices
        for bj in tile_indices
    )
    assert_rows_equal(tiles_df.drop("cells"), shapes)
    matrix = tiles_to_array(tiles_df, side, 32)
    upper_indices = np.triu_indices(side, 1)
    assert 0 <= matrix.min() and matrix.max() < 1
    assert (
        np.abs(np.sort(matrix, axis=None) - np.arange(side**2) / side**2).max()
        <= 3 / side
    )
    assert (
        abs(np.corrcoef(matrix[upper_indices], matrix.T[upper_indices])[0, 1])
        <= 8 / side
    )
    assert tiles_df.select("cells").distinct().count() == len(tile_indices) ** 2


@pytest.mark.parametrize(("side", "splits"), [(40, 4), (43, 5), (3, 5), (1, 1), (0, 2)])
def test_block_traces_match_generated_matrix(spark, side, splits):
    matrix = tiles_to_array(random_matrix.random_tiles(spark, side, 6, seed=9), side, 6)
    terms = matrix * matrix.T
    slices = [
        slice(side * k // splits, side * (k + 1) // splits) for k in range(splits)
    ]
    expected = [
        (bi, bj, side, terms[rows, columns].sum(), np.trace(matrix @ matrix))
        for bi, rows in enumerate(slices)
        for bj, columns in enumerate(slices)
    ]
    assert_rows_equal(random_matrix.block_traces(spark, side, splits, seed=9), expected)


def test_random_matrix_trace_is_close_to_expected_value(spark, large_dir):
    rows = {
        (row.bi, row.bj): row
        for row in matrices.random_matrix_trace_job(spark, large_dir).collect()
    }
    assert len(rows) == 100
    for (bi, bj), (_, _, n, block_trace, trace) in rows.items():
        assert (
            block_trace
            == rows[bj, bi].block_trace
            == pytest.approx(n * n / 400, abs=n / 4)
        )
        assert trace == pytest.approx(n * (n - 1) / 4 + n / 3, abs=2 * n)
    assert (
        random_matrix.block_traces(spark, rows[0, 0].n, 10, seed=1).first().trace
        != rows[0, 0].trace
    )


def test_approx_trace_skips_sampling_for_small_input(spark, data_dir):
    exact = matrices.stored_matrix_trace_job(spark, data_dir).first()
    n_matched_tiles = (
        matrices.pair_tiles(spark, data_dir)
        .where("status IN ('paired', 'shape_mismatch')")
        .count()
    )
    expected = (exact.sound_tiles + exact.unsound_tiles, n_matched_tiles, exact.trace)
    assert_rows_equal(matrices.approx_matrix_trace(spark, data_dir), [expected])


@pytest.mark.parametrize("seed", range(3))
def test_sampled_tiles_approximate_exact_trace(spark, large_dir, seed):
    tiles_df = read_table(spark, large_dir, "matrix_tiles")
    estimate = tile_pairs.approx_trace_of_square(tiles_df, seed).first()
    # 149 or 150 tiles are sampled; the few invalid ones are excluded along with their transposed counterparts.
    assert 135 <= estimate.tiles_used <= 150 < estimate.n_tiles
    assert estimate.trace == pytest.approx(
        tile_pairs.trace_of_square(tiles_df).first().trace, rel=0.15
    )
    assert_rows_equal(
        tile_pairs.approx_trace_of_square(tiles_df.repartition(3), seed), [estimate]
    )
