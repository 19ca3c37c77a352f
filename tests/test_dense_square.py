"""Test that squaring a tiled matrix limits tile replication and handles edge-case tiles and sparse layouts."""

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from gradloom.operators.random_matrix import random_tiles
from gradloom.operators.tile_products import square
from gradloom.sources.tables import SCHEMAS, create_local_dataframe
from tests.compare import assert_rows_equal
from tests.costs import costs
from tests.test_matrices import tiles_to_array


def test_tile_is_shuffled_once_for_deduplication_and_once_per_dependent_panel(
    spark, settings
):
    settings("spark.sql.shuffle.partitions", 12)
    tiles_df = create_local_dataframe(
        spark, random_tiles(spark, 120, 2, seed=1).collect(), SCHEMAS["matrix_tiles"]
    )
    with costs(spark) as metrics:
        partition_ids = square(tiles_df, 2).select(spark_partition_id()).toArrow()[0]
    # In a 3x3 panel grid, each tile is a left operand for three panels and a right operand for three.
    assert metrics["shuffled"] < 7.2 * 60**2
    assert np.unique(partition_ids, return_counts=True)[1].tolist() == [20**2] * 9


@pytest.mark.parametrize("panel_side", [1, 6, 8, 1024])
def test_product_is_independent_of_panel_size(spark, panel_side):
    tiles_df = random_tiles(spark, 91, 2, seed=2).where(
        "(bi * 7 + bj) % 11 != 0 AND bi != 3 AND bj != 20"
    )
    matrix = tiles_to_array(tiles_df, 91, 2)
    np.testing.assert_allclose(
        tiles_to_array(square(tiles_df, 2, panel_side), 91, 2),
        matrix @ matrix,
        rtol=1e-12,
    )


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_handles_duplicate_invalid_and_max_index_tiles(spark, request, is_broadcast):
    if not is_broadcast:
        request.getfixturevalue("cluster_plans")
    max_index = 2**63 - 1
    valid_tiles = [
        (0, max_index, 2, 1, [1, 2]),
        (max_index, 0, 1, 2, [3, 4]),
        (5, 6, 1, 1, [9]),
    ]
    # Synthetic test tiles, intentionally malformed.
    invalid_tiles = [
        (None, 0, 1, 1, [1]),
        (-1, 0, 1, 1, [1]),
        (0, 0, 1, 1, None),
        (6, 0, 1, 2, [1, None]),
        (6, 6, 1, 1, []),
    ]
    tiles_df = create_local_dataframe(
        spark, 300 * valid_tiles + invalid_tiles, SCHEMAS["matrix_tiles"]
    )
    assert_rows_equal(
        square(tiles_df),
        [(0, 0, 2, 2, [3, 4, 6, 8]), (max_index, max_index, 1, 1, [11])],
    )
    assert_rows_equal(
        square(create_local_dataframe(spark, invalid_tiles, SCHEMAS["matrix_tiles"])),
        [],
    )
