"""Queries over large matrices in tiled and coordinate (COO) format."""

from pyspark.sql import DataFrame, SparkSession

from gradloom.arithmetic import ceil_sqrt
from gradloom.operators import cells, random_matrix, tile_pairs, tile_products, tiles
from gradloom.plans.matrices import write_validated_trace
from gradloom.queries.inputs import SEED
from gradloom.sources.scratch import new_scratch_path
from gradloom.sources.tables import read_table, write_table, write_tiles


def random_matrix_trace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trace of a random matrix's square on a 10 x 10 block grid, with 100 cells per ``matrix_cells`` row."""
    return random_matrix.block_traces(
        spark, 10 * _side_for_cells(spark, data_dir), splits=10, seed=SEED
    )


def random_matrix_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and write a random tiled matrix with four cells per ``matrix_cells`` row."""
    tiles_df = random_matrix.random_tiles(
        spark, 2 * _side_for_cells(spark, data_dir), tiles.TILE_SIZE, SEED
    )
    return _store(tiles_df)


def stored_matrix_trace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trace of the tiled matrix's square, counting and quarantining invalid tiles."""
    return write_validated_trace(
        read_table(spark, data_dir, "matrix_tiles"), new_scratch_path(spark, "trace")
    )


def approx_matrix_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the trace of the tiled matrix's square from a 10% sample of the tiles."""
    return tile_pairs.approx_trace_of_square(
        read_table(spark, data_dir, "matrix_tiles"), SEED
    )


def pair_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each tile with the tile at its transposed position, or report why they cannot be paired."""
    return tile_pairs.pairing_report(_pairs(spark, data_dir))


def tile_pair_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each tile by the tile at its transposed position."""
    return tile_products.multiply_tile_pairs(_pairs(spark, data_dir))


def tile_pair_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid tile's contribution to the trace of the matrix's square."""
    return (
        tile_pairs.tile_traces(_pairs(spark, data_dir))
        .where("is_sound")
        .select("bi", "bj", "trace")
    )


def cells_to_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the sparse matrix to dense tiles and write them."""
    return _store(tiles.cells_to_tiles(read_table(spark, data_dir, "matrix_cells")))


def tiles_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the tiled matrix to coordinate format."""
    return tiles.tiles_to_cells(read_table(spark, data_dir, "matrix_tiles"))


def retile_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the tiled matrix to 100 x 100 tiles and write them."""
    return _store(
        tiles.retile(read_table(spark, data_dir, "matrix_tiles"), new_size=100),
        tile_size=100,
    )


def sparse_matrix_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trace of the sparse matrix's square."""
    return cells.trace_of_square(read_table(spark, data_dir, "matrix_cells"))


def dense_matrix_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the tiled matrix by itself and write the result as tiles."""
    return _store(tile_products.square(read_table(spark, data_dir, "matrix_tiles")))


def sparse_matrix_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the sparse matrix by itself and write the result in coordinate format."""
    return write_table(
        cells.square(read_table(spark, data_dir, "matrix_cells")),
        new_scratch_path(spark, "square"),
    )


def _store(tiles_df: DataFrame, tile_size: int = tiles.TILE_SIZE) -> DataFrame:
    return write_tiles(
        tiles_df, new_scratch_path(tiles_df.sparkSession, "tiles"), tile_size
    )


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tile_pairs.pair_transposed_tiles(read_table(spark, data_dir, "matrix_tiles"))


def _side_for_cells(spark: SparkSession, data_dir: str) -> int:
    """Return the dimension of the smallest square matrix with at least one cell per ``matrix_cells`` row."""
    return ceil_sqrt(read_table(spark, data_dir, "matrix_cells").count())
