"""Generate distributed uniform random matrices.

Cell (i, j) is a hash of the seed and its position. Any task can generate any cell, so the matrix is
independent of its partitioning, and the transposed cell is generated locally instead of being shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, flatten, transform

from gradloom.arithmetic import ceil_div
from gradloom.functions.seeded import FLOAT_BITS, random_bits, uniform_float

_CELLS_PER_TASK = 1 << 25

# The sum of this many products of two 24-bit integers cannot overflow a bigint.
_STRIP_CELLS = 1 << 14


def random_tiles(
    spark: SparkSession, matrix_size: int, tile_size: int, seed: int
) -> DataFrame:
    """Generate a tiled square matrix of floats uniform in [0, 1). Edge tiles may be smaller than ``tile_size``."""
    if tile_size < 1 or matrix_size < 0:
        raise ValueError(
            "a matrix needs tiles of at least one cell and a side that is not negative"
        )
    grid_size = max(1, ceil_div(matrix_size, tile_size))
    positions = spark.range(
        0,
        grid_size * grid_size if matrix_size else 0,
        1,
        _num_tasks(spark, matrix_size),
    ).selectExpr(
        f"id div {grid_size} AS bi",
        f"id % {grid_size} AS bj",
        f"int(least({tile_size}, {matrix_size} - {tile_size} * bi)) AS n_rows",
        f"int(least({tile_size}, {matrix_size} - {tile_size} * bj)) AS n_cols",
    )
    row_indices = expr(f"sequence({tile_size} * bi, {tile_size} * bi + n_rows - 1)")
    col_indices = expr(f"sequence({tile_size} * bj, {tile_size} * bj + n_cols - 1)")

    def generate_row(i: Column) -> Column:
        return transform(col_indices, lambda j: uniform_float(seed, i, j))

    return positions.withColumn("cells", flatten(transform(row_indices, generate_row)))


def block_traces(
    spark: SparkSession, matrix_size: int, splits: int, seed: int
) -> DataFrame:
    """Compute trace(A * A) block by block, where A is the matrix generated by ``random_tiles``.

    Returns one row per block of a ``splits`` by ``splits`` grid: ``block_trace`` is the trace of block
    (bi, bj) times block (bj, bi), and ``trace`` is the sum over all blocks. Blocks at transposed positions
    have the same ``block_trace``, so it is computed once. Products are summed as integers, so the result
    is bit-exact regardless of summation order.
    """
    if splits < 1 or matrix_size < 0:
        raise ValueError(
            "a matrix needs at least one split and a side that is not negative"
        )
    product = random_bits(FLOAT_BITS, seed, "i", "j") * random_bits(
        FLOAT_BITS, seed, "j", "i"
    )
    strip_sums = (
        _split_into_strips(spark, matrix_size, splits)
        .where("bi <= bj")
        .selectExpr("strip", "bi", "bj", "i", "explode(sequence(first_j, last_j)) AS j")
        .groupBy("strip", "bi", "bj")
        .agg(F.sum(product).alias("total"))
    )
    all_blocks = spark.range(splits * splits).selectExpr(
        f"int(id div {splits})", f"int(id % {splits})", "0L"
    )
    block_sums = (
        strip_sums.selectExpr(
            "stack(2, bi, bj, total, bj, bi, IF(bi = bj, 0L, total)) AS (bi, bj, total)"
        )
        .union(all_blocks)
        .groupBy("bi", "bj")
        .agg(expr("sum(CAST(total AS decimal(28, 0))) AS total"))
    )
    scale = f"{2.0 ** (-2 * FLOAT_BITS)!r}D"
    # The unpartitioned window only processes one row per block.
    return block_sums.selectExpr(
        "bi",
        "bj",
        f"{matrix_size}L AS n",
        f"double(total) * {scale} AS block_trace",
        f"double(sum(total) OVER ()) * {scale} AS trace",
    )


def _split_into_strips(spark: SparkSession, matrix_size: int, splits: int) -> DataFrame:
    """Split each row ``i`` into strips from ``first_j`` to ``last_j``, each within a single block (bi, bj).

    Strips are the unit of work, so parallelism does not depend on the grid. Rows alternate between the
    top and bottom of the matrix to balance the blocks above the diagonal evenly across tasks.
    """
    strips_per_block = max(1, ceil_div(ceil_div(matrix_size, splits), _STRIP_CELLS))
    strip_ids = spark.range(
        0, matrix_size * splits * strips_per_block, 1, _num_tasks(spark, matrix_size)
    )
    strips = strip_ids.selectExpr(
        "id AS strip",
        f"id div {splits * strips_per_block} AS turn",
        f"IF(turn % 2 = 0, turn div 2, {matrix_size - 1} - turn div 2) AS i",
        f"int(((i + 1) * {splits} - 1) div {max(matrix_size, 1)}) AS bi",
        f"int(id div {strips_per_block} % {splits}) AS bj",
        f"{matrix_size}L * bj div {splits} + id % {strips_per_block} * {_STRIP_CELLS} AS first_j",
        f"least(first_j + {_STRIP_CELLS}, {matrix_size}L * (bj + 1) div {splits}) - 1 AS last_j",
    )
    return strips.where("first_j <= last_j")


def _num_tasks(spark: SparkSession, matrix_size: int) -> int:
    return max(
        spark.sparkContext.defaultParallelism,
        ceil_div(matrix_size * matrix_size, _CELLS_PER_TASK),
    )
