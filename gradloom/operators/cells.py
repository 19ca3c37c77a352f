"""Sparse matrices in coordinate (COO) format ``(i, j, v)``; A[i][j] is the sum of the valid rows at that coordinate."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gradloom.execution import repartition_by_keys
from gradloom.functions.validity import is_usable_cell
from gradloom.operators.lookup import Lookup
from gradloom.sources.scratch import checkpoint_dataframe

# Longer matrix rows and columns are split into chunks of about this many cells before multiplication.
_CELLS_PER_CHUNK = 512


def sum_duplicate_cells(cells: DataFrame) -> DataFrame:
    """Drop invalid rows and sum the values at each coordinate in double precision."""
    return (
        cells.where(is_usable_cell()).groupBy("i", "j").agg(expr("sum(double(v)) AS v"))
    )


def trace_of_square(cells: DataFrame) -> DataFrame:
    """Return one row with the ``trace`` of the squared matrix and the input's ``n_cells`` and ``skipped_rows``.

    Cells (i, j) and (j, i) share a grouping key, so this takes one scan, one shuffle and no join.
    Invalid rows share the null key, which map-side aggregation reduces to a count.
    """
    symmetric_pairs = (
        cells.withColumn("usable", is_usable_cell())
        .groupBy(
            expr("IF(usable, least(i, j), NULL) AS low"),
            expr("IF(usable, greatest(i, j), NULL) AS high"),
        )
        .agg(
            expr("sum(IF(usable AND i <= j, double(v), NULL)) AS upper"),
            expr("sum(IF(usable AND i > j, double(v), NULL)) AS lower"),
            expr("count_if(NOT usable) AS skipped"),
        )
    )
    return symmetric_pairs.selectExpr(
        "coalesce(sum(upper * IF(low = high, upper, 2 * lower)), 0D) AS trace",
        "count(upper) + count(lower) AS n_cells",
        "coalesce(sum(skipped), 0) AS skipped_rows",
    )


def square(cells: DataFrame, piece_cells: int = _CELLS_PER_CHUNK) -> DataFrame:
    """Multiply the matrix by itself, returning COO rows with the number of ``terms`` in each sum.

    Column k is joined to row k, so a single dense column would skew the join. Long columns and rows
    are therefore salted: they are split into chunks, and each pair of chunks gets its own join key.
    """
    matrix = checkpoint_dataframe(sum_duplicate_cells(cells))
    chunk_counts = (
        matrix.selectExpr("stack(2, j, 1, 0, i, 0, 1) AS (k, in_column, in_row)")
        .groupBy("k")
        .agg(
            expr(f"int(ceil(sum(in_column) / {piece_cells})) AS column_pieces"),
            expr(f"int(ceil(sum(in_row) / {piece_cells})) AS row_pieces"),
        )
    )
    skewed_keys = Lookup(
        checkpoint_dataframe(
            chunk_counts.where("greatest(column_pieces, row_pieces) > 1")
        ),
        "k",
    )

    def salt_join_keys(
        df: DataFrame, hash_col: str, axis: str, other_axis: str
    ) -> DataFrame:
        """Hash each cell into one chunk of ``axis`` and replicate it for every chunk of ``other_axis``."""
        salted = skewed_keys.attach(df).selectExpr(
            *df.columns,
            f"int(pmod(xxhash64({hash_col}), greatest({axis}_pieces, 1))) AS {axis}_piece",
            f"explode(sequence(0, greatest({other_axis}_pieces, 1) - 1)) AS {other_axis}_piece",
        )
        return repartition_by_keys(salted, "k", "column_piece", "row_piece")

    columns = salt_join_keys(
        matrix.selectExpr("i", "j AS k", "v AS left_v"),
        "i",
        axis="column",
        other_axis="row",
    )
    rows = salt_join_keys(
        matrix.selectExpr("i AS k", "j", "v AS right_v"),
        "j",
        axis="row",
        other_axis="column",
    )
    return (
        columns.join(rows.hint("merge"), ["k", "column_piece", "row_piece"])
        .groupBy("i", "j")
        .agg(expr("sum(left_v * right_v) AS v"), expr("count(*) AS terms"))
    )
