"""DuckDB reference SQL for the matrix queries."""

from gradloom.queries.inputs_sql import TILES

_MATRIX_CTES = """
usable AS (SELECT * FROM matrix_cells WHERE i >= 0 AND j >= 0 AND isfinite(v)),
matrix AS (SELECT i, j, sum(v::DOUBLE) AS v FROM usable GROUP BY ALL)"""


def _dense_tiles_sql(cells_table: str, tile_size: int, element_type: str) -> str:
    """Build SQL that fills each tile in ``shapes`` from ``cells_table``, using 0 for missing cells."""
    return f"""
SELECT shapes.bi, shapes.bj, n_rows::INTEGER AS n_rows, n_cols::INTEGER AS n_cols,
    list(coalesce(v, 0)::{element_type} ORDER BY p) AS cells
FROM (SELECT *, unnest(range(n_rows * n_cols)) AS p FROM shapes) shapes
LEFT JOIN {cells_table} ON i = {tile_size} * shapes.bi + p // n_cols AND j = {tile_size} * shapes.bj + p % n_cols
GROUP BY ALL"""


def _tile_shapes_cte(cells_table: str, tile_size: int) -> str:
    dim = f"(SELECT max(greatest(i, j)) + 1 FROM {cells_table})"
    return f"""
shapes AS (
    SELECT *, least({tile_size}, {dim} - {tile_size} * bi) AS n_rows, least({tile_size}, {dim} - {tile_size} * bj) AS n_cols
    FROM (SELECT DISTINCT i // {tile_size} AS bi, j // {tile_size} AS bj FROM {cells_table}))"""


STORED_MATRIX_TRACE_JOB = f"""
WITH {TILES}
SELECT (SELECT coalesce(sum(a.v * b.v), 0) FROM tile_cells a JOIN tile_cells b ON a.i = b.j AND a.j = b.i) AS trace,
    count(*) FILTER (is_sound) AS sound_tiles, count(*) FILTER (NOT is_sound) AS unsound_tiles
FROM tiles"""

PAIR_TILES = f"""
WITH {TILES}
SELECT l.bi, l.bj, CASE
    WHEN NOT l.is_sound THEN 'unsound' WHEN r.bi IS NULL THEN 'no_partner'
    WHEN l.n_rows = r.n_cols AND l.n_cols = r.n_rows THEN 'paired' ELSE 'shape_mismatch' END AS status,
    CASE WHEN status = 'paired' THEN l.cells END AS left_cells,
    CASE WHEN status = 'paired' THEN r.cells END AS right_cells
FROM tiles l LEFT JOIN sound r ON l.bi = r.bj AND l.bj = r.bi"""

TILE_PAIR_PRODUCTS = f"""
WITH {TILES},
shapes AS (SELECT l.bi, l.bj, l.n_rows, r.n_cols FROM sound l JOIN sound r ON l.bi = r.bj AND l.bj = r.bi),
product AS (
    SELECT l.i, 32 * l.bj + r.j % 32 AS j, sum(l.v * r.v) AS v
    FROM tile_cells l JOIN tile_cells r ON l.j = r.i AND l.bi = r.bj GROUP BY ALL)
{_dense_tiles_sql("product", 32, "DOUBLE")}"""

TILE_PAIR_TRACES = f"""
WITH {TILES}
SELECT a.bi, a.bj, coalesce(sum(a.v * b.v), 0) AS trace
FROM tile_cells a LEFT JOIN tile_cells b ON a.i = b.j AND a.j = b.i GROUP BY ALL"""

CELLS_TO_TILES = f"WITH {_MATRIX_CTES}, {_tile_shapes_cte('matrix', 32)} {_dense_tiles_sql('matrix', 32, 'DOUBLE')}"

TILES_TO_CELLS = f"WITH {TILES} SELECT i, j, v FROM tile_cells"

RETILE_MATRIX = f"WITH {TILES}, {_tile_shapes_cte('tile_cells', 100)} {_dense_tiles_sql('tile_cells', 100, 'FLOAT')}"

SPARSE_MATRIX_TRACE = f"""
WITH {_MATRIX_CTES}
SELECT coalesce(sum(a.v * b.v), 0) AS trace, count(*) AS n_cells,
    (SELECT count(*) FROM matrix_cells) - (SELECT count(*) FROM usable) AS skipped_rows
FROM matrix a LEFT JOIN matrix b ON a.i = b.j AND a.j = b.i"""

DENSE_MATRIX_SQUARE = f"""
WITH {TILES},
shapes AS (
    SELECT l.bi, r.bj, max(l.n_rows) AS n_rows, max(r.n_cols) AS n_cols
    FROM sound l JOIN sound r ON l.bj = r.bi GROUP BY ALL),
product AS (SELECT l.i, r.j, sum(l.v * r.v) AS v FROM tile_cells l JOIN tile_cells r ON l.j = r.i GROUP BY ALL)
{_dense_tiles_sql("product", 32, "DOUBLE")}"""

SPARSE_MATRIX_SQUARE = f"""
WITH {_MATRIX_CTES}
SELECT l.i, r.j, sum(l.v * r.v) AS v, count(*) AS terms FROM matrix l JOIN matrix r ON l.j = r.i GROUP BY ALL"""
