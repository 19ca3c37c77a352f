"""Jobs for stored matrices."""

from pyspark.sql import DataFrame

from gradloom.operators.tile_pairs import trace_of_square
from gradloom.operators.tiles import TILE_SIZE, unsound_tiles
from gradloom.sources.tables import write_table


def write_validated_trace(
    tiles: DataFrame, output: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Write the trace of a tiled matrix's square to ``trace``, and its invalid tiles to ``quarantine``."""
    write_table(unsound_tiles(tiles, tile_size), f"{output}/quarantine")
    return write_table(trace_of_square(tiles, tile_size), f"{output}/trace")
