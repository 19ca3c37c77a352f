"""Build dense arrays from sparse segments."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def assemble_dense_array(segments: str, length: str, element_type: str) -> Column:
    """Assemble segments into an array of ``length`` elements, filling the gaps with zeros.

    ``segments`` is an array of ``struct<start int, cells array>``, sorted by ``start`` and
    non-overlapping. This costs one block copy per segment and per gap, avoiding a per-element lookup.
    """

    def zero_padding_sql(start: str, index: str) -> str:
        previous_end = f"IF({index} = 0, 0, {segments}[{index} - 1].start + size({segments}[{index} - 1].cells))"
        return f"array_repeat(CAST(0 AS {element_type}), int({start} - {previous_end}))"

    padded_segments = f"transform({segments}, (piece, k) -> concat({zero_padding_sql('piece.start', 'k')}, piece.cells))"
    return expr(
        f"concat(flatten({padded_segments}), {zero_padding_sql(length, f'size({segments})')})"
    )
