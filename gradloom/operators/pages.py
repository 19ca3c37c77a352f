"""Broadcast a model as pages of adjacent features when it is too large to broadcast as one row per weight.

Most of a broadcast row is overhead. In a page, each weight needs only one extra byte for its slot, so a model
several times as large can still be joined without shuffling the examples.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_list, expr, struct

from gradloom.execution import repartition_by_keys
from gradloom.operators.blocks import weight_types

_PAGE_ID_SQL = "shiftright(bigint(feature), 8)"
_PAGE_SLOT_SQL = "tinyint((feature & 255) - 128)"

# Page overhead in a broadcast hash table, excluding array elements, each of which also has a null bit.
_BYTES_PER_PAGE = 64
_BYTES_PER_LIST = 32


def estimate_paged_bytes(model: DataFrame) -> int:
    """Estimate the broadcast size of the paged model in bytes without building the pages."""
    [(n_rows, n_pages)] = model.selectExpr(
        "count(*)", f"approx_count_distinct({_PAGE_ID_SQL})"
    ).collect()
    element_sizes = [
        1,
        *(4 if dtype == "float" else 8 for dtype in weight_types(model).values()),
    ]
    overhead = n_pages * (_BYTES_PER_PAGE + _BYTES_PER_LIST * len(element_sizes))
    return overhead + n_rows * sum(element_sizes) + n_rows * len(element_sizes) // 8


def join_paged_weights(entries: DataFrame, model: DataFrame) -> DataFrame:
    """Add the model's weight columns to each entry, with nulls where its ``feature`` is not in the model."""
    weight_columns = list(weight_types(model))
    cells = model.selectExpr(
        f"{_PAGE_ID_SQL} AS _page", f"{_PAGE_SLOT_SQL} AS _slot", *weight_columns
    )
    cells_agg = collect_list(struct("_slot", *weight_columns)).alias("cells")
    pages = repartition_by_keys(cells, "_page").groupBy("_page").agg(cells_agg)
    page_arrays = pages.selectExpr(
        "_page",
        "cells._slot AS _slots",
        *(f"cells.{name} AS {name}" for name in weight_columns),
    )
    joined = entries.withColumn("_page", expr(_PAGE_ID_SQL)).join(
        broadcast(page_arrays), "_page", "left"
    )
    index_expr = f"int(array_position(_slots, {_PAGE_SLOT_SQL})) - 1"
    return joined.select(
        *entries.columns,
        *(expr(f"get({name}, {index_expr}) AS {name}") for name in weight_columns),
    )
