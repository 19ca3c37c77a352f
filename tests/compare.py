"""Order-insensitive result comparison, with a tolerance for floating-point sums."""

from collections.abc import Iterable

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gradloom.sources.tables import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def assert_rows_equal(actual: DataFrame, expected: Iterable[Iterable]) -> None:
    actual_table = actual.toArrow()
    expected_rows = [
        dict(zip(actual_table.column_names, row, strict=True)) for row in expected
    ]
    assert_tables_equal(
        actual_table, pa.Table.from_pylist(expected_rows, actual_table.schema)
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    sort_cols = [
        f.name
        for f in actual.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_list(f.type))
    ]
    if sort_cols:
        sort_keys = [(name, "ascending") for name in sort_cols]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_columns_equal(name, actual[name], expected[name])


def _assert_columns_equal(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    assert actual.is_null().equals(expected.is_null()), name
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        _assert_columns_equal(name, pc.list_flatten(actual), pc.list_flatten(expected))
        return
    assert actual.type == expected.type, name
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-12, err_msg=name
        )
    else:
        assert actual.to_pylist() == expected.to_pylist(), name
