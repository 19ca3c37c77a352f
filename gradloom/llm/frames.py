"""Shared DataFrame helpers for the corpus operators: size-bounded Arrow batches, materialization and lookup joins."""

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, isnull, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradloom.execution import default_settings
from gradloom.operators.lookup import Lookup
from gradloom.sources.buffers import sizes_to_offsets
from gradloom.sources.scratch import materialize_to_parquet

# NumPy uses tens of bytes per byte of text, and is fastest when that working set fits in the CPU cache.
SLICE_BYTES = 1 << 19
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory and let Spark clean up its upstream shuffle files."""
    with default_settings(df.sparkSession, _LOW_DISK_USAGE_CONF):
        return materialize_to_parquet(df)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model once per Python worker, using cloudpickle to include its code as UDFs do."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def document_key() -> Column:
    """Return a non-null hash key that identifies rows by ``doc_id`` and ``text``."""
    return xxhash64(
        col("doc_id").cast("bigint"), isnull("doc_id"), "text", isnull("text")
    )


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Iterable[str]
) -> DataFrame:
    """Evaluate ``struct`` once and add the given fields as columns, replacing existing columns of the same name."""
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, lookup_key: str
) -> DataFrame:
    """Left join ``lookup_df`` on ``join_key``, adding its non-key columns and replacing any of the same name."""
    temp_col = temp_column_name()
    value_cols = [name for name in lookup_df.columns if name != lookup_key]
    joined_df = Lookup(lookup_df, lookup_key).attach(
        df.withColumn(temp_col, join_key), on=temp_col, prefix=temp_col
    )
    return joined_df.drop(temp_col, *value_cols).withColumnsRenamed(
        {temp_col + name: name for name in value_cols}
    )


def temp_column_name() -> str:
    """Generate a random temporary column name to avoid collisions with input columns."""
    return f"_{uuid.uuid4().hex[:12]}"


def with_computed_columns(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to slices of ``column``, with one output row per input row.

    Only that column is serialized to Python. Existing columns with the same names as the new ones are replaced.
    """
    _limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(values: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(values[row_slice]), arrow_schema)
            for row_slice in _slices(values, slice_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic, or Spark would re-evaluate it for each filter on its result.
    udf = arrow_udf(process_batch, spark_schema).asNondeterministic()
    return with_struct_fields(df, udf(column), spark_schema.names)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to row slices with about ``slice_bytes`` in ``column``. It returns columns of any row count."""
    return map_batches(
        df,
        lambda batches: (
            func(batch[row_slice])
            for batch in batches
            for row_slice in _slices(batch[column], slice_bytes)
        ),
        schema,
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` on size-bounded batches, with a function that yields lists of columns."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def to_list_column(values: np.ndarray | pa.Array, offsets: Sequence[int]) -> pa.Array:
    """Build a list column whose row k contains ``values[offsets[k]:offsets[k + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    return to_list_column(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_column_to_matrix(list_column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return np.asarray(pc.list_flatten(list_column)).reshape(len(list_column), -1)


class _PickleByValue:
    def __init__(self, model: object) -> None:
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured, since Spark's default suits short rows.

    The setting is read at job execution time, so it must remain set on the session.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))


def _slices(values: pa.Array, slice_bytes: int) -> list[slice]:
    """Return contiguous row slices, each exceeding ``slice_bytes`` by less than the size of its last row."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = sizes_to_offsets(length_func(values).fill_null(0).to_numpy() + 1)[:-1]
    starts = np.flatnonzero(np.diff(offsets // slice_bytes, prepend=-1)).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(values)])]


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
