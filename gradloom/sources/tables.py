"""Input table schemas and helpers for reading and writing Parquet tables."""

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from gradloom.execution import get_shuffle_partitions
from gradloom.sources.files import SharedPath

_EXAMPLE = "label bigint, feat_index array<bigint>, feat_value array<float>"

SCHEMAS = {
    "record_files": "file_id bigint, file_name string, shard int, file_bytes binary",
    "example_payloads": "record_id bigint, shard int, payload binary",
    "examples": f"example_id bigint, shard int, {_EXAMPLE}",
    "example_feed": f"message_id bigint, logged_at timestamp_ntz, received_at timestamp_ntz, {_EXAMPLE}",
    "model_weights": "feature bigint, weight float",
    "model_snapshots": "step bigint, feature bigint, weight float",
    "gradient_pushes": "push_id bigint, worker int, pushed_at timestamp_ntz, n_updates int,"
    " feat_index array<bigint>, delta array<float>",
    "matrix_tiles": "bi bigint, bj bigint, n_rows int, n_cols int, cells array<float>",
    "matrix_cells": "i bigint, j bigint, v float",
    "graph_vertices": "vertex_id bigint, user_name string, user_role string",
    "graph_edges": "src bigint, dst bigint, relation string",
}

_BATCH_BYTES_PER_PARTITION = 64 << 20
_CELLS_PER_ROW_GROUP = 1 << 19
_FEW_FILES = 4


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a file stream, without copying its files."""
    # A glob pattern lets the path match either a single file or a folder.
    return stream_parquet_folder(
        SharedPath(spark, data_dir) / f"{{{name}.parquet}}", SCHEMAS[name]
    )


def stream_parquet_folder(folder: SharedPath, schema: StructType | str) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under ``folder``, using the given schema."""
    return file_stream_reader(folder.spark).schema(schema).parquet(str(folder))


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a recursive file stream reader that also picks up old files moved into the folder.

    A backlog is split into micro-batches of ``batch_bytes``.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return reader.option("maxBytesPerTrigger", batch_bytes(spark))


def batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size in bytes, scaled to the number of shuffle partitions."""
    return get_shuffle_partitions(spark) * _BATCH_BYTES_PER_PARTITION


def read_folder(folder: SharedPath, schema: StructType | str) -> DataFrame:
    """Read a possibly empty Parquet folder with all columns, including partition columns, in schema order."""
    column_names = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).names
    df = folder.spark.read.schema(schema).parquet(str(folder))
    return df if df.columns == column_names else df.select(*column_names)


def write_table(
    rows: DataFrame, path: SharedPath | str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.parquet(str(path), partitionBy=list(partition_by) or None)
    return read_folder(SharedPath(rows.sparkSession, path), rows.schema)


def write_tiles(tiles: DataFrame, path: str, tile_size: int) -> DataFrame:
    """Like ``write_table``, but with small row groups, because a reader loads up to 4,096 rows of a group at once."""
    options = {
        "parquet.block.row.count.limit": max(1, _CELLS_PER_ROW_GROUP // tile_size**2),
        "parquet.page.size.row.check.min": 1,
    }
    tiles.write.options(**options).parquet(path)
    return read_folder(SharedPath(tiles.sparkSession, path), tiles.schema)


def write_routed_tables(
    rows: DataFrame,
    route: Column,
    tables: Sequence[str],
    folder: SharedPath,
    partition_by: Sequence[str] = (),
) -> None:
    """Write several tables into a new ``folder`` in one pass; ``route`` gives each row's destination table."""
    rows.withColumn("route", route).write.partitionBy("route", *partition_by).parquet(
        str(folder)
    )
    for table in tables:
        partition_path = folder / f"route={table}"
        partition_path.make_folder()
        partition_path.rename_to(folder / table)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a report, from local rows. Reading it does not start Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def row_count_upper_bound(rows: DataFrame) -> int | None:
    """Return an upper bound on the row count from Parquet footers, without running a Spark job.

    Return None unless the plan is a scan of a few Parquet files with only projections and filters.
    """
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    files = rows.inputFiles() if plan.nodeName() == "LogicalRelation" else []
    if not 0 < len(files) <= _FEW_FILES or not all(
        file.endswith(".parquet") for file in files
    ):
        return None
    return sum(
        SharedPath(rows.sparkSession, unquote(file)).n_parquet_rows() for file in files
    )


def compute_fingerprint(rows: DataFrame, *columns: str) -> str:
    """Return a digest of ``columns`` that is independent of row order, used to verify a resumed job's input."""
    digest_expr = f"sum(CAST(xxhash64({', '.join(columns)}) AS decimal(28, 0)))"
    [(row_count, digest)] = rows.selectExpr("count(*)", digest_expr).collect()
    return f"{row_count} rows, digest {digest}"
