"""Intermediate results that outlive executors, kept in the folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from gradloom.execution import is_local_mode
from gradloom.sources.files import SharedPath
from gradloom.sources.tables import write_table


def scratch_root(spark: SparkSession) -> SharedPath:
    """Return this application's subfolder of the shared checkpoint folder.

    Spark creates it at startup if ``spark.checkpoint.dir`` is already set. The setting is optional
    only in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="gradloom-"))
    return SharedPath(spark, context.getCheckpointDir())


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint folder."""
    return str(scratch_root(spark) / f"{prefix}-{uuid.uuid4().hex}")


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` and return a DataFrame backed by a reliable checkpoint."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    A checkpoint inherits its source plan's size estimate, which is unreliable after a few joins. A
    table reports its actual size, so use this when Spark must choose a join strategy for the result.
    """
    return write_table(df, new_scratch_path(df.sparkSession, "table"))
