"""Source and sink for folders of record files.

The first number in a file name is the shard. The second, if present, is the ``file_id`` that orders
files within that shard. ``shard07-0000000012.rec`` and ``records07`` are both in shard 7. A dash is
only a separator, so shard -1 is written as ``minus1``.
"""

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gradloom.sources.files import SharedPath, publish, resolve_arrow_file_system
from gradloom.sources.framing import encode_frames
from gradloom.sources.payloads import EXAMPLE_FIELDS, PayloadField, encode_payloads
from gradloom.sources.tables import file_stream_reader, create_local_dataframe

# Larger files are not inlined in a row; the tasks that scan them stream them in splits.
INLINE_BYTES = 16 << 20
RECORDS_PER_FILE = 100_000

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_ID_COLUMNS = ("file_id", "file_name", "shard")
_ENCODE_BATCH_ROWS = 4096


def read_record_folder(
    spark: SparkSession, folder: str, inline_bytes: int = INLINE_BYTES
) -> DataFrame:
    """Return one row per non-empty file under ``folder``, as input for ``scan_frames``.

    Records are identified by shard, ``file_id`` and position, so file names with a duplicate
    shard and ``file_id`` raise ``ValueError``.
    """
    files = _as_record_files(_list_files(spark, folder), inline_bytes)
    counts = files.groupBy("shard", "file_id").agg(
        expr("count(*) AS n_files"), expr("min(file_name) AS name")
    )
    if duplicate := counts.where("n_files > 1").first():
        raise ValueError(
            f"{duplicate.n_files} files below {folder} have the same numbers in their names as {duplicate.name}"
        )
    return files


def stream_record_folder(
    spark: SparkSession, folder: str, inline_bytes: int = INLINE_BYTES
) -> DataFrame:
    """Stream the same rows as ``read_record_folder``. Files must be fully written, then moved into the folder."""
    return _as_record_files(
        file_stream_reader(spark).load(str(folder), "binaryFile", _LISTING_SCHEMA),
        inline_bytes,
    )


def list_empty_record_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_id``, ``file_name`` and ``shard`` of empty files, which Spark lists but produces no rows for."""
    listing = _list_files(spark, folder)
    paths = create_local_dataframe(
        spark, ((unquote(path),) for path in listing.inputFiles()), "path string"
    )
    return (
        _parse_file_names(paths)
        .select(*_FILE_ID_COLUMNS)
        .subtract(_parse_file_names(listing).select(*_FILE_ID_COLUMNS))
    )


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.load(
        str(folder), "binaryFile", _LISTING_SCHEMA, recursiveFileLookup=True
    )


def _parse_file_names(listing: DataFrame) -> DataFrame:
    return listing.selectExpr(
        "*",
        "substring_index(path, '/', -1) AS file_name",
        "regexp_extract_all(file_name, '(minus)?[0-9]+', 0) AS numbers",
        "replace(get(numbers, 0), 'minus', '-') AS first_number",
        "int(coalesce(first_number, raise_error('no shard number in the name of ' || path))) AS shard",
        "bigint(coalesce(get(numbers, 1), first_number)) AS file_id",
    )


def _as_record_files(listing: DataFrame, inline_bytes: int) -> DataFrame:
    """Convert a listing to record file rows. ``stamp`` detects rewritten files without reading their content."""
    files = _parse_file_names(listing)
    metadata_exprs = (*_FILE_ID_COLUMNS, "xxhash64(length, modificationTime) AS stamp")
    # Use two scans, because the source loads a file's content whenever that column is selected.
    small_files = files.where(f"length <= {inline_bytes}").selectExpr(
        *metadata_exprs, "content AS file_bytes"
    )
    large_files = files.where(f"length > {inline_bytes}").selectExpr(
        *metadata_exprs, "path", "length AS file_size"
    )
    return small_files.unionByName(large_files, allowMissingColumns=True)


def write_record_folder(
    records: DataFrame,
    folder: str,
    records_per_file: int = RECORDS_PER_FILE,
    fields: Sequence[PayloadField] = EXAMPLE_FIELDS,
) -> None:
    """Write rows with a ``shard`` and a ``position`` within that shard to a new folder of record files.

    Each task writes whole files of bounded size. Reading a shard's files in name order returns its rows
    ordered by position. Files are hidden until complete, so task retries do not duplicate records.
    """
    target = SharedPath(records.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{target} already exists")
    columns = [f"`{field.column}`" for field in fields]
    rows = records.selectExpr(
        "shard", f"position div {records_per_file} AS file_no", "position", *columns
    )

    def write_files(staging: SharedPath) -> None:
        staging.make_folder()
        staging_uri = staging.qualified()

        def write_file(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            shard, file_no = (part.as_py() for part in key)
            file_system, parent = resolve_arrow_file_system(staging_uri)
            temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as stream:
                for batch in group.sort_by("position").to_batches(_ENCODE_BATCH_ROWS):
                    stream.write(
                        b"".join(encode_frames(encode_payloads(batch, fields)))
                    )
            file_system.move(temp_path, f"{parent}/{_file_name(shard, file_no)}")
            return pa.table({"n_records": [len(group)]})

        record_counts = rows.groupBy("shard", "file_no").applyInArrow(
            write_file, "n_records bigint"
        )
        record_counts.write.format("noop").mode("append").save()

    publish(target, write_files)


def _file_name(shard: int, file_no: int) -> str:
    shard_suffix = f"{shard:02d}" if shard >= 0 else f"-minus{-shard}"
    return f"shard{shard_suffix}-{file_no:010d}.rec"
