"""Jobs that ingest record files, validate and split examples, and export them back to record files."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gradloom.execution import default_settings
from gradloom.functions.validity import NUM_FEATURES, VALID, example_validation_status
from gradloom.layout import DEFAULT_LAYOUT, ShardLayout
from gradloom.operators.draws import RECORD_ORDER
from gradloom.operators.examples import EXAMPLE_COLUMNS, filter_valid_examples
from gradloom.operators.ordering import number_rows
from gradloom.sources.files import SharedPath, claim_folder, publish
from gradloom.sources.frames import scan_frames
from gradloom.sources.payloads import parse_payloads
from gradloom.sources.record_files import RECORDS_PER_FILE, write_record_folder
from gradloom.sources.tables import (
    compute_fingerprint,
    read_folder,
    write_routed_tables,
    write_table,
)

RECORD_SCHEMA = "file_id bigint, record_no bigint, shard int, label bigint, feat_index array<bigint>, feat_value array<float>"
REJECT_SCHEMA = (
    "file_id bigint, file_name string, shard int, record_no bigint, byte_offset bigint,"
    " failed_at string, reason string"
)

# Each shard's frames are salted across this many shuffle keys, in chunks of consecutive frames.
_KEYS_PER_SHARD = 16
_FRAMES_PER_CHUNK = 1024

# By default an Arrow batch holds thousands of whole files, and the Python worker does not release that memory.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}


class ValidationResult(NamedTuple):
    """The valid and quarantined rows, read back from their output tables."""

    examples: DataFrame
    quarantine: DataFrame


def decode_records(files: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Decode and validate record files, returning one row per scanned frame.

    A valid example has a null ``reason``. Otherwise ``failed_at`` names the stage that failed
    (``frame``, ``payload`` or ``example``), and any data that could be read is preserved.
    """
    frames = scan_frames(files).withColumnRenamed("status", "frame_status")
    # Salt to reduce skew from large shards or files. Rebalancing splits keys that are still too large and
    # coalesces small ones, so tasks are evenly sized and each writes to few shards.
    salt = expr(
        f"pmod(xxhash64(file_id, record_no div {_FRAMES_PER_CHUNK}), {_KEYS_PER_SHARD})"
    )
    rebalanced_df = (
        frames.withColumn("salt", salt).hint("rebalance", "shard", "salt").drop("salt")
    )
    parsed_df = parse_payloads(rebalanced_df, keep_payload=True).withColumn(
        "verdict", example_validation_status(num_features)
    )
    return parsed_df.selectExpr(
        "* EXCEPT (frame_status, status, verdict)",
        "CASE WHEN frame_status != 'ok' THEN 'frame' WHEN status != 'ok' THEN 'payload'"
        f" WHEN verdict != '{VALID}' THEN 'example' END AS failed_at",
        f"coalesce(nullif(frame_status, 'ok'), nullif(status, 'ok'), nullif(verdict, '{VALID}')) AS reason",
    )


def summarize_rejected_records(records: DataFrame) -> DataFrame:
    """Count rejected records and affected files per shard and reason, and report the first occurrence."""
    first_record_sql = "min(struct(file_id, record_no))"
    return (
        records.where("reason IS NOT NULL")
        .groupBy("shard", "failed_at", "reason")
        .agg(
            expr("count(*) AS n_records"),
            expr("count(DISTINCT file_id) AS n_files"),
            expr(f"{first_record_sql}.file_id AS first_file_id"),
            expr(f"{first_record_sql}.record_no AS first_record_no"),
        )
    )


def write_records(records: DataFrame, folder: SharedPath) -> None:
    """Write decoded records to ``examples`` and ``quarantine`` in a new folder, both partitioned by shard."""
    target_table = expr("IF(reason IS NULL, 'examples', 'quarantine')")
    with default_settings(records.sparkSession, _SMALL_BATCH_CONF):
        write_routed_tables(
            records,
            target_table,
            ValidationResult._fields,
            folder,
            partition_by=["shard"],
        )


def read_records(folder: SharedPath) -> ValidationResult:
    return ValidationResult(
        read_folder(folder / "examples", RECORD_SCHEMA),
        read_folder(folder / "quarantine", REJECT_SCHEMA),
    )


def ingest_record_files(
    files: DataFrame, output: str, num_features: int = NUM_FEATURES
) -> ValidationResult:
    """Ingest record files into the ``examples`` and ``quarantine`` tables under ``<output>/records``.

    Every scanned frame goes to exactly one of the two tables, which are published together atomically.
    Rerunning with the same files is idempotent; different files need a different output folder. Files are
    fingerprinted by size and modification time when read from a folder, and by content when read from a table.
    """
    folder = SharedPath(files.sparkSession, output)
    fingerprint = compute_fingerprint(
        files,
        "file_id",
        "file_name",
        "shard",
        "stamp" if "stamp" in files.columns else "file_bytes",
    )
    claim_folder(folder, job="ingest", files=fingerprint, num_features=num_features)
    publish(
        folder / "records",
        lambda staging: write_records(decode_records(files, num_features), staging),
    )
    return read_records(folder / "records")


def with_example_ids(records: DataFrame) -> DataFrame:
    """Convert ingested records to an ``examples`` table with sequential ids ordered by shard, file and position."""
    return number_rows(records, RECORD_ORDER).rows.selectExpr(
        "position AS example_id", "shard", *EXAMPLE_COLUMNS
    )


def validate_examples(
    examples: DataFrame, output: str, num_features: int = NUM_FEATURES
) -> ValidationResult:
    """Route decoded examples to ``examples`` or ``quarantine``, unchanged except for a ``verdict`` column."""
    folder = SharedPath(examples.sparkSession, output)
    validated_df = examples.withColumn(
        "verdict", example_validation_status(num_features)
    )
    write_routed_tables(
        validated_df,
        expr(f"IF(verdict = '{VALID}', 'examples', 'quarantine')"),
        ValidationResult._fields,
        folder,
    )
    return ValidationResult(
        *(
            read_folder(folder / table, validated_df.schema)
            for table in ValidationResult._fields
        )
    )


def split_examples(
    examples: DataFrame, output: str, layout: ShardLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Write the examples with their ``worker``, partitioned by ``split`` (``train``, ``test`` or ``unused``)."""
    return write_table(layout.split(examples), output, partition_by=["split"])


def export_record_files(
    examples: DataFrame,
    output: str,
    records_per_file: int = RECORDS_PER_FILE,
    num_features: int = NUM_FEATURES,
) -> None:
    """Write the valid examples as record files, sorted by ``example_id`` within each shard."""
    numbered = number_rows(
        filter_valid_examples(examples, num_features), ["example_id"], "shard"
    )
    write_record_folder(numbered.rows, output, records_per_file)
