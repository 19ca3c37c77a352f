"""Queries for record file processing, payload parsing and example validation."""

from pyspark.sql import DataFrame, SparkSession

from gradloom.operators.examples import EXAMPLE_COLUMNS
from gradloom.plans import ingest
from gradloom.sources.frames import scan_frames
from gradloom.sources.payloads import parse_payloads
from gradloom.sources.record_files import RECORDS_PER_FILE, read_record_folder
from gradloom.sources.scratch import new_scratch_path
from gradloom.sources.tables import read_table


def scan_record_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every frame in the record files with its status, to help locate corruption."""
    frames = scan_frames(read_table(spark, data_dir, "record_files"))
    return frames.select(
        "file_id", "record_no", "shard", "byte_offset", "status", "payload"
    )


def parse_example_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each payload into a label and sparse feature arrays, or report why parsing failed."""
    return parse_payloads(read_table(spark, data_dir, "example_payloads"))


def ingest_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid examples from the record files into a table partitioned by shard and read it back."""
    files = read_table(spark, data_dir, "record_files")
    return ingest.ingest_record_files(
        files, new_scratch_path(spark, "ingested")
    ).examples


def record_damage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected records by shard and reason, with the location of the first occurrence."""
    return ingest.summarize_rejected_records(
        ingest.decode_records(read_table(spark, data_dir, "record_files"))
    )


def export_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export valid examples as record files and read them back, failing on any rejected record."""
    output_dir = new_scratch_path(spark, "exported")
    ingest.export_record_files(read_table(spark, data_dir, "examples"), output_dir)
    records = ingest.decode_records(read_record_folder(spark, output_dir))
    valid_records = records.where(
        "reason IS NULL OR raise_error(concat_ws(' ', file_name, record_no, reason))"
    )
    return valid_records.selectExpr(
        "shard",
        f"file_id * {RECORDS_PER_FILE} + record_no AS record_no",
        *EXAMPLE_COLUMNS,
    )


def validate_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate examples and read the results back from the clean and quarantine tables."""
    examples = read_table(spark, data_dir, "examples")
    clean, quarantine = ingest.validate_examples(
        examples, new_scratch_path(spark, "validated")
    )
    return clean.union(quarantine).select("example_id", "shard", "verdict")


def split_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one directory per split and read back each example's split and worker assignment."""
    splits = ingest.split_examples(
        read_table(spark, data_dir, "examples"), new_scratch_path(spark, "splits")
    )
    return splits.select("example_id", "shard", "split", "worker")
