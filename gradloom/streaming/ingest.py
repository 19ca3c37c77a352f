"""Incrementally ingest examples from new record files into an append-only table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gradloom.functions.validity import NUM_FEATURES
from gradloom.plans.ingest import (
    ValidationResult,
    decode_records,
    read_records,
    write_records,
)
from gradloom.sources.files import TemporaryFolder
from gradloom.sources.record_files import list_empty_record_files, stream_record_folder
from gradloom.sources.versions import VersionStore
from gradloom.streaming.job import StreamJob, append_partitions

_FILE_SCHEMA = "file_id bigint, file_name string, shard int"


class RecordIngester(StreamJob):
    """Append each file's records exactly once to ``examples`` or ``quarantine``, in ``shard=S/batch=N`` partitions.

    A batch's files are committed to ``files`` only after all their records are written. If the job
    fails before that commit, the replay adds only the missing partitions.
    """

    def __init__(
        self, spark: SparkSession, output: str, num_features: int = NUM_FEATURES
    ) -> None:
        super().__init__(spark, output, num_features=num_features)
        self.num_features = num_features
        self.files = VersionStore(self.folder / "files", "batch", _FILE_SCHEMA)
        self.empty_files = VersionStore(
            self.folder / "empty_files", "listing", _FILE_SCHEMA
        )
        self._watched: str | None = None
        for table in ValidationResult._fields:
            (self.folder / table).make_folder()

    def watch(self, folder: str, trigger_interval: str | None = None) -> None:
        """Ingest a folder of record files. The stream skips empty files, so a listing populates ``empty_files``."""
        self._watched = folder
        self.run(stream_record_folder(self.spark, folder), trigger_interval)

    def caught_up(self) -> None:
        if self._watched is not None:
            new_files = list_empty_record_files(self.spark, self._watched).subtract(
                self.empty_files.read_many().drop("listing")
            )
            if not new_files.isEmpty():
                self.empty_files.publish(self.empty_files.next_version(), new_files)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id in self.files:
            return
        with TemporaryFolder(self.folder / ".incoming") as temp_folder:
            staging = temp_folder / "records"
            write_records(decode_records(batch, self.num_features), staging)
            for table in ValidationResult._fields:
                append_partitions(
                    staging / table, "shard", self.folder / table, batch_id
                )
        self.files.publish(batch_id, batch)

    def records(self) -> ValidationResult:
        return read_records(self.folder)

    def shard_totals(self) -> DataFrame:
        """Count processed files, corrupt frames, valid and rejected records, and valid feature entries per shard."""
        examples, quarantine = self.records()
        items = (
            self.files.read_many()
            .union(self.empty_files.read_many())
            .selectExpr("shard", "'file' AS kind", "0 AS n_entries")
            .union(examples.selectExpr("shard", "'valid'", "size(feat_index)"))
            .union(quarantine.selectExpr("shard", "failed_at", "0"))
        )
        return items.groupBy("shard").agg(
            expr("count_if(kind = 'file') AS n_files"),
            expr("count_if(kind = 'frame') AS damaged_frames"),
            expr("count_if(kind = 'valid') AS n_examples"),
            expr("count_if(kind IN ('payload', 'example')) AS n_rejected"),
            expr("sum(n_entries) AS n_entries"),
        )
