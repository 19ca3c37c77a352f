"""Numbered, immutable versions of a table, such as model snapshots."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gradloom.sources.files import (
    RollingFolderPublisher,
    SharedPath,
    TemporaryFolder,
    publish,
)
from gradloom.sources.tables import create_local_dataframe

MODEL_SCHEMA = "feature bigint, weight double"


class VersionStore:
    """A Parquet table with one ``<key>=N`` partition per version.

    Versions are committed atomically and are immutable, so readers need no locks and writes are
    idempotent. With ``keep``, this instance retains only the latest ``keep`` versions that it wrote;
    pre-existing versions are never deleted.
    """

    def __init__(
        self,
        folder: SharedPath,
        key: str = "step",
        schema: str = MODEL_SCHEMA,
        keep: int | None = None,
    ) -> None:
        self._publish = (
            publish if keep is None else RollingFolderPublisher(keep).publish
        )
        self.folder = folder
        self.key = key
        self.schema = schema
        self._keyed_schema = f"{schema}, {key} bigint"

    def __contains__(self, version: int) -> bool:
        return self.path(version).is_complete()

    def path(self, version: int) -> SharedPath:
        return self.folder / f"{self.key}={version}"

    def versions(self, after: int | None = None) -> list[int]:
        """Return the committed versions in ascending order, optionally only those greater than ``after``."""
        candidates = self.folder.partitions(self.key)
        return [
            version
            for version in candidates
            if (after is None or version > after) and version in self
        ]

    def latest(self, before: int | None = None) -> int | None:
        """Return the highest committed version (below ``before``, if given), or None if there is none."""
        candidates = reversed(self.folder.partitions(self.key))
        return next(
            (v for v in candidates if (before is None or v < before) and v in self),
            None,
        )

    def next_version(self) -> int:
        latest = self.latest()
        return 0 if latest is None else latest + 1

    def read(self, version: int | None) -> DataFrame:
        """Read one version. ``None``, which ``latest`` returns for an empty store, gives an empty DataFrame."""
        if version is None:
            return create_local_dataframe(self.folder.spark, [], self.schema)
        return self.folder.spark.read.schema(self.schema).parquet(
            str(self.path(version))
        )

    def read_many(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given versions, or all committed ones, including the version key column."""
        spark = self.folder.spark
        schema = self._keyed_schema
        paths = [
            str(self.path(version))
            for version in (self.versions() if versions is None else versions)
        ]
        if not paths:
            return create_local_dataframe(spark, [], schema)
        return (
            spark.read.schema(schema)
            .option("basePath", str(self.folder))
            .parquet(*paths)
        )

    def note(self, version: int) -> dict:
        """Return the metadata published with a version."""
        return json.loads((self.path(version) / "_note.json").read_text())

    def publish(self, version: int, df: DataFrame, **metadata: object) -> DataFrame:
        """Write ``df`` as ``version`` unless it is already committed, and return the stored version."""

        def write(staging: SharedPath) -> None:
            df.to(StructType.fromDDL(self.schema)).write.parquet(str(staging))
            if metadata:
                (staging / "_note.json").write_text(json.dumps(metadata))

        self.publish_with(version, write)
        return self.read(version)

    def publish_with(self, version: int, write: Callable[[SharedPath], object]) -> None:
        """Publish ``version`` using the ``write`` callback, unless it is already committed.

        A partially written folder for that version is moved to a hidden path for inspection.
        """
        target = self.path(version)
        if target.exists() and not target.is_complete():
            target.rename_to(target.hidden_sibling(f"unfinished-{version}"))
        self._publish(target, write)

    def publish_many(self, df: DataFrame) -> None:
        """Publish one version per distinct value of the key column, in a single pass over ``df``."""
        with TemporaryFolder(self.folder / ".incoming") as temp_folder:
            staging = temp_folder / "rows"
            df.to(StructType.fromDDL(self._keyed_schema)).write.partitionBy(
                self.key
            ).parquet(str(staging))
            for version, partition_path in staging.partitions(self.key).items():
                self.publish_with(version, partition_path.rename_to)
