"""Tables with one row per key and atomic writes."""

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from txrisk.sources import files
from txrisk.sources.tables import read_table, create_small_df


@dataclass(frozen=True)
class KeyedTable:
    """A table for data that cannot be rebuilt after a partial write: the registry, merged lookups, running totals.

    Each write goes to a new Parquet directory and becomes visible once its marker is in ``_commits``. A version
    is either a full snapshot or a delta, so a micro-batch writes only changed rows. Above ``max_folders`` active
    versions, the deltas are compacted into one; the snapshot is rewritten only once they reach half its size.

    To stop streams from accumulating directories indefinitely, each compaction deletes the versions that this
    instance wrote and that the previous compaction had already superseded. Readers therefore have one compaction
    cycle to finish. Versions from earlier runs are left to the storage retention policy. Only one job may write
    to a table at a time. Plain Parquet tables are supported as read-only.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...]
    max_folders: int = 20
    _written: list[str] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._commits())

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key. If ``among`` is given, filter to its keys before any shuffle."""
        active_versions = self._current()
        return (
            self._newest_rows(active_versions, among)
            if active_versions
            else self._only(self._read_uncommitted(), among)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self._commit(df, "snapshot")

    def upsert(self, changes_df: DataFrame) -> None:
        """Insert or update the rows in ``changes_df`` by key. This operation is idempotent."""
        self._commit(changes_df, "changes")
        if len(active_versions := self._current()) > self.max_folders:
            self._compact(active_versions)

    def _compact(self, active_versions: list[str]) -> None:
        sizes = {
            version: files.get_folder_size(self.spark, f"{self.path}/{version}")
            for version in active_versions
        }
        deltas = [
            version for version in active_versions if not version.endswith(".snapshot")
        ]
        if 3 * sum(sizes[version] for version in deltas) >= sum(sizes.values()):
            self._commit(self._newest_rows(active_versions), "snapshot")
        else:
            self._commit(self._newest_rows(deltas), "merged")
        for version in [
            version for version in self._written[:-1] if version not in active_versions
        ]:
            files.delete_temp_path(self.spark, f"{self.path}/_commits/{version}")
            files.delete_temp_path(self.spark, f"{self.path}/{version}")
            self._written.remove(version)

    def _newest_rows(
        self, versions: list[str], among: DataFrame | None = None
    ) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{version}" for version in versions)
        )
        if len(versions) == 1:
            return self._only(df, among)
        df = self._only(df.withColumn("_version", col("_metadata.file_path")), among)
        value_cols = [name for name in self.schema.names if name not in self.key]
        latest_values = max_by(struct(*value_cols), "_version").alias("newest")
        return (
            df.groupBy(*self.key)
            .agg(latest_values)
            .select(*self.key, "newest.*")
            .select(*self.schema.names)
        )

    def _only(self, df: DataFrame, among: DataFrame | None) -> DataFrame:
        return (
            df
            if among is None
            else df.join(among, list(self.key), "left_semi").select(df.columns)
        )

    def _commit(self, df: DataFrame, commit_type: str) -> None:
        if self._is_plain():
            raise ValueError(
                f"{self.path} is a plain table that cannot change atomically; copy it to a new folder."
            )
        version_number = (
            max((int(version.split("-")[1]) for version in self._commits()), default=0)
            + 1
        )
        # The random suffix prevents a retry from colliding with the directory left by a failed attempt.
        version = f"version-{version_number:010d}-{uuid.uuid4().hex[:8]}.{commit_type}"
        df.select(*self.schema.names).write.parquet(f"{self.path}/{version}")
        files.create_marker(self.spark, f"{self.path}/_commits/{version}")
        self._written.append(version)

    def _commits(self) -> list[str]:
        return files.list_names(self.spark, f"{self.path}/_commits")

    def _current(self) -> list[str]:
        """Return the active versions: the latest snapshot, the latest compacted delta after it, and any later deltas."""
        active_versions = []
        for version in self._commits():
            if version.endswith(".snapshot"):
                active_versions = []
            elif version.endswith(".merged"):
                active_versions = [
                    previous
                    for previous in active_versions
                    if previous.endswith(".snapshot")
                ]
            active_versions.append(version)
        return active_versions

    def _is_plain(self) -> bool:
        return not all(
            name.startswith("version-")
            for name in files.list_names(self.spark, self.path)
        )

    def _read_uncommitted(self) -> DataFrame:
        first_write_incomplete = (
            files.list_names(self.spark, self.path) and not self._is_plain()
        )
        if first_write_incomplete:
            return create_small_df(self.spark, [], self.schema)
        return read_table(self.spark, self.path, self.schema)
