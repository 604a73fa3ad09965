"""Tables partitioned by ``tx_date`` and loaded incrementally in batches."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from txrisk.sources import files
from txrisk.sources.tables import read_table, create_small_df

_PARTITION_PREFIX = "tx_date="
_NO_WATERMARK_LABEL = "start"


def format_watermark(watermark: date | None) -> str:
    """Format a watermark for use in file and directory names."""
    return watermark.isoformat() if watermark else _NO_WATERMARK_LABEL


class IncompleteRebuildError(RuntimeError):
    """A batch overwriting existing partitions is running or was interrupted, so they may mix old and new data."""


class Batch(NamedTuple):
    """A write covering the date range ``(mark, until]``. ``latest`` is the table's latest date before the write."""

    number: int
    mark: date | None
    until: date
    latest: date | None
    landed: bool

    @classmethod
    def from_marker(cls, marker: str) -> "Batch":
        """Parse a batch from the name of a marker file in ``_batches``."""
        name, _, state = marker.partition(".")
        batch_number, *labels = name.split("_")
        watermark, until, *latest = (
            None if label == _NO_WATERMARK_LABEL else date.fromisoformat(label)
            for label in labels
        )
        return cls(
            int(batch_number),
            watermark,
            until,
            latest[0] if latest else watermark,
            state == "landed",
        )

    def replaces(self, after: date | None = None, until: date | None = None) -> bool:
        """Return whether this batch overwrites any of the previously loaded date range within ``(after, until]``."""
        overlap_end = min(self.until, self.latest or date.min, until or date.max)
        return max(self.mark or date.min, after or date.min) < overlap_end


@dataclass(frozen=True)
class DatePartitionedTable:
    """A Parquet table partitioned by ``tx_date``. Unpartitioned tables are supported as read-only.

    The table tracks its own progress: its *watermark* is its latest date. Spark commits a batch one
    partition at a time, so :meth:`append` writes start and commit markers to ``_batches``. The watermark
    does not advance until the commit marker exists, so a retry rebuilds and rewrites the whole batch.
    Only one job may write to a table at a time.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def exists(self) -> bool:
        """Return whether any data has been written to the table."""
        return bool(files.list_names(self.spark, self.path))

    def read(
        self,
        after: date | None = None,
        until: date | None = None,
        missing_ok: bool = False,
    ) -> DataFrame:
        """Read rows in the date range ``(after, until]`` without listing files in other partitions.

        New partitions become visible once their batch commits. Existing ones are never hidden: reading one that an
        incomplete batch overwrites raises :class:`IncompleteRebuildError`. A missing table raises unless ``missing_ok``.
        """
        if incomplete_batch := self.stopped_batch():
            if incomplete_batch.replaces(after, until):
                raise IncompleteRebuildError(
                    f"The dates of {self.path} after {incomplete_batch.mark} are not fully rebuilt."
                )
            until = min(until or date.max, incomplete_batch.latest or date.min)
        return self.read_as_it_lies(after, until, missing_ok)

    def read_as_it_lies(
        self, after: date | None, until: date | None, missing_ok: bool
    ) -> DataFrame:
        """Like :meth:`read`, but include uncommitted data from an incomplete batch."""
        dates = self._dates()
        if dates or (missing_ok and not self.exists()):
            return self._read_dates(
                [
                    day
                    for day in dates
                    if (after or date.min) < day <= (until or date.max)
                ]
            )
        df = read_table(self.spark, self.path, self.schema)
        if after:
            df = df.filter(col("tx_date") > after)
        if until:
            df = df.filter(col("tx_date") <= until)
        return df

    def mark(self) -> date | None:
        """Return the watermark (latest committed date), or None for a missing or empty table. Raises if unreadable."""
        if incomplete_batch := self.stopped_batch():
            return incomplete_batch.latest
        if self._is_partitioned():
            return next(
                (
                    day
                    for day in reversed(self._dates())
                    if not self._read_dates([day]).isEmpty()
                ),
                None,
            )
        latest_date, row_count = (
            read_table(self.spark, self.path, self.schema)
            .selectExpr("max(tx_date)", "count(*)")
            .first()
        )
        if row_count and latest_date is None:
            raise ValueError(f"{self.path} has rows but no tx_date.")
        return latest_date

    def land(self, batch_df: DataFrame, in_date_order: bool = False) -> None:
        """Overwrite only the partitions in ``batch_df``. A null ``tx_date`` fails the write before any is replaced.

        Rebalancing splits a skewed date across tasks and coalesces a small one into a single file. Set
        ``in_date_order`` to skip that shuffle when the batch is already distributed across tasks by date.
        """
        self._require_partitioned()
        validated_df = batch_df.withColumn(
            "tx_date",
            expr("coalesce(tx_date, raise_error('A row to land has no tx_date.'))"),
        )
        df = validated_df.select(*self.schema.names)
        writer = (
            df if in_date_order else df.hint("rebalance", "tx_date")
        ).write.partitionBy("tx_date")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def append(
        self,
        batch_df: DataFrame,
        watermark: date | None,
        until: date | None = None,
        in_date_order: bool = False,
    ) -> None:
        """Write the batch covering ``(watermark, until]``. The watermark advances once all partitions are written."""
        self._require_partitioned()
        until = until or date.max
        if incomplete_batch := self.stopped_batch():
            starts_later = (watermark or date.min) > (incomplete_batch.mark or date.min)
            ends_earlier = any(
                until < day <= incomplete_batch.until for day in self._dates()
            )
            if starts_later or ends_earlier:
                raise ValueError(
                    f"A batch stopped while landing in {self.path}; the next must cover all of its dates."
                )
        batch_number = max((batch.number for batch in self.batches()), default=0) + 1
        latest_date = (
            incomplete_batch.latest
            if incomplete_batch
            else max(self._dates(), default=None)
        )
        marker_prefix = f"{self.path}/_batches/{batch_number:08d}_{format_watermark(watermark)}_{until}_{format_watermark(latest_date)}"
        files.create_marker(self.spark, f"{marker_prefix}.begun")
        self.land(batch_df, in_date_order)
        files.create_marker(self.spark, f"{marker_prefix}.landed")

    def batches(self) -> list[Batch]:
        """Return all started batches, oldest first."""
        markers = map(
            Batch.from_marker, files.list_names(self.spark, f"{self.path}/_batches")
        )
        return list({batch.number: batch for batch in markers}.values())

    def stopped_batch(self) -> Batch | None:
        """Return the latest batch if it is uncommitted, otherwise None."""
        return next((batch for batch in self.batches()[-1:] if not batch.landed), None)

    def _is_partitioned(self) -> bool:
        return all(
            name.startswith(_PARTITION_PREFIX)
            for name in files.list_names(self.spark, self.path)
        )

    def _require_partitioned(self) -> None:
        if not self._is_partitioned():
            raise ValueError(
                f"{self.path} is not partitioned by tx_date; land its rows in a new table first."
            )

    def _dates(self) -> list[date]:
        names = files.list_names(self.spark, self.path)
        return [
            date.fromisoformat(name.removeprefix(_PARTITION_PREFIX))
            for name in names
            if name.startswith(_PARTITION_PREFIX)
        ]

    def _read_dates(self, dates: list[date]) -> DataFrame:
        if not dates:
            return create_small_df(self.spark, [], self.schema)
        partition_paths = [f"{self.path}/{_PARTITION_PREFIX}{day}" for day in dates]
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*partition_paths).select(*self.schema.names)
