"""Skew-aware joins between transactions and per-entity lookup tables.

All such joins go through :func:`join_lookups`, which broadcasts a table only if it is known to be small.
A broadcast passes through the driver and is repeated each time the joined DataFrame is evaluated.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    spark_partition_id,
    struct,
    when,
)

from txrisk.operators.skew import busy_keys, salted_join
from txrisk.session import checkpoint, setting, shuffle_partitions

BROADCAST_ROWS_SETTING = "spark.txrisk.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

# Optional per-key row count column, for a lookup aggregated from the same rows it will be joined to.
TRAFFIC_COL = "_traffic"

_TRAFFIC_SAMPLE_FRACTION = 0.01

# Up to this size, even repeated broadcasts are cheaper than the extra jobs needed to avoid them.
_TINY_ROWS = 10_000

# Above that size, each broadcast row must save at least this many joined rows from being shuffled.
_MIN_TRAFFIC_PER_ROW = 10


@dataclass(frozen=True)
class Lookup:
    """A narrow, materialised lookup table with one row per key. ``rows`` is an upper bound on its row count."""

    table: DataFrame
    key: tuple[str, ...]
    rows: int
    busy_keys: DataFrame | None = None
    in_join_order: DataFrame | None = None
    joined_rows: int | None = None

    @classmethod
    def of(cls, table: DataFrame, *key: str, at_most: int | None = None) -> "Lookup":
        """Build a lookup by checkpointing ``table``, so that every join sees the same values.

        Rows are counted unless ``at_most`` gives a known upper bound. If present, ``TRAFFIC_COL`` is used to
        derive ``joined_rows`` and the hot keys without a sampling scan, and is then dropped.
        """
        checkpointed = checkpoint(table)
        if TRAFFIC_COL not in checkpointed.columns:
            return cls(
                checkpointed, key, checkpointed.count() if at_most is None else at_most
            )
        row_count, joined_rows = checkpointed.agg(
            count("*"), F.sum(TRAFFIC_COL)
        ).first()
        lookup = cls(
            checkpointed.drop(TRAFFIC_COL), key, row_count, joined_rows=joined_rows
        )
        if lookup.is_broadcast():
            return lookup
        return replace(
            lookup, busy_keys=checkpoint(busy_keys(checkpointed, key, TRAFFIC_COL))
        )

    def fits_in_memory(self, num_partitions: int = 1) -> bool:
        """Return whether the lookup is within the session's broadcast row limit when split into ``num_partitions``."""
        limit = self.table.sparkSession.conf.get(
            BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)
        )
        return self.rows <= int(limit) * num_partitions

    def is_tiny(self) -> bool:
        """Return whether the lookup is small enough to broadcast repeatedly, whatever the size of the other side."""
        return self.rows <= _TINY_ROWS and self.fits_in_memory()

    def is_broadcast(self) -> bool:
        """Return whether to broadcast: the lookup must fit in memory and, unless tiny, not be close to the other side in size."""
        worth_broadcasting = (
            self.joined_rows is None
            or self.joined_rows >= _MIN_TRAFFIC_PER_ROW * self.rows
        )
        return self.fits_in_memory() if worth_broadcasting else self.is_tiny()

    def is_balanced(self) -> bool:
        """Return whether skew is already handled: the hot keys are known or the lookup is broadcast."""
        return self.busy_keys is not None or self.is_broadcast()

    def balanced_for(self, traffic: DataFrame) -> "Lookup":
        """Return a lookup with its hot keys, including null, detected from the output of :func:`sample_traffic`."""
        if self.is_balanced():
            return self
        return replace(
            self,
            busy_keys=checkpoint(
                busy_keys(checkpoint(traffic.groupBy(*self.key).count()), self.key)
            ),
        )

    def for_many_joins(self) -> "Lookup":
        """Pre-partition and sort a large lookup by join key, so that each micro-batch shuffles only its own rows.

        The copy is checkpointed, so it survives executor loss, and Spark cleans it up once it is unreferenced.
        """
        if self.is_broadcast():
            return self
        spark = self.table.sparkSession
        join_cols = [*self.key, "_salt"]
        # Use a generator because constant folding would remove a literal from the partitioning.
        salted = self.table.withColumn("_salt", explode(array(lit(0))))
        # A checkpoint preserves partitioning and sort order only when AQE is disabled.
        with setting(spark, "spark.sql.adaptive.enabled", "false"):
            presorted = checkpoint(
                salted.repartition(
                    shuffle_partitions(spark), *join_cols
                ).sortWithinPartitions(join_cols)
            )
        return replace(self, in_join_order=presorted)


def sample_traffic(rows: DataFrame) -> DataFrame:
    """Sample rows across all input files for hot key detection."""
    return rows.sample(_TRAFFIC_SAMPLE_FRACTION, seed=0)


def join_lookups(rows: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left-join each lookup to the batch ``rows``, which must have all the key columns. No row is dropped or duplicated.

    Small lookups are broadcast to avoid shuffling ``rows``. Large ones use a shuffle join with hot keys salted.
    Lookups whose hot keys are not yet known share a single sample of ``rows``.
    """
    traffic = None
    if cols_to_sample := {
        name for lookup in lookups if not lookup.is_balanced() for name in lookup.key
    }:
        traffic = checkpoint(sample_traffic(rows.select(*sorted(cols_to_sample))))
    joined = rows
    for lookup in (lookup.balanced_for(traffic) for lookup in lookups):
        if lookup.is_broadcast():
            joined = joined.join(broadcast(lookup.table), list(lookup.key), "left")
        elif lookup.in_join_order is not None:
            joined = _join_large_lookup(joined, lookup)
        else:
            # A shuffle hash join avoids sorting the transactions, but only a sort-merge join can spill to disk.
            strategy = (
                "shuffle_hash"
                if lookup.fits_in_memory(shuffle_partitions(rows.sparkSession))
                else "merge"
            )
            joined = salted_join(
                joined,
                lookup.table,
                lookup.key,
                lookup.busy_keys,
                "left",
                strategy=strategy,
            )
    return joined


def _join_large_lookup(rows: DataFrame, lookup: Lookup) -> DataFrame:
    """Join without shuffling the lookup. Hot-key rows get their values by broadcast and are salted across partitions."""
    key_cols = list(lookup.key)
    value_cols = [name for name in lookup.table.columns if name not in lookup.key]
    hot_keys = lookup.busy_keys.select("_busy")
    is_hot_key = struct(*key_cols) == col("_busy")
    hot_values = lookup.table.join(broadcast(hot_keys), is_hot_key).select(
        "_busy", struct(*value_cols).alias("_values")
    )
    hot_key_salt = F.hash(spark_partition_id(), *rows.columns).bitwiseOR(1)
    return (
        rows.join(
            broadcast(hot_keys.join(broadcast(hot_values), "_busy", "left")),
            is_hot_key,
            "left",
        )
        .withColumn("_salt", when(col("_busy").isNull(), 0).otherwise(hot_key_salt))
        .join(lookup.in_join_order.hint("merge"), [*key_cols, "_salt"], "left")
        .withColumns(
            {name: coalesce(col("_values")[name], name) for name in value_cols}
        )
        .drop("_busy", "_values", "_salt")
    )
