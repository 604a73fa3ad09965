"""Maintain the customer and terminal lookup tables used to enrich scoring requests with features."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from txrisk import schemas
from txrisk.operators.features import (
    EntityFeatures,
    customer_features,
    deduplicate_lookup,
    upsert_lookup,
    terminal_features,
)
from txrisk.plans.loading import transaction_store
from txrisk.session import run_concurrently
from txrisk.sources.keyed import KeyedTable


@dataclass(frozen=True)
class LookupKind:
    """Defines how the lookup table for one entity type is computed and stored."""

    id_column: str
    mean_column: str
    schema: StructType
    file_schema: StructType
    compute: Callable[[DataFrame], DataFrame]

    def table(self, spark: SparkSession, path: str) -> KeyedTable:
        """Return the lookup table at ``path``."""
        return KeyedTable(spark, path, self.schema, (self.id_column,))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a lookup table or a plain external lookup file, returning one row per id."""
        if (table := self.table(spark, path)).exists():
            return table.read()
        return deduplicate_lookup(
            KeyedTable(spark, path, self.file_schema, (self.id_column,)).read(),
            self.id_column,
        )

    def rebuild(self, spark: SparkSession, store: str, path: str) -> DataFrame:
        """Overwrite the lookup table with statistics computed from the entire transaction store."""
        table = self.table(spark, path)
        table.replace(self.compute(transaction_store(spark, store).read()))
        return table.read()

    def merge(
        self, spark: SparkSession, store: str, old_path: str, path: str
    ) -> DataFrame:
        """Upsert ids that have an amount in the store into the old lookup, and write it with each row's ``outcome``."""
        updates_df = self.compute(transaction_store(spark, store).read()).filter(
            f"{self.mean_column} IS NOT NULL"
        )
        table = KeyedTable(
            spark,
            path,
            schemas.schema_of(self.schema, outcome=StringType()),
            (self.id_column,),
        )
        table.replace(
            upsert_lookup(self.read(spark, old_path), updates_df, self.id_column)
        )
        return table.read()


CUSTOMERS = LookupKind(
    "customer_id",
    "f_mean_customer_tx_amount",
    schemas.CUSTOMER_FEATURES,
    schemas.CUSTOMER_LOOKUP,
    customer_features,
)
TERMINALS = LookupKind(
    "terminal_id",
    "f_mean_terminal_tx_amount",
    schemas.TERMINAL_FEATURES,
    schemas.TERMINAL_LOOKUP,
    terminal_features,
)


def load_entity_features(
    spark: SparkSession, customers: str, terminals: str
) -> EntityFeatures:
    """Load a snapshot of both lookups. Later changes to the tables are not visible to a job that has loaded them."""
    return EntityFeatures.of(
        CUSTOMERS.read(spark, customers), TERMINALS.read(spark, terminals)
    )


def rebuild_lookups(
    spark: SparkSession, store: str, customers: str, terminals: str
) -> list[DataFrame]:
    """Overwrite the customer and terminal lookups with statistics computed from the entire transaction store."""
    return run_concurrently(
        spark,
        lambda: CUSTOMERS.rebuild(spark, store, customers),
        lambda: TERMINALS.rebuild(spark, store, terminals),
    )


def merge_lookups(
    spark: SparkSession,
    store: str,
    customers: str,
    terminals: str,
    old_customers: str | None = None,
    old_terminals: str | None = None,
) -> list[DataFrame]:
    """Upsert the latest statistics into both lookups, keeping the ids that have no recent payments.

    The lookups are updated in place unless ``old_customers`` and ``old_terminals`` point to different base
    tables. Each table is updated atomically, so an interrupted run loses no rows.
    """
    return run_concurrently(
        spark,
        lambda: CUSTOMERS.merge(spark, store, old_customers or customers, customers),
        lambda: TERMINALS.merge(spark, store, old_terminals or terminals, terminals),
    )
