"""Access to the input tables in a data folder."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from txrisk import schemas
from txrisk.sources.registry import Registry
from txrisk.sources.tables import read_table

TABLES = {
    "card_transactions": schemas.TRANSACTIONS,
    "payment_feed": schemas.PAYMENT_FEED,
    "customer_profiles": schemas.CUSTOMER_PROFILES,
    "terminal_profiles": schemas.TERMINAL_PROFILES,
    "incidents": schemas.INCIDENTS,
    "request_log": schemas.REQUEST_LOG,
    "customer_lookup": schemas.CUSTOMER_LOOKUP,
    "terminal_lookup": schemas.TERMINAL_LOOKUP,
    "feature_messages": schemas.MESSAGE_LOG,
    "validation_set": schemas.VALIDATION_SET,
    "model_versions": schemas.MODEL_VERSIONS,
}

# Default two-week date range for the load and reporting queries.
FIRST_DAY = date(2024, 3, 1)
AS_OF = date(2024, 3, 14)


@dataclass(frozen=True)
class DataFolder:
    """A folder with one Parquet file or directory per table."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        """Return the Parquet path of a table."""
        return f"{str(self.root).rstrip('/')}/{table}.parquet"

    def paths(self, *tables: str) -> list[str]:
        """Return the Parquet paths of the given tables."""
        return [self.path(table) for table in tables]

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_table(self.spark, self.path(table), TABLES[table])

    def registry(self) -> Registry:
        """Open the folder's model registry for reading."""
        return Registry(self.spark, self.path("model_versions"))
