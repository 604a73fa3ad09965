"""Helpers for building small test tables and inspecting the files a job writes."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.schemas import FEATURES

Rows = Iterable[tuple | Mapping]


def _to_arrow_table(rows: Rows, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark: SparkSession, rows: Rows, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from tuples in schema order or from mappings. Columns missing from a mapping are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_parquet_file(path: Path, rows: Rows, schema: StructType) -> str:
    """Write the rows as one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def get_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Return the modification time of every file under a directory, for asserting that nothing was written."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def march_datetime(day: int, hour: int = 12) -> datetime:
    """Return a datetime in March 2024. Out-of-range days roll over into the adjacent months."""
    return datetime(2024, 3, 1, hour) + timedelta(days=day - 1)


def march_date(day: int) -> date:
    """Return the date part of :func:`march_datetime`."""
    return march_datetime(day).date()


def make_payment(
    day: int | None, customer=1, terminal=10, amount=50.0, received: int | None = None
) -> dict:
    """Build a feed row for a payment made at noon and received at 20:00 on day ``received`` (default: the same day)."""
    return dict(
        tx_datetime=None if day is None else march_datetime(day),
        customer_id=customer,
        terminal_id=terminal,
        tx_amount=amount,
        received_at=march_datetime(day if received is None else received, 20),
    )


def make_transaction(
    transaction_id: int,
    day: int,
    customer=1,
    terminal=10,
    amount=50.0,
    fraud=0,
    scenario=None,
) -> dict:
    """Build a stored transaction row timestamped ``transaction_id`` minutes after midnight."""
    return dict(
        tx_date=march_date(day),
        transaction_id=transaction_id,
        tx_datetime=march_datetime(day, 0) + timedelta(minutes=transaction_id),
        customer_id=customer,
        terminal_id=terminal,
        tx_amount=amount,
        tx_time_seconds=60 * transaction_id,
        tx_time_days=0,
        tx_fraud=fraud,
        tx_fraud_scenario=fraud if scenario is None else scenario,
    )


def version(
    name: str,
    model_version: int,
    stage: str,
    weights: Iterable[float],
    intercept: float,
    features=FEATURES,
) -> dict:
    """Build a model registry row. Features without a weight get a coefficient of 0."""
    return dict(
        model_name=name,
        model_version=model_version,
        model_stage=stage,
        feature_names=list(features),
        coefficients=[*weights, *[0.0] * len(features)][: len(features)],
        intercept=intercept,
    )
