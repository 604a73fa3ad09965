"""Streaming jobs that run the scoring service over its request log. The model and lookups are fixed at startup."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from txrisk import schemas
from txrisk.operators.lookups import Lookup
from txrisk.operators.requests import service_counters
from txrisk.plans.serving import load_service
from txrisk.sources.keyed import KeyedTable
from txrisk.sources.registry import LATEST, REQUEST_MODEL
from txrisk.sources.tables import stream_table
from txrisk.streaming.running import build_append_writer, has_started, start


def counter_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of the service's running totals."""
    return KeyedTable(spark, path, schemas.COUNTERS, ("counter", "entity"))


def score_request_stream(
    spark: SparkSession,
    requests: str,
    customers: str,
    terminals: str,
    registry: str,
    answers: str,
    checkpoint: str,
    name: str = REQUEST_MODEL,
    version: str = LATEST,
    drain: bool = False,
) -> StreamingQuery:
    """Append exactly one response per request. Invalid requests get an error status and do not fail the stream."""
    service = load_service(
        spark, customers, terminals, registry, name, version, streaming=True
    )
    request_df = stream_table(spark, requests, schemas.REQUEST_LOG)
    writer = build_append_writer(
        answers, request_df, lambda df: service(df).select(*schemas.RESPONSES.names)
    )
    return start(writer, checkpoint, drain)


def count_request_stream(
    spark: SparkSession,
    requests: str,
    customers: str,
    terminals: str,
    registry: str,
    counters: str,
    checkpoint: str,
    name: str = REQUEST_MODEL,
    version: str = LATEST,
    drain: bool = False,
) -> StreamingQuery:
    """Maintain a table of running totals: requests per customer and terminal, attempts, errors and predicted frauds.

    Each total records the ID of the micro-batch that last incremented it, so replays after a restart are idempotent.
    """
    table = replace(
        counter_table(spark, counters),
        schema=schemas.schema_of(schemas.COUNTERS, micro_batch=LongType()),
    )
    if table.exists() and not has_started(spark, checkpoint):
        raise ValueError(
            f"{counters} holds totals that a stream from a new checkpoint would count again."
        )
    service = load_service(
        spark, customers, terminals, registry, name, version, streaming=True
    )

    def update_counters(batch_df: DataFrame, batch_id: int) -> None:
        totals = service_counters(service(batch_df))
        if table.exists():
            increments = Lookup.of(totals, *table.key)
            current = table.read(
                among=(
                    broadcast(increments.table)
                    if increments.fits_in_memory()
                    else increments.table
                )
            )
            joined = increments.table.join(
                current.withColumnRenamed("total", "before"), list(table.key), "left"
            )
            unapplied = joined.filter(~col("micro_batch").eqNullSafe(batch_id))
            totals = unapplied.withColumn("total", col("total") + zeroifnull("before"))
        table.upsert(totals.withColumn("micro_batch", lit(batch_id).cast("bigint")))

    return start(
        stream_table(spark, requests, schemas.REQUEST_LOG).writeStream.foreachBatch(
            update_counters
        ),
        checkpoint,
        drain,
    )
