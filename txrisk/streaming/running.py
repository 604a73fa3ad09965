"""Helpers for building, starting and awaiting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from txrisk.sources import files
from txrisk.sources.keyed import KeyedTable
from txrisk.sources.tables import read_table

_POLL_SECONDS = 5


def start(writer: DataStreamWriter, checkpoint: str, drain: bool) -> StreamingQuery:
    """Start a streaming query from its checkpoint. With ``drain``, stop after processing all available data."""
    if drain:
        writer = writer.trigger(availableNow=True)
    return writer.option("checkpointLocation", checkpoint).start()


def has_started(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether a query has recorded micro-batch offsets in this checkpoint."""
    return bool(files.list_names(spark, f"{checkpoint}/offsets"))


def build_append_writer(
    path: str,
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    date_col: str | None = None,
) -> DataStreamWriter:
    """Build a writer that transforms each micro-batch and appends the result to a Parquet table exactly once.

    ``transform`` receives a static DataFrame, so it can detect the batch's hot keys. Output is partitioned by
    ``date_col``, if given, and then by ``micro_batch``. A micro-batch replayed after a restart overwrites
    its own partitions, which queries with other checkpoints never modify.
    """
    files.create_folder(stream_df.sparkSession, path)
    date_cols = [date_col] if date_col else []

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        # Rebalance to write about one file per date (several for a large partition) instead of one per date and task.
        df = (
            transform(batch_df).hint("rebalance", *date_cols)
            if date_cols
            else transform(batch_df)
        )
        writer = df.withColumn(
            "micro_batch", lit(f"{query_id}-{batch_id}")
        ).write.partitionBy(*date_cols, "micro_batch")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            path
        )

    return stream_df.writeStream.foreachBatch(write_batch)


def read_appended_table(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a table written by :func:`build_append_writer`, without its ``micro_batch`` column."""
    return read_table(spark, path, schema).select(*schema.names)


def build_upsert_writer(table: KeyedTable, aggregate_df: DataFrame) -> DataStreamWriter:
    """Build a writer that upserts the rows of a streaming aggregation that changed in each micro-batch.

    The rows are totals from checkpointed state, not increments, so replaying a batch
    after a restart does not double-count.
    """
    return aggregate_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and propagate its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()
