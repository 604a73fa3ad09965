"""Streaming jobs that consume the payment feed."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txrisk import schemas
from txrisk.functions.times import payment_date
from txrisk.operators.incidents import Calendar
from txrisk.operators.labeling import DEFAULT_RULES, FraudRules, label_by_rules
from txrisk.operators.visits import (
    payments_to_visits,
    aggregate_customer_visits,
    aggregate_visits,
    aggregate_terminal_visits,
)
from txrisk.plans.loading import transaction_store
from txrisk.plans.lookups import CUSTOMERS, TERMINALS, LookupKind
from txrisk.sources.tables import (
    read_table,
    replace_table,
    create_small_df,
    stream_table,
)
from txrisk.streaming.running import (
    build_append_writer,
    has_started,
    start,
    build_upsert_writer,
)


def label_payment_stream(
    spark: SparkSession,
    feed: str,
    incidents: str,
    labelled: str,
    undated: str,
    checkpoint: str,
    drain: bool = False,
    rules: FraudRules = DEFAULT_RULES,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Label incoming payments using the amount and terminal rules and append them to a table partitioned by date.

    Late-arriving payments always go to their own date's partition. A second stream writes payments with a null
    timestamp to the ``undated`` table, so both tables get exactly-once writes. Incidents are loaded once at startup.
    """
    terminal_calendar = Calendar.of(
        read_table(spark, incidents, schemas.INCIDENTS), rules.terminal
    ).for_many_joins()

    def label_batch(batch_df: DataFrame) -> DataFrame:
        dated_payments = batch_df.filter("tx_datetime IS NOT NULL").withColumn(
            "tx_date", payment_date()
        )
        return label_by_rules(dated_payments, terminal_calendar, rules).select(
            *schemas.LABELLED_FEED.names
        )

    payments = stream_table(spark, feed, schemas.PAYMENT_FEED)
    undated_writer = payments.filter("tx_datetime IS NULL").writeStream
    return (
        start(
            build_append_writer(labelled, payments, label_batch, "tx_date"),
            f"{checkpoint}/dated",
            drain,
        ),
        start(
            undated_writer.format("parquet").option("path", undated),
            f"{checkpoint}/undated",
            drain,
        ),
    )


def track_customer_features(
    spark: SparkSession,
    feed: str,
    customers: str,
    checkpoint: str,
    drain: bool = False,
    history: str | None = None,
) -> StreamingQuery:
    """Keep the customer lookup up to date by upserting only the customers changed in each micro-batch.

    The statistics cover the feed and a snapshot of the transaction store ``history`` taken on the first run; the two
    must not overlap. Without ``history`` they start empty, and the first run raises if the lookup already exists.
    """
    return _start_lookup_tracking(
        spark, CUSTOMERS, feed, customers, checkpoint, drain, history
    )


def track_terminal_features(
    spark: SparkSession,
    feed: str,
    terminals: str,
    checkpoint: str,
    drain: bool = False,
    history: str | None = None,
) -> StreamingQuery:
    """Keep the terminal lookup up to date by upserting only the terminals changed in each micro-batch.

    The statistics cover the feed and a snapshot of the transaction store ``history`` taken on the first run; the two
    must not overlap. Without ``history`` they start empty, and the first run raises if the lookup already exists.
    """
    return _start_lookup_tracking(
        spark, TERMINALS, feed, terminals, checkpoint, drain, history
    )


def _start_lookup_tracking(
    spark: SparkSession,
    kind: LookupKind,
    feed: str,
    lookup: str,
    checkpoint: str,
    drain: bool,
    history: str | None,
) -> StreamingQuery:
    if not has_started(spark, checkpoint):
        if history is None and kind.table(spark, lookup).exists():
            raise ValueError(
                f"{lookup} is filled. Name the history behind it, or a new stream would overwrite it."
            )
        snapshot_history(spark, history, f"{checkpoint}/history")
    return start_lookup_stream(
        spark, kind, f"{checkpoint}/history", feed, lookup, checkpoint, drain
    )


def snapshot_history(
    spark: SparkSession, history: str | None, snapshot_path: str
) -> None:
    """Snapshot the visits in ``history`` (empty if not given) to bootstrap streams, unaffected by later loads."""
    tx_df = (
        transaction_store(spark, history).read()
        if history
        else create_small_df(spark, [], schemas.TRANSACTIONS)
    )
    replace_table(aggregate_visits(payments_to_visits(tx_df)), snapshot_path)


def start_lookup_stream(
    spark: SparkSession,
    kind: LookupKind,
    snapshot_path: str,
    feed: str,
    lookup: str,
    checkpoint: str,
    drain: bool,
) -> StreamingQuery:
    """Start a stream that maintains a lookup of statistics over the union of the visit snapshot and the feed.

    The first micro-batch ingests the whole snapshot. State holds one small row per entity and one per
    customer-terminal pair, so a card used at many terminals never accumulates a single huge set.
    """
    visits = spark.readStream.schema(schemas.VISITS).parquet(snapshot_path)
    visits = visits.unionByName(
        payments_to_visits(stream_table(spark, feed, schemas.PAYMENT_FEED))
    )
    if kind is CUSTOMERS:
        pairs = _deduplicate_within_batches(
            visits.select("customer_id", "terminal_id").dropna()
        ).dropDuplicates()
        features = aggregate_customer_visits(visits, pairs)
    else:
        features = aggregate_terminal_visits(visits)
    return start(
        build_upsert_writer(kind.table(spark, lookup), features), checkpoint, drain
    )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming ``dropDuplicates`` does no map-side deduplication, so it would shuffle every payment for a
    hot customer-terminal key to a single task.
    """

    def deduplicate(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
