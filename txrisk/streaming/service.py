"""Streaming service that updates lookup tables from the payment feed and uses them to score requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, to_date, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from txrisk import schemas
from txrisk.functions.constants import constant_array
from txrisk.operators.features import EntityFeatures
from txrisk.operators.requests import answer_requests, validate_requests
from txrisk.operators.visits import (
    payments_to_visits,
    aggregate_customer_visits,
    aggregate_visits,
    aggregate_terminal_visits,
)
from txrisk.plans.lookups import CUSTOMERS, TERMINALS, rebuild_lookups
from txrisk.session import run_concurrently
from txrisk.sources.registry import LATEST, REQUEST_MODEL, Registry
from txrisk.sources.tables import read_table, stream_table
from txrisk.streaming.payments import start_lookup_stream, snapshot_history
from txrisk.streaming.running import (
    build_append_writer,
    has_started,
    read_appended_table,
    start,
)

_ARRIVALS_SCHEMA = schemas.schema_of(schemas.VISITS, received_on=DateType())
_STREAM_NAMES = ("customers", "terminals", "arrivals", "requests")


def serve_with_live_lookups(
    spark: SparkSession,
    history: str,
    feed: str,
    requests: str,
    registry: str,
    output: str,
    checkpoints: str,
    name: str = REQUEST_MODEL,
    version: str = LATEST,
    drain: bool = False,
) -> tuple[StreamingQuery, ...]:
    """Build the customer and terminal lookups from the history, update them from the feed, and score requests.

    Each request is scored using the history plus the payments received before the start of its arrival date, so
    live and replayed responses match. The output directory holds the current ``customers`` and ``terminals``
    lookups, daily feed aggregates in ``arrivals``, and responses with their feature values in ``answers``.
    The history is read only on the first run. Restarts neither double-count payments nor duplicate responses.
    """
    model = Registry(spark, registry).get(name, version).model
    checkpoint_paths = {stream: f"{checkpoints}/{stream}" for stream in _STREAM_NAMES}
    frozen = f"{checkpoints}/history"
    customers_path = f"{output}/customers"
    terminals_path = f"{output}/terminals"
    if not any(has_started(spark, path) for path in checkpoint_paths.values()):
        run_concurrently(
            spark,
            lambda: snapshot_history(spark, history, frozen),
            lambda: rebuild_lookups(spark, history, customers_path, terminals_path),
        )

    payments = stream_table(spark, feed, schemas.PAYMENT_FEED)
    requests_df = stream_table(spark, requests, schemas.REQUEST_LOG).withColumn(
        "morning", to_date("received_at")
    )
    arrivals_writer = build_append_writer(
        f"{output}/arrivals", payments, _aggregate_by_arrival_date, "received_on"
    )
    snapshots = _DailyLookupSnapshots(spark, frozen, f"{output}/arrivals")

    def score_batch(batch_df: DataFrame) -> DataFrame:
        # Drain the payment feed first so that no request is scored ahead of payments that arrived before it.
        start(
            arrivals_writer, checkpoint_paths["arrivals"], drain=True
        ).awaitTermination()
        snapshot_dates = {
            day for (day,) in batch_df.select("morning").dropna().distinct().collect()
        }
        responses_df = answer_requests(
            validate_requests(batch_df), snapshots.of(snapshot_dates), model
        )
        masked_features = {
            name: when(col("status") == "ok", col(name)) for name in schemas.FEATURES
        }
        return responses_df.withColumns(masked_features).select(
            *schemas.EXPLAINED_RESPONSES.names
        )

    return (
        start_lookup_stream(
            spark,
            CUSTOMERS,
            frozen,
            feed,
            customers_path,
            checkpoint_paths["customers"],
            drain,
        ),
        start_lookup_stream(
            spark,
            TERMINALS,
            frozen,
            feed,
            terminals_path,
            checkpoint_paths["terminals"],
            drain,
        ),
        start(
            build_append_writer(f"{output}/answers", requests_df, score_batch),
            checkpoint_paths["requests"],
            drain,
        ),
    )


def _aggregate_by_arrival_date(payments: DataFrame) -> DataFrame:
    return aggregate_visits(
        payments_to_visits(payments, to_date("received_at").alias("received_on")),
        "received_on",
    )


class _DailyLookupSnapshots:
    """Cached start-of-day snapshots of both lookups, keyed by entity ID and snapshot date (``morning``).

    Snapshots are recomputed only when a new date is requested or late data appears from before a cached date.
    In steady state this happens once a day, regardless of the number of micro-batches.
    """

    def __init__(self, spark: SparkSession, frozen: str, arrivals_path: str):
        self._spark = spark
        self._frozen = frozen
        self._arrivals = arrivals_path
        self._days: set[date] = set()
        self._rows_seen = 0
        self._entities: EntityFeatures | None = None

    def of(self, dates: set[date]) -> EntityFeatures:
        """Return lookup snapshots covering at least the given dates."""
        is_stale = (
            self._entities is None
            or self._arrived_before(self._days).count() != self._rows_seen
        )
        if is_stale or not dates <= self._days:
            arrivals_df = self._arrived_before(dates)
            self._days, self._rows_seen, self._entities = (
                dates,
                arrivals_df.count(),
                self._compute(arrivals_df, dates),
            )
        return self._entities

    def _arrived_before(self, dates: set[date]) -> DataFrame:
        arrivals_df = read_appended_table(self._spark, self._arrivals, _ARRIVALS_SCHEMA)
        return (
            arrivals_df.filter(col("received_on") < max(dates))
            if dates
            else arrivals_df.limit(0)
        )

    def _compute(self, arrivals_df: DataFrame, dates: set[date]) -> EntityFeatures:
        history = read_table(self._spark, self._frozen, schemas.VISITS)
        visits_df = history.withColumn(
            "received_on", expr("DATE '0001-01-01'")
        ).unionByName(arrivals_df)
        first_visits_df = visits_df.groupBy("customer_id", "terminal_id").agg(
            F.min("received_on").alias("received_on")
        )

        def to_snapshots(df: DataFrame) -> DataFrame:
            exploded_df = df.withColumn(
                "morning", explode(constant_array(sorted(dates), "date"))
            )
            return exploded_df.filter("received_on < morning").drop("received_on")

        customers_df = aggregate_customer_visits(
            to_snapshots(visits_df), to_snapshots(first_visits_df), "morning"
        )
        terminals_df = aggregate_terminal_visits(to_snapshots(visits_df), "morning")
        return EntityFeatures.of(customers_df, terminals_df, "morning").for_many_joins()
