"""Load payments into the date-partitioned transaction store, assigning ids and fraud labels."""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txrisk import schemas
from txrisk.functions.draws import DEFAULT_SEED
from txrisk.functions.times import time_columns
from txrisk.operators.arrivals import LoadWindow, filter_received_between
from txrisk.operators.labeling import (
    DEFAULT_RULES,
    FraudRules,
    label_payments,
    label_transactions,
)
from txrisk.operators.ordering import NumberedRows, add_row_numbers
from txrisk.session import run_concurrently
from txrisk.sources.dated import DatePartitionedTable
from txrisk.sources.tables import read_table, replace_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The result of a daily load: its date window, the number of payments loaded and the new watermark."""

    window: LoadWindow
    rows: int
    new_mark: date


def transaction_store(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the table of labelled transactions."""
    return DatePartitionedTable(spark, path, schemas.TRANSACTION_STORE)


def assign_transaction_ids(feed: DataFrame, start_id: int = 0) -> NumberedRows:
    """Assign consecutive ``transaction_id`` values in time order. Only exact duplicates tie in the sort."""
    return add_row_numbers(feed, schemas.PAYMENT_FEED.names, "transaction_id", start_id)


def land_batch(
    spark: SparkSession,
    batch: str,
    store: str,
    schema: StructType = schemas.TRANSACTION_STORE,
) -> None:
    """Write labelled transactions to the store, overwriting only the date partitions present in the batch."""
    DatePartitionedTable(spark, store, schema).land(read_table(spark, batch, schema))


def pending_window(spark: SparkSession, store: str, as_of: date) -> LoadWindow:
    """Return the date window that the next load would cover."""
    return LoadWindow.following(transaction_store(spark, store).mark(), as_of)


def _reload_window(
    spark: SparkSession, store: str, after: date, as_of: date
) -> LoadWindow:
    existing_df = transaction_store(spark, store).read_as_it_lies(
        after, as_of, missing_ok=True
    )
    if not existing_df.filter("picks IS NULL").isEmpty():
        raise ValueError(
            f"{store} holds imported history after {after}, which the feed cannot replace."
        )
    return LoadWindow(after, as_of)


def load_payments(
    spark: SparkSession,
    feed: str,
    incidents: str,
    store: str,
    set_aside: str,
    as_of: date,
    seed: int = DEFAULT_SEED,
    received_until: date | None = None,
    reported_until: date | None = None,
    after: date | None = None,
    rules: FraudRules = DEFAULT_RULES,
) -> LoadResult:
    """Load payments dated after the store's watermark and up to the as-of date, assigning ids and labels.

    Stored dates are not reprocessed, retries are idempotent, and a run with nothing pending
    writes nothing. Undated, late-arriving and future-dated payments are quarantined in a subdirectory of
    ``set_aside`` named after the as-of date.

    ``received_until`` excludes later arrivals, to replay a past run. If the feed retains old payments, pass the
    date of the last non-empty load as ``reported_until``, so that payments it processed aren't quarantined again.
    ``after`` overrides the stored watermark, to reload later dates including their late-arriving payments.
    Their ids and labels are then reassigned, and the deployment's next pipeline run rebuilds their features.
    """
    window = (
        _reload_window(spark, store, after, as_of)
        if after
        else pending_window(spark, store, as_of)
    )
    received_df = filter_received_between(
        read_table(spark, feed, schemas.PAYMENT_FEED), until=received_until
    )
    active_incidents_df = rules.in_force(
        read_table(spark, incidents, schemas.INCIDENTS), window.start, as_of
    )
    numbered, calendars = run_concurrently(
        spark,
        lambda: assign_transaction_ids(window.pending(received_df)),
        lambda: rules.calendars(active_incidents_df),
    )
    if not numbered.rows:
        log.info("No payments are dated after %s and up to %s.", window.mark, as_of)
        return LoadResult(window, 0, window.mark)

    quarantined_df = window.set_aside(
        filter_received_between(received_df, after=reported_until)
    )
    labelled_df, _ = run_concurrently(
        spark,
        lambda: label_transactions(numbered.frame, calendars, rules, seed),
        lambda: replace_table(quarantined_df, f"{set_aside}/as_of={as_of}"),
    )
    target = transaction_store(spark, store)
    # Assigning ids sorted the rows by date. That order is preserved unless a calendar required a shuffle join.
    target.append(
        labelled_df.withColumns(time_columns(window.start)),
        window.mark,
        as_of,
        calendars.fit_in_memory(),
    )
    log.info(
        "Loaded %d payments dated after %s and up to %s.",
        numbered.rows,
        window.mark,
        as_of,
    )
    return LoadResult(window, numbered.rows, target.mark())


def replay_loads(
    spark: SparkSession,
    feed: str,
    incidents: str,
    store: str,
    set_aside: str,
    run_dates: Iterable[date],
    seed: int = DEFAULT_SEED,
) -> Iterator[LoadResult]:
    """Replay the daily load for each run date in order, using only the payments received by that date.

    Loads run lazily as the iterator is consumed.
    """
    reported_until = None
    for as_of in sorted(run_dates):
        load = load_payments(
            spark,
            feed,
            incidents,
            store,
            set_aside,
            as_of,
            seed,
            received_until=as_of,
            reported_until=reported_until,
        )
        reported_until = as_of if load.rows else reported_until
        yield load


def label_feed(
    spark: SparkSession,
    feed: str,
    incidents: str,
    seed: int = DEFAULT_SEED,
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Return every payment in the feed, including undated ones, with its label and supporting evidence."""
    calendars = rules.calendars(read_table(spark, incidents, schemas.INCIDENTS))
    return label_payments(
        read_table(spark, feed, schemas.PAYMENT_FEED), calendars, rules, seed
    )


def label_batch(
    spark: SparkSession,
    feed: str,
    incidents: str,
    output: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Label an entire feed using the three fraud scenarios and overwrite the labelled batch table."""
    return replace_table(label_feed(spark, feed, incidents, seed), output)
