"""Build the feature table incrementally from the transaction store, one batch of new dates at a time."""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id

from txrisk import schemas
from txrisk.operators.features import (
    TerminalCount,
    compute_batch_features,
    fit_scaler,
    get_rejected_rows,
    standardize,
    filter_usable_rows,
)
from txrisk.operators.sampling import HOLDOUT_DAYS
from txrisk.plans.loading import transaction_store
from txrisk.session import run_concurrently
from txrisk.sources import files
from txrisk.sources.dated import DatePartitionedTable, format_watermark
from txrisk.sources.saved_models import load_scaler, save_scaler
from txrisk.sources.tables import replace_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureRun:
    """The starting watermark of a feature job run, with its counts of accepted and rejected transactions."""

    mark: date | None
    kept: int
    rejected: int


def feature_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the table of standardised feature vectors and their labels."""
    return DatePartitionedTable(spark, path, schemas.FEATURE_TABLE)


def build_features(
    spark: SparkSession,
    store: str,
    features: str,
    rejects: str,
    after: date | None = None,
    until: date | None = None,
    scaler: str | None = None,
    terminal_count: TerminalCount = TerminalCount.EXACT,
) -> FeatureRun:
    """Build and write standardised features for transactions dated after the feature table's watermark.

    Those dates form one batch: customer and terminal statistics are computed from it alone, as is the scaler
    unless ``scaler`` points to a saved one. ``after`` overrides the stored watermark to rebuild later dates, and
    ``until`` sets the batch's end date. Transactions that can't be vectorised go to a subdirectory of ``rejects``
    named after the watermark. Nothing is written if there are no new dates.
    """
    saved_scaler = load_scaler(spark, scaler) if scaler else None
    target = feature_table(spark, features)
    watermark = after or target.mark()
    batch_df = transaction_store(spark, store).read(watermark, until)
    files.create_folder(spark, features)
    if batch_df.isEmpty():
        log.info("The store has no dates after %s.", watermark)
        return FeatureRun(watermark, 0, 0)

    features_df = compute_batch_features(batch_df, terminal_count, reused=True)
    usable_df = filter_usable_rows(features_df)
    batch_scaler, n_rejected = run_concurrently(
        spark,
        lambda: fit_scaler(usable_df),
        lambda: replace_table(
            get_rejected_rows(features_df),
            f"{rejects}/after={format_watermark(watermark)}",
        ).count(),
    )
    if batch_scaler.n_rows:
        scaled_df = standardize(usable_df, saved_scaler or batch_scaler)
        target.append(
            scaled_df.withColumn("batch_mark", lit(watermark).cast("date")),
            watermark,
            until,
        )
    log.info(
        "Stored features of %d transactions after %s and set %d aside.",
        batch_scaler.n_rows,
        watermark,
        n_rejected,
    )
    return FeatureRun(watermark, batch_scaler.n_rows, n_rejected)


def publish_scaler(
    spark: SparkSession, store: str, scaler: str, until: date | None = None
) -> DataFrame:
    """Fit a scaler to the store's features up to a date and save it, so that later batches stay comparable."""
    history_df = transaction_store(spark, store).read(until=until)
    return save_scaler(
        spark,
        fit_scaler(filter_usable_rows(compute_batch_features(history_df))),
        scaler,
    )


def publish_validation_set(
    spark: SparkSession,
    features: str,
    validation: str,
    days: int = HOLDOUT_DAYS,
    last_day: date | None = None,
) -> date:
    """Overwrite the validation set with the vectors from the ``days`` calendar days ending on ``last_day``.

    ``last_day`` defaults to the feature table's watermark. Returns the last date training can use without leakage.
    """
    table = feature_table(spark, features)
    end_date = last_day or table.mark()
    if end_date is None:
        raise ValueError(f"{features} has no features to hold out.")
    last_training_date = end_date - timedelta(days)
    holdout_df = table.read(last_training_date, end_date).withColumn(
        "sample_id", monotonically_increasing_id()
    )
    replace_table(holdout_df.select(*schemas.VALIDATION_SET.names), validation)
    return last_training_date


def quarantine_transactions(
    spark: SparkSession, store: str, quarantine: str
) -> DataFrame:
    """Write the stored transactions that can't be vectorised, each with its rejection reason."""
    # The distinct terminal count never causes a rejection, so skip the shuffle that computes it.
    features_df = compute_batch_features(
        transaction_store(spark, store).read(), TerminalCount.LEGACY
    )
    return replace_table(get_rejected_rows(features_df), quarantine)
