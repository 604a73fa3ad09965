"""Queries for the transaction store and the daily load."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from txrisk import schemas
from txrisk.functions import times
from txrisk.functions.vectors import unpack_vector
from txrisk.operators.arrivals import (
    ONE_DAY,
    summarise_lateness_by_arrival,
    count_rows_per_date,
)
from txrisk.plans import loading
from txrisk.plans.features import build_features, feature_table
from txrisk.plans.operations import import_history, reload_days, replay_weeks, run_day
from txrisk.plans.profiles import refresh_profiles
from txrisk.plans.site import Site
from txrisk.queries.folder import AS_OF, FIRST_DAY, DataFolder
from txrisk.schemas import VECTOR_COL
from txrisk.session import checkpoint, run_concurrently, new_scratch_path
from txrisk.sources.registry import create_registry
from txrisk.sources.topics import log_to_messages


def preview_rows(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return the first stored transactions, sorted by key so that the result is deterministic."""
    return (
        DataFolder(spark, data_dir)
        .read("card_transactions")
        .orderBy(*schemas.TRANSACTION_KEY)
        .limit(rows)
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored transactions per date."""
    return count_rows_per_date(DataFolder(spark, data_dir).read("card_transactions"))


def high_water_mark(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the store's high-water mark and the date range and row count of the pending load."""
    data = DataFolder(spark, data_dir)
    window = loading.pending_window(spark, data.path("card_transactions"), as_of)
    return window.pending(data.read("payment_feed")).agg(
        lit(window.mark).alias("mark"),
        lit(window.start).alias("start_date"),
        lit(window.days).alias("nb_days"),
        count("*").alias("pending_rows"),
    )


def time_columns(
    spark: SparkSession, data_dir: str, origin: date = FIRST_DAY
) -> DataFrame:
    """Add second and day offsets from ``origin``, the payment date, and the timestamp restored from the offset."""
    offsets = (
        DataFolder(spark, data_dir)
        .read("payment_feed")
        .withColumns(times.time_columns(origin))
    )
    return offsets.withColumn(
        "restored_datetime", times.timestamp_from_offset(origin, "tx_time_seconds")
    )


def assign_sequence_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs to all feed payments in timestamp order."""
    return loading.assign_transaction_ids(
        DataFolder(spark, data_dir).read("payment_feed")
    ).frame


def late_payment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise, per arrival date, the payments that a strictly incremental daily load would miss."""
    return summarise_lateness_by_arrival(
        DataFolder(spark, data_dir).read("payment_feed")
    )


def daily_load(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Seed a store with the history, run one incremental load and return the new rows."""
    data = DataFolder(spark, data_dir)
    site = Site(new_scratch_path(spark, "daily-load"))
    loading.land_batch(spark, data.path("card_transactions"), site.store)
    load = loading.load_payments(
        spark,
        *data.paths("payment_feed", "incidents"),
        site.store,
        site.set_aside,
        as_of,
    )
    return _read_loaded_rows(spark, site, load).select(
        "transaction_id",
        "tx_date",
        "tx_datetime",
        "customer_id",
        "terminal_id",
        "original_amount",
        "tx_time_seconds",
        "tx_time_days",
        "picks",
        "tx_amount",
        "tx_fraud",
        "tx_fraud_scenario",
    )


def daily_load_catch_up(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (FIRST_DAY, FIRST_DAY + ONE_DAY, AS_OF),
) -> DataFrame:
    """Replay two daily loads and a post-outage catch-up; report each new date's run, ID range and late arrivals."""
    data = DataFolder(spark, data_dir)
    site = Site(new_scratch_path(spark, "catch-up"))
    loading.land_batch(spark, data.path("card_transactions"), site.store)
    feed_path, incidents_path = data.paths("payment_feed", "incidents")
    loads = list(
        loading.replay_loads(
            spark, feed_path, incidents_path, site.store, site.set_aside, run_dates
        )
    )

    # Attribute each date to the last run whose high-water mark was still before that date.
    as_of = coalesce(
        *(
            when(col("tx_date") > load.window.mark, load.window.as_of)
            for load in reversed(loads)
        )
    )
    load_stats = (
        _read_loaded_rows(spark, site, loads[0])
        .groupBy("tx_date", as_of.alias("as_of"))
        .agg(
            *map(
                expr,
                (
                    "count(*) AS n_rows",
                    "min(transaction_id) AS first_id",
                    "max(transaction_id) AS last_id",
                ),
            )
        )
    )
    late_counts = (
        data.read("payment_feed")
        .withColumn("tx_date", times.payment_date())
        .filter(col("received_at").cast("date") > as_of)
        .groupBy("tx_date")
        .agg(expr("count(*) AS late_rows"))
    )
    return load_stats.join(late_counts, "tx_date", "left").fillna(0, "late_rows")


def reload_late_payments(
    spark: SparkSession, data_dir: str, as_of: date = FIRST_DAY + 6 * ONE_DAY
) -> DataFrame:
    """Load a week as received by ``as_of``, backfill its payments and features, and compare totals per date.

    ``stale_features`` counts the feature rows that match no stored transaction on key and label.
    """
    data = DataFolder(spark, data_dir)
    site = Site(new_scratch_path(spark, "reload"))
    input_paths = data.paths("payment_feed", "incidents")
    import_history(spark, data.path("card_transactions"), site)
    load = loading.load_payments(
        spark, *input_paths, site.store, site.set_aside, as_of, received_until=as_of
    )
    build_features(spark, site.store, site.features, site.rejects)

    def compute_daily_totals(suffix: str) -> DataFrame:
        by_date = _read_loaded_rows(spark, site, load).groupBy("tx_date")
        return by_date.agg(
            count("*").alias(f"rows_{suffix}"),
            F.sum("original_amount").alias(f"amount_{suffix}"),
        )

    totals_before = checkpoint(compute_daily_totals("before"))
    reload_days(spark, *input_paths, site, load.window.mark, as_of)
    features = feature_table(spark, site.features).read(after=load.window.mark)
    stale = features.join(
        _read_loaded_rows(spark, site, load),
        [*schemas.TRANSACTION_KEY, "tx_fraud"],
        "left_anti",
    )
    stale = stale.groupBy("tx_date").agg(expr("count(*) AS stale_features"))
    return (
        totals_before.join(compute_daily_totals("after"), "tx_date", "right")
        .join(stale, "tx_date", "left")
        .fillna(0)
    )


def daily_load_with_features(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the daily pipeline and return each new transaction with its stored features (null for rejected rows)."""
    data = DataFolder(spark, data_dir)
    site = Site(new_scratch_path(spark, "daily-chain"))
    import_history(spark, data.path("card_transactions"), site)
    load, _ = run_day(spark, *data.paths("payment_feed", "incidents"), site, as_of)
    features = (
        feature_table(spark, site.features)
        .read(after=load.window.mark, missing_ok=True)
        .drop("tx_fraud")
    )
    return (
        _read_loaded_rows(spark, site, load)
        .join(features, list(schemas.TRANSACTION_KEY), "left")
        .select(
            "transaction_id",
            "tx_date",
            "customer_id",
            "terminal_id",
            "original_amount",
            "tx_time_seconds",
            "picks",
            "tx_amount",
            "tx_fraud",
            *unpack_vector(VECTOR_COL),
        )
    )


def load_train_serve_cycle(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_DAY, weeks: int = 2
) -> DataFrame:
    """Set up a deployment from the input tables, replay its daily runs and return one summary row per week."""
    data = DataFolder(spark, data_dir)
    site = Site(new_scratch_path(spark, "cycle"))
    run_concurrently(
        spark,
        lambda: import_history(spark, data.path("card_transactions"), site),
        lambda: refresh_profiles(
            spark, *data.paths("customer_profiles", "terminal_profiles"), site.profiles
        ),
        lambda: create_registry(spark, site.registry, data.path("model_versions")),
        lambda: site.questions.publish(log_to_messages(data.read("feature_messages"))),
    )
    return replay_weeks(
        spark,
        *data.paths("payment_feed", "incidents", "validation_set"),
        site,
        first_day,
        weeks,
    )


def _read_loaded_rows(
    spark: SparkSession, site: Site, first_load: loading.LoadResult
) -> DataFrame:
    return loading.transaction_store(spark, site.store).read(
        after=first_load.window.mark
    )
