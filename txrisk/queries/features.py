"""Queries that build features, scalers and lookup tables from the transaction history."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from txrisk.functions.vectors import unpack_vector
from txrisk.operators import features, point_in_time
from txrisk.operators.features import TerminalCount
from txrisk.operators.lookups import Lookup, join_lookups
from txrisk.plans.features import (
    FeatureRun,
    build_features,
    feature_table,
    publish_scaler,
    quarantine_transactions,
)
from txrisk.plans.interchange import MLLIB_VECTOR, export_features
from txrisk.plans.lookups import CUSTOMERS, TERMINALS, merge_lookups
from txrisk.plans.site import Site
from txrisk.queries.folder import DataFolder
from txrisk.schemas import FEATURES, TRANSACTION_KEY, VECTOR_COL
from txrisk.session import new_scratch_path


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven unscaled features, which relate each transaction to its customer and terminal statistics."""
    history_df = DataFolder(spark, data_dir).read("card_transactions")
    return features.compute_batch_features(history_df).select(
        *TRANSACTION_KEY, *FEATURES
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven unscaled features as of each transaction's date, aggregating over earlier dates only."""
    history_df = DataFolder(spark, data_dir).read("card_transactions")
    return point_in_time.point_in_time_features(history_df).select(
        *TRANSACTION_KEY, *FEATURES
    )


def distinct_terminals_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its customer's approximate distinct terminal count."""
    history_df = DataFolder(spark, data_dir).read("card_transactions")
    estimates_df = features.customer_features(
        history_df, TerminalCount.APPROXIMATE
    ).selectExpr("customer_id", "f_unq_terminals_per_customer AS approx_terminals")
    return join_lookups(history_df, Lookup.of(estimates_df, "customer_id")).select(
        *TRANSACTION_KEY, *estimates_df.columns
    )


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer lookup table for request scoring from the transaction history."""
    return CUSTOMERS.rebuild(
        spark,
        _history_path(spark, data_dir),
        new_scratch_path(spark, "customer-lookup"),
    )


def terminal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the terminal lookup table for request scoring from the transaction history."""
    return TERMINALS.rebuild(
        spark,
        _history_path(spark, data_dir),
        new_scratch_path(spark, "terminal-lookup"),
    )


def upsert_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fresh statistics into the scoring service's stale lookups and report the merge outcome for each ID."""
    data = DataFolder(spark, data_dir)
    output_dir = new_scratch_path(spark, "merged-lookups")
    customers_df, terminals_df = merge_lookups(
        spark,
        data.path("card_transactions"),
        f"{output_dir}/customers",
        f"{output_dir}/terminals",
        *data.paths("customer_lookup", "terminal_lookup"),
    )
    return (
        customers_df.selectExpr("'customer'", *CUSTOMERS.schema.names, "outcome")
        .unionAll(
            terminals_df.selectExpr(
                "'terminal'", *TERMINALS.schema.names, "NULL", "outcome"
            )
        )
        .toDF("kind", "entity_id", "mean_amount", "distinct_terminals", "outcome")
    )


def rejected_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that can't be converted to feature vectors, with the rejection reason."""
    return quarantine_transactions(
        spark, _history_path(spark, data_dir), new_scratch_path(spark, "quarantine")
    )


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a scaler, and return each feature's mean and standard deviation."""
    return publish_scaler(
        spark, _history_path(spark, data_dir), new_scratch_path(spark, "scaler")
    ).drop("feature_name")


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the full history in a single batch."""
    job = _FeatureJob(spark, data_dir)
    job.run()
    return job.stored_rows().drop("run_no")


def legacy_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for legacy models trained with a constant terminal count."""
    job = _FeatureJob(spark, data_dir)
    job.run(terminal_count=TerminalCount.LEGACY)
    return job.stored_rows().drop("run_no")


def prepare_features_incremental(
    spark: SparkSession,
    data_dir: str,
    run_ends: Sequence[date | None] = (date(2024, 1, 31), date(2024, 2, 26), None),
) -> DataFrame:
    """Build the feature table incrementally over several runs, each processing only new dates."""
    job = _FeatureJob(spark, data_dir)
    for end_date in run_ends:
        job.run(until=end_date)
    return job.stored_rows()


def backfill_features(
    spark: SparkSession, data_dir: str, after: date = date(2024, 2, 15)
) -> DataFrame:
    """Build the full feature table, then backfill the dates later than ``after`` in a second run."""
    job = _FeatureJob(spark, data_dir)
    job.run()
    job.run(after=after)
    return job.stored_rows()


def scale_with_saved_scaler(
    spark: SparkSession, data_dir: str, fitted_until: date = date(2024, 1, 31)
) -> DataFrame:
    """Fit and save a scaler on the history up to ``fitted_until``, then use it to standardise later dates."""
    scaler_path = new_scratch_path(spark, "scaler")
    publish_scaler(spark, _history_path(spark, data_dir), scaler_path, fitted_until)
    job = _FeatureJob(spark, data_dir)
    job.run(after=fitted_until, scaler=scaler_path)
    return job.stored_rows().drop("run_no", "tx_fraud")


def export_mllib_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history's features as MLlib vectors and return the exported values as columns."""
    job = _FeatureJob(spark, data_dir)
    job.run()
    exported_df = export_features(
        spark, job.site.features, new_scratch_path(spark, "mllib-features")
    )
    arrays_df = exported_df.withColumn(VECTOR_COL, vector_to_array(col(MLLIB_VECTOR)))
    return arrays_df.select(*TRANSACTION_KEY, "tx_fraud", *unpack_vector(VECTOR_COL))


def _history_path(spark: SparkSession, data_dir: str) -> str:
    return DataFolder(spark, data_dir).path("card_transactions")


class _FeatureJob:
    """Runs the feature job on the data folder's history, writing all runs to the same new feature table."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._store = _history_path(spark, data_dir)
        self.site = Site(new_scratch_path(spark, "features"))
        self._runs: list[FeatureRun] = []

    def run(self, **options) -> None:
        self._runs.append(
            build_features(
                self._spark,
                self._store,
                self.site.features,
                self.site.rejects,
                **options,
            )
        )

    def stored_rows(self) -> DataFrame:
        """Return the feature table with its vectors unpacked and the ``run_no`` that wrote each row."""
        numbered_runs = reversed(list(enumerate(self._runs, start=1)))
        run_no = coalesce(
            *(
                when(col("batch_mark").eqNullSafe(run.mark), number)
                for number, run in numbered_runs
            )
        )
        features_df = feature_table(self._spark, self.site.features).read(
            missing_ok=True
        )
        return features_df.select(
            *TRANSACTION_KEY,
            run_no.alias("run_no"),
            "tx_fraud",
            *unpack_vector(VECTOR_COL),
        )
