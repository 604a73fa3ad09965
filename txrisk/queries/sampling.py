"""Queries for sampling and splitting the stored history."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txrisk.operators import sampling
from txrisk.plans.experiments import hold_out_last_days
from txrisk.queries.folder import DataFolder
from txrisk.schemas import TRANSACTION_KEY
from txrisk.session import new_scratch_path


def sample_rows(spark: SparkSession, data_dir: str, size: int = 1_000) -> DataFrame:
    """Return a random sample of about ``size`` transactions."""
    return sampling.sample_approx(_read_history(spark, data_dir), size, TRANSACTION_KEY)


def sample_exact_fraction(
    spark: SparkSession, data_dir: str, share: Fraction = Fraction(1, 3)
) -> DataFrame:
    """Return all transaction keys, randomly flagging an exact fraction per day (one third by default)."""
    keys = _read_history(spark, data_dir).select(*TRANSACTION_KEY)
    return sampling.flag_exact_fraction(keys, "tx_date", ["transaction_id"], share)


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a stratified sample of the labelled transactions, using per-class sampling fractions."""
    labels = _read_history(spark, data_dir).select(*TRANSACTION_KEY, "tx_fraud")
    return sampling.flag_stratified_sample(
        labels, "tx_fraud", sampling.TRAIN_FRACTIONS, TRANSACTION_KEY
    )


def stratified_split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled transactions 70/30, with exact class proportions."""
    labels = _read_history(spark, data_dir).select(*TRANSACTION_KEY, "tx_fraud")
    return sampling.split_stratified_exact(labels, TRANSACTION_KEY)


def holdout_last_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each transaction to a split, holding out the last three days for validation."""
    history_path = DataFolder(spark, data_dir).path("card_transactions")
    split_df = hold_out_last_days(
        spark, history_path, new_scratch_path(spark, "holdout")
    )
    return split_df.select(*TRANSACTION_KEY, "tx_fraud", "split")


def split_complement(
    spark: SparkSession, data_dir: str, trained_before: date = date(2024, 2, 12)
) -> DataFrame:
    """Build a test set without row keys from the distinct payments that have no match before ``trained_before``."""
    columns = ("customer_id", "terminal_id", "tx_amount", "tx_fraud")
    return sampling.distinct_except_training(
        _read_history(spark, data_dir), columns, col("tx_date") < trained_before
    )


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).read("card_transactions")
