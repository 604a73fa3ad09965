"""Queries for profiles, incidents and fraud scenario labels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import incidents, labeling, spatial
from txrisk.operators.incidents import (
    CUSTOMER_COMPROMISE,
    TERMINAL_COMPROMISE,
    Calendar,
)
from txrisk.plans import loading, profiles
from txrisk.queries.folder import AS_OF, FIRST_DAY, DataFolder
from txrisk.session import new_scratch_path


def radius_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer-terminal pairs within the join radius, with their distance."""
    data = DataFolder(spark, data_dir)
    return spatial.radius_join(
        data.read("customer_profiles"), data.read("terminal_profiles")
    )


def refresh_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the customer table, with the terminals within each customer's radius."""
    input_paths = DataFolder(spark, data_dir).paths(
        "customer_profiles", "terminal_profiles"
    )
    return profiles.refresh_profiles(
        spark, *input_paths, new_scratch_path(spark, "profiles")
    )


def out_of_range_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored transactions whose terminal is outside the customer's radius or whose distance is unknown."""
    data = DataFolder(spark, data_dir)
    out_of_range = spatial.find_out_of_range(
        *map(data.read, ("card_transactions", "customer_profiles", "terminal_profiles"))
    )
    return out_of_range.select(
        "tx_date", "transaction_id", "customer_id", "terminal_id", "reason", "distance"
    )


def sample_n_per_day(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = AS_OF,
) -> DataFrame:
    """Sample two terminals and three customers per day, with their compromise end dates."""
    data = DataFolder(spark, data_dir)
    return incidents.sample_incidents(
        data.read("customer_profiles"),
        data.read("terminal_profiles"),
        first_day,
        last_day,
    )


def label_compromised_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the feed payments made at a terminal during its compromise window."""
    data = DataFolder(spark, data_dir)
    matched = Calendar.of(data.read("incidents"), TERMINAL_COMPROMISE).match(
        data.read("payment_feed")
    )
    return matched.drop("terminal_incidents").withColumnRenamed(
        "terminal_hit", "compromised"
    )


def exposed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments that customers made while compromised, per incident start date."""
    data = DataFolder(spark, data_dir)
    return Calendar.of(data.read("incidents"), CUSTOMER_COMPROMISE).covered(
        data.read("payment_feed")
    )


def label_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the feed using the three fraud scenarios, including the evidence for each label."""
    input_paths = DataFolder(spark, data_dir).paths("payment_feed", "incidents")
    return loading.label_batch(
        spark, *input_paths, new_scratch_path(spark, "labelled-batch")
    ).select(
        "tx_datetime",
        "customer_id",
        "terminal_id",
        "received_at",
        "original_amount",
        "over_limit",
        "terminal_hit",
        "pick_dates",
        "tx_amount",
        "tx_fraud",
        "tx_fraud_scenario",
    )


def scenario_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per scenario, the feed payments it flagged first and those that have it as their final label."""
    input_paths = DataFolder(spark, data_dir).paths("payment_feed", "incidents")
    return labeling.count_by_scenario(loading.label_feed(spark, *input_paths))


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored and new payments within each reported incident's compromise window."""
    data = DataFolder(spark, data_dir)
    columns = ("tx_datetime", "customer_id", "terminal_id", "tx_amount")
    payments = (
        data.read("card_transactions")
        .select(*columns)
        .unionAll(data.read("payment_feed").select(*columns))
    )
    return incidents.compute_incident_impact(payments, data.read("incidents"))
