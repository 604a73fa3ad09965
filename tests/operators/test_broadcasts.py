"""Tables that grow with the customer count are broadcast selectively, and the join strategy does not affect results."""

import pytest
from pyspark.sql import DataFrame

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.execution import get_max_partition_fraction, get_physical_plan
from txrisk.operators import lookups
from txrisk.operators.features import compute_batch_features
from txrisk.operators.labeling import DEFAULT_RULES, label_transactions

NUM_ENTITIES = 12_000


def make_payments_df(spark, per_entity: int) -> DataFrame:
    """Generate one day of synthetic payments with `per_entity` rows for each customer and each terminal."""
    return spark.range(0, per_entity * NUM_ENTITIES, numPartitions=16).selectExpr(
        "id AS transaction_id",
        "timestamp_ntz'2024-03-01 12:00:00' AS tx_datetime",
        f"id % {NUM_ENTITIES} AS customer_id",
        f"id DIV {per_entity} AS terminal_id",
        "double(1 + id % 97) AS tx_amount",
        "43200L AS tx_time_seconds",
    )


def test_aggregates_close_to_batch_size_are_not_broadcast(spark, monkeypatch):
    batch_df = make_payments_df(spark, per_entity=2)
    materialized_df = compute_batch_features(batch_df, reused=True)
    assert (
        get_physical_plan(compute_batch_features(batch_df)).count("ShuffledHashJoin")
        == 2
    )
    assert "Join" not in get_physical_plan(materialized_df)

    monkeypatch.setattr(lookups, "_TINY_ROWS", NUM_ENTITIES)
    broadcast_df = compute_batch_features(batch_df, reused=True)
    assert get_physical_plan(broadcast_df).count("BroadcastHashJoin") == 2
    assert_same_rows(
        materialized_df.select(broadcast_df.columns).collect(),
        broadcast_df.collect(),
        tolerance=0,
    )


def test_skewed_terminal_key_is_spread_across_partitions(spark, many_tasks):
    batch_df = make_payments_df(spark, per_entity=3).selectExpr(
        "* EXCEPT (terminal_id)",
        "if(transaction_id % 3 = 0, -1, terminal_id) AS terminal_id",
    )
    features_df = compute_batch_features(batch_df)
    assert (
        "ShuffledHashJoin" in get_physical_plan(features_df)
        and get_max_partition_fraction(features_df) < 1 / 5
    )


def test_aggregates_much_smaller_than_batch_are_joined_without_shuffle(spark):
    assert "hashpartitioning" not in get_physical_plan(
        compute_batch_features(make_payments_df(spark, per_entity=20))
    )


def test_large_customer_calendar_is_not_rebroadcast_on_each_pass(spark, monkeypatch):
    incident_exprs = (
        "date'2024-03-01' AS start_date",
        "id AS customer_id",
        "0L AS terminal_id",
    )
    incidents_df = spark.range(NUM_ENTITIES).selectExpr(*incident_exprs)
    batch_df = make_payments_df(spark, per_entity=1)
    calendars = DEFAULT_RULES.calendars(incidents_df)
    labelled_df = label_transactions(batch_df, calendars)
    assert "Join [customer_id" not in get_physical_plan(
        labelled_df
    ) and "hashpartitioning" not in get_physical_plan(labelled_df)
    assert labelled_df.filter("tx_fraud_scenario = 3").count() == NUM_ENTITIES // 3

    monkeypatch.setattr(lookups, "_TINY_ROWS", calendars.customers.lookup.rows)
    rebroadcast_df = label_transactions(batch_df, calendars)
    assert "Join [customer_id" in get_physical_plan(
        rebroadcast_df
    ) and collect_sorted_rows(rebroadcast_df) == collect_sorted_rows(labelled_df)
