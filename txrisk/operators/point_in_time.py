"""Point-in-time features, computed from the data available on each transaction's date.

Whole-batch statistics leak the current transaction and all later ones, which the scoring service never has.
Here statistics cover prior dates only, matching a request served from the previous night's lookups.
Rows are pre-aggregated by entity and date, so a window holds one row per day even for high-volume entities.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from txrisk.operators.features import (
    EntityFeatures,
    add_features,
    select_feature_inputs,
)
from txrisk.operators.lookups import TRAFFIC_COL


def point_in_time_features(transactions: DataFrame, reused: bool = False) -> DataFrame:
    """Return each transaction's ids, amount, labels and features, using statistics from prior dates only.

    On a customer's or terminal's first date, its mean is null and the customer's terminal count is 0.
    """
    entities = EntityFeatures.of(
        _customer_stats_by_date(transactions),
        _terminal_stats_by_date(transactions),
        "tx_date",
    )
    return add_features(select_feature_inputs(transactions), entities, reused)


def _customer_stats_by_date(transactions: DataFrame) -> DataFrame:
    first_visits = (
        transactions.filter("terminal_id IS NOT NULL")
        .groupBy("customer_id", col("terminal_id").alias("new_terminal"))
        .agg(F.min("tx_date").alias("tx_date"))
    )
    amounts = transactions.select("customer_id", "tx_date", "tx_amount")
    daily_totals = _daily_totals(
        amounts.unionByName(first_visits, allowMissingColumns=True),
        "customer_id",
        count("new_terminal").alias("new_terminals"),
    )
    return daily_totals.select(
        "customer_id",
        "tx_date",
        TRAFFIC_COL,
        _mean_over_prior_dates("customer_id").alias("f_mean_customer_tx_amount"),
        coalesce(_sum_over_prior_dates("new_terminals", "customer_id"), lit(0)).alias(
            "f_unq_terminals_per_customer"
        ),
    )


def _terminal_stats_by_date(transactions: DataFrame) -> DataFrame:
    daily_totals = _daily_totals(transactions, "terminal_id")
    mean_amount = _mean_over_prior_dates("terminal_id").alias(
        "f_mean_terminal_tx_amount"
    )
    return daily_totals.select("terminal_id", "tx_date", TRAFFIC_COL, mean_amount)


def _daily_totals(df: DataFrame, id_col: str, *extra_aggs: Column) -> DataFrame:
    grouped = df.filter(col(id_col).isNotNull()).groupBy(id_col, "tx_date")
    base_aggs = (
        F.sum("tx_amount").alias("spent"),
        count("tx_amount").alias("payments"),
        count("*").alias(TRAFFIC_COL),
    )
    return grouped.agg(*base_aggs, *extra_aggs)


def _sum_over_prior_dates(value_col: str, id_col: str) -> Column:
    prior_dates_window = (
        Window.partitionBy(id_col)
        .orderBy("tx_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.sum(value_col).over(prior_dates_window)


def _mean_over_prior_dates(id_col: str) -> Column:
    return try_divide(
        _sum_over_prior_dates("spent", id_col),
        _sum_over_prior_dates("payments", id_col),
    )
