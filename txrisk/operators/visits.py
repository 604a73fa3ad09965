"""Compute customer and terminal statistics from *visits*: partial aggregates that can be updated incrementally."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

_MEAN_AMOUNT_EXPR = "try_divide(sum(spent), sum(payments))"


def payments_to_visits(payments_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Convert each payment to a visit row, including any ``extra_cols``."""
    measure_cols = expr("tx_amount AS spent"), expr(
        "bigint(tx_amount IS NOT NULL) AS payments"
    )
    return payments_df.select("customer_id", "terminal_id", *measure_cols, *extra_cols)


def aggregate_visits(visits_df: DataFrame, *group_cols: str) -> DataFrame:
    """Sum visits by customer, terminal and ``group_cols``. Null ids are kept, since the other id may be known."""
    grouped = visits_df.groupBy("customer_id", "terminal_id", *group_cols)
    return grouped.agg(expr("sum(spent) AS spent"), expr("sum(payments) AS payments"))


def aggregate_customer_visits(
    visits_df: DataFrame, pairs_df: DataFrame, *group_cols: str
) -> DataFrame:
    """Build the customer lookup. ``pairs_df`` must hold the visits' distinct customer-terminal pairs per group."""
    combined_df = visits_df.drop("terminal_id").unionByName(
        pairs_df, allowMissingColumns=True
    )
    grouped = combined_df.filter("customer_id IS NOT NULL").groupBy(
        "customer_id", *group_cols
    )
    return grouped.agg(
        expr(f"{_MEAN_AMOUNT_EXPR} AS f_mean_customer_tx_amount"),
        expr("count(terminal_id) AS f_unq_terminals_per_customer"),
    )


def aggregate_terminal_visits(visits_df: DataFrame, *group_cols: str) -> DataFrame:
    """Build the terminal lookup: the mean transaction amount by terminal and ``group_cols``."""
    grouped = visits_df.filter("terminal_id IS NOT NULL").groupBy(
        "terminal_id", *group_cols
    )
    return grouped.agg(expr(f"{_MEAN_AMOUNT_EXPR} AS f_mean_terminal_tx_amount"))
