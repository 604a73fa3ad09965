"""The seven model features, which compare a payment's amount with its customer's and terminal's averages.

Customer and terminal statistics are aggregated and joined back instead of computed with window functions,
which would send all rows of a hot terminal to one task. They span the whole batch, including later
payments; see :mod:`txrisk.operators.point_in_time` for the variant that uses only past data.
"""

from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, struct

from txrisk.models import Scaler
from txrisk.operators.lookups import TRAFFIC_COL, Lookup, join_lookups
from txrisk.schemas import FEATURES
from txrisk.session import run_concurrently
from txrisk.sources.tables import materialize_to_scratch

# Means of equal amounts can differ by floating-point error. Treat a stddev this small relative to the mean as zero.
_CONSTANT_FEATURE_TOLERANCE = 1e-13


class TerminalCount(StrEnum):
    """How ``f_unq_terminals_per_customer`` is counted."""

    EXACT = "exact"
    # A HyperLogLog sketch per customer, with a standard error below 2%.
    APPROXIMATE = "approximate"
    # Early models were trained on a distinct count partitioned by terminal, which is always 1.
    LEGACY = "legacy"


_TERMINAL_COUNT_EXPRS = {
    TerminalCount.EXACT: "count(DISTINCT terminal_id)",
    TerminalCount.APPROXIMATE: "hll_sketch_estimate(hll_sketch_agg(terminal_id, 12))",
    TerminalCount.LEGACY: "1L",
}


def customer_features(
    transactions: DataFrame,
    terminal_count: TerminalCount = TerminalCount.EXACT,
    *more: Column,
) -> DataFrame:
    """Compute each customer's mean amount and distinct terminal count, ignoring nulls, plus any aggregates in ``more``."""
    by_customer = transactions.filter("customer_id IS NOT NULL").groupBy("customer_id")
    return by_customer.agg(
        expr("avg(tx_amount) AS f_mean_customer_tx_amount"),
        expr(
            f"{_TERMINAL_COUNT_EXPRS[terminal_count]} AS f_unq_terminals_per_customer"
        ),
        *more,
    )


def terminal_features(transactions: DataFrame, *more: Column) -> DataFrame:
    """Compute each terminal's mean amount, ignoring nulls, plus any aggregates in ``more``."""
    by_terminal = transactions.filter("terminal_id IS NOT NULL").groupBy("terminal_id")
    return by_terminal.agg(expr("avg(tx_amount) AS f_mean_terminal_tx_amount"), *more)


class EntityFeatures(NamedTuple):
    """Lookup tables of customer and terminal statistics used to compute payment features."""

    customers: Lookup
    terminals: Lookup

    @classmethod
    def of(
        cls, customers: DataFrame, terminals: DataFrame, *extra_keys: str
    ) -> "EntityFeatures":
        """Materialize both tables as lookups. Each must be unique on its id column plus any ``extra_keys``."""
        lookups = run_concurrently(
            customers.sparkSession,
            lambda: Lookup.of(
                customers.selectExpr("*", "true AS known_customer"),
                "customer_id",
                *extra_keys,
            ),
            lambda: Lookup.of(
                terminals.selectExpr("*", "true AS known_terminal"),
                "terminal_id",
                *extra_keys,
            ),
        )
        return cls(*lookups)

    @classmethod
    def measure(
        cls,
        transactions: DataFrame,
        terminal_count: TerminalCount = TerminalCount.EXACT,
    ) -> "EntityFeatures":
        """Aggregate the statistics from transactions, including row counts per id to detect hot keys."""
        row_count = count("*").alias(TRAFFIC_COL)
        customers = customer_features(transactions, terminal_count, row_count)
        return cls.of(customers, terminal_features(transactions, row_count))

    def are_broadcast(self) -> bool:
        """Return whether both tables will be broadcast."""
        return all(lookup.is_broadcast() for lookup in self)

    def for_many_joins(self) -> "EntityFeatures":
        """Prepare both tables for repeated joins across micro-batches."""
        return EntityFeatures(*(lookup.for_many_joins() for lookup in self))


def add_features(
    payments: DataFrame, lookups: EntityFeatures, reused: bool = False
) -> DataFrame:
    """Add the seven features and the ``known_customer`` and ``known_terminal`` flags.

    A feature is null if an input is missing; a ratio is also null if its denominator is 0. Set ``reused`` if
    the result will be read more than once, so that shuffle joins are materialized instead of recomputed.
    """
    joined = join_lookups(payments, *lookups)
    return (
        materialize_to_scratch(joined)
        if reused and not lookups.are_broadcast()
        else joined
    ).selectExpr(
        "* EXCEPT (known_customer, known_terminal)",
        "known_customer IS NOT NULL AS known_customer",
        "known_terminal IS NOT NULL AS known_terminal",
        "tx_amount AS f_tx_amount",
        "tx_time_seconds AS f_tx_time_seconds",
        "try_divide(tx_amount, f_mean_customer_tx_amount) AS f_customer_amount_ratio",
        "try_divide(tx_amount, f_mean_terminal_tx_amount) AS f_terminal_amount_ratio",
    )


def select_feature_inputs(transactions: DataFrame) -> DataFrame:
    """Drop columns that no feature or report needs, to keep them out of materialized joins."""
    return transactions.drop("tx_datetime", "tx_time_days", "original_amount", "picks")


def compute_batch_features(
    transactions: DataFrame,
    terminal_count: TerminalCount = TerminalCount.EXACT,
    reused: bool = False,
) -> DataFrame:
    """Return each transaction's ids, amount, labels and features, using statistics from the same batch."""
    return add_features(
        select_feature_inputs(transactions),
        EntityFeatures.measure(transactions, terminal_count),
        reused,
    )


def filter_usable_rows(features_df: DataFrame) -> DataFrame:
    """Keep rows where all seven features are non-null."""
    return features_df.filter(" AND ".join(f"{name} IS NOT NULL" for name in FEATURES))


def get_rejected_rows(features_df: DataFrame) -> DataFrame:
    """Return transactions with any null feature, with their ids, amount and first matching rejection ``reason``."""
    reason_expr = """CASE WHEN customer_id IS NULL THEN 'null_customer'
                     WHEN terminal_id IS NULL THEN 'null_terminal'
                     WHEN tx_amount IS NULL THEN 'null_amount'
                     WHEN f_mean_customer_tx_amount = 0 THEN 'zero_customer_mean'
                     WHEN f_mean_terminal_tx_amount = 0 THEN 'zero_terminal_mean'
                     ELSE 'missing_feature' END AS reason"""
    rejected_df = features_df.filter(
        " OR ".join(f"{name} IS NULL" for name in FEATURES)
    )
    return rejected_df.selectExpr(
        "tx_date",
        "transaction_id",
        "customer_id",
        "terminal_id",
        "tx_amount",
        reason_expr,
    )


def fit_scaler(usable_df: DataFrame) -> Scaler:
    """Compute each feature's mean and sample standard deviation in one pass. Constant features get a stddev of 0."""
    n_rows, means, stddevs = usable_df.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg({name})' for name in FEATURES)})",
        f"array({', '.join(f'stddev_samp({name})' for name in FEATURES)})",
    ).first()
    if n_rows:
        stddevs = [
            (
                stddev
                if stddev and stddev > _CONSTANT_FEATURE_TOLERANCE * abs(mean)
                else 0.0
            )
            for mean, stddev in zip(means, stddevs, strict=True)
        ]
    return Scaler(n_rows, tuple(means), tuple(stddevs))


def standardize(usable_df: DataFrame, scaler: Scaler | None = None) -> DataFrame:
    """Add the ``scaled_features`` vector, fitting a scaler on the input if none is given."""
    return usable_df.withColumn(
        "scaled_features", (scaler or fit_scaler(usable_df)).scaled_vector()
    )


def deduplicate_lookup(lookup_df: DataFrame, id_column: str) -> DataFrame:
    """Keep the row with the lowest ``row_no`` for each non-null id, even if its values are null."""
    value_cols = [
        name for name in lookup_df.columns if name not in (id_column, "row_no")
    ]
    first_value_exprs = (
        expr(f"min_by({name}, coalesce(row_no, 0)) AS {name}") for name in value_cols
    )
    return (
        lookup_df.filter(f"{id_column} IS NOT NULL")
        .groupBy(id_column)
        .agg(*first_value_exprs)
    )


def upsert_lookup(
    existing_df: DataFrame, updates_df: DataFrame, id_column: str
) -> DataFrame:
    """Upsert whole rows by id, setting ``outcome`` to 'updated', 'inserted' or 'kept'. Ids must be unique in each input."""
    value_cols = [name for name in updates_df.columns if name != id_column]
    joined = existing_df.select(id_column, struct(*value_cols).alias("old")).join(
        updates_df.select(id_column, struct(*value_cols).alias("fresh")),
        id_column,
        "full",
    )
    return joined.selectExpr(
        id_column,
        *(f"coalesce(fresh, old).{name} AS {name}" for name in value_cols),
        "CASE WHEN old IS NULL THEN 'inserted' WHEN fresh IS NULL THEN 'kept' ELSE 'updated' END AS outcome",
    )
