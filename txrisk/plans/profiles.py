"""Batch jobs that process customer and terminal profiles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from txrisk import schemas
from txrisk.functions.draws import DEFAULT_SEED
from txrisk.operators.incidents import to_incident_reports, sample_incidents
from txrisk.operators.spatial import DEFAULT_RADIUS, with_nearby_terminals
from txrisk.session import run_concurrently
from txrisk.sources.tables import read_table, replace_table


def refresh_profiles(
    spark: SparkSession,
    customers: str,
    terminals: str,
    output: str,
    radius: float = DEFAULT_RADIUS,
) -> DataFrame:
    """Publish the customer table, enriched with the terminals within ``radius``, and the terminal table.

    Overwrites ``customers`` and ``terminals`` in the output directory. Returns the customer table.
    """
    customers_df = read_table(spark, customers, schemas.CUSTOMER_PROFILES)
    terminals_df = read_table(spark, terminals, schemas.TERMINAL_PROFILES)
    enriched_customers_df, _ = run_concurrently(
        spark,
        lambda: replace_table(
            with_nearby_terminals(customers_df, terminals_df, radius),
            f"{output}/customers",
        ),
        lambda: replace_table(terminals_df, f"{output}/terminals"),
    )
    return enriched_customers_df


def draw_incident_table(
    spark: SparkSession,
    customers: str,
    terminals: str,
    output: str,
    first_day: date,
    last_day: date,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write synthetic incidents for randomly sampled profiles, which the load can use in place of real reports."""
    customers_df = read_table(spark, customers, schemas.CUSTOMER_PROFILES)
    terminals_df = read_table(spark, terminals, schemas.TERMINAL_PROFILES)
    return replace_table(
        to_incident_reports(
            sample_incidents(customers_df, terminals_df, first_day, last_day, seed)
        ),
        output,
    )
