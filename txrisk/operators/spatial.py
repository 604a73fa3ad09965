"""Spatial joins that find the terminals within a radius of each customer."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from txrisk.functions.constants import to_sql_double
from txrisk.operators.lookups import Lookup, join_lookups
from txrisk.session import run_concurrently, estimate_num_partitions

DEFAULT_RADIUS = 3.0

# A dense grid cell is split into tiles of about this many customers by this many terminals.
TILE_SIDE = 1_000

_DISTANCE = """sqrt((x_customer_id - x_terminal_id) * (x_customer_id - x_terminal_id)
                  + (y_customer_id - y_terminal_id) * (y_customer_id - y_terminal_id))"""
_CUSTOMER_COLUMNS = ("customer_id", "x_customer_id", "y_customer_id")
_TERMINAL_COLUMNS = ("terminal_id", "x_terminal_id", "y_terminal_id")
_CELL_KEY = ("cell_x", "cell_y")


def radius_join(
    customers: DataFrame,
    terminals: DataFrame,
    radius: float = DEFAULT_RADIUS,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return every ``customer_id`` and ``terminal_id`` pair whose ``distance`` is strictly less than ``radius``.

    Terminals are assigned to grid cells two radii wide, and each customer to the four cells overlapping their
    bounding box, so candidate pairs come from an equi-join. Dense cells are split into tiles to limit skew.
    Rows with a null coordinate are excluded.
    """
    if not 0 < radius < math.inf:
        raise ValueError(f"The radius must be positive, not {radius}.")
    radius_expr = to_sql_double(radius)

    def to_cell_index(coordinate: str) -> str:
        return f"floor(({coordinate}) / (2 * {radius_expr}))"

    def explode_nearby_cells(coordinate: str) -> str:
        return f"explode(sequence({to_cell_index(f'{coordinate} - {radius_expr}')}, {to_cell_index(f'{coordinate} + {radius_expr}')}))"

    customer_cells = (
        customers.dropna(subset=_CUSTOMER_COLUMNS)
        .selectExpr(
            *_CUSTOMER_COLUMNS, f"{explode_nearby_cells('x_customer_id')} AS cell_x"
        )
        .selectExpr("*", f"{explode_nearby_cells('y_customer_id')} AS cell_y")
    )
    terminal_cells = terminals.dropna(subset=_TERMINAL_COLUMNS).selectExpr(
        *_TERMINAL_COLUMNS,
        f"{to_cell_index('x_terminal_id')} AS cell_x",
        f"{to_cell_index('y_terminal_id')} AS cell_y",
    )
    pairs = _join_by_tile(customer_cells, terminal_cells, tile_side).selectExpr(
        "customer_id", "terminal_id", f"{_DISTANCE} AS distance"
    )
    return pairs.filter(f"distance < {radius_expr}")


def _join_by_tile(
    customer_cells: DataFrame, terminal_cells: DataFrame, tile_side: int
) -> DataFrame:
    """Join on grid cell. In dense cells, both sides are hashed into buckets and each pair of buckets forms one tile."""
    points = customer_cells.selectExpr(*_CELL_KEY, "true AS is_home").unionAll(
        terminal_cells.selectExpr(*_CELL_KEY, "false")
    )
    bucket_counts = points.groupBy(*_CELL_KEY).agg(
        expr(f"1 + count_if(is_home) DIV {tile_side} AS customer_bands"),
        expr(f"1 + count_if(NOT is_home) DIV {tile_side} AS terminal_bands"),
    )
    dense_cells = Lookup.of(
        bucket_counts.filter("customer_bands > 1 OR terminal_bands > 1"), *_CELL_KEY
    )
    tile_key = [*_CELL_KEY, "customer_band", "terminal_band"]
    num_partitions = estimate_num_partitions(points)

    def partition_by_tile(df: DataFrame, entity: str, other_entity: str) -> DataFrame:
        # Fix the partition count: AQE sizes partitions by input bytes and would coalesce tiles with large output.
        return (
            join_lookups(df, dense_cells)
            .selectExpr(
                *df.columns,
                f"pmod(xxhash64({entity}_id), coalesce({entity}_bands, 1)) AS {entity}_band",
                f"explode(sequence(0L, coalesce({other_entity}_bands, 1) - 1)) AS {other_entity}_band",
            )
            .repartition(num_partitions, *tile_key)
        )

    return partition_by_tile(customer_cells, "customer", "terminal").join(
        partition_by_tile(terminal_cells, "terminal", "customer").hint("merge"),
        tile_key,
    )


def with_nearby_terminals(
    customers: DataFrame, terminals: DataFrame, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Add each customer's ``available_terminals`` (sorted ascending, empty if none) and their count, ``nb_terminals``."""
    nearby_terminals = (
        radius_join(customers, terminals, radius)
        .groupBy("customer_id")
        .agg(expr("sort_array(collect_list(terminal_id)) AS available_terminals"))
    )
    return (
        customers.join(nearby_terminals.hint("merge"), "customer_id", "left")
        .withColumn(
            "available_terminals", expr("coalesce(available_terminals, array())")
        )
        .withColumn("nb_terminals", expr("bigint(size(available_terminals))"))
    )


def find_out_of_range(
    transactions: DataFrame,
    customers: DataFrame,
    terminals: DataFrame,
    radius: float = DEFAULT_RADIUS,
) -> DataFrame:
    """Return transactions whose terminal is not known to be within ``radius`` of the customer.

    Adds a ``reason`` and, if known, the ``distance``. Transactions missing either id can't be checked and are excluded.
    """
    customer_lookup, terminal_lookup = run_concurrently(
        transactions.sparkSession,
        lambda: Lookup.of(
            customers.selectExpr(*_CUSTOMER_COLUMNS, "true AS has_home"), "customer_id"
        ),
        lambda: Lookup.of(
            terminals.selectExpr(*_TERMINAL_COLUMNS, "true AS has_site"), "terminal_id"
        ),
    )
    reason_expr = f"""CASE WHEN has_home IS NULL THEN 'unknown_customer'
                      WHEN has_site IS NULL THEN 'unknown_terminal'
                      WHEN distance IS NULL THEN 'no_position'
                      WHEN distance >= {to_sql_double(radius)} THEN 'too_far' END AS reason"""
    return (
        join_lookups(
            transactions.filter("customer_id IS NOT NULL AND terminal_id IS NOT NULL"),
            customer_lookup,
            terminal_lookup,
        )
        .withColumn("distance", expr(_DISTANCE))
        .selectExpr(*transactions.columns, reason_expr, "distance")
        .filter("reason IS NOT NULL")
    )
