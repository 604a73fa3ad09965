import math
import random

import pytest

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.execution import get_max_partition_fraction
from tests.tables import frame
from txrisk.operators.spatial import with_nearby_terminals, radius_join
from txrisk.schemas import TERMINAL_PROFILES

CUSTOMER_LOCATIONS_SCHEMA = (
    "customer_id long, x_customer_id double, y_customer_id double"
)


def test_nearby_terminals_exclude_boundary_and_default_to_empty_list(spark):
    customers_df = frame(
        spark,
        [(1, 0.0, 0.0), (2, 50.0, 50.0), (3, None, 0.0)],
        CUSTOMER_LOCATIONS_SCHEMA,
    )
    terminals = [
        (12, -2.0, -2.0),
        (10, 0.0, 0.0),
        (11, 3.0, 0.0),
        (13, 2.5, 2.5),
        (14, 0.0, None),
    ]
    nearby_df = with_nearby_terminals(
        customers_df, frame(spark, terminals, TERMINAL_PROFILES)
    )
    assert collect_sorted_rows(
        nearby_df.select("customer_id", "available_terminals", "nb_terminals")
    ) == [
        (1, [10, 12], 2),
        (2, [], 0),
        (3, [], 0),
    ]


@pytest.mark.parametrize("radius", [0.7, 3.0])
def test_radius_join_tiles_skewed_data_without_missing_or_duplicate_pairs(
    spark, many_tasks, radius
):
    rng = random.Random(3)

    def generate_locations() -> list[tuple]:
        dense_points = [
            (rng.uniform(0.1, 0.4), rng.uniform(0.1, 0.4)) for _ in range(100)
        ]
        grid_points = [
            (float(rng.randint(-12, 12)), float(rng.randint(-12, 12)))
            for _ in range(100)
        ]
        sparse_points = [
            (rng.uniform(-12, 12), rng.uniform(-12, 12)) for _ in range(100)
        ]
        return [
            (entity_id, x, y)
            for entity_id, (x, y) in enumerate(
                dense_points + grid_points + sparse_points
            )
        ]

    customers = generate_locations()
    terminals = generate_locations()
    all_pairs = (
        (customer[0], terminal[0], math.dist(customer[1:], terminal[1:]))
        for customer in customers
        for terminal in terminals
    )
    pairs_df = radius_join(
        frame(spark, customers, CUSTOMER_LOCATIONS_SCHEMA),
        frame(spark, terminals, TERMINAL_PROFILES),
        radius,
        tile_side=10,
    )
    assert_same_rows(
        pairs_df.collect(), (pair for pair in all_pairs if pair[2] < radius)
    )
    assert get_max_partition_fraction(pairs_df) < 1 / 6


@pytest.mark.parametrize("radius", [0, -1, math.inf, math.nan])
def test_radius_must_be_positive_and_finite(spark, radius):
    with pytest.raises(ValueError, match="radius"):
        radius_join(
            frame(spark, [], CUSTOMER_LOCATIONS_SCHEMA),
            frame(spark, [], TERMINAL_PROFILES),
            radius,
        )
