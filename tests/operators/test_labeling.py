import random
from dataclasses import replace
from fractions import Fraction

import pytest

from tests import brute_force
from tests.compare import collect_sorted_rows
from tests.tables import frame, march_date, make_payment
from txrisk.operators.incidents import (
    CUSTOMER_COMPROMISE,
    TERMINAL_COMPROMISE,
    Calendar,
)
from txrisk.operators.labeling import (
    DEFAULT_RULES,
    FraudRules,
    label_payments,
    count_by_scenario,
)
from txrisk.schemas import INCIDENTS, PAYMENT_FEED


@pytest.mark.parametrize("days", [1, 5, 28])
def test_calendar_lookup_matches_brute_force(spark, days):
    rng = random.Random(days)
    incidents = [
        (march_date(rng.randint(-40, 40)), rng.randint(1, 6), None) for _ in range(25)
    ]
    payments = [
        make_payment(day, terminal=terminal)
        for day in range(-45, 75)
        for terminal in (*range(1, 8), None)
    ]
    feed_df = frame(spark, payments, PAYMENT_FEED)
    calendar = Calendar.of(
        frame(spark, incidents, INCIDENTS), replace(TERMINAL_COMPROMISE, days=days)
    )
    matched_rows = calendar.match(feed_df).collect()
    assert len(matched_rows) == 120 * 8
    for row in matched_rows:
        terminal_incidents = (incident[:2] for incident in incidents)
        expected = brute_force.get_covering_start_dates(
            terminal_incidents, row.terminal_id, row.tx_datetime, days
        )
        assert (row.terminal_incidents, row.terminal_hit) == (expected, bool(expected))


def test_scenario_boundaries_and_precedence(spark):
    incidents = [
        (march_date(1), 20, None),
        (march_date(2), None, 7),
        (march_date(2), None, 8),
    ]
    calendars = DEFAULT_RULES.calendars(frame(spark, incidents, INCIDENTS))
    deterministic_cases = [
        (make_payment(0, amount=220.0), 0),
        (make_payment(0, amount=220.01), 1),
        (make_payment(0, terminal=20), 0),
        (make_payment(1, terminal=20, amount=300.0), 2),
        (make_payment(28, terminal=20), 2),
        (make_payment(29, terminal=20), 0),
        (make_payment(16, customer=7), 0),
        (make_payment(None, customer=7, terminal=20, amount=None, received=3), 0),
    ]
    # No customer has three eligible payments, so one is sampled only if customers are grouped by incident date.
    eligible_payments = [
        make_payment(2, customer=7),
        make_payment(3, customer=7),
        make_payment(15, customer=8),
    ]
    labeled_df = label_payments(
        frame(
            spark,
            [row for row, _ in deterministic_cases] + eligible_payments,
            PAYMENT_FEED,
        ),
        calendars,
    )

    def get_outcome(payment: dict) -> tuple:
        return outcomes[
            payment["tx_datetime"],
            payment["customer_id"],
            payment["terminal_id"],
            payment["tx_amount"],
        ]

    outcomes = {
        (row.tx_datetime, row.customer_id, row.terminal_id, row.original_amount): (
            row.tx_fraud_scenario,
            row.tx_amount,
        )
        for row in labeled_df.collect()
    }
    assert [get_outcome(payment) for payment, _ in deterministic_cases] == [
        (scenario, payment["tx_amount"]) for payment, scenario in deterministic_cases
    ]
    assert sorted(map(get_outcome, eligible_payments)) == [
        (0, 50.0),
        (0, 50.0),
        (3, 250.0),
    ]
    assert count_by_scenario(labeled_df).first().asDict() == dict(
        first_1=2,
        first_2=1,
        first_3=1,
        final_1=1,
        final_2=2,
        final_3=1,
        picks=1,
        frauds=4,
    )


def test_overlapping_incidents_compound_with_custom_rules(spark):
    rules = FraudRules(
        amount_limit=10,
        customer=replace(CUSTOMER_COMPROMISE, days=3),
        stolen_share=Fraction(1),
        inflation=2,
    )
    calendars = rules.calendars(
        frame(spark, [(march_date(day), None, 1) for day in (1, 2, 2, 3)], INCIDENTS)
    )
    feed_df = frame(
        spark,
        [make_payment(3), make_payment(5, amount=None), make_payment(6)],
        PAYMENT_FEED,
    )
    labeled_df = label_payments(feed_df, calendars, rules).select(
        "tx_amount", "pick_dates", "tx_fraud_scenario"
    )
    assert collect_sorted_rows(labeled_df) == [
        (50.0, [], 1),
        (400.0, [march_date(1), march_date(2), march_date(3)], 3),
        (None, [march_date(3)], 3),
    ]


def test_labels_are_deterministic_across_partitioning_and_join_strategies(
    spark, request
):
    incidents_df = frame(
        spark, [(march_date(1), 10, 1), (march_date(2), None, 1)], INCIDENTS
    )
    rows = [make_payment(3)] * 30 + [
        make_payment(day, amount=float(amount))
        for day in range(4)
        for amount in range(15)
    ]
    expected = collect_sorted_rows(
        label_payments(
            frame(spark, rows, PAYMENT_FEED), DEFAULT_RULES.calendars(incidents_df)
        )
    )
    request.getfixturevalue("no_broadcasts")
    repartitioned_df = frame(spark, reversed(rows), PAYMENT_FEED).repartition(3)
    assert (
        collect_sorted_rows(
            label_payments(repartitioned_df, DEFAULT_RULES.calendars(incidents_df))
        )
        == expected
    )


def test_in_force_keeps_only_incidents_overlapping_date_range(spark):
    incidents_df = frame(
        spark, [(march_date(day), 10, None) for day in (-27, -26, 5, 6)], INCIDENTS
    )
    assert collect_sorted_rows(
        DEFAULT_RULES.in_force(incidents_df, march_date(1), march_date(5)).select(
            "start_date"
        )
    ) == [(march_date(-26),), (march_date(5),)]
