"""A small synthetic dataset of edge cases for the tests.

The data is skewed: a third of the payments share one terminal, a third share one customer, and a third of the feed
is duplicates of one row. Every nullable column contains at least one null.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.tables import (
    march_datetime,
    march_date,
    make_payment,
    make_transaction,
    version,
    write_parquet_file,
)
from txrisk.queries.folder import TABLES

HOT_CUSTOMER_ID = 1
HOT_TERMINAL_ID = 10
DOUBLE_UNSAFE_ID = 2**53 + 1


def write_dataset(data_dir: Path, **overrides: list) -> str:
    """Write each table as a directory of two Parquet files. ``overrides`` maps table names to replacement rows."""
    rng = random.Random(7)
    tables = {
        "card_transactions": _make_history_rows(rng),
        "payment_feed": _make_feed_rows(rng),
        "customer_profiles": _make_customer_rows(rng),
        "terminal_profiles": _make_terminal_rows(rng),
        "incidents": _make_incident_rows(),
        "request_log": _make_request_rows(rng),
        "customer_lookup": _make_customer_lookup_rows(),
        "terminal_lookup": _make_terminal_lookup_rows(),
        "feature_messages": _make_message_rows(rng),
        "validation_set": _make_validation_rows(rng),
        "model_versions": _make_model_rows(),
    } | overrides
    for name, rows in tables.items():
        for part in (0, 1):
            write_parquet_file(
                data_dir / f"{name}.parquet" / f"part-{part}.parquet",
                rows[part::2],
                TABLES[name],
            )
    return str(data_dir)


def _random_customer_id(rng: random.Random) -> int | None:
    return rng.choice([HOT_CUSTOMER_ID] * 7 + [*range(2, 15), None])


def _random_terminal_id(rng: random.Random) -> int | None:
    return rng.choice([HOT_TERMINAL_ID] * 7 + [*range(11, 24), None])


def _random_amount(rng: random.Random) -> float | None:
    return (
        rng.choice([None, 0.0, 220.0, 220.01])
        if rng.random() < 0.15
        else round(rng.expovariate(1 / 80), 2)
    )


def _make_history_rows(rng: random.Random) -> list[dict]:
    rows = []
    # Cover both sides of every cutoff date used by the queries. The second-to-last day has no rows.
    for day in (-45, -29, -28, -21, -18, -17, -14, -13, -3, -2, 0):
        for transaction_id in range(40):
            amount = _random_amount(rng)
            fraud = (
                None
                if rng.random() < 0.1
                else int(rng.random() < (amount or 0) / 400 + 0.05)
            )
            scenario = rng.randint(1, 3) if fraud else None
            rows.append(
                make_transaction(
                    transaction_id,
                    day,
                    _random_customer_id(rng),
                    _random_terminal_id(rng),
                    amount,
                    fraud,
                    scenario,
                )
            )
        rows += [
            rows[-1] | {"transaction_id": transaction_id} for transaction_id in (40, 41)
        ]
    return [
        *rows,
        make_transaction(50, -2, customer=90, amount=0.0),
        make_transaction(51, -2, terminal=90, amount=0.0),
        make_transaction(52, -2, customer=91, terminal=91, amount=None),
        make_transaction(53, -2, customer=92, terminal=None),
        make_transaction(54, 0, customer=DOUBLE_UNSAFE_ID, terminal=-5),
        make_transaction(55, 0, fraud=1) | {"tx_fraud_scenario": None},
        make_transaction(0, -20, fraud=None),
        make_transaction(0, -10, customer=None),
    ]


def _make_feed_rows(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(200):
        day = rng.choice([-1, 0, 1, 1, 2, 2, 3, 9, 10, 13, 14, 15])
        rows.append(
            make_payment(
                day,
                _random_customer_id(rng),
                _random_terminal_id(rng),
                _random_amount(rng),
                day + rng.choice([0, 0, 0, 1, 20]),
            )
        )
    edge_case_timestamps = (
        None,
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2034, 1, 1),
        march_datetime(1, 0),
        march_datetime(1, 0) - timedelta(microseconds=1),
        march_datetime(15, 0) - timedelta(seconds=1),
        march_datetime(15, 0),
        datetime(2024, 3, 10, 2, 30),
    )
    return (
        rows
        + [make_payment(3)] * 100
        + [make_payment(2) | {"tx_datetime": ts} for ts in edge_case_timestamps]
    )


def _make_customer_rows(rng: random.Random) -> list[tuple]:
    locations = [
        (0.0, 0.0),
        (-3.0, 0.0),
        (None, 1.0),
        (500.0, 500.0),
        (6.0, 6.0),
        (1e100, -1e100),
    ]
    locations += [(rng.uniform(-7, 7), rng.uniform(-7, 7)) for _ in range(6)]
    return [
        (customer_id, x, y, rng.choice([50.0, None]), 25.0, 2.0)
        for customer_id, (x, y) in enumerate(locations, start=1)
    ]


def _make_terminal_rows(rng: random.Random) -> list[tuple]:
    locations = [
        (0.0, 0.0),
        (0.0, 0.0),
        (3.0, 0.0),
        (-2.0, -2.0),
        (1.0, None),
        (5.9, 6.1),
        (1e100, -1e100),
    ]
    locations += [(rng.uniform(-7, 7), rng.uniform(-7, 7)) for _ in range(5)]
    return [
        (terminal_id, x, y) for terminal_id, (x, y) in enumerate(locations, start=10)
    ]


def _make_incident_rows() -> list[tuple]:
    overlapping = [
        (march_date(day), HOT_TERMINAL_ID, HOT_CUSTOMER_ID) for day in (2, 3, 3, 10)
    ]
    expiring = [
        (march_date(-26), 11, None),
        (march_date(-27), 12, None),
        (march_date(-12), None, 2),
        (march_date(-13), None, 3),
    ]
    invalid = [(None, 13, 4), (march_date(1), None, None), (march_date(1), 999, 999)]
    return [
        *overlapping,
        *expiring,
        *invalid,
        (march_date(3), None, 5),
        (march_date(14), 14, 6),
        (march_date(-40), 15, 7),
    ]


def _make_request_rows(rng: random.Random) -> list[tuple]:
    def make_body(amount="55", terminal="10", customer="1", extra="") -> str:
        id_fields = f'"TERMINAL_ID": {terminal}, "CUSTOMER_ID": {customer}'
        return f'{{{extra}"TX_AMOUNT": {amount}, "TX_TIME_SECONDS": 9, {id_fields}}}'

    bodies = [
        make_body(
            *map(
                json.dumps,
                (
                    _random_amount(rng),
                    _random_terminal_id(rng),
                    _random_customer_id(rng),
                ),
            )
        )
        for _ in range(150)
    ]
    bodies += [
        make_body(amount='"3e2"', customer='"1"'),
        make_body(amount="-4", terminal="10.9", customer="1e0"),
        make_body(customer=str(DOUBLE_UNSAFE_ID)),
        make_body(customer=str(DOUBLE_UNSAFE_ID - 1)),
        make_body(customer=str(2**63)),
        make_body(extra='"previous": {"TX_AMOUNT": 1}, "memo": "say \\"hi\\" ñ",\n'),
        make_body(amount="true"),
        make_body(amount="1e999"),
        make_body(amount='"NaN"'),
        make_body(amount="tbd"),
        make_body().replace('"', "'"),
        make_body().lower(),
        make_body()[:-1],
        f"[{make_body()}]",
        f"{make_body()} and more",
        "",
        None,
    ]
    rows = [(i, march_datetime(1), i // 2, body) for i, body in enumerate(bodies)]
    return [*rows, (len(rows), march_datetime(1), None, make_body())]


def _make_customer_lookup_rows() -> list[tuple]:
    regular_rows = [
        (customer_id, 40.0 + customer_id, customer_id, customer_id)
        for customer_id in (1, *range(6, 13))
    ]
    edge_case_rows = [
        (1, 999.0, 1, 50),
        (2, None, 3, 2),
        (2, 70.0, 3, 51),
        (3, 0.0, 1, 3),
        (4, 60.0, None, 4),
        (None, 5.0, 1, 0),
    ]
    return [*edge_case_rows, *regular_rows, (DOUBLE_UNSAFE_ID, 10.0, 1, 60)]


def _make_terminal_lookup_rows() -> list[tuple]:
    regular_rows = [
        (terminal_id, 30.0 + terminal_id, terminal_id)
        for terminal_id in (10, *range(14, 22))
    ]
    return [
        (10, 1.0, 50),
        (11, None, 11),
        (12, 0.0, 12),
        (None, 5.0, 0),
        (777, None, 60),
        *regular_rows,
    ]


def _random_vector(rng: random.Random) -> list[float]:
    return [rng.gauss(0, 1) for _ in range(7)]


def _make_message_rows(rng: random.Random) -> list[tuple]:
    payloads = [json.dumps(_random_vector(rng)) for _ in range(30)] + [
        "[1,2,3,4,5,6,7]"
    ] * 15
    payloads += [
        f" [ {first},0,0,0,0,0,0 ]\n"
        for first in ("1E-2", "3e38", "-3e38", "4e38", "null", '"1"', "1+1")
    ]
    payloads += [
        None,
        "",
        "[]",
        "[1,2,3",
        "[1,2,3,4,5,6]",
        "[1,2,3,4,5,6,7,8]",
        '{"values": [1,2,3,4,5,6,7]}',
    ]
    return [
        (i, march_datetime(rng.randint(2, 5), 0), payload)
        for i, payload in enumerate(payloads)
    ]


def _make_validation_rows(rng: random.Random) -> list[tuple]:
    vectors = [_random_vector(rng) for _ in range(200)] + [[0.5] * 7] * 100
    rows = [(vector, int(vector[0] + rng.gauss(0, 0.5) > 0.8)) for vector in vectors]
    invalid_vectors = [
        None,
        [],
        [1.0] * 6,
        [1.0] * 8,
        *([1.0] * 6 + [last] for last in (None, math.nan, -math.inf)),
    ]
    rows += [(vector, 1) for vector in invalid_vectors] + [
        (_random_vector(rng), None),
        ([1e30] * 7, 0),
        ([-1e30] * 7, 1),
    ]
    return [(i, vector, label) for i, (vector, label) in enumerate(rows)]


def _make_model_rows() -> list[dict]:
    return [
        version("vector_model", 1, "Archived", [], -1.0),
        version("vector_model", 2, "Production", [0.1, 1.0], 0.0),
        version(
            "vector_model", 4, "Production", [0.5, 0.4, -0.3, 0.2, 0.1, -0.2, 0.3], -0.9
        ),
        version("vector_model", 10, "None", [2.0, 0.01], -1.5),
        version("request_model", 1, "Archived", [0.0], -1.0, ["f_tx_amount"]),
        version(
            "request_model",
            2,
            "Production",
            [0.01, 1e-4, 0.002, -0.001, 0.01, 0.1, 0.05],
            -3.0,
        ),
        version(
            "request_model",
            5,
            "Staging",
            [0.3, 0.01],
            -1.8,
            ["f_customer_amount_ratio", "tx_amount"],
        ),
    ]
