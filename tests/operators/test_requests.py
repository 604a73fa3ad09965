"""Tests for request validation and scoring. All request bodies are synthetic; many are intentionally malformed."""

import json
import math
import random
import re
from decimal import Decimal

from tests.compare import collect_sorted_rows
from tests.tables import frame, march_datetime
from txrisk.models import LogisticModel
from txrisk.operators.features import EntityFeatures
from txrisk.operators.requests import answer_requests, validate_requests
from txrisk.schemas import CUSTOMER_FEATURES, REQUEST_LOG, TERMINAL_FEATURES

FIELDS = ("TX_AMOUNT", "TX_TIME_SECONDS", "TERMINAL_ID", "CUSTOMER_ID")
DEFAULT_VALUES = (55.0, 10.0, 10, 1)
NUMBER_PATTERN = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def body(
    amount="55", seconds="10", terminal="10", customer="1", before="", after=""
) -> str:
    values = (amount, seconds, terminal, customer)
    members = (
        f'"{field}": {value}' for field, value in zip(FIELDS, values, strict=True)
    )
    return "{" + before + ", ".join(members) + after + "}"


def make_request_log(spark, bodies: list[str | None]):
    return frame(
        spark,
        [
            (request_id, march_datetime(1), 7, text)
            for request_id, text in enumerate(bodies)
        ],
        REQUEST_LOG,
    )


def parse_with_spark(spark, bodies: list[str | None], **options) -> list[tuple | None]:
    """Return the four parsed field values for each request body, or ``None`` if it fails validation."""
    results = []
    for row in sorted(
        validate_requests(make_request_log(spark, bodies), **options).collect()
    ):
        values = tuple(row[field.lower()] for field in FIELDS)
        assert (row.status, bool(row.reason), values.count(None)) in (
            ("ok", False, 0),
            ("invalid", True, 4),
        )
        results.append(values if row.status == "ok" else None)
    return results


def parse_with_python(text: str) -> tuple | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        document = json.loads(
            text, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        return None
    numbers = (
        [document.get(field) for field in FIELDS]
        if isinstance(document, dict)
        else [None]
    )
    if not all(
        isinstance(number, str) and NUMBER_PATTERN.fullmatch(number)
        for number in numbers
    ):
        return None
    if not all(math.isfinite(float(number)) for number in numbers):
        return None
    ids = [int(Decimal(number)) if float(number) else 0 for number in numbers[2:]]
    return (
        (*map(float, numbers[:2]), *ids)
        if all(-(2**63) <= value < 2**63 for value in ids)
        else None
    )


def test_accepts_valid_bodies(spark):
    cases = {
        body(): DEFAULT_VALUES,
        body('"55"', '"1e1"', '"10.0"', '"1"'): DEFAULT_VALUES,
        body().replace(" ", "\r\n\t ").join(" \n"): DEFAULT_VALUES,
        body(before='"TX_AMOUNT": "abc", '): DEFAULT_VALUES,
        body(amount="1", after=', "TX_AMOUNT": 55'): DEFAULT_VALUES,
        body(
            after=', "previous": {"TX_AMOUNT": 1, "list": [[], {}, null, true]}'
        ): DEFAULT_VALUES,
        body(
            after=r', "memo": "\"TX_AMOUNT\": 1, \\", "_seal": 3, "broken": "ñ😀"'
        ): DEFAULT_VALUES,
        body(after=', "memo": "' + r"long \" " * 50_000 + '"'): DEFAULT_VALUES,
        body(before='"CUSTOMER_ID": 2, ' * 20_000): DEFAULT_VALUES,
        body(amount=r'"\u00355"').replace(
            "TX_AMOUNT", r"TX\u005fAMOUNT"
        ): DEFAULT_VALUES,
        body("-4", "0.25", "0.73", "-1.99"): (-4.0, 0.25, 0, -1),
        body(terminal="9007199254740993", customer="9.007199254740993e15"): (
            55.0,
            10.0,
            2**53 + 1,
            2**53 + 1,
        ),
        body(terminal="9223372036854775807.9", customer="-9223372036854775808.9"): (
            55.0,
            10.0,
            2**63 - 1,
            -(2**63),
        ),
        body(amount="1e-999", terminal="0e999", customer="5e-99999999999"): (
            0.0,
            10.0,
            0,
            0,
        ),
    }
    assert parse_with_spark(spark, list(cases)) == list(cases.values())


def test_rejects_invalid_bodies(spark):
    non_numeric_values = (
        "xxx",
        "null",
        "true",
        "[55]",
        '{"units": 5}',
        "NaN",
        '"NaN"',
        '"Infinity"',
        '""',
        '" 55"',
        '"55\\n"',
    )
    invalid_numbers = (
        "055",
        "+55",
        "55.",
        ".5",
        "5 5",
        "0x10",
        '"55d"',
        "1e999",
        "1+1",
        "'55'",
        '"55',
        '55"',
        "٥٥",
    )
    bodies = [body(amount) for amount in (*non_numeric_values, *invalid_numbers)]
    bodies += [
        None,
        "",
        " ",
        "null",
        "{}",
        "55,10,10,1",
        body().lower(),
        body().replace('"', "'"),
        body()[:-1],
    ]
    bodies += [
        f"[{body()}]",
        body() + body(),
        f"{body()},{body()}",
        f"{body()} x",
        body() + "]}",
        json.dumps(body()),
    ]
    bodies += [
        body(after=suffix)
        for suffix in (
            ",",
            ', "TX_AMOUNT": null',
            ', "memo": "a\tb"',
            ", 1: 2",
            " /* */",
        )
    ]
    bodies += [
        body(customer=out_of_range_id)
        for out_of_range_id in (str(2**63), str(-(2**63) - 1), "1e19", "1e99999999999")
    ]
    bodies += [
        body(after=', "memo": "' + '\\"' * 200_000),
        body(after=', "list": ' + "[" * 100_000),
    ]
    assert [
        text
        for text, values in zip(bodies, parse_with_spark(spark, bodies), strict=True)
        if values
    ] == []


def test_parsing_matches_python_on_fuzzed_bodies(spark):
    rng = random.Random(11)
    nested_body = body(before='"a": [1, {"b": "c\\"d"}], ', after=', "e": null')
    valid_bodies = [body(), body('"5.5"', "1E+2", '"12"', "3.75"), nested_body]
    fragments = [
        *'{}[]":,\\ \n-+.eE0019',
        '"TX_AMOUNT":',
        '"x":1,',
        ',"CUSTOMER_ID":4',
        "true",
        '\\"',
        "é",
        "\x00",
    ]

    def mutate(text: str) -> str:
        for _ in range(rng.randint(1, 3)):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset]
                + rng.choice(["", *fragments])
                + text[offset + rng.choice([0, 0, 1, 2]) :]
            )
        return text

    bodies = [mutate(rng.choice(valid_bodies)) for _ in range(20_000)]
    expected_results = [parse_with_python(text) for text in bodies]
    assert sum(map(bool, expected_results)) > 500
    comparisons = zip(
        bodies, parse_with_spark(spark, bodies), expected_results, strict=True
    )
    assert [
        (text, actual) for text, actual, expected in comparisons if actual != expected
    ] == []


def test_strict_ids_rejects_only_non_integer_values(spark):
    bodies = [
        body(customer=customer_id)
        for customer_id in ("1", "1.000", "0.1e1", "1.73", "15e-1")
    ]
    assert parse_with_spark(spark, bodies, strict_ids=True) == [
        DEFAULT_VALUES,
        DEFAULT_VALUES,
        DEFAULT_VALUES,
        None,
        None,
    ]


def test_request_status_reports_first_failed_check(spark):
    entity_features = EntityFeatures.of(
        frame(
            spark,
            [(0, 1.0, 1), (1, 50.0, 2), (3, 0.0, 1), (4, 50.0, None)],
            CUSTOMER_FEATURES,
        ),
        frame(spark, [(0, 1.0), (10, 100.0)], TERMINAL_FEATURES),
    )
    cases = {
        body(): ("ok", 1),
        body(amount="50"): ("ok", 0),
        body("0.41", "0.07", "0.93", "0.58"): ("ok", 0),
        body(amount="xxx", customer="99"): ("invalid", None),
        body(customer="99", terminal="99"): ("unknown_customer", None),
        body(customer="3", terminal="99"): ("unknown_terminal", None),
        body(customer="3"): ("bad_features", None),
        body(customer="4"): ("bad_features", None),
    }
    amount_ratio_model = LogisticModel(("f_customer_amount_ratio",), (1.0,), -1.0)
    responses_df = answer_requests(
        validate_requests(make_request_log(spark, list(cases))),
        entity_features,
        amount_ratio_model,
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            responses_df.select("request_id", "status", "is_fraud")
        )
    ] == list(cases.values())
