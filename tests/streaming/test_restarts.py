"""Restart tests: a stream that is stopped and restarted with new input must match a single run over all the input."""

import json
from pathlib import Path

import pytest

from tests.compare import collect_sorted_rows
from tests.tables import (
    get_file_mtimes,
    frame,
    march_datetime,
    march_date,
    make_payment,
    make_transaction,
    write_parquet_file,
)
from txrisk import schemas
from txrisk.operators.messages import decode_responses
from txrisk.plans.lookups import CUSTOMERS, TERMINALS, rebuild_lookups
from txrisk.plans.site import Site
from txrisk.queries.folder import DataFolder
from txrisk.sources.registry import ModelNotFound
from txrisk.streaming.payments import (
    label_payment_stream,
    track_customer_features,
    track_terminal_features,
)
from txrisk.streaming.requests import (
    count_request_stream,
    counter_table,
    score_request_stream,
)
from txrisk.streaming.running import await_all, read_appended_table
from txrisk.streaming.service import serve_with_live_lookups
from txrisk.streaming.vectors import score_vector_stream


def make_request(request_id: int, amount: float, customer: int = 1) -> tuple:
    """Build a request log row."""
    body = json.dumps(
        {
            "TX_AMOUNT": amount,
            "TX_TIME_SECONDS": 0,
            "TERMINAL_ID": 10,
            "CUSTOMER_ID": customer,
        }
    )
    return request_id, march_datetime(1), request_id, body


REQUEST_BATCHES = (
    [make_request(0, 900.0), (1, march_datetime(1), 1, "{")],
    [make_request(2, 5.0), make_request(3, 5.0, customer=99)],
)


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_batch_id = max(
        int(commit.name) for commit in (checkpoint / "commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


@pytest.fixture
def service(spark, awkward_dir, tmp_path) -> list[str]:
    """Return the paths of the request log, customer lookup, terminal lookup and model registry."""
    table_paths = DataFolder(spark, awkward_dir).paths(
        "customer_lookup", "terminal_lookup", "model_versions"
    )
    return [str(tmp_path / "log"), *table_paths]


def test_scorer_resumes_with_new_model_and_responds_exactly_once(
    spark, awkward_dir, tmp_path
):
    deployment = Site(str(tmp_path))
    registry = DataFolder(spark, awkward_dir).path("model_versions")

    def run_scorer(version: str) -> None:
        args = (
            deployment.questions,
            deployment.answers,
            registry,
            deployment.scorer_checkpoint,
        )
        await_all(score_vector_stream(spark, *args, version=version, drain=True))

    deployment.questions.publish(
        frame(spark, [("a", "[0,0,0,0,0,0,0]", {}), ("b", "1+1", {})], schemas.MESSAGES)
    )
    with pytest.raises(ModelNotFound):
        run_scorer("99")
    run_scorer("Production")
    delete_last_commit(Path(deployment.scorer_checkpoint))
    deployment.questions.publish(
        frame(spark, [("c", "[0,0,0,0,0,0,0]", {})], schemas.MESSAGES)
    )
    run_scorer("latest")
    mtimes_before = get_file_mtimes(deployment.answers.path)
    run_scorer("latest")

    assert get_file_mtimes(deployment.answers.path) == mtimes_before
    responses_df = deployment.answers.read(spark)
    assert collect_sorted_rows(
        decode_responses(responses_df).select(
            "key", "status", "model_version", "margin"
        )
    ) == [
        ("a", "ok", 4, -0.9),
        ("b", "invalid", 4, None),
        ("c", "ok", 10, -1.5),
    ]
    assert (
        json.loads(responses_df.filter("key = 'b'").first().value)["payload"] == "1+1"
    )


def test_requests_are_scored_exactly_once(spark, service, tmp_path):
    for batch_id, batch in enumerate(REQUEST_BATCHES):
        write_parquet_file(
            tmp_path / "log" / f"{batch_id}.parquet", batch, schemas.REQUEST_LOG
        )
        await_all(
            score_request_stream(
                spark,
                *service,
                f"{tmp_path}/answers",
                f"{tmp_path}/checkpoint",
                drain=True,
            )
        )
        delete_last_commit(tmp_path / "checkpoint")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/answers").drop("transaction_id", "micro_batch")
    ) == [
        (0, "ok", 1),
        (1, "invalid", None),
        (2, "ok", 0),
        (3, "unknown_customer", None),
    ]


def test_counters_do_not_double_count_replayed_batch(spark, service, tmp_path):
    totals = []
    for batch_id, batch in enumerate(REQUEST_BATCHES):
        write_parquet_file(
            tmp_path / "log" / f"{batch_id}.parquet", batch, schemas.REQUEST_LOG
        )
        await_all(
            count_request_stream(
                spark,
                *service,
                f"{tmp_path}/counters",
                f"{tmp_path}/checkpoint",
                drain=True,
            )
        )
        delete_last_commit(tmp_path / "checkpoint")
        totals.append(
            collect_sorted_rows(counter_table(spark, f"{tmp_path}/counters").read())
        )
    assert totals[0] == [
        ("attempt_count", "all", 1),
        ("customer_count", "1", 1),
        ("fraud_count", "all", 1),
        ("terminal_count", "10", 1),
    ]
    assert totals[1] == [
        ("attempt_count", "all", 3),
        ("customer_count", "1", 2),
        ("customer_count", "99", 1),
        ("error_count", "all", 1),
        ("fraud_count", "all", 1),
        ("terminal_count", "10", 3),
    ]
    with pytest.raises(ValueError, match="count again"):
        count_request_stream(
            spark, *service, f"{tmp_path}/counters", f"{tmp_path}/another checkpoint"
        )


def test_customer_features_deduplicate_terminals_across_batches_and_write_only_changes(
    spark, tmp_path
):
    batches = (
        [
            make_payment(1, amount=10.0),
            make_payment(1, customer=2),
            make_payment(1, customer=None),
            make_payment(1, 3, None, None),
        ],
        [
            make_payment(2, amount=20.0),
            make_payment(None, terminal=11, amount=60.0, received=2),
        ],
    )
    for batch_id, batch in enumerate(batches):
        write_parquet_file(
            tmp_path / "feed" / f"{batch_id}.parquet", batch, schemas.PAYMENT_FEED
        )
        paths = (str(tmp_path / name) for name in ("feed", "lookup", "checkpoint"))
        await_all(track_customer_features(spark, *paths, drain=True))
        delete_last_commit(tmp_path / "checkpoint")
    assert collect_sorted_rows(CUSTOMERS.read(spark, f"{tmp_path}/lookup")) == [
        (1, 30.0, 2),
        (2, 50.0, 1),
        (3, None, 0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(max((tmp_path / "lookup").glob("version-*"))))
    ) == [(1, 30.0, 2)]


def test_late_payment_is_appended_to_its_transaction_date(spark, tmp_path):
    incidents_path = write_parquet_file(
        tmp_path / "incidents.parquet", [(march_date(2), 10, None)], schemas.INCIDENTS
    )
    output_paths = [
        str(tmp_path / name) for name in ("labelled", "undated", "checkpoint")
    ]
    batches = (
        [make_payment(1), make_payment(None, received=1)],
        [make_payment(2), make_payment(1, amount=300.0, received=9)],
    )
    for batch_id, batch in enumerate(batches):
        write_parquet_file(
            tmp_path / "feed" / f"{batch_id}.parquet", batch, schemas.PAYMENT_FEED
        )
        await_all(
            *label_payment_stream(
                spark, f"{tmp_path}/feed", incidents_path, *output_paths, drain=True
            )
        )
        for stream in ("dated", "undated"):
            delete_last_commit(tmp_path / "checkpoint" / stream)
    labelled_df = spark.read.parquet(f"{tmp_path}/labelled")
    assert collect_sorted_rows(labelled_df.select("tx_date", "tx_fraud_scenario")) == [
        (march_date(1), 0),
        (march_date(1), 1),
        (march_date(2), 2),
    ]
    assert spark.read.parquet(f"{tmp_path}/undated").count() == 1


@pytest.fixture
def history(tmp_path) -> str:
    rows = [
        make_transaction(0, -1, terminal=10, amount=10.0),
        make_transaction(1, -1, terminal=11, amount=30.0),
    ]
    return write_parquet_file(
        tmp_path / "history.parquet",
        [*rows, make_transaction(2, -1, 2, 11, None)],
        schemas.TRANSACTIONS,
    )


def test_lookup_streams_bootstrap_state_from_history(spark, history, tmp_path):
    feed_path, customers_path, terminals_path = (
        str(tmp_path / name) for name in ("feed", "customers", "terminals")
    )
    rebuild_lookups(spark, history, customers_path, terminals_path)
    with pytest.raises(ValueError, match="is filled"):
        track_customer_features(spark, feed_path, customers_path, f"{tmp_path}/c")

    for batch_id, batch in enumerate(
        [[make_payment(1, amount=20.0)], [make_payment(2, terminal=12, amount=100.0)]]
    ):
        write_parquet_file(
            tmp_path / "feed" / f"{batch_id}.parquet", batch, schemas.PAYMENT_FEED
        )
        await_all(
            track_customer_features(
                spark,
                feed_path,
                customers_path,
                f"{tmp_path}/c",
                drain=True,
                history=history,
            ),
            track_terminal_features(
                spark,
                feed_path,
                terminals_path,
                f"{tmp_path}/t",
                drain=True,
                history=history,
            ),
        )
        delete_last_commit(tmp_path / "c")
        write_parquet_file(
            Path(history), [make_transaction(0, 1)], schemas.TRANSACTIONS
        )
    assert collect_sorted_rows(CUSTOMERS.read(spark, customers_path)) == [
        (1, 40.0, 3),
        (2, None, 1),
    ]
    assert collect_sorted_rows(TERMINALS.read(spark, terminals_path)) == [
        (10, 15.0),
        (11, 30.0),
        (12, 100.0),
    ]


def test_service_uses_start_of_day_lookups_across_restart(
    spark, service, history, tmp_path
):
    def make_request_on_day(request_id: int, day: int, customer: int) -> tuple:
        return (
            request_id,
            march_datetime(day, 23),
            *make_request(request_id, 5.0, customer)[2:],
        )

    payment_batches = [
        make_payment(1, amount=20.0),
        make_payment(1, customer=3, amount=30.0),
    ], [make_payment(2, terminal=12, amount=100.0)]
    request_batches = [
        make_request_on_day(0, 1, 1),
        make_request_on_day(1, 1, 3),
        make_request_on_day(2, 2, 3),
    ], [
        make_request_on_day(3, 2, 1),
        make_request_on_day(4, 3, 1),
        (5, march_datetime(3), 5, "{"),
    ]
    for batch_id, (payments, requests) in enumerate(
        zip(payment_batches, request_batches, strict=True)
    ):
        write_parquet_file(
            tmp_path / "feed" / f"{batch_id}.parquet", payments, schemas.PAYMENT_FEED
        )
        write_parquet_file(
            tmp_path / "log" / f"{batch_id}.parquet", requests, schemas.REQUEST_LOG
        )
        paths = (
            f"{tmp_path}/feed",
            f"{tmp_path}/log",
            service[-1],
            f"{tmp_path}/out",
            f"{tmp_path}/state",
        )
        await_all(*serve_with_live_lookups(spark, history, *paths, drain=True))
        for stream in ("customers", "terminals", "arrivals", "requests"):
            delete_last_commit(tmp_path / "state" / stream)
    responses_df = read_appended_table(
        spark, f"{tmp_path}/out/answers", schemas.EXPLAINED_RESPONSES
    )
    assert collect_sorted_rows(responses_df.drop("transaction_id", "is_fraud")) == [
        (0, "ok", 20.0, 10.0, 2),
        (1, "unknown_customer", None, None, None),
        (2, "ok", 30.0, 20.0, 1),
        (3, "ok", 20.0, 20.0, 2),
        (4, "ok", 40.0, 20.0, 3),
        (5, "invalid", None, None, None),
    ]
    assert collect_sorted_rows(CUSTOMERS.read(spark, f"{tmp_path}/out/customers")) == [
        (1, 40.0, 3),
        (2, None, 1),
        (3, 30.0, 1),
    ]
