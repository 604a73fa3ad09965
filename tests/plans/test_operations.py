"""Tests that the pipelines keep the transaction store, feature table, registry and topics consistent."""

import pytest

from tests.compare import collect_sorted_rows
from tests.execution import SimulatedJobFailure, stop, stop_after_first_date
from tests.plans.test_training import make_examples, registry_of, stages
from tests.tables import (
    get_file_mtimes,
    frame,
    march_date,
    make_payment,
    version,
    write_parquet_file,
)
from txrisk import schemas
from txrisk.plans import operations
from txrisk.plans.features import feature_table
from txrisk.plans.loading import load_payments, transaction_store
from txrisk.plans.site import Site
from txrisk.sources.registry import Registry
from txrisk.sources.topics import FolderTopic

LABEL_COLUMNS = (*schemas.TRANSACTION_KEY, "tx_fraud")


@pytest.mark.parametrize(
    "way",
    ["chained", "stopped between the steps", "stopped in the load", "the load alone"],
)
def test_features_match_transactions_after_reload(spark, tmp_path, monkeypatch, way):
    on_time_payments = [
        make_payment(day, amount=100.0 * i) for day in (1, 2) for i in range(1, 5)
    ]
    feed_path = write_parquet_file(
        tmp_path / "feed.parquet", on_time_payments, schemas.PAYMENT_FEED
    )
    incidents_path = write_parquet_file(
        tmp_path / "incidents.parquet", [], schemas.INCIDENTS
    )
    deployment = Site(str(tmp_path / "site"))
    for day in (1, 2):
        operations.run_day(
            spark, feed_path, incidents_path, deployment, march_date(day)
        )
    write_parquet_file(
        tmp_path / "feed.parquet",
        [*on_time_payments, make_payment(1, amount=1.0, received=3)],
        schemas.PAYMENT_FEED,
    )

    def reload() -> None:
        operations.reload_days(
            spark,
            feed_path,
            incidents_path,
            deployment,
            after=march_date(0),
            as_of=march_date(2),
        )

    if way == "chained":
        reload()
    else:
        if way == "stopped between the steps":
            with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
                patch.setattr(operations, "build_features", stop)
                reload()
        elif way == "stopped in the load":
            with stop_after_first_date(monkeypatch):
                reload()
        else:
            load_payments(
                spark,
                feed_path,
                incidents_path,
                deployment.store,
                deployment.set_aside,
                march_date(2),
                after=march_date(0),
            )
        operations.run_day(spark, feed_path, incidents_path, deployment, march_date(3))

    stored_rows = collect_sorted_rows(
        transaction_store(spark, deployment.store).read().select(*LABEL_COLUMNS)
    )
    assert (
        len(stored_rows) == 9
        and collect_sorted_rows(
            feature_table(spark, deployment.features).read().select(*LABEL_COLUMNS)
        )
        == stored_rows
    )
    mtimes_before = get_file_mtimes(deployment.root)
    operations.run_day(spark, feed_path, incidents_path, deployment, march_date(3))
    assert get_file_mtimes(deployment.root) == mtimes_before


def test_reload_first_completes_interrupted_feature_build(spark, tmp_path, monkeypatch):
    rows = [
        make_payment(day, amount=100.0 * i) for day in (1, 2, 3) for i in range(1, 5)
    ]
    feed_path = write_parquet_file(
        tmp_path / "feed.parquet", rows, schemas.PAYMENT_FEED
    )
    incidents_path = write_parquet_file(
        tmp_path / "incidents.parquet", [], schemas.INCIDENTS
    )
    deployment = Site(str(tmp_path / "site"))
    load_payments(
        spark,
        feed_path,
        incidents_path,
        deployment.store,
        deployment.set_aside,
        march_date(3),
        after=march_date(0),
    )
    with stop_after_first_date(monkeypatch):
        operations.run_day(spark, feed_path, incidents_path, deployment, march_date(3))
    operations.reload_days(
        spark,
        feed_path,
        incidents_path,
        deployment,
        after=march_date(1),
        as_of=march_date(2),
    )
    tables = transaction_store(spark, deployment.store), feature_table(
        spark, deployment.features
    )
    assert collect_sorted_rows(
        tables[0].read().select(*LABEL_COLUMNS)
    ) == collect_sorted_rows(tables[1].read().select(*LABEL_COLUMNS))


def make_site(spark, root_dir, rows: list[dict]) -> Site:
    deployment = Site(str(root_dir))
    feature_table(spark, deployment.features).land(
        frame(spark, rows, schemas.FEATURE_TABLE)
    )
    registry_of(
        spark, root_dir, version("vector_model", 1, "Production", [0.0, 1.0], 0.0)
    )
    return deployment


NINE_DAY_EXAMPLES = [
    row | {"tx_date": march_date(1 + row["transaction_id"] % 9)}
    for row in make_examples(1)
]


def test_weekly_training_excludes_holdout_and_later_dates(spark, tmp_path):
    flipped_rows = [
        row | {"tx_fraud": row["tx_fraud"] ^ (row["tx_date"] > march_date(4))}
        for row in NINE_DAY_EXAMPLES
    ]
    deployments = [
        make_site(spark, tmp_path / name, rows)
        for name, rows in (("plain", NINE_DAY_EXAMPLES), ("flipped", flipped_rows))
    ]
    baseline_result = operations.run_week(spark, deployments[0], march_date(7))
    flipped_result = operations.run_week(
        spark, deployments[1], march_date(7), validation=deployments[0].validation
    )

    baseline_model, flipped_model = (
        Registry(spark, deployment.registry).get("vector_model").model
        for deployment in deployments
    )
    assert (
        baseline_model.coefficients
        == pytest.approx(flipped_model.coefficients, abs=1e-9)
        and baseline_result.promoted
        and flipped_result.promoted
    )
    expected_holdout = sorted(
        (row["scaled_features"], row["tx_fraud"])
        for row in NINE_DAY_EXAMPLES
        if march_date(4) < row["tx_date"] <= march_date(7)
    )
    assert (
        collect_sorted_rows(
            spark.read.parquet(deployments[0].validation).drop("sample_id")
        )
        == expected_holdout
    )


def test_repeated_or_resumed_weekly_run_publishes_and_scores_each_vector_once(
    spark, tmp_path, monkeypatch
):
    deployment = make_site(spark, tmp_path, NINE_DAY_EXAMPLES)
    original_publish = FolderTopic.publish

    def publish_partial_then_fail(topic: FolderTopic, messages) -> None:
        original_publish(topic, messages.limit(10))
        if not messages.isEmpty():
            raise SimulatedJobFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(FolderTopic, "publish", publish_partial_then_fail)
        operations.run_week(spark, deployment, march_date(7))
    for _ in range(2):
        operations.run_week(spark, deployment, march_date(7))

    expected_keys = sorted(
        (f"{row['tx_date']}:{row['transaction_id']}",)
        for row in NINE_DAY_EXAMPLES
        if row["tx_date"] <= march_date(7)
    )
    assert [
        collect_sorted_rows(topic.read(spark).select("key"))
        for topic in (deployment.questions, deployment.answers)
    ] == [expected_keys, expected_keys]
    assert stages(spark, deployment.registry) == {1: "Archived", 2: "Production"}
