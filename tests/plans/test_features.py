import pytest

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.execution import SimulatedJobFailure, stop, stop_after_first_date
from tests.tables import (
    get_file_mtimes,
    march_date,
    make_payment,
    make_transaction,
    write_parquet_file,
)
from txrisk import schemas
from txrisk.plans import operations
from txrisk.plans.features import (
    FeatureRun,
    build_features,
    feature_table,
    publish_scaler,
    publish_validation_set,
)
from txrisk.plans.site import Site

HISTORY = [
    make_transaction(n, day, customer=n % 2, amount=10.0 * day + n)
    for day in (1, 2, 3)
    for n in range(3)
]


@pytest.fixture
def folders(tmp_path) -> dict[str, str]:
    store_path = write_parquet_file(
        tmp_path / "store.parquet",
        [*HISTORY, make_transaction(9, 1, amount=None)],
        schemas.TRANSACTIONS,
    )
    return dict(
        store=store_path,
        features=str(tmp_path / "features"),
        rejects=str(tmp_path / "rejects"),
    )


def read_stored_features(spark, folders: dict[str, str]) -> list[tuple]:
    rows = feature_table(spark, folders["features"]).read().collect()
    return [(row.tx_date, row.transaction_id, *row.scaled_features) for row in rows]


def test_build_features_is_incremental_and_idempotent(spark, folders, tmp_path):
    assert build_features(spark, **folders, until=march_date(1)) == FeatureRun(
        None, kept=3, rejected=1
    )
    first_partition_mtimes = get_file_mtimes(
        f"{folders['features']}/tx_date={march_date(1)}"
    )
    assert build_features(spark, **folders) == FeatureRun(
        march_date(1), kept=6, rejected=0
    )
    assert (
        get_file_mtimes(f"{folders['features']}/tx_date={march_date(1)}")
        == first_partition_mtimes
    )
    assert collect_sorted_rows(
        spark.read.parquet(folders["rejects"]).select("transaction_id", "reason")
    ) == [(9, "null_amount")]

    all_mtimes = get_file_mtimes(tmp_path)
    assert build_features(spark, **folders) == FeatureRun(
        march_date(3), kept=0, rejected=0
    )
    assert get_file_mtimes(tmp_path) == all_mtimes

    rows_before_backfill = read_stored_features(spark, folders)
    assert build_features(spark, **folders, after=march_date(1)).kept == 6
    assert_same_rows(read_stored_features(spark, folders), rows_before_backfill)


def test_retry_rebuilds_entire_batch_for_consistent_scaling(
    spark, folders, tmp_path, monkeypatch
):
    baseline_folders = folders | {"features": str(tmp_path / "undisturbed")}
    build_features(spark, **baseline_folders)
    with stop_after_first_date(monkeypatch):
        build_features(spark, **folders)
    build_features(spark, **folders)
    assert_same_rows(
        read_stored_features(spark, folders),
        read_stored_features(spark, baseline_folders),
    )


def test_build_features_rejects_scaler_fitted_on_empty_input(spark, folders, tmp_path):
    publish_scaler(
        spark, folders["store"], str(tmp_path / "scaler"), until=march_date(0)
    )
    with pytest.raises(ValueError, match="no rows"):
        build_features(spark, **folders, scaler=str(tmp_path / "scaler"))
    assert not get_file_mtimes(folders["features"])


def test_validation_set_contains_last_calendar_days(spark, tmp_path):
    rows = [
        dict(
            tx_date=march_date(day),
            transaction_id=0,
            tx_fraud=1,
            scaled_features=[day] * 7,
        )
        for day in (1, 2, 3, 5)
    ]
    features_path = write_parquet_file(
        tmp_path / "features.parquet", rows, schemas.FEATURE_TABLE
    )
    assert publish_validation_set(
        spark, features_path, str(tmp_path / "validation")
    ) == march_date(2)
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "validation"))) == [
        (0, [3.0] * 7, 1),
        (1, [5.0] * 7, 1),
    ]


def test_new_deployment_writes_no_files_when_no_rows_to_load(spark, tmp_path):
    feed_path = write_parquet_file(
        tmp_path / "feed.parquet", [make_payment(2)], schemas.PAYMENT_FEED
    )
    incidents_path = write_parquet_file(
        tmp_path / "incidents.parquet", [], schemas.INCIDENTS
    )
    deployment = Site(str(tmp_path / "site"))
    load_result, feature_run = operations.run_day(
        spark, feed_path, incidents_path, deployment, march_date(1)
    )
    assert (load_result.rows, feature_run.kept) == (0, 0) and not get_file_mtimes(
        deployment.root
    )


def test_rerun_after_feature_build_failure_does_not_reload_rows(
    spark, tmp_path, monkeypatch
):
    feed_path = write_parquet_file(
        tmp_path / "feed.parquet",
        [make_payment(1), make_payment(1, amount=9.0)],
        schemas.PAYMENT_FEED,
    )
    incidents_path = write_parquet_file(
        tmp_path / "incidents.parquet", [], schemas.INCIDENTS
    )
    deployment = Site(str(tmp_path / "site"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(operations, "build_features", stop)
        operations.run_day(spark, feed_path, incidents_path, deployment, march_date(1))
    store_mtimes = get_file_mtimes(deployment.store)

    load_result, feature_run = operations.run_day(
        spark, feed_path, incidents_path, deployment, march_date(1)
    )
    assert (load_result.rows, feature_run.kept) == (0, 2) and get_file_mtimes(
        deployment.store
    ) == store_mtimes
