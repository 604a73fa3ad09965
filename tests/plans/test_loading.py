import pytest

from tests.compare import collect_sorted_rows
from tests.execution import get_physical_plan, stop_after_first_date
from tests.tables import (
    get_file_mtimes,
    march_date,
    make_payment,
    make_transaction,
    write_parquet_file,
)
from txrisk import schemas
from txrisk.operators.arrivals import LoadWindow
from txrisk.plans.loading import (
    land_batch,
    load_payments,
    pending_window,
    replay_loads,
    transaction_store,
)
from txrisk.sources.tables import read_table

FEED = [
    *(make_payment(day, amount=float(amount)) for day in (1, 2) for amount in range(6)),
    make_payment(None, received=1),
    make_payment(0, received=1),
    make_payment(1, received=2),
    make_payment(9, received=2),
]


@pytest.fixture
def folders(spark, tmp_path) -> dict[str, str]:
    history_path = write_parquet_file(
        tmp_path / "history.parquet", [make_transaction(0, day=0)], schemas.TRANSACTIONS
    )
    land_batch(spark, history_path, str(tmp_path / "store"))
    return dict(
        feed=write_parquet_file(tmp_path / "feed.parquet", FEED, schemas.PAYMENT_FEED),
        incidents=write_parquet_file(
            tmp_path / "incidents.parquet",
            [(march_date(1), None, 1)],
            schemas.INCIDENTS,
        ),
        store=str(tmp_path / "store"),
        set_aside=str(tmp_path / "set_aside"),
    )


def test_load_accounts_for_every_payment_and_rerun_is_noop(spark, folders, tmp_path):
    history_mtimes = get_file_mtimes(f"{folders['store']}/tx_date={march_date(0)}")
    load = load_payments(spark, **folders, as_of=march_date(3))
    assert (load.window, load.rows, load.new_mark) == (
        LoadWindow(march_date(0), march_date(3)),
        13,
        march_date(2),
    )
    reasons_df = spark.read.parquet(folders["set_aside"]).select("reason")
    assert collect_sorted_rows(reasons_df) == [("future",), ("too_late",), ("undated",)]
    assert (
        get_file_mtimes(f"{folders['store']}/tx_date={march_date(0)}") == history_mtimes
    )

    mtimes_before = get_file_mtimes(tmp_path)
    assert load_payments(spark, **folders, as_of=march_date(3)).rows == 0
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_retry_after_partial_write_matches_uninterrupted_load(
    spark, folders, tmp_path, monkeypatch
):
    baseline_paths = folders | {"store": str(tmp_path / "undisturbed")}
    land_batch(spark, folders["store"], baseline_paths["store"])
    load_payments(spark, **baseline_paths, as_of=march_date(3))

    with stop_after_first_date(monkeypatch):
        load_payments(spark, **folders, as_of=march_date(3))
    assert pending_window(spark, folders["store"], march_date(3)).mark == march_date(0)
    load_payments(spark, **folders, as_of=march_date(3))

    actual, expected = (
        collect_sorted_rows(transaction_store(spark, paths["store"]).read())
        for paths in (folders, baseline_paths)
    )
    assert actual == expected and len(expected) == 14


def test_late_payment_is_quarantined_once_without_overwriting_its_partition(
    spark, folders
):
    assert [
        load.rows
        for load in replay_loads(
            spark, **folders, run_dates=[march_date(1), march_date(2)]
        )
    ] == [6, 6]
    stored_df = transaction_store(spark, folders["store"]).read(after=march_date(0))
    assert collect_sorted_rows(stored_df.select(*schemas.TRANSACTION_KEY)) == [
        (march_date(day), n) for day in (1, 2) for n in range(6)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(folders["set_aside"]).select("as_of", "reason")
    ) == [
        (march_date(1), "too_late"),
        (march_date(1), "undated"),
        (march_date(2), "future"),
        (march_date(2), "too_late"),
    ]


def test_reload_refuses_to_overwrite_imported_history(spark, folders, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(ValueError, match="imported history"):
        load_payments(spark, **folders, as_of=march_date(3), after=march_date(-1))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_load_window_starts_at_as_of_date_when_store_is_missing(spark, tmp_path):
    window = pending_window(spark, str(tmp_path / "missing"), march_date(14))
    assert (window.mark, window.start, window.days) == (
        march_date(13),
        march_date(14),
        1,
    )
    assert LoadWindow(mark=march_date(20), as_of=march_date(14)).days == 0


def test_pending_date_filter_is_pushed_down_to_file_scan(spark, tmp_path):
    feed_df = read_table(
        spark,
        write_parquet_file(tmp_path / "feed.parquet", FEED, schemas.PAYMENT_FEED),
        schemas.PAYMENT_FEED,
    )
    assert "GreaterThanOrEqual(tx_datetime,2024-03-01" in get_physical_plan(
        LoadWindow(march_date(0), march_date(3)).pending(feed_df)
    )
