"""Tests that streams spread each micro-batch's hot keys across tasks and avoid writing many small files."""

import json

import pyarrow.parquet as pq
import pytest

from tests.tables import march_datetime, march_date, make_payment, write_parquet_file
from txrisk import schemas
from txrisk.plans.loading import load_payments
from txrisk.queries.folder import DataFolder
from txrisk.streaming.payments import label_payment_stream
from txrisk.streaming.requests import score_request_stream
from txrisk.streaming.running import await_all


def test_hot_key_appearing_after_stream_start_is_spread_across_tasks(
    spark, no_broadcasts, many_tasks, awkward_dir, tmp_path
):
    def make_request(request_id: int) -> tuple:
        # Build a synthetic request. A third of the requests share one terminal to create skew.
        ids = {
            "TERMINAL_ID": request_id if request_id % 3 else 10,
            "CUSTOMER_ID": request_id,
        }
        return (
            request_id,
            march_datetime(1),
            request_id,
            json.dumps({"TX_AMOUNT": 5, "TX_TIME_SECONDS": 0} | ids),
        )

    (tmp_path / "log").mkdir()
    table_paths = DataFolder(spark, awkward_dir).paths(
        "customer_lookup", "terminal_lookup", "model_versions"
    )
    stream = score_request_stream(
        spark,
        f"{tmp_path}/log",
        *table_paths,
        f"{tmp_path}/answers",
        f"{tmp_path}/checkpoint",
    )
    try:
        burst_path = write_parquet_file(
            tmp_path / "burst.parquet",
            map(make_request, range(30_000)),
            schemas.REQUEST_LOG,
        )
        (tmp_path / "log" / "burst.parquet").hardlink_to(burst_path)
        # Wait twice: the first call may return after a directory listing that began before the file existed.
        for _ in range(2):
            stream.processAllAvailable()
    finally:
        stream.stop()
    rows_per_task = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "answers").rglob("*.parquet")
    ]
    assert sum(rows_per_task) == 30_000 and max(rows_per_task) < 30_000 / 6


@pytest.mark.parametrize("job", ["load", "stream"])
def test_avoids_writing_one_file_per_task_per_date(
    spark, no_broadcasts, many_tasks, tmp_path, job
):
    rows = [
        make_payment(1 + i % 14, customer=i % 97, terminal=i % 101)
        for i in range(5_000)
    ]
    feed_path = write_parquet_file(
        tmp_path / "feed.parquet", rows, schemas.PAYMENT_FEED
    )
    incidents_path = write_parquet_file(
        tmp_path / "incidents.parquet", [(march_date(2), 10, 1)], schemas.INCIDENTS
    )
    output_paths = f"{tmp_path}/table", f"{tmp_path}/aside"
    if job == "load":
        load_payments(
            spark,
            feed_path,
            incidents_path,
            *output_paths,
            as_of=march_date(14),
            after=march_date(0),
        )
    else:
        await_all(
            *label_payment_stream(
                spark,
                feed_path,
                incidents_path,
                *output_paths,
                f"{tmp_path}/checkpoint",
                drain=True,
            )
        )
    assert spark.read.parquet(output_paths[0]).count() == 5_000
    assert len(list((tmp_path / "table").rglob("*.parquet"))) <= 14 + 16
