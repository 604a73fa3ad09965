import pytest
from pyspark.sql.types import DateType, LongType

from tests.compare import collect_sorted_rows
from tests.execution import stop_after_first_date
from tests.tables import get_file_mtimes, frame, march_date, write_parquet_file
from txrisk.schemas import schema_of
from txrisk.sources.dated import DatePartitionedTable, IncompleteRebuildError

SCHEMA = schema_of(tx_date=DateType(), id=LongType())


@pytest.fixture
def table(spark, tmp_path) -> DatePartitionedTable:
    return DatePartitionedTable(spark, str(tmp_path / "a table, by date"), SCHEMA)


def make_batch_df(spark, *rows: tuple):
    return frame(
        spark, [(day and march_date(day), row_id) for day, row_id in rows], SCHEMA
    )


def test_write_overwrites_only_partitions_in_batch(spark, table):
    table.land(make_batch_df(spark, (1, 1), (2, 2), (2, 3)))
    first_partition_mtimes = get_file_mtimes(f"{table.path}/tx_date={march_date(1)}")
    for _ in range(2):
        table.land(make_batch_df(spark, (2, 9)))
    table.land(make_batch_df(spark))
    assert collect_sorted_rows(table.read()) == [(march_date(1), 1), (march_date(2), 9)]
    assert (
        get_file_mtimes(f"{table.path}/tx_date={march_date(1)}")
        == first_partition_mtimes
        != {}
    )
    assert table.mark() == march_date(2)
    assert [
        str(march_date(2)) in path
        for path in table.read(after=march_date(1)).inputFiles()
    ] == [True]


def test_only_large_partitions_are_split_into_multiple_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    skewed_df = session.range(0, 100_000, numPartitions=8).selectExpr(
        "DATE '2024-03-01' + int(id < 10) AS tx_date", "id"
    )
    DatePartitionedTable(session, str(tmp_path), SCHEMA).land(skewed_df)
    large_partition_file_count, small_partition_file_count = (
        len(list((tmp_path / f"tx_date={march_date(day)}").glob("*.parquet")))
        for day in (1, 2)
    )
    assert large_partition_file_count >= 4 and small_partition_file_count == 1


def test_missing_or_empty_table_has_no_high_water_mark(spark, table):
    assert table.mark() is None
    table.land(make_batch_df(spark))
    assert table.mark() is None and table.read().isEmpty()


@pytest.mark.parametrize(
    "file", ["part-0.parquet", "tx_date=2024-03-01/part-0.parquet"]
)
def test_corrupt_table_raises_instead_of_being_treated_as_empty(spark, tmp_path, file):
    (tmp_path / file).parent.mkdir(exist_ok=True)
    (tmp_path / file).write_text("This damage is made up for the test.")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        DatePartitionedTable(spark, str(tmp_path), SCHEMA).mark()


def test_null_partition_date_fails_batch_before_any_overwrite(spark, table):
    table.land(make_batch_df(spark, (1, 1)))
    with pytest.raises(Exception, match="no tx_date"):
        table.land(make_batch_df(spark, (1, 2), (None, 3)))
    assert collect_sorted_rows(table.read()) == [(march_date(1), 1)]


def test_unpartitioned_table_is_read_only(spark, tmp_path):
    unpartitioned_table = DatePartitionedTable(
        spark,
        write_parquet_file(
            tmp_path / "history.parquet",
            [(march_date(1), 1), (march_date(3), 2)],
            SCHEMA,
        ),
        SCHEMA,
    )
    assert unpartitioned_table.mark() == march_date(3) and collect_sorted_rows(
        unpartitioned_table.read(until=march_date(2))
    ) == [(march_date(1), 1)]
    with pytest.raises(ValueError, match="not partitioned"):
        unpartitioned_table.append(make_batch_df(spark, (4, 3)), march_date(3))


def test_partial_write_is_invisible_until_retry_covers_its_date_range(
    spark, table, monkeypatch
):
    table.append(make_batch_df(spark, (1, 1)), None)
    with stop_after_first_date(monkeypatch):
        table.append(make_batch_df(spark, (3, 2), (4, 3)), march_date(1))
    assert get_file_mtimes(f"{table.path}/tx_date={march_date(3)}")
    assert table.mark() == march_date(1) and collect_sorted_rows(table.read()) == [
        (march_date(1), 1)
    ]

    for high_water_mark, until in (
        (march_date(3), None),
        (march_date(1), march_date(2)),
    ):
        with pytest.raises(ValueError, match="must cover"):
            table.append(make_batch_df(spark), high_water_mark, until)

    table.append(make_batch_df(spark, (3, 2), (4, 3)), table.mark())
    assert table.mark() == march_date(4) and table.read().count() == 3


def test_interrupted_rebuild_of_middle_partitions_can_be_retried_with_same_range(
    spark, table, monkeypatch
):
    table.append(make_batch_df(spark, (1, 1), (2, 2), (3, 3), (4, 4)), None)
    rebuilt_df = make_batch_df(spark, (2, 20), (3, 30))
    with stop_after_first_date(monkeypatch):
        table.append(rebuilt_df, march_date(1), until=march_date(3))
    table.append(rebuilt_df, march_date(1), until=march_date(3))
    assert table.mark() == march_date(4) and collect_sorted_rows(
        table.read().select("id")
    ) == [(1,), (4,), (20,), (30,)]


def test_failed_rebuild_does_not_silently_hide_existing_partitions(spark, table):
    table.append(make_batch_df(spark, (1, 1), (2, 2), (3, 3)), None)
    with pytest.raises(Exception, match="no tx_date"):
        table.append(
            make_batch_df(spark, (None, 20)), march_date(1), until=march_date(2)
        )
    assert table.mark() == march_date(3)
    assert collect_sorted_rows(table.read(until=march_date(1))) + collect_sorted_rows(
        table.read(after=march_date(2))
    ) == [(march_date(1), 1), (march_date(3), 3)]
    with pytest.raises(IncompleteRebuildError):
        table.read()
    with pytest.raises(ValueError, match="must cover"):
        table.append(make_batch_df(spark, (4, 4)), table.mark())

    table.append(make_batch_df(spark, (2, 20)), march_date(1), until=march_date(2))
    assert collect_sorted_rows(table.read()) == [
        (march_date(1), 1),
        (march_date(2), 20),
        (march_date(3), 3),
    ]
