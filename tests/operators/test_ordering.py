import numpy as np

from tests.compare import collect_sorted_rows
from tests.execution import get_max_partition_fraction, with_failing_tasks
from tests.tables import frame
from txrisk.operators.ordering import add_row_numbers


def test_row_numbers_follow_sort_order_with_nulls_last(spark):
    df = frame(
        spark,
        [(None, 1), (2, None), (2, 5), (1, 9), (2, 5), (None, None)],
        "a int, b int",
    )
    result = add_row_numbers(df, ["a", "b"], "n", start=2**40)
    assert result.rows == 6
    assert [(n - 2**40, a, b) for n, a, b in collect_sorted_rows(result.frame)] == [
        (0, 1, 9),
        (1, 2, 5),
        (2, 2, 5),
        (3, 2, None),
        (4, None, 1),
        (5, None, None),
    ]


def test_skewed_sort_key_is_distributed_across_partitions(spark, many_tasks):
    skewed_df = spark.range(0, 30_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 5000, id) AS value"
    )
    numbered_df = add_row_numbers(skewed_df, ["value"], "n").frame
    assert get_max_partition_fraction(numbered_df) < 1 / 6
    numbered_pdf = numbered_df.toPandas().sort_values("n")
    assert (
        np.array_equal(numbered_pdf.n, np.arange(30_000))
        and numbered_pdf.value.is_monotonic_increasing
    )


def test_row_numbers_are_contiguous_after_task_retries(spark, tmp_path):
    descending_df = spark.range(0, 3_000, numPartitions=3).selectExpr(
        "2999 - id AS value"
    )
    flaky_df = with_failing_tasks(descending_df, tmp_path / "failed")
    assert collect_sorted_rows(add_row_numbers(flaky_df, ["value"], "n").frame) == [
        (n, n) for n in range(3_000)
    ]
    assert (tmp_path / "failed").exists()
