"""Helpers for inspecting Spark execution and injecting failures."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from txrisk.sources.dated import DatePartitionedTable

# Matches a window spec that starts with a sort order or window frame instead of a partition column.
_UNPARTITIONED_WINDOW = re.compile(
    r"windowspecdefinition\((?:specifiedwindowframe|\S+ (?:ASC|DESC))"
)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed at a specific point."""


def stop(*_, **__):
    """Raise ``SimulatedJobFailure``. Patch this over the step at which the job should fail."""
    raise SimulatedJobFailure


@contextmanager
def stop_after_first_date(monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Fail the enclosed job after it writes only the earliest date partition of its batch."""
    original_land = DatePartitionedTable.land

    def land_first_date_then_fail(
        table: DatePartitionedTable, batch_df: DataFrame, *_
    ) -> None:
        original_land(
            table,
            batch_df.filter(
                col("tx_date") == batch_df.agg(F.min("tx_date")).first()[0]
            ),
        )
        raise SimulatedJobFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(DatePartitionedTable, "land", land_first_date_then_fail)
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian product, nested loop join, row-wise Python UDF or unpartitioned window."""
    plan = get_physical_plan(df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan, plan
    assert not _UNPARTITIONED_WINDOW.search(plan), plan


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def simulate_shuffle_loss(spark: SparkSession) -> None:
    """Unregister all shuffle map outputs, as Spark does when an executor is lost."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def with_failing_tasks(df: DataFrame, marker_path: Path) -> DataFrame:
    """Return the same rows, but make each task's first attempt touch ``marker_path`` and fail after one batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                marker_path.touch()
                raise OSError("This failure is made up for the test.")

    return df.mapInArrow(fail_first_attempt, df.schema)
