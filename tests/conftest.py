"""Shared fixtures for the Spark session and the query test datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import awkward_data
from txrisk.operators.lookups import BROADCAST_ROWS_SETTING
from txrisk.session import RECOMMENDED_SETTINGS

# Tests run many short stages, for which the optimising JIT compiler costs more than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Return a local session that retries failed tasks once, in a time zone with a DST change within the test data."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    return SparkSession.getActiveSession() or (
        SparkSession.builder.master("local[*,2]")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "OFF")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(scratch_dir / "shared"))
        .getOrCreate()
    )


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Treat every lookup table as too large to broadcast, as it would be at production scale."""
    yield from _override_spark_conf(
        spark,
        {BROADCAST_ROWS_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    )


@pytest.fixture
def many_tasks(spark) -> Iterator[None]:
    """Use 16 shuffle partitions without AQE coalescing, so that skew is measurable on small inputs."""
    overrides = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    yield from _override_spark_conf(spark, overrides)


def _override_spark_conf(
    spark: SparkSession, overrides: dict[str, str]
) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample dataset path. ``TEST_DATA_SCALE`` selects the subdirectory of ``TEST_DATA_DIR``."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_DATA_SCALE", "sf0.01")
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small dataset with nulls, duplicates, ties and boundary values, and return its path."""
    return awkward_data.write_dataset(tmp_path_factory.mktemp("awkward"))
