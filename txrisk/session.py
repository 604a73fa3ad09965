"""Spark session helpers: recommended settings, the shared scratch directory, checkpoints and concurrent jobs."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_FILE_BYTES_PER_TASK = 128 * 2**20
_MAX_TASKS_PER_CORE = 100
_SETTINGS_LOCK = threading.RLock()

# These settings don't affect results, so the jobs also run in an externally created session.
RECOMMENDED_SETTINGS = {
    # Streaming state has a row per customer and terminal, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Clean up checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reduce planning and codegen overhead, since chained jobs run many short stages in one session.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Jobs run unattended with access to card data, so disable the Spark UI by default.
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings, overridden by ``settings``. ``spark-submit`` sets the master."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    spark = builder.getOrCreate()
    spark.conf.set(_PARTITIONS_SETTING, shuffle_partitions(spark))
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or a default based on the core count."""
    if configured := spark.conf.get(_PARTITIONS_SETTING, None):
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get(_PARTITIONS_SETTING)))
    )


def estimate_num_partitions(rows: DataFrame) -> int:
    """Estimate a partition count for ``rows`` from its input file size, with :func:`shuffle_partitions` as the minimum."""
    spark = rows.sparkSession
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    input_bytes = sum(
        source.relation().sizeInBytes()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )
    max_partitions = _MAX_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return max(
        shuffle_partitions(spark),
        min(input_bytes // _FILE_BYTES_PER_TASK, max_partitions),
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. A lock serialises threads so the original value is always restored."""
    with _SETTINGS_LOCK:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, previous_value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors.

    This is the cluster's ``spark.checkpoint.dir``. It may be unset only in local mode, which falls back
    to a temporary directory that is deleted when the process exits.
    """
    scratch_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if scratch_dir:
        return scratch_dir
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    scratch_dir = tempfile.mkdtemp(prefix="txrisk-")
    atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    spark.conf.set(CHECKPOINT_SETTING, scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_root(spark).rstrip('/')}/txrisk/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared scratch directory.

    Later actions see the same rows in the same partitions, even after executor loss.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_root(df.sparkSession))
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all steps, then returns their results or raises the first error, both in submission order.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def run_pipelined(
    spark: SparkSession, step: Callable[[Any], Any], upstream: Iterable
) -> list[Any]:
    """Apply ``step`` to each item sequentially in a worker thread while ``upstream`` produces the next items."""
    with ThreadPoolExecutor(1) as pool:
        return list(pool.map(inheritable_thread_target(spark)(step), upstream))
