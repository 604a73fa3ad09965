"""Helpers shared by the corpus-wide operators: stage checkpointing and joins on potentially skewed keys."""

import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from txrisk.operators.skew import busy_keys, salted_join
from txrisk.session import checkpoint, setting

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_GC_THRESHOLD_SECONDS = 1.5


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and have Spark clean up its upstream shuffle files.

    Those files are never needed again, even after executor loss, so a job's disk usage is that of its largest stage
    rather than the sum of all stages. Spark frees the checkpoints, broadcasts and plans of earlier stages only on JVM
    garbage collection, which it requests every 30 minutes, so a GC is triggered after any non-trivial stage.
    """
    # Spark reads this config when a DataFrame is created.
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        cleanup_enabled_df = df.select("*")
    start_time = time.monotonic()
    checkpointed_df = checkpoint(cleanup_enabled_df)
    if time.monotonic() - start_time > _GC_THRESHOLD_SECONDS:
        df.sparkSession._jvm.System.gc()
    return checkpointed_df


def join_totals(
    rows: DataFrame,
    totals: DataFrame,
    key: list[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a materialised aggregate back to its rows. Hot keys, detected from its ``count``, are salted by ``spread_by``."""
    return salted_join(
        rows, totals, key, busy_keys(totals, key), how, xxhash64(spread_by)
    )
