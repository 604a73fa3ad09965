"""Hot key detection and a salted shuffle join for skewed data."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from txrisk.session import shuffle_partitions

# A hot key is split into salt buckets, each a quarter of the average shuffle partition's row count.
_SALTS_PER_TASK = 4


def busy_keys(
    key_counts: DataFrame, key_cols: Sequence[str], count_col: str = "count"
) -> DataFrame:
    """Return the hot keys (``_busy``), including null, that need multiple salt buckets, with their bucket count (``_salts``).

    ``key_counts`` has one row per key and is read twice. There are fewer than four hot keys per shuffle partition
    regardless of data size, so the result is safe to broadcast.
    """
    total_buckets = _SALTS_PER_TASK * shuffle_partitions(key_counts.sparkSession)
    num_salts = ceil(
        total_buckets * try_divide(count_col, key_counts.agg(F.sum(count_col)).scalar())
    )
    return key_counts.select(
        struct(*key_cols).alias("_busy"), num_salts.alias("_salts")
    ).filter("_salts > 1")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key_cols: Sequence[str],
    hot_keys: DataFrame,
    how: str = "inner",
    spread: Column | None = None,
    strategy: str = "merge",
) -> DataFrame:
    """Join ``left`` and ``right``, salting hot keys on the left and replicating their matches on the right for each salt.

    ``hot_keys`` comes from :func:`busy_keys`; it affects partition balance but never the result. Salts are derived from
    the integer ``spread``. It defaults to the source partition id, which separates even exact duplicates and is
    stable when a lost task is recomputed. Rows with a null in the join key never match and are always salted.
    """

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        flagged = df.join(
            broadcast(hot_keys), struct(*key_cols) == col("_busy"), "left"
        )
        return flagged.withColumn("_salt", salt).drop("_busy", "_salts")

    num_salts = coalesce("_salts", lit(1))
    spread = spark_partition_id() if spread is None else spread
    has_null_key = reduce(operator.or_, map(isnull, key_cols))
    salted_left = add_salt(
        left, when(has_null_key, spread).otherwise(pmod(spread, num_salts))
    )
    replicated_right = add_salt(right, explode(sequence(lit(0), num_salts - 1)))
    return salted_left.join(
        replicated_right.hint(strategy), [*key_cols, "_salt"], how
    ).drop("_salt")
