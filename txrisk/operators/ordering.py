"""Globally ordered row numbers without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id

from txrisk.functions.constants import constant_array
from txrisk.session import checkpoint, estimate_num_partitions

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_PARTITION_ID_STRIDE = 2**33


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its row count."""

    frame: DataFrame
    rows: int


def add_row_numbers(
    df: DataFrame, order_cols: Sequence[str], output_col: str, start: int = 0
) -> NumberedRows:
    """Add consecutive row numbers from ``start`` as ``output_col``, ascending by ``order_cols`` with nulls last.

    Rows are range-partitioned, and each partition's row indices are offset by the total size of the preceding
    partitions. The partitions are checkpointed first because the range boundaries are sampled and must not
    change between the two passes.

    Tied rows get consecutive numbers. Ties are broken by source partition id, so a large group of tied
    rows is still distributed across tasks.
    """
    sort_exprs = [asc_nulls_last(column) for column in order_cols]
    partitioned = checkpoint(
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(estimate_num_partitions(df), *sort_exprs, "_source")
        .sortWithinPartitions(*sort_exprs)
        .selectExpr(
            "* EXCEPT (_source)",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() % {_PARTITION_ID_STRIDE} AS _place",
        )
    )
    sizes = dict(partitioned.groupBy("_range").count().collect())
    if max(sizes.values(), default=0) > _PARTITION_ID_STRIDE:
        raise ValueError(
            "A task has more rows than it can number; raise spark.sql.shuffle.partitions."
        )
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=start,
    )
    row_number = constant_array(offsets, "bigint")[col("_range")] + col("_place")
    return NumberedRows(
        partitioned.select(row_number.alias(output_col), *df.columns),
        sum(sizes.values()),
    )
