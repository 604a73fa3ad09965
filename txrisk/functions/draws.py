"""Deterministic pseudorandom values based on a hash of the row key rather than the row's position in a partition.

Unlike ``rand``, they are stable under reordering, repartitioning and recomputation. Different seeds
or salts produce independent values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftright, xxhash64

DEFAULT_SEED = 42

_DOUBLE_BITS = 53


def random_sort_key(seed: int, salt: str, *key_cols: str | Column) -> Column:
    """Return a pseudorandom 64-bit integer for sorting rows in random order."""
    return xxhash64(lit(f"{salt}:{seed}"), *key_cols)


def to_unit_interval(sort_key: str | Column) -> Column:
    """Map a :func:`random_sort_key` value monotonically to [0, 1)."""
    return shiftright(sort_key, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS) + 0.5


def uniform_draw(seed: int, salt: str, *key_cols: str | Column) -> Column:
    """Return a pseudorandom value uniformly distributed in [0, 1)."""
    return to_unit_interval(random_sort_key(seed, salt, *key_cols))
