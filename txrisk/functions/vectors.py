"""Feature vectors, stored as plain arrays so that any Parquet reader can use them."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    expr,
    lit,
    size,
)

from txrisk.schemas import FEATURES, SCALED_FEATURES


def is_complete_vector(vector_col: str | Column) -> Column:
    """Check whether the array has exactly one finite value per feature. Never returns null."""
    # array_contains is false only for an array without nulls.
    has_no_nan_or_null = ~array_contains(vector_col, math.nan)
    is_finite = (array_min(vector_col) > -math.inf) & (array_max(vector_col) < math.inf)
    return coalesce(
        (size(vector_col) == len(FEATURES)) & has_no_nan_or_null & is_finite, lit(False)
    )


def get_vector_elements(vector_col: str) -> list[Column]:
    """Return the vector's elements as columns in feature order. Missing elements are null."""
    return [expr(f"get({vector_col}, {position})") for position in range(len(FEATURES))]


def unpack_vector(vector_col: str) -> list[Column]:
    """Return one ``z_`` column per element of a standardised vector."""
    return [
        value.alias(name)
        for value, name in zip(
            get_vector_elements(vector_col), SCALED_FEATURES, strict=True
        )
    ]
