"""Python values as literals. Unlike ``lit``, a list or map takes one call into the JVM however long it is."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, map_from_arrays


def to_sql_double(value: float) -> str:
    """SQL for exactly this double, finite or not."""
    return f"double('{float(value)!r}')"


def constant_array(values: Iterable, element_type: str) -> Column:
    """An array of numbers or dates."""
    return from_json(
        lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def constant_map(entries: Mapping, key_type: str, value_type: str) -> Column:
    """A map between numbers or dates."""
    return map_from_arrays(
        constant_array(entries, key_type), constant_array(entries.values(), value_type)
    )
