"""Wall-clock time arithmetic. Every day has 86,400 seconds, regardless of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, expr, lit


def days_since(origin: date, timestamp_col: str) -> Column:
    """Return the whole days from the start of ``origin`` to ``timestamp_col``; negative for earlier timestamps."""
    return datediff(col(timestamp_col).cast("date"), lit(origin)).cast("long")


def seconds_since(origin: date, timestamp_col: str) -> Column:
    """Return the seconds from the start of ``origin`` to ``timestamp_col``, rounded down."""
    seconds_of_day = expr(
        f"hour({timestamp_col}) * 3600 + minute({timestamp_col}) * 60 + second({timestamp_col})"
    )
    return days_since(origin, timestamp_col) * 86_400 + seconds_of_day


def timestamp_from_offset(origin: date, seconds_col: str) -> Column:
    """Return the wall-clock timestamp ``seconds_col`` seconds after the start of ``origin``."""
    return expr(
        f"TIMESTAMP_NTZ '{origin} 00:00:00' + {seconds_col} * INTERVAL 1 SECOND"
    )


def time_columns(origin: date) -> dict[str, Column]:
    """Return a stored transaction's time offset and date columns, derived from ``tx_datetime``."""
    return {
        "tx_time_seconds": seconds_since(origin, "tx_datetime"),
        "tx_time_days": days_since(origin, "tx_datetime"),
        "tx_date": payment_date(),
    }


def payment_date() -> Column:
    """Return the date part of a payment's ``tx_datetime``."""
    return col("tx_datetime").cast("date")


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a timestamp. Unlike a date, it allows predicate pushdown on timestamp columns."""
    return expr(f"TIMESTAMP_NTZ '{day} 00:00:00'")
