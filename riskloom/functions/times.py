"""Wall-clock timestamp arithmetic, independent of the session time zone and daylight saving time."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``, negative if ``end`` is earlier.

    Uses subtraction because ``timestamp_diff`` would first convert both values to the session time zone.
    """
    return (end - start).cast("decimal(18,6)").cast("double") / 3600


def add_hours(timestamp: Column, hours: float) -> Column:
    """Add ``hours`` to ``timestamp``, treating each hour as exactly 3,600 seconds."""
    return timestamp + expr("INTERVAL 1 HOUR") * float(hours)
