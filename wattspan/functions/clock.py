"""Wall-clock timestamp arithmetic without time zone conversion.

Meters record local time, including the hour skipped by a DST transition. Built-ins such as
``date_trunc`` and ``unix_timestamp`` convert to the session time zone, which would shift that hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, pmod

SECONDS_PER_DAY = 86_400
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_wall_seconds(timestamp: Column) -> Column:
    """Convert a date or timezone-naive timestamp to wall-clock seconds since 1970-01-01."""
    return (timestamp.cast("timestamp_ntz") - expr(_EPOCH)).cast("long")


def from_wall_seconds(seconds: Column) -> Column:
    return expr(_EPOCH) + seconds.cast("long").cast("interval second")


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient rounded down, including for negative dividends."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)
