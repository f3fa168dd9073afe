"""Calendar features derived from the date."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    dayofmonth,
    dayofyear,
    last_day,
    month,
    quarter,
    sin,
    weekday,
    year,
)

# Calendar feature names, in model input order.
CALENDAR_FEATURES = (
    "dayofweek",
    "month",
    "quarter",
    "year",
    "dayofyear",
    "is_weekend",
    "is_month_start",
    "is_month_end",
    "sin_dayofyear",
    "cos_dayofyear",
    "sin_month",
    "cos_month",
)

# Cycle length of each field that repeats yearly.
YEARLY_CYCLES = {"dayofyear": 365.25, "month": 12}

# Weekday names, indexed by ``dayofweek``.
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def calendar_columns(timestamp: Column) -> dict[str, Column]:
    """Return calendar fields (Monday is 0), 0/1 flags and sin/cos encodings of yearly cycles."""
    day = timestamp.cast("date")
    columns = {
        "dayofweek": weekday(day),
        "month": month(day),
        "quarter": quarter(day),
        "year": year(day),
        "dayofyear": dayofyear(day),
        "is_weekend": (weekday(day) >= DAY_NAMES.index("Saturday")).cast("int"),
        "is_month_start": (dayofmonth(day) == 1).cast("int"),
        "is_month_end": (day == last_day(day)).cast("int"),
    }
    for field, cycle_length in YEARLY_CYCLES.items():
        angle = math.tau * columns[field] / cycle_length
        columns |= {f"sin_{field}": sin(angle), f"cos_{field}": cos(angle)}
    return columns
