"""Calendar periods, each identified by a sequential index (slot) and a date or timestamp label."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    last_day,
    lit,
    month,
    unix_date,
    year,
)

from wattspan.functions.clock import (
    SECONDS_PER_DAY,
    from_wall_seconds,
    to_wall_seconds,
    floor_div,
)

# Period lengths by pandas-style frequency alias.
_SECONDS = {
    "s": 1,
    "S": 1,
    "min": 60,
    "T": 60,
    "h": 3600,
    "H": 3600,
    "D": SECONDS_PER_DAY,
}
_MONTHS = {"M": 1, "ME": 1, "Q": 3, "QE": 3, "Y": 12, "YE": 12, "A": 12}
_MONTHS_BY_START = {"MS": 1, "QS": 3, "YS": 12}

_EPOCH = date(1970, 1, 1)
_FIRST_MONDAY = date(1970, 1, 5)


@dataclass(frozen=True)
class SecondFrequency:
    """Periods of a fixed number of seconds, labelled by their start time."""

    length: int
    origin: int = 0

    @property
    def duration(self) -> timedelta:
        return timedelta(seconds=self.length)

    def slot(self, timestamp: Column) -> Column:
        return floor_div(to_wall_seconds(timestamp) - self.origin, self.length)

    def label(self, slot: Column) -> Column:
        return from_wall_seconds(slot * self.length + self.origin)

    def through(self, label: datetime | None) -> SecondFrequency:
        """Return this frequency with its origin aligned so that ``label`` is a period label."""
        if label is None:
            return self
        return replace(
            self, origin=(label - datetime(1970, 1, 1)) // timedelta(seconds=1)
        )


@dataclass(frozen=True)
class DayFrequency:
    """Periods of whole days, labelled by the date ``label_day`` days after their start."""

    length: int = 1
    origin: int = 0
    label_day: int = 0

    @property
    def duration(self) -> timedelta:
        return timedelta(days=self.length)

    def slot(self, timestamp: Column) -> Column:
        return floor_div(unix_date(timestamp.cast("date")) - self.origin, self.length)

    def label(self, slot: Column) -> Column:
        epoch_day = slot * self.length + (self.origin + self.label_day)
        return date_from_unix_date(epoch_day.cast("int"))

    def through(self, label: datetime | None) -> DayFrequency:
        if label is None:
            return self
        return replace(self, origin=(label.date() - _EPOCH).days - self.label_day)


@dataclass(frozen=True)
class MonthFrequency:
    """Months, quarters or years, labelled by end date, or by start date if ``label_start``."""

    length: int = 1
    label_start: bool = False

    @property
    def duration(self) -> timedelta:
        """Average duration of a period."""
        return timedelta(days=self.length * 365.25 / 12)

    def slot(self, timestamp: Column) -> Column:
        day = timestamp.cast("date")
        return floor_div((year(day) - _EPOCH.year) * 12 + month(day) - 1, self.length)

    def label(self, slot: Column) -> Column:
        start = add_months(lit(_EPOCH), (slot * self.length).cast("int"))
        return (
            start if self.label_start else last_day(add_months(start, self.length - 1))
        )

    def through(self, label: datetime | None) -> MonthFrequency:
        return self


Frequency = SecondFrequency | DayFrequency | MonthFrequency


def parse_frequency(
    freq: str | Frequency, origin_date: date | None = None
) -> Frequency:
    """Parse a frequency alias such as ``15min``, ``h``, ``D``, ``W``, ``M`` or ``Q``.

    Fixed-length periods are anchored at 00:00 on ``origin_date``. Weeks run from Monday to
    Sunday and are labelled by the Sunday.
    """
    if not isinstance(freq, str):
        return freq
    if freq == "W":
        return DayFrequency(7, (_FIRST_MONDAY - _EPOCH).days, label_day=6)
    if freq in _MONTHS:
        return MonthFrequency(_MONTHS[freq])
    if freq in _MONTHS_BY_START:
        return MonthFrequency(_MONTHS_BY_START[freq], label_start=True)
    match = re.fullmatch(rf"([1-9][0-9]*)?({'|'.join(_SECONDS)})", freq)
    if not match:
        aliases = ", ".join(["W", *_MONTHS, *_MONTHS_BY_START])
        raise ValueError(
            f"unknown frequency {freq!r}: use multiples of s, min, h or D, or {aliases}"
        )
    seconds = int(match[1] or 1) * _SECONDS[match[2]]
    origin = ((origin_date or _EPOCH) - _EPOCH).days
    days, remainder = divmod(seconds, SECONDS_PER_DAY)
    return (
        SecondFrequency(seconds, origin * SECONDS_PER_DAY)
        if remainder
        else DayFrequency(days, origin)
    )


def period_label(timestamp: Column, freq: str | Frequency) -> Column:
    """Return the label of the period containing ``timestamp``."""
    frequency = parse_frequency(freq)
    return frequency.label(frequency.slot(timestamp))
