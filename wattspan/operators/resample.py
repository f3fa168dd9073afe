"""Resampling of readings to calendar periods, with gap filling.

Readings are aggregated to one row per series and period before any sort, so a window partition is
bounded by the number of periods regardless of how many readings a meter has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lag,
    lead,
    lit,
    sequence,
    try_divide,
    when,
)

from wattspan.functions.clock import floor_div
from wattspan.functions.periods import (
    DayFrequency,
    Frequency,
    SecondFrequency,
    parse_frequency,
)
from wattspan.functions.values import deterministic_sum
from wattspan.session import spread

SLOT = "slot"
METHODS = ("sum", "mean")

_MIN_ROWS_FOR_PARTIAL_AGG = 8
_RANGES_PER_SERIES = 64


@dataclass(frozen=True)
class TimeSpan:
    """The earliest and latest timestamps of a table; both are None if it is empty.

    ``n_rows`` and ``n_meters`` are estimates used only to size partitions, and are 0 if unknown.
    """

    first: datetime | None
    last: datetime | None
    n_rows: int = field(default=0, compare=False)
    n_meters: int = field(default=0, compare=False)

    @classmethod
    def of(cls, df: DataFrame, time: str = "ts") -> TimeSpan:
        timestamp = col(time).cast("timestamp_ntz")
        meter_count = (
            approx_count_distinct("meter") if "meter" in df.columns else lit(0)
        )
        *bounds, n_rows, n_meters = df.agg(
            F.min(timestamp).cast("string"),
            F.max(timestamp).cast("string"),
            count("*"),
            meter_count,
        ).first()
        return replace(cls.parse(bounds), n_rows=n_rows, n_meters=n_meters)

    @classmethod
    def parse(cls, bounds: Sequence[str | None] | None) -> TimeSpan:
        return cls(
            *(
                bound and datetime.fromisoformat(bound)
                for bound in bounds or (None, None)
            )
        )

    def as_text(self) -> list[str | None]:
        return [bound and bound.isoformat() for bound in (self.first, self.last)]

    def union(self, other: TimeSpan) -> TimeSpan:
        bounds = [
            bound for bound in (self.first, self.last, other.first, other.last) if bound
        ]
        size_estimates = self.n_rows + other.n_rows, max(self.n_meters, other.n_meters)
        return TimeSpan(
            min(bounds, default=None), max(bounds, default=None), *size_estimates
        )

    def since(self, day: date) -> TimeSpan:
        return replace(self, first=datetime.fromordinal(day.toordinal()))

    def n_periods(self, frequency: Frequency) -> int:
        """Estimate the number of periods in the span at the given ``frequency``."""
        return (
            (self.last - self.first) // frequency.duration + 1
            if self.first and self.last
            else 0
        )

    def slots(self, frequency: Frequency) -> list[Column]:
        return [
            frequency.slot(lit(bound).cast("timestamp_ntz")) for bound in self.as_text()
        ]

    @property
    def first_day(self) -> date | None:
        return self.first and self.first.date()

    @property
    def last_day(self) -> date | None:
        return self.last and self.last.date()

    @property
    def n_days(self) -> int:
        return (self.last_day - self.first_day).days + 1 if self.first else 0


def fill_calendar(
    buckets: DataFrame,
    keys: Sequence[str],
    frequency: Frequency,
    span: TimeSpan | None,
    label: str,
) -> DataFrame:
    """Gap-fill rows of ``keys``, ``SLOT`` and measures, with null measures for missing periods.

    Each row is exploded into itself and the missing periods before it, avoiding a join to a date
    spine. With a ``span`` all series cover it; otherwise each runs from its first to its last row.
    """
    if span and span.n_meters and "meter" in keys:
        n_rows = span.n_meters * span.n_periods(frequency)
        buckets = spread(buckets, n_rows * len(buckets.columns), *keys)
    window = Window.partitionBy(*keys).orderBy(SLOT)
    slot = col(SLOT)
    first_slot, last_slot = span.slots(frequency) if span else (slot, slot)
    exploded = buckets.withColumns(
        {
            "_from": coalesce(lag(slot).over(window) + 1, first_slot),
            "_to": when(lead(slot).over(window).isNull(), last_slot).otherwise(slot),
        }
    ).withColumn("_slot", explode(sequence("_from", "_to")))
    measure_cols = [name for name in buckets.columns if name not in (*keys, SLOT)]
    return exploded.select(
        *keys,
        frequency.label(col("_slot")).alias(label),
        *(when(col("_slot") == slot, col(name)).alias(name) for name in measure_cols),
    )


def aggregate_periods(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    frequency: Frequency,
    span: TimeSpan | None,
    *measures: Column,
) -> DataFrame:
    """Aggregate ``measures`` by ``keys`` and ``SLOT``, omitting empty periods.

    With few rows per period, partial aggregation would just buffer each input partition in memory.
    Such input is first repartitioned by key and time range, so a skewed meter is still split
    across tasks.
    """
    df = df.withColumn(SLOT, frequency.slot(col(time)))
    n_periods = span.n_periods(frequency) if span else 0
    if not span or span.n_rows >= _MIN_ROWS_FOR_PARTIAL_AGG * span.n_meters * n_periods:
        return df.groupBy(*keys, SLOT).agg(*measures)
    range_id = floor_div(col(SLOT), n_periods // _RANGES_PER_SERIES + 1)
    n_values = span.n_rows * (len(keys) + 1 + len(measures))
    repartitioned = spread(
        df.withColumn("_stretch", range_id), n_values, *keys, "_stretch"
    )
    return (
        repartitioned.groupBy(*keys, "_stretch", SLOT).agg(*measures).drop("_stretch")
    )


def resample(
    df: DataFrame,
    freq: str | Frequency,
    value_col: str,
    span: TimeSpan | None,
    keys: Sequence[str] = ("meter",),
    time: str = "ts",
    label: str = "period",
    counts: str | None = None,
) -> DataFrame:
    """Compute ``sum`` (0 if empty), ``mean`` (null if empty) and ``n_values`` per series and period.

    For pre-aggregated input, ``counts`` names the column with the number of values in each sum.
    """
    n_values = F.sum(counts) if counts else count(value_col)
    frequency = parse_frequency(freq, span and span.first_day)
    measures = deterministic_sum(col(value_col)).alias("sum"), n_values.alias(
        "n_values"
    )
    buckets = aggregate_periods(df, keys, time, frequency, span, *measures)
    return fill_calendar(buckets, keys, frequency, span, label).select(
        *keys,
        label,
        coalesce("sum", lit(0.0)).alias("sum"),
        try_divide("sum", "n_values").alias("mean"),
        coalesce("n_values", lit(0)).alias("n_values"),
    )


def method_column(method: str) -> Column:
    """Return the ``resample`` output column for an aggregation method."""
    if method not in METHODS:
        raise ValueError(
            f"unknown aggregation method {method!r}: use {' or '.join(METHODS)}"
        )
    return col(method)


def check_rollup_frequencies(freqs: Sequence[str]) -> None:
    if not freqs or any(
        isinstance(parse_frequency(freq), SecondFrequency) for freq in freqs
    ):
        raise ValueError("rollups need one or more frequencies of whole days")


def roll_up(
    daily: DataFrame,
    freqs: Sequence[str],
    span: TimeSpan | None,
    keys: Sequence[str] = ("meter",),
) -> DataFrame:
    """Roll up daily ``kwh`` to gap-free periods at each of ``freqs``, in a single shuffle.

    Expects one row per series and ``day``. Filling missing days first leaves no missing periods.
    """
    check_rollup_frequencies(freqs)
    first_day = (span or TimeSpan.of(daily, "day")).first_day
    frequencies = {freq: parse_frequency(freq, first_day) for freq in freqs}

    def select_by_freq(build_column: Callable[[Frequency], Column]) -> Column:
        cases = (
            when(col("freq") == freq, build_column(frequency))
            for freq, frequency in frequencies.items()
        )
        return coalesce(*cases)

    buckets = daily.select(*keys, DayFrequency().slot(col("day")).alias(SLOT), "kwh")
    totals = (
        fill_calendar(buckets, keys, DayFrequency(), span, "day")
        .withColumn("freq", explode(lit(list(frequencies))))
        .groupBy(
            *keys,
            "freq",
            select_by_freq(lambda frequency: frequency.slot(col("day"))).alias(SLOT),
        )
        .agg(coalesce(F.sum("kwh"), lit(0.0)).alias("kwh"))
    )
    period = select_by_freq(lambda frequency: frequency.label(col(SLOT))).alias(
        "period"
    )
    return totals.select(*keys, "freq", period, "kwh")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def summarize_rollups(rollups: DataFrame) -> DataFrame:
    """Count distinct periods, distinct meters and rows for each frequency."""
    return rollups.groupBy("freq").agg(
        count_distinct("period").alias("n_periods"),
        count_distinct("meter").alias("n_meters"),
        count("*").alias("n_rows"),
    )
