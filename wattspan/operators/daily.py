"""Daily energy totals per meter on a fleet-wide calendar, the input to most analyses."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, greatest, lit, when

from wattspan.functions.periods import DayFrequency
from wattspan.functions.values import nan_to_null
from wattspan.operators.resample import SLOT, TimeSpan, aggregate_periods, fill_calendar
from wattspan.sources.scratch import materialize

MAX_BROADCAST_DAYS = 100_000


@dataclass(frozen=True)
class DailyUsage:
    """Sparse daily usage: ``totals`` has ``meter``, ``day`` and ``kwh`` for days with readings.

    Missing days within ``span`` count as 0. Analyses that only sum or count use ``totals`` and
    account for those days arithmetically; ``dense`` adds explicit rows for them. ``reads`` holds
    the source rows when ``totals`` is not materialized.
    """

    totals: DataFrame
    span: TimeSpan
    reads: DataFrame | None = None

    @classmethod
    def of(
        cls, reads: DataFrame, value_col: str = "kwh", time: str = "ts"
    ) -> DailyUsage:
        dated_reads = reads.select("meter", col(time).cast("date"), value_col).toDF(
            "meter", "day", "kwh"
        )
        span = TimeSpan.of(reads, time)
        return cls(daily_totals(dated_reads, "day", span), span, dated_reads)

    @property
    def n_days(self) -> Column:
        return lit(self.span.n_days).cast("long")

    def days(self) -> list:
        return [
            self.span.first_day + timedelta(offset)
            for offset in range(self.span.n_days)
        ]

    def only(self, meters: DataFrame) -> DailyUsage:
        """Filter to the given ``meters``, preserving the fleet-wide span."""
        totals = self.totals.join(meters.hint("shuffle_hash"), "meter", "left_semi")
        return DailyUsage(totals, self.span)

    def since(self, day: date) -> DailyUsage:
        """Drop days before ``day``. Meters with no remaining readings are kept with zero usage."""
        source = self.totals.repartition("meter") if self.reads is None else self.reads
        reads = source.select(
            "meter",
            greatest("day", lit(day)).alias("day"),
            when(col("day") >= day, col("kwh")).alias("kwh"),
        )
        return DailyUsage(daily_totals(reads, time="day"), self.span.since(day))

    def last_days(self, n: int) -> DailyUsage:
        return (
            self
            if n >= self.span.n_days
            else self.since(self.span.last_day - timedelta(n - 1))
        )

    def stored(self) -> DailyUsage:
        """Materialize the totals to avoid recomputation in jobs that read them several times."""
        return DailyUsage(materialize(self.totals, "daily"), self.span)

    def per_day(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a table with one row per day, unless the span is too long."""
        return broadcast(df) if self.span.n_days <= MAX_BROADCAST_DAYS else df

    def dense(self, output_col: str = "kwh") -> DataFrame:
        """Return one row per meter and day of the span, zero-filled and partitioned by meter."""
        buckets = self.totals.select(
            "meter", DayFrequency().slot(col("day")).alias(SLOT), "kwh"
        )
        filled = fill_calendar(buckets, ["meter"], DayFrequency(), self.span, "day")
        return filled.select(
            "meter", "day", coalesce("kwh", lit(0.0)).alias(output_col)
        )


def daily_totals(
    reads: DataFrame, time: str = "ts", span: TimeSpan | None = None
) -> DataFrame:
    """Sum energy per meter and date with readings. ``span``, if given, is used to size partitions."""
    total_kwh = coalesce(F.sum(nan_to_null(col("kwh"))), lit(0.0)).alias("kwh")
    totals = aggregate_periods(reads, ["meter"], time, DayFrequency(), span, total_kwh)
    return totals.select("meter", DayFrequency().label(col(SLOT)).alias("day"), "kwh")
