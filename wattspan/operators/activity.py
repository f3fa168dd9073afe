"""Meter activity metrics: the share of zero-usage days, its band, and the activity status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    datediff,
    desc,
    get,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from wattspan.functions.clock import floor_div
from wattspan.operators.daily import DailyUsage
from wattspan.operators.selection import first_n_per_group
from wattspan.operators.skew import skew_aware_join

# Status codes, and the minimum share of zero-usage days for a meter to be mostly inactive.
MOSTLY_ACTIVE = "MA"
MOSTLY_INACTIVE = "MI"
INACTIVE_SHARE = 0.5

# Labels for bands 1 to 10 of the share of zero-usage days. Upper bounds are inclusive.
BAND_LABELS = (
    "0–10%",
    "10–20%",
    "20–30%",
    "30–40%",
    "40–50%",
    "50–60%",
    "60–70%",
    "70–80%",
    "80–90%",
    "90–100%",
)
N_BANDS = len(BAND_LABELS)


def meter_activity(
    usage: DailyUsage, inactive_share: float = INACTIVE_SHARE
) -> DataFrame:
    """Return each meter's count and share of zero-usage days, band and activity status."""
    active_days = count_if(col("kwh") != 0).alias("active_days")
    counts = usage.totals.groupBy("meter").agg(
        usage.n_days.alias("n_days"), active_days
    )
    return activity_from_counts(counts, inactive_share)


def activity_from_counts(
    counts: DataFrame, inactive_share: float = INACTIVE_SHARE
) -> DataFrame:
    """Compute per-meter activity metrics, counting ``n_days - active_days`` as zero-usage days."""
    n_days = col("n_days")
    zero_days = n_days - col("active_days")
    ratio = try_divide(zero_days, n_days)
    # Use integer arithmetic so that a share exactly on a boundary stays in the lower band.
    raw_band = -floor_div(-N_BANDS * zero_days, greatest(n_days, lit(1)))
    band = greatest(raw_band, lit(1)).cast("int")
    return counts.select(
        "meter",
        "n_days",
        zero_days.alias("zero_days"),
        ratio.alias("zero_ratio"),
        band.alias("band"),
        band_label(band).alias("band_label"),
        when(ratio >= inactive_share, MOSTLY_INACTIVE)
        .otherwise(MOSTLY_ACTIVE)
        .alias("status"),
    )


def band_label(band: Column) -> Column:
    return get(lit(list(BAND_LABELS)), band - 1)


def all_bands(spark: SparkSession) -> DataFrame:
    band = col("id").cast("int")
    bands = spark.range(1, N_BANDS + 1, numPartitions=1)
    return bands.select(band.alias("band"), band_label(band).alias("band_label"))


def aggregate_by_band(meters: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Compute ``n_meters`` and the given aggregates for all ten bands, including empty ones."""
    band_stats = meters.groupBy("band").agg(count("*").alias("n_meters"), *agg_exprs)
    bands = all_bands(meters.sparkSession).join(broadcast(band_stats), "band", "left")
    return bands.fillna({"n_meters": 0})


def status_counts(activity: DataFrame) -> DataFrame:
    """Count meters per status, most frequent first."""
    counts = activity.groupBy("status").agg(count("*").alias("n_meters"))
    return first_n_per_group(counts, [], [desc("n_meters"), "status"], 2)


def filter_by_status(
    usage: DailyUsage, status: str, inactive_share: float = INACTIVE_SHARE
) -> DailyUsage:
    return usage.only(
        meter_activity(usage, inactive_share).filter(col("status") == status)
    )


def attach_status(df: DataFrame, activity: DataFrame) -> DataFrame:
    """Join the current status onto a per-meter DataFrame; meters without history get null."""
    return df.drop("status").join(activity.select("meter", "status"), "meter", "left")


def filter_readings(
    readings: DataFrame,
    meters: DataFrame,
    status: str | None = None,
    cluster: int | None = None,
) -> DataFrame:
    """Return the raw readings of ``meters``, optionally filtered by ``status`` and ``cluster``."""
    for column, value in (("status", status), ("cluster", cluster)):
        if value is not None:
            meters = meters.filter(col(column) == value)
    return skew_aware_join(readings, meters.select("meter"), "meter", "left_semi")


def summarize_lifetimes(usage: DailyUsage) -> DataFrame:
    """Count each meter's zero-usage days before its first use, after its last, and in between.

    A meter that isn't connected yet reads 0, so it can look mostly inactive without ever having
    been idle. ``idle_share`` covers only the days in service and is null for a meter never used.
    """
    active_day = when(col("kwh") != 0, col("day"))
    first_use = F.min(active_day)
    last_use = F.max(active_day)
    days_in_service = datediff(last_use, first_use) + 1
    return usage.totals.groupBy("meter").agg(
        first_use.alias("first_use"),
        last_use.alias("last_use"),
        datediff(first_use, lit(usage.span.first_day)).alias("days_before"),
        datediff(lit(usage.span.last_day), last_use).alias("days_after"),
        (days_in_service - count(active_day)).cast("int").alias("idle_days"),
        (1 - count(active_day) / days_in_service).alias("idle_share"),
    )


def summarize_spikes(usage: DailyUsage) -> DataFrame:
    """Summarize each meter's total usage, mean usage per active day and peak-day usage."""
    peak = F.min(struct((-col("kwh")).alias("rank"), "day", "kwh"))
    by_meter = usage.dense().groupBy("meter")
    summary = by_meter.agg(
        count_if(col("kwh") != 0).alias("active_days"),
        F.sum("kwh").alias("total_kwh"),
        peak.alias("peak"),
    )
    total = col("total_kwh")
    return summary.select(
        "meter",
        "active_days",
        "total_kwh",
        try_divide(total, "active_days").alias("mean_active_kwh"),
        col("peak.day").alias("peak_day"),
        col("peak.kwh").alias("peak_kwh"),
        when(total > 0, col("peak.kwh") / total).alias("peak_share"),
    )
