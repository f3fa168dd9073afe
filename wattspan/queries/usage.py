"""Daily energy queries: rollups, seasonality, activity and clustering.

Each meter's daily totals cover the full date range, with 0 filled in for days without readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, lit

from wattspan.operators import (
    activity,
    clustering,
    components,
    profiling,
    segments,
    selection,
)
from wattspan.operators.activity import MOSTLY_ACTIVE, MOSTLY_INACTIVE
from wattspan.operators.daily import DailyUsage
from wattspan.operators.features import with_moving_averages
from wattspan.operators.resample import union_all
from wattspan.plans import deliveries, fleet_reports
from wattspan.queries.shared import (
    INITIAL_LOAD_BEFORE,
    read_daily_usage,
    load_group_clusters,
)
from wattspan.sources.dataset import read_table
from wattspan.sources.outputs import Outputs
from wattspan.sources.scratch import materialize

LOAD_GROUPS = range(5)


def select_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals for the meters flagged as ``watched`` in the meters table."""
    usage = read_daily_usage(spark, data_dir)
    watched_df = read_table(spark, data_dir, "meters").filter("watched")
    return DailyUsage(
        selection.select_meters(usage.totals, watched_df), usage.span
    ).dense()


def multi_frequency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate energy by day, week, month, quarter and year, labeled by period end date."""
    rollups_df = fleet_reports.write_rollups(
        read_daily_usage(spark, data_dir), Outputs(spark)
    )
    return rollups_df.select("freq", "meter", "period", "kwh")


def refresh_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily and monthly totals after the initial and all incremental loads."""
    readings_df = read_table(spark, data_dir, "usage_history")
    return deliveries.refresh_rollups(readings_df, Outputs(spark), INITIAL_LOAD_BEFORE)


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's mean energy by day of the week."""
    return profiling.weekday_profile(read_daily_usage(spark, data_dir))


def month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's mean daily energy by month of the year."""
    return profiling.month_profile(read_daily_usage(spark, data_dir))


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals with trailing 7-day and 30-day moving averages."""
    return with_moving_averages(read_daily_usage(spark, data_dir).dense(), "kwh")


def meter_level_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and volatility of each meter's daily energy."""
    return profiling.level_and_volatility(read_daily_usage(spark, data_dir))


def meter_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's ratio of zero-usage days, its band and its activity status."""
    return fleet_reports.report_activity(
        read_daily_usage(spark, data_dir), Outputs(spark)
    )


def zero_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count meters by their ratio of zero-usage days, in 10% bands."""
    return activity.aggregate_by_band(
        activity.meter_activity(read_daily_usage(spark, data_dir))
    )


def zero_band_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the meters in each zero-usage band, numbered in name order."""
    meters_df = activity.meter_activity(read_daily_usage(spark, data_dir))
    meters_df = materialize(meters_df.select("band", "band_label", "meter"), "bands")
    return segments.numbered_members(meters_df, "band")


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mostly active and mostly inactive meters."""
    return activity.status_counts(
        activity.meter_activity(read_daily_usage(spark, data_dir))
    )


def active_readings(
    spark: SparkSession, data_dir: str, status: str = MOSTLY_ACTIVE
) -> DataFrame:
    """Return the raw readings of meters with the given activity status."""
    df = read_table(spark, data_dir, "usage_history").drop("loaded_on")
    return activity.filter_readings(
        df, activity.meter_activity(DailyUsage.of(df)), status
    )


def inactive_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize usage spikes for each mostly inactive meter."""
    return activity.summarize_spikes(
        activity.filter_by_status(read_daily_usage(spark, data_dir), MOSTLY_INACTIVE)
    )


def meter_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's first and last usage dates and the number of idle days in between."""
    return activity.summarize_lifetimes(read_daily_usage(spark, data_dir))


def attach_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered meter's load group and activity status."""
    meters_df = read_table(spark, data_dir, "meters").select("meter", "load_group")
    return activity.attach_status(
        meters_df, activity.meter_activity(read_daily_usage(spark, data_dir))
    )


def profile_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each active meter's daily totals into a vector ordered by date."""
    usage = activity.filter_by_status(read_daily_usage(spark, data_dir), MOSTLY_ACTIVE)
    return components.profile_vectors(usage.dense(), "kwh").select(
        "meter",
        lit(usage.span.first_day).cast("date").alias("first_day"),
        lit(usage.span.n_days).alias("n_days"),
        "profile",
    )


def standardize_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the active meters' daily totals to z-scores within each day."""
    usage = activity.filter_by_status(read_daily_usage(spark, data_dir), MOSTLY_ACTIVE)
    return components.standardize_days(usage).drop("informative")


def profile_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the active meters' profiles onto their first 20 principal components."""
    usage = activity.filter_by_status(read_daily_usage(spark, data_dir), MOSTLY_ACTIVE)
    return clustering.component_scores(usage)


def segment_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group active meters into five clusters by load profile and assign inactive ones to -1."""
    return fleet_reports.segment_fleet(
        read_daily_usage(spark, data_dir), Outputs(spark)
    )


def segment_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label, size, daily mean load and overall mean of each learned segment."""
    return fleet_reports.report_segments(
        read_daily_usage(spark, data_dir).stored(), Outputs(spark)
    )


def cluster_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all meters into four clusters by mean daily energy."""
    df = clustering.cluster_by_level(read_daily_usage(spark, data_dir))
    sizes_df = df.groupBy("cluster").agg(count("*").alias("cluster_size"))
    return df.join(broadcast(sizes_df), "cluster").select(*df.columns, "cluster_size")


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the meters within each load group, with inactive meters in cluster -1."""
    return segments.numbered_members(load_group_clusters(spark, data_dir)[1], "cluster")


def cluster_mean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean energy across meters for each load group and day."""
    return segments.mean_series(*load_group_clusters(spark, data_dir)).drop("label")


def cluster_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean energy to one row per day and one column per load group."""
    usage, clusters_df = load_group_clusters(spark, data_dir)
    return segments.days_by_clusters(
        segments.mean_series(usage, clusters_df), usage, LOAD_GROUPS
    )


def cluster_overall_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load group's label, size and mean daily energy over the full history."""
    return segments.overall_means(
        segments.mean_series(*load_group_clusters(spark, data_dir))
    )


def cluster_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the meter in each load group that is closest to the group's mean profile."""
    return segments.representatives(*load_group_clusters(spark, data_dir))


def exploration_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profiling job and union its tables into one row per meter, section and item."""
    out = Outputs(spark)
    fleet_reports.profile_fleet(read_table(spark, data_dir, "usage_history"), out)
    stats_df, averages_df = out.read("meter_statistics"), out.read("moving_averages")
    stats_df = stats_df.toDF(*(name.removesuffix("_kwh") for name in stats_df.columns))
    zero_ratios_df = out.read("meter_activity").select("meter", "zero_ratio")
    sections = {
        "stats": (stats_df.unpivot("meter", None, "item", "value"), "item", "value"),
        "histogram": (out.read("histograms"), "bin", "n"),
        "mean_7": (averages_df, "day", "mean_7"),
        "mean_30": (averages_df, "day", "mean_30"),
        "weekday": (out.read("weekday_profile"), "day_name", "mean_kwh"),
        "month": (out.read("month_profile"), "month", "mean_kwh"),
        "activity": (
            zero_ratios_df.unpivot("meter", None, "item", "value"),
            "item",
            "value",
        ),
    }
    return union_all(
        df.select(
            "meter",
            lit(section).alias("section"),
            col(item_col).cast("string").alias("item"),
            col(value_col).cast("double").alias("value"),
        )
        for section, (df, item_col, value_col) in sections.items()
    )
