"""Data quality, profiling and cleaning queries for the raw 15-minute feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from wattspan.operators import feed_cleaning, profiling, screening
from wattspan.operators.resample import TimeSpan, resample, union_all
from wattspan.operators.selection import filter_date_range, first_n_per_group
from wattspan.plans import deliveries, fleet_reports, upkeep
from wattspan.sources.dataset import read_feed
from wattspan.sources.outputs import Outputs
from wattspan.sources.scratch import new_scratch_path


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dense panel in kWh, dropping duplicate snapshots and dead or stuck meters."""
    return fleet_reports.clean_feed(read_feed(spark, data_dir), Outputs(spark))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the timestamps, meters and cells that each cleaning rule removes or fills."""
    return feed_cleaning.FeedCleaning(read_feed(spark, data_dir)).audit()


def drop_duplicate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate fleet-wide snapshots by timestamp, with the first occurrence of each."""
    return fleet_reports.deduplicate_feed(read_feed(spark, data_dir), Outputs(spark))


def screen_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag all-zero, constant and near-constant meters based on all their raw rows."""
    return screening.screen(read_feed(spark, data_dir)).drop("n_null")


def drop_dead_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop meters whose readings are all 0, leaving the rest of the feed unchanged."""
    return screening.drop_meters(read_feed(spark, data_dir), ["all_zero"])


def approx_screen_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen for stuck meters using sketches, which is cheaper than exact screening."""
    return screening.approx_screen(read_feed(spark, data_dir))


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill, then backward-fill, each meter's missing power values."""
    filled = feed_cleaning.fill_gaps(read_feed(spark, data_dir))
    return filled.select(
        "reading_id", "meter", "ts", "kw_forward", "kw_backward", "kw_filled"
    )


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each meter's missing, null, negative, duplicate and conflicting readings."""
    return profiling.validate_feed(read_feed(spark, data_dir))


def panel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the feed's size, time range and number of missing cells."""
    return profiling.feed_overview(read_feed(spark, data_dir))


def sampling_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent intervals between the feed's distinct timestamps."""
    timestamps = read_feed(spark, data_dir).select("ts").distinct()
    return profiling.commonest_steps(profiling.step_counts(timestamps, []), [])


def meter_sampling_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent intervals between consecutive readings for each meter."""
    interval_counts = profiling.step_counts(read_feed(spark, data_dir), ["meter"])
    return profiling.commonest_steps(interval_counts, ["meter"])


def time_slice(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 4, 1),
    end_date: date = date(2024, 4, 7),
) -> DataFrame:
    """Return the readings from ``start_date`` to ``end_date``, inclusive."""
    return filter_date_range(read_feed(spark, data_dir), start_date, end_date).drop(
        "received_at"
    )


def ordered_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the earliest ``n`` readings for each meter."""
    earliest = first_n_per_group(
        read_feed(spark, data_dir), ["meter"], ["ts", "reading_id"], n
    )
    return earliest.select("meter", "place", "reading_id", "ts", "kw")


def resample_sum(spark: SparkSession, data_dir: str, freq: str = "h") -> DataFrame:
    """Sum power per meter and time bucket, returning 0 for empty buckets."""
    feed = read_feed(spark, data_dir)
    buckets = resample(feed, freq, "kw", TimeSpan.of(feed), label="bucket_start")
    return buckets.select(
        "meter", "bucket_start", col("sum").alias("kw_sum"), "n_values"
    )


def resample_mean(spark: SparkSession, data_dir: str, freq: str = "D") -> DataFrame:
    """Average power per meter and time bucket, returning null for empty buckets."""
    feed = read_feed(spark, data_dir)
    buckets = resample(feed, freq, "kw", TimeSpan.of(feed), label="day")
    return buckets.select("meter", "day", col("mean").alias("kw_mean"), "n_values")


def describe_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of each meter's power."""
    return profiling.describe(read_feed(spark, data_dir))


def approx_describe_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each meter's quartiles in a single pass."""
    return profiling.approx_describe(read_feed(spark, data_dir))


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of each meter's power."""
    return profiling.histogram(read_feed(spark, data_dir))


def merge_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each daily batch into the current readings table and return its contents."""
    return deliveries.merge_daily_deliveries(read_feed(spark, data_dir), Outputs(spark))


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run maintenance on the merged table and return daily aggregates and on-disk row counts."""
    out = Outputs(spark)
    day = col("ts").cast("date").alias("day")
    deliveries.merge_daily_deliveries(read_feed(spark, data_dir), out)
    out.report("maintenance_report", upkeep.maintain(out, keep_versions=1))
    table = deliveries.current_readings_table(out)
    daily_stats = (
        table.read()
        .groupBy(day)
        .agg(
            count("*").alias("n_rows"),
            count("kw").alias("n_values"),
            coalesce(F.sum("kw"), lit(0.0)).alias("kw_sum"),
        )
    )
    on_disk_counts = (
        upkeep.rows_on_disk(table).groupBy(day).agg(count("*").alias("stored_rows"))
    )
    return daily_stats.join(on_disk_counts, "day")


def publish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the merged table before and after the last daily batch, then read back each format."""
    readings = read_feed(spark, data_dir)
    received_date = col("received_at").cast("date")
    out = Outputs(spark)
    publish_dir = new_scratch_path(spark, "published")
    last_day = TimeSpan.of(readings, "received_at").last_day
    for batch in (readings.filter(received_date < lit(last_day)), readings):
        schema = deliveries.merge_daily_deliveries(batch, out).schema
        table = deliveries.current_readings_table(out)
        for fmt in upkeep.FORMATS:
            upkeep.publish(
                table,
                fmt,
                f"{publish_dir}/{fmt}",
                parquet_copy=f"{publish_dir}/parquet",
            )
    return union_all(
        spark.read.load(f"{publish_dir}/{fmt}", fmt, schema, **options).select(
            lit(fmt).alias("format"), "*"
        )
        for fmt, options in upkeep.FORMATS.items()
    )
