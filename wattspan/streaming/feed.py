"""Streaming jobs that read raw exports or the 15-minute Parquet feed from a landing folder.

No watermark is set because late readings must never be dropped. State that grows over time is
therefore stored in date-partitioned tables, and each micro-batch writes only the affected dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, struct
from pyspark.sql.streaming import StreamingQuery

from wattspan.functions.fields import RAW_EXPORT
from wattspan.functions.periods import period_label
from wattspan.functions.values import kw_to_kwh, has_multiple_values
from wattspan.plans.deliveries import current_readings_table, merge_readings
from wattspan.sources.dataset import (
    LINE_SCHEMA,
    SCHEMAS,
    empty_dataframe,
    replace_nan_with_null,
)
from wattspan.sources.outputs import Outputs
from wattspan.sources.scratch import cached
from wattspan.sources.text_lines import number_lines, scan_text
from wattspan.sources.wide_files import WideFiles
from wattspan.streaming.runner import start


def _read_feed_stream(landing: str, out: Outputs) -> DataFrame:
    return replace_nan_with_null(
        out.spark.readStream.schema(SCHEMAS["readings"]).parquet(landing)
    )


def ingest_exports(
    landing: str, out: Outputs, every: str | None = None
) -> StreamingQuery:
    """Append new export files to ``export_readings`` in kWh, and bad lines to ``quarantine``."""
    readings_table = out.table("export_readings")
    quarantine_table = out.table("quarantine")

    def append_batch(
        cells_df: DataFrame, rejected_df: DataFrame, batch_id: int | None
    ) -> None:
        quarantine_table.append(rejected_df, batch_id)
        readings_table.append(
            cells_df.withColumn("kwh", kw_to_kwh(col("kw"))).drop("kw"), batch_id
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_files = WideFiles(number_lines(batch_df), RAW_EXPORT).parse_once()
        append_batch(parsed_files.cells("kw"), parsed_files.rejected_lines, batch_id)

    if not readings_table.exists():
        empty_source = WideFiles(empty_dataframe(out.spark, LINE_SCHEMA), RAW_EXPORT)
        append_batch(empty_source.cells("kw"), empty_source.rejected_lines(), None)
    return start(scan_text(out.spark.readStream, landing), process_batch, out, every)


def track_daily_energy(
    landing: str, out: Outputs, every: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_energy``. Corrections overwrite values, so affected days are recomputed."""
    readings_table = current_readings_table(out)
    daily_table = out.table("daily_energy", col("day"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = merge_readings(readings_table, batch_df, batch_id)
        by_day = readings_table.read(days).groupBy(
            "meter", col("ts").cast("date").alias("day")
        )
        energy = coalesce(kw_to_kwh(F.sum("kw")), lit(0.0))
        daily_table.replace(
            by_day.agg(count("kw").alias("n_values"), energy.alias("kwh")),
            days,
            batch_id,
        )

    return start(_read_feed_stream(landing, out), process_batch, out, every)


def track_meter_stats(
    landing: str, out: Outputs, every: str | None = None
) -> StreamingQuery:
    """Maintain ``meter_stats`` using a streaming aggregation with one state row per meter."""
    table = out.table("meter_stats")
    latest_reading = F.max(struct("ts", "reading_id", "kw"))
    by_meter = _read_feed_stream(landing, out).groupBy("meter")
    stats_df = by_meter.agg(
        count("*").alias("n_rows"),
        count_if(col("kw").isNull()).alias("n_null"),
        count_if(col("kw") == 0).alias("n_zero"),
        avg("kw").alias("mean_kw"),
        F.min("kw").alias("min_kw"),
        F.max("kw").alias("max_kw"),
        latest_reading["ts"].alias("last_ts"),
        latest_reading["kw"].alias("last_kw"),
        (~has_multiple_values(col("kw"))).alias("is_constant"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Upsert even on a retry: Spark advances its state only when the batch is computed.
        table.upsert(batch_df, ["meter"])

    return start(stats_df, process_batch, out, every)


def track_group_load(
    landing: str, out: Outputs, meters: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``group_load``, the hourly mean and peak power of each load group."""
    table = out.table("group_load", col("hour_start").cast("date"))
    groups_df = meters.select("meter", "load_group").dropna()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hour = period_label(col("ts"), "h").alias("hour_start")
        # Pre-aggregate per meter so that high-volume meters do not skew the join.
        by_meter = batch_df.dropna(subset="kw").groupBy("meter", hour)
        hourly_df = by_meter.agg(
            count("*").alias("n_values"),
            F.sum("kw").alias("sum_kw"),
            F.max("kw").alias("max_kw"),
        )
        with cached(
            _merge_hourly_aggregates(hourly_df.join(groups_df, "meter"))
        ) as new_df:
            days = table.partitions_of(new_df)
            table.replace(
                _merge_hourly_aggregates(
                    new_df.unionByName(table.read(days, like=new_df))
                ),
                days,
                batch_id,
            )

    return start(_read_feed_stream(landing, out), process_batch, out, every)


def _merge_hourly_aggregates(hourly_df: DataFrame) -> DataFrame:
    return hourly_df.groupBy("load_group", "hour_start").agg(
        F.sum("n_values").alias("n_values"),
        (F.sum("sum_kw") / F.sum("n_values")).alias("mean_kw"),
        F.max("max_kw").alias("max_kw"),
        F.sum("sum_kw").alias("sum_kw"),
    )
