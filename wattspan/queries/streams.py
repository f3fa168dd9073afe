"""Streaming job backfills that replay an archived table and read the stored result."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattspan.queries.shared import saved_models
from wattspan.sources.dataset import read_table
from wattspan.sources.outputs import Outputs
from wattspan.streaming import feed, history
from wattspan.streaming.runner import replay_files, replay_rows

_ARRIVAL_COLUMNS = {"readings": "received_at", "usage_history": "loaded_on"}


def _backfill(
    spark: SparkSession, data_dir: str, table_name: str, job, **job_kwargs
) -> Outputs:
    out = Outputs(spark)
    source_df = read_table(spark, data_dir, table_name)
    replay_rows(
        source_df, _ARRIVAL_COLUMNS[table_name], partial(job, out=out, **job_kwargs)
    )
    return out


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export files one at a time and return their readings in kWh."""
    out = Outputs(spark)
    replay_files(
        read_table(spark, data_dir, "export_lines"),
        partial(feed.ingest_exports, out=out),
    )
    return out.read("export_readings")


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily energy per meter, accounting for duplicates, corrections and late readings."""
    return _backfill(spark, data_dir, "readings", feed.track_daily_energy).read(
        "daily_energy"
    )


def stream_meter_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's running counts, minimum, maximum and latest value."""
    return _backfill(spark, data_dir, "readings", feed.track_meter_stats).read(
        "meter_stats"
    )


def stream_cluster_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly mean and peak power of each load group."""
    meters_df = read_table(spark, data_dir, "meters")
    out = _backfill(
        spark, data_dir, "readings", feed.track_group_load, meters=meters_df
    )
    return out.read("group_load").drop("sum_kw")


def stream_activity_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's ratio of zero-usage days and its status, updated as readings arrive."""
    out = _backfill(spark, data_dir, "usage_history", history.track_activity)
    return out.read("meter_status").drop("band", "band_label")


def stream_next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's forecast for the day after the latest reading, updated incrementally."""
    job = history.track_next_day_forecasts
    models_df = saved_models(spark, data_dir)
    out = _backfill(spark, data_dir, "usage_history", job, models=models_df)
    return out.read("next_day_forecasts")
