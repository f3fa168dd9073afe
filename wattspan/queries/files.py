"""Queries on wide-format text files: raw exports and the panel CSVs used for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattspan.functions.fields import RAW_EXPORT
from wattspan.operators.export_cleaning import clock_changes, inspect_files
from wattspan.plans import exports
from wattspan.sources.dataset import read_feed, read_table, table_path
from wattspan.sources.outputs import Outputs
from wattspan.sources.wide_files import WideFiles


def read_locale_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read semicolon-delimited exports into long format in kW, without cleaning or writing."""
    return WideFiles(read_table(spark, data_dir, "export_lines"), RAW_EXPORT).cells(
        "kw"
    )


def convert_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert semicolon-delimited exports to standard CSV and read the output back in long format."""
    converted = exports.convert_exports(
        read_table(spark, data_dir, "export_lines"), Outputs(spark)
    )
    return converted.read().drop("column_no")


def export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export lines and cells that fail to parse, with the rejection reason."""
    return exports.quarantine_faults(
        read_table(spark, data_dir, "export_lines"), Outputs(spark)
    )


def inspect_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export: shape, missing cells, time range, live meters and most common interval."""
    return inspect_files(
        WideFiles(read_table(spark, data_dir, "export_lines"), RAW_EXPORT)
    )


def clock_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each export's DST transition hours for zeros in March and doubled load in October."""
    return clock_changes(read_locale_csv(spark, data_dir))


def clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled exports in kWh, dropping duplicate snapshots and dead or stuck meters."""
    return exports.clean_exports(
        read_table(spark, data_dir, "export_lines"), Outputs(spark)
    )


def export_to_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the exports and aggregate daily and monthly energy for the remaining meters."""
    return exports.exports_to_rollups(spark, table_path(data_dir, "export_lines"))


def read_panel_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the panel CSV files into one long-format table."""
    return exports.load_panels(
        read_table(spark, data_dir, "panel_lines"), Outputs(spark)
    )


def panel_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's daily sum and mean for every day in its file's date range."""
    lines = read_table(spark, data_dir, "panel_lines")
    series = exports.aggregate_panels(lines, Outputs(spark), methods=("sum", "mean"))
    return series.withColumnRenamed("period", "day").drop("n_values")


def write_panel_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed as wide-format CSV files and read the output back in long format."""
    cells = exports.export_feed(read_feed(spark, data_dir), Outputs(spark)).read()
    file_no = col("file_name").cast("int").alias("file_no")
    return cells.select("meter", "ts", file_no, "column_no", "kw")
