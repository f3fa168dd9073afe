"""Fleet input tables, each stored as a Parquet file or directory under one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from wattspan.functions.values import nan_to_null

LINE_SCHEMA = "file_name string, line_no long, line_text string"
MODEL_SCHEMA = (
    "base_score double, "
    "features array<struct<feature_name: string, center: double, spread: double>>, "
    "nodes array<struct<tree_no: int, node_no: int, feature_no: int, threshold: double, "
    "left_no: int, right_no: int, leaf_value: double>>"
)
SCHEMAS = {
    "readings": (
        "reading_id long, meter string, ts timestamp_ntz, kw double, received_at timestamp_ntz"
    ),
    "usage_history": "meter string, ts timestamp_ntz, kwh double, loaded_on date",
    "export_lines": LINE_SCHEMA,
    "panel_lines": LINE_SCHEMA,
    "saved_models": f"model_id long, model_name string, saved_at timestamp_ntz, {MODEL_SCHEMA}",
    "meters": "meter string, load_group int, station_id long, watched boolean",
    "weather": "station_id long, obs_date date, temp_c double",
    "holidays": "holiday_date date, station_id long, holiday_name string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in fields)
    return spark.range(0).select(*null_cols).filter(lit(False))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw 15-minute feed, replacing NaN with null."""
    return replace_nan_with_null(read_table(spark, data_dir, "readings"))


def replace_nan_with_null(df: DataFrame, value_col: str = "kw") -> DataFrame:
    return df.withColumn(value_col, nan_to_null(col(value_col)))
