"""Input loaders shared by the query modules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattspan.operators.activity import meter_activity
from wattspan.operators.clustering import with_inactive_cluster
from wattspan.operators.daily import DailyUsage
from wattspan.sources.dataset import read_table
from wattspan.sources.model_store import get_current_models
from wattspan.sources.scratch import materialize

INITIAL_LOAD_BEFORE = date(2024, 1, 1)


def read_daily_usage(spark: SparkSession, data_dir: str) -> DailyUsage:
    return DailyUsage.of(read_table(spark, data_dir, "usage_history"))


def saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_models(read_table(spark, data_dir, "saved_models"))


def load_group_clusters(
    spark: SparkSession, data_dir: str
) -> tuple[DailyUsage, DataFrame]:
    """Return daily usage and cluster assignments: ``load_group`` if active, -1 if inactive."""
    usage = read_daily_usage(spark, data_dir)
    groups = read_table(spark, data_dir, "meters").withColumnRenamed(
        "load_group", "cluster"
    )
    return usage, materialize(
        with_inactive_cluster(meter_activity(usage), groups), "assignments"
    )
