"""SparkSession helpers. The library works with any session; ``build_session`` only adds tuning."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

STARTUP_CONF = {
    "spark.app.name": "wattspan",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
TUNING_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # With feature engineering, a megabyte of readings takes seconds to process, so even small
    # input splits and shuffle partitions justify their own tasks.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Keep sketches and short lists in memory for this many groups before the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

VALUES_PER_TASK = 2_000_000
# Above this partition count (the bypass merge threshold), Spark has to buffer shuffle writes.
# At the threshold, let tasks grow by up to ``_TASK_GROWTH`` times before adding partitions.
_STREAMED_PARTITIONS = 200
_TASK_GROWTH = 10


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session.

    Both ``overrides`` and ``spark-submit`` settings take precedence over ``TUNING_CONF``.
    """
    overrides = overrides or {}
    spark = SparkSession.builder.config(map=STARTUP_CONF | overrides).getOrCreate()
    explicit_conf = dict(spark.sparkContext.getConf().getAll()) | overrides
    for key in TUNING_CONF.keys() - explicit_conf.keys():
        spark.conf.set(key, TUNING_CONF[key])
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rows_per_task(df: DataFrame) -> int:
    """Return the target number of rows per task, based on the column count of ``df``."""
    return math.ceil(VALUES_PER_TASK / len(df.columns))


def estimate_task_count(spark: SparkSession, n_values: int) -> int:
    """Estimate the number of tasks needed to sort or group ``n_values`` (rows times columns).

    Spark sizes tasks by compressed bytes, but meter data is 10 to 30 times larger in memory.
    """
    n_tasks = math.ceil(n_values / VALUES_PER_TASK)
    n_cores = spark.sparkContext.defaultParallelism
    if n_tasks <= 1:
        return 1
    rounded_tasks = n_cores * math.ceil(n_tasks / n_cores)
    return max(
        min(rounded_tasks, _STREAMED_PARTITIONS),
        math.ceil(n_tasks / _TASK_GROWTH),
        n_cores,
    )


def spread(df: DataFrame, n_values: int, *keys: str | Column) -> DataFrame:
    """Repartition ``df`` by ``keys``, using its estimated ``n_values`` to limit partition size."""
    n_tasks = estimate_task_count(df.sparkSession, n_values)
    return df.repartition(n_tasks, *keys) if n_tasks > 1 else df.repartition(*keys)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run a few independent Spark actions concurrently so that their small stages overlap."""
    targets = (inheritable_thread_target(spark)(action) for action in actions)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
