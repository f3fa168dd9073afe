"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from wattspan.sources.files import Folder

# Each model is a single row of a few megabytes. Checking sizes early keeps row groups small
# even for these tables, which limits reader memory usage.
PARQUET_OPTIONS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 4}

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path under the folder that the cluster names in ``spark.checkpoint.dir``."""
    root = _shared_folder(spark)
    if stack := _cleanup_stack.get():
        folder = Folder(spark, root)
        name = folder.new_name(f"wattspan-{label}")
        stack.callback(folder.remove_own, name)
    else:
        name = f"wattspan-{label}-{uuid.uuid4().hex}"
    return f"{root.rstrip('/')}/{name}"


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """Delete the scratch directories created in a block or decorated function when it exits.

    Results needed afterwards must be written to a path allocated outside this scope.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def _shared_folder(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return root or _get_local_temp_dir().name


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode, which is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="wattspan-", ignore_cleanup_errors=True)


def materialize(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` to a scratch table with any extra Parquet ``options`` and read it back.

    This truncates the lineage, enables downstream column pruning and gives the planner accurate
    size statistics, so it broadcasts the table only if it is small.
    """
    return materialize_at(df, new_scratch_path(df.sparkSession, label), **options)


def materialize_at(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet to a new directory and read it back."""
    df.write.options(**PARQUET_OPTIONS, **options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within the block. Lineage is kept, so lost partitions can be recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
