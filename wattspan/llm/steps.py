"""Helpers for running an operator as a chain of materialized steps, some of them in Python."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROWS_PER_BATCH = 256
_BYTES_PER_BATCH = 16 << 20
_ROW_OVERHEAD_BYTES = 32


def frees_shuffles[**P, T](operator: Callable[P, T]) -> Callable[P, T]:
    """Make Spark clean up each step's shuffle files as soon as its output is materialized.

    An operator's peak disk usage is then that of its largest step, not the sum of all steps.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, /, *args, **kwargs):
        conf = df.sparkSession.conf
        original_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return operator(df, *args, **kwargs)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, original_value)

    return wrapper


def stream_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    rows_per_batch: int = _ROWS_PER_BATCH,
) -> DataFrame:
    """Apply ``transform`` to each partition's tuples, using Arrow batches for input and output.

    Output batches are also limited by size, which bounds memory use when texts are long.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batch_rows(
            transform(iter_rows(batches)), _BYTES_PER_BATCH, rows_per_batch
        ):
            yield pa.record_batch(
                [list(column) for column in zip(*results)], schema=arrow_schema
            )

    return df.mapInArrow(map_partition, schema)


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            columns = batch.slice(start, _ROWS_PER_BATCH).columns
            yield from zip(*(column.to_pylist() for column in columns))


def batch_rows(
    rows: Iterable[tuple], lot_bytes: int, max_rows: float = math.inf
) -> Iterator[list[tuple]]:
    """Yield batches of consecutive rows, limited to ``max_rows`` and roughly ``lot_bytes``."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += (
            sum(len(value) for value in row if isinstance(value, (bytes, str)))
            + _ROW_OVERHEAD_BYTES
        )
        if batch_bytes >= lot_bytes or len(batch) >= max_rows:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
