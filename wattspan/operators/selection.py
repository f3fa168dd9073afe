"""Filters for meters, date ranges and the top N rows per group."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def select_meters(
    df: DataFrame,
    meters: DataFrame | Collection[str] | None = None,
    exclude: Collection[str] = (),
) -> DataFrame:
    """Filter to ``meters`` (all by default), minus ``exclude``. Unknown meters are ignored."""
    if isinstance(meters, DataFrame):
        df = df.join(meters, "meter", "left_semi")
    elif meters is not None:
        df = df.filter(col("meter").isin(list(meters)))
    return df.filter(~col("meter").isin(list(exclude))) if exclude else df


def filter_date_range(
    df: DataFrame, first_day: date, last_day: date, time: str = "ts"
) -> DataFrame:
    """Filter to an inclusive date range, using a predicate that can be pushed down to the scan."""
    start, end = (
        lit(day).cast("timestamp_ntz")
        for day in (first_day, last_day + timedelta(days=1))
    )
    return df.filter((col(time) >= start) & (col(time) < end))


def first_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``place``.

    Spark applies the per-group limit before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)
