"""Window computations over groups that may be too large for one task.

Each group is range-partitioned into blocks. Window functions run within each block, and one summary
row per block supplies the values needed across blocks. The result equals a single window over the
group. These functions expect a ``BLOCK`` column that increases with the sort order within a group
and may be null for a group that isn't split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from wattspan.session import get_shuffle_partitions

BLOCK = "block"
MAX_SPLIT_POINTS = 65_535
_SPLIT_POINTS_PER_PARTITION = 8


def assign_range_blocks(
    df: DataFrame, key: str | None, order: Sequence[str]
) -> DataFrame:
    """Add ``BLOCK`` so that no block is much larger than an average shuffle partition.

    Split points are sampled at random, so each group is split in proportion to its size. Sampling
    only balances the load; no rows are dropped. At most ``MAX_SPLIT_POINTS`` points are broadcast.
    """
    spark = df.sparkSession
    sample_size = min(
        MAX_SPLIT_POINTS // 2,
        _SPLIT_POINTS_PER_PARTITION * get_shuffle_partitions(spark),
    )
    keys = [key] if key else []
    sort_key = struct(*order)
    sampled = df.sample(min(1.0, sample_size / max(df.count(), 1)), seed=1).limit(
        2 * sample_size
    )
    split_points = sampled.groupBy(*keys).agg(
        sort_array(collect_set(sort_key)).alias("_cuts")
    )
    # Collect once so that every use and every retried task sees the same split points.
    split_points = spark.createDataFrame(split_points.toArrow(), split_points.schema)
    if key:
        df = df.join(broadcast(split_points), key, "left")
    else:
        df = df.withColumn("_cuts", split_points.scalar())

    def bisect_step(index: Column, stride: Column) -> Column:
        can_advance = get("_cuts", index + stride - 1) <= sort_key
        return when(can_advance, index + stride).otherwise(index)

    strides = lit([1 << bit for bit in reversed(range((2 * sample_size).bit_length()))])
    # Coalesce makes this non-nullable, so filtering for split groups can skip the binary search.
    block_idx = coalesce(aggregate(strides, lit(0), bisect_step), lit(0))
    return df.withColumn(BLOCK, when(col("_cuts").isNotNull(), block_idx)).drop("_cuts")


def with_running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    total_col: str | None = None,
    weight_col: str | None = None,
) -> DataFrame:
    """Add each group's running row count (or sum of ``weight_col``) and, optionally, its total."""
    weight = col(weight_col) if weight_col else lit(1)
    block_sizes = _aggregate_blocks(df, keys, F.sum(weight).alias("_size"))
    block_offsets = block_sizes.select(
        *keys,
        BLOCK,
        F.sum("_size").over(_preceding_blocks_window(keys)).alias("_before"),
        F.sum("_size").over(Window.partitionBy(*keys)).alias("_all"),
    )
    block_window = _block_window(keys, order)
    unbounded_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counted = df.withColumns(
        {
            output_col: F.sum(weight).over(_cumulative_window(block_window)),
            "_here": F.sum(weight).over(unbounded_window),
        }
    ).join(block_offsets, [*keys, BLOCK], "left")
    output_exprs = {output_col: col(output_col) + coalesce("_before", lit(0))}
    if total_col:
        output_exprs[total_col] = coalesce("_all", "_here")
    return counted.withColumns(output_exprs).drop("_before", "_all", "_here")


def with_neighbours(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``previous`` and ``next``: the nearest non-null values before and after each row."""
    sort_key = struct(*order) if len(order) > 1 else col(order[0])
    masked_sort_key = when(col(value_col).isNotNull(), sort_key)
    boundary_values = _aggregate_blocks(
        df,
        keys,
        min_by(value_col, masked_sort_key).alias("_first"),
        max_by(value_col, masked_sort_key).alias("_last"),
    )
    group_window = Window.partitionBy(*keys).orderBy(BLOCK)
    block_neighbours = boundary_values.select(
        *keys,
        BLOCK,
        _nearest_non_null("lag", "_last").over(group_window).alias("_before"),
        _nearest_non_null("lead", "_first").over(group_window).alias("_after"),
    )
    block_window = _block_window(keys, order)
    joined = df.withColumns(
        {
            "previous": _nearest_non_null("lag", value_col).over(block_window),
            "next": _nearest_non_null("lead", value_col).over(block_window),
        }
    ).join(block_neighbours, [*keys, BLOCK], "left")
    return joined.withColumns(
        {
            "previous": coalesce("previous", "_before"),
            "next": coalesce("next", "_after"),
        }
    ).drop("_before", "_after")


def _nearest_non_null(window_func: str, value_col: str) -> Column:
    return expr(f"{window_func}(`{value_col}`) IGNORE NULLS")


def _aggregate_blocks(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    return df.filter(col(BLOCK).isNotNull()).groupBy(*keys, BLOCK).agg(*agg_exprs)


def _block_window(keys: Sequence[str], order: Sequence[str]):
    return Window.partitionBy(*keys, BLOCK).orderBy(*order)


def _cumulative_window(window):
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_blocks_window(keys: Sequence[str]):
    return (
        Window.partitionBy(*keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
