"""Pivot long-format readings into wide files with one column per meter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from wattspan.functions.clock import floor_div
from wattspan.functions.values import collect_ordered_list
from wattspan.operators.blocks import BLOCK, assign_range_blocks, with_running_count
from wattspan.sources.scratch import materialize

METERS_PER_FILE = 370


def pivot_to_wide(
    long_df: DataFrame, value_col: str, meters_per_file: int = METERS_PER_FILE
) -> tuple[DataFrame, DataFrame]:
    """Return the rows and headers of wide files, assigning meters to files in name order.

    ``long_df`` must have at most one row per meter and timestamp. File names are sequential numbers
    starting at 1, and every file has a row for every distinct timestamp in ``long_df``.
    """
    meters_df = materialize(long_df.select("meter").distinct(), "meters")
    ranked_df = with_running_count(
        assign_range_blocks(meters_df, None, ["meter"]), [], ["meter"], "rank"
    )
    meter_index = col("rank") - 1
    layout_df = ranked_df.select(
        "meter",
        (floor_div(meter_index, meters_per_file) + 1).cast("string").alias("file_name"),
        pmod(meter_index, lit(meters_per_file)).cast("int").alias("column_no"),
    )
    layout_df = materialize(layout_df, "columns")

    timestamps_df = (
        long_df.select("ts").distinct().withColumn(BLOCK, col("ts").cast("date"))
    )
    timeline_df = materialize(
        with_running_count(timestamps_df, [], ["ts"], "row_no").drop(BLOCK), "times"
    )
    n_rows = timeline_df.count()
    headers_df = layout_df.groupBy("file_name").agg(
        collect_ordered_list("column_no", "meter").alias("meters"),
        lit(n_rows).cast("long").alias("n_rows"),
    )

    non_null_df = long_df.filter(col(value_col).isNotNull()).join(layout_df, "meter")
    entries_df = non_null_df.groupBy("file_name", "ts").agg(
        sort_array(collect_list(struct("column_no", value_col))).alias("entries")
    )
    row_numbers = explode(sequence(lit(1).cast("long"), "n_rows")).alias("row_no")
    spine_df = headers_df.select(
        "file_name", size("meters").alias("width"), row_numbers
    )
    sparse_df = spine_df.join(timeline_df, "row_no").join(
        entries_df, ["file_name", "ts"], "left"
    )
    return (
        sparse_df.select(
            "file_name", "row_no", "ts", _to_dense_cells(value_col).alias("cells")
        ),
        headers_df,
    )


def _to_dense_cells(value_col: str) -> Column:
    """Expand a row's sorted, sparse ``entries`` into a null-padded array of length ``width``."""

    def repeat_nulls(n: Column) -> Column:
        return array_repeat(lit(None).cast("double"), n)

    def left_pad_entry(entry: Column, index: Column) -> Column:
        n_filled = coalesce(get("entries", index - 1)["column_no"] + 1, lit(0))
        return concat(
            repeat_nulls(entry["column_no"] - n_filled), array(entry[value_col])
        )

    dense_cells = coalesce(flatten(transform("entries", left_pad_entry)), array())
    return F.slice(concat(dense_cells, repeat_nulls(col("width"))), 1, col("width"))
