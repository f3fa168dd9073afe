"""Rolling mean, standard deviation, min and max at a cost sublinear in the window size.

Spark re-aggregates the whole sliding frame for every row, so only short frames are evaluated
directly. Longer windows are split into short tiles, whose partial aggregates are fetched with
constant-cost lags and merged. For numerical stability, variances are merged using deviations from
the mean rather than differences of large squares.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

STATISTICS = ("mean", "std", "min", "max")

# Partial aggregates for a short frame, with defaults for an empty one. Avoiding null checks keeps
# Spark's generated code for the merge small enough for the JVM to compile.
_SUMMARY_AGGREGATES = {
    "n": (count, 0.0),
    "sum": (F.sum, 0.0),
    "mean": (avg, 0.0),
    "variance": (var_pop, 0.0),
    "min": (F.min, math.inf),
    "max": (F.max, -math.inf),
}
_EMPTY_SUMMARY = "struct({})".format(
    ", ".join(
        f"double('{default}') AS {name}"
        for name, (_, default) in _SUMMARY_AGGREGATES.items()
    )
)


def rolling_names(window_sizes: Sequence[int]) -> list[str]:
    return [f"roll_{statistic}_{n}" for n in window_sizes for statistic in STATISTICS]


def with_rolling_stats(
    df: DataFrame,
    value_col: str,
    window: WindowSpec,
    window_sizes: Sequence[int],
    shift: int = 0,
) -> DataFrame:
    """Add the ``rolling_names`` columns over windows ending ``shift`` rows back, ignoring nulls.

    Uses the sample standard deviation, or 0 if there are fewer than two values.
    """
    max_tile_size = math.ceil(math.sqrt(max(window_sizes, default=1)))
    frame_cols = {}
    tile_cols = {}
    tiles_by_window = {n: [] for n in window_sizes}
    for n, tiles in tiles_by_window.items():
        for offset in range(0, n, max_tile_size):
            size = min(max_tile_size, n - offset)
            frame, tile = f"_frame_{size}", f"_tile_{size}_{offset}"
            if frame not in frame_cols:
                frame_cols[frame] = _summarize_frame(
                    value_col, window.rowsBetween(1 - size - shift, -shift)
                )
            lagged = expr(f"lag({frame}, {offset}, {_EMPTY_SUMMARY})").over(window)
            tile_cols[tile] = lagged if offset else col(frame)
            tiles.append(tile)

    count_cols, stat_cols, std_cols = {}, {}, {}
    for n, tiles in tiles_by_window.items():
        mean_col, std_col, min_col, max_col = rolling_names([n])
        count_cols[f"_n_{n}"] = _sum_over_tiles("{0}.n", tiles)
        stat_cols[mean_col] = try_divide(_sum_over_tiles("{0}.sum", tiles), f"_n_{n}")
        mean_delta = f"({{0}}.mean - coalesce({mean_col}, 0))"
        sum_of_squares = _sum_over_tiles(
            f"{{0}}.n * ({{0}}.variance + {mean_delta} * {mean_delta})", tiles
        )
        minimum = least(lit(math.inf), *(f"{tile}.min" for tile in tiles))
        maximum = greatest(lit(-math.inf), *(f"{tile}.max" for tile in tiles))
        stat_cols[min_col], stat_cols[max_col] = (
            when(col(f"_n_{n}") > 0, bound) for bound in (minimum, maximum)
        )
        stddev = sqrt(sum_of_squares / (col(f"_n_{n}") - 1))
        std_cols[std_col] = when(col(min_col) < col(max_col), stddev).otherwise(0.0)

    output_cols = [*df.columns, *rolling_names(window_sizes)]
    for new_cols in (frame_cols, tile_cols, count_cols, stat_cols, std_cols):
        df = df.withColumns(new_cols)
    return df.select(output_cols)


def _summarize_frame(value_col: str, frame: WindowSpec) -> Column:
    fields = (
        coalesce(aggregate(value_col).over(frame).cast("double"), lit(default)).alias(
            name
        )
        for name, (aggregate, default) in _SUMMARY_AGGREGATES.items()
    )
    return struct(*fields)


def _sum_over_tiles(expr_template: str, tiles: Sequence[str]) -> Column:
    return expr(" + ".join(expr_template.format(tile) for tile in tiles))
