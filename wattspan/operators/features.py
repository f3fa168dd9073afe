"""Calendar, lag, rolling and difference features for gap-free time series.

Offsets are row-based, so the input must be resampled first. All windows share the same
partitioning and sort order, and each series has at most one row per calendar period.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    lit,
    row_number,
    stddev_samp,
    when,
)

from wattspan.functions.calendar import CALENDAR_FEATURES, calendar_columns
from wattspan.functions.periods import DayFrequency, Frequency
from wattspan.operators.rolling import rolling_names, with_rolling_stats


@dataclass(frozen=True)
class FeatureSpec:
    """Configuration of lag, rolling window and difference features.

    By default, rolling windows and differences include the current row, which leaks the target
    to the model. With ``causal`` they end one row earlier, as required for forecasting.
    """

    # Default lags, rolling window sizes and difference offsets, in periods.
    lags: Sequence[int] = (1, 2, 3, 7, 14, 30, 365)
    frames: Sequence[int] = (7, 14, 30, 90)
    diffs: Sequence[int] = (1, 7, 30)
    causal: bool = False

    def __post_init__(self):
        if any(size < 1 for size in (*self.lags, *self.frames, *self.diffs)):
            raise ValueError("lags, frames and differences must be at least 1")

    @property
    def lag_names(self) -> list[str]:
        return [f"lag_{k}" for k in self.lags]

    @property
    def rolling_names(self) -> list[str]:
        return rolling_names(self.frames)

    @property
    def diff_names(self) -> list[str]:
        return [f"diff_{d}" for d in self.diffs]

    @property
    def names(self) -> list[str]:
        return [
            *CALENDAR_FEATURES,
            *self.lag_names,
            *self.rolling_names,
            *self.diff_names,
        ]

    @property
    def reach(self) -> int:
        """The maximum lookback of any feature, in rows."""
        shift = int(self.causal)
        lookbacks = [n - 1 + shift for n in self.frames] + [
            d + shift for d in self.diffs
        ]
        return max([0, *self.lags, *lookbacks])


CAUSAL = FeatureSpec(causal=True)


def with_features(
    series: DataFrame,
    spec: FeatureSpec = FeatureSpec(),
    key: str = "meter",
    time: str = "day",
) -> DataFrame:
    """Add all features of ``target``, null where the lookback precedes the series or hits a gap."""
    window = Window.partitionBy(key).orderBy(time)
    shift = int(spec.causal)

    def lag_target(offset: int) -> Column:
        return lag("target", offset).over(window) if offset else col("target")

    offset_features = {f"lag_{k}": lag_target(k) for k in spec.lags}
    offset_features |= {
        f"diff_{d}": lag_target(shift) - lag_target(d + shift) for d in spec.diffs
    }
    df = with_rolling_stats(series, "target", window, spec.frames, shift).withColumns(
        offset_features
    )
    return df.withColumns(calendar_columns(col(time))).select(
        *series.columns, *spec.names
    )


def build_feature_table(
    series: DataFrame,
    spec: FeatureSpec = FeatureSpec(),
    key: str = "meter",
    time: str = "day",
) -> DataFrame:
    """Apply ``with_features`` and drop rows with a null target or feature.

    Rolling features are only null-checked when no other column implies they are non-null. This
    lets Spark prune these expensive columns when a query selects only dates or targets.
    """
    required_cols = ["target", *spec.lag_names, *spec.diff_names]
    if spec.causal and not spec.diffs:
        required_cols += spec.rolling_names
    return with_features(series, spec, key, time).dropna(subset=required_cols)


def with_moving_averages(
    series: DataFrame, value_col: str, window_sizes: Sequence[int] = (7, 30)
) -> DataFrame:
    """Add trailing means ``mean_<n>``, each null unless its window has n non-null values."""
    windows = {
        n: Window.partitionBy("meter").orderBy("day").rowsBetween(1 - n, 0)
        for n in window_sizes
    }
    return series.withColumns(
        {
            f"mean_{n}": when(
                count(value_col).over(window) == n, avg(value_col).over(window)
            )
            for n, window in windows.items()
        }
    )


def forward_fill(value_col: str, key: str = "meter", time: str = "day") -> Column:
    """Fill nulls in a resampled series with the last non-null value."""
    window = (
        Window.partitionBy(key).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    )
    return last(value_col, ignorenulls=True).over(window)


def weekend_interactions(spec: FeatureSpec = FeatureSpec()) -> dict[str, Column]:
    """Build interaction columns for ``with_features`` output: rolling means on weekends, else 0."""
    is_weekend = col("is_weekend") == 1
    return {
        f"weekend_roll_mean_{n}": when(is_weekend, col(f"roll_mean_{n}")).otherwise(0.0)
        for n in spec.frames
    }


def next_step_features(
    series: DataFrame,
    spec: FeatureSpec = FeatureSpec(),
    key: str = "meter",
    time: str = "day",
    frequency: Frequency = DayFrequency(),
) -> DataFrame:
    """Compute features for the first period after the end of each series.

    If the history is too short, lags fall back to the latest value and differences to 0.
    """
    recency_rank = row_number().over(Window.partitionBy(key).orderBy(desc(time)))

    def lag_target(offset: int) -> Column:
        return F.max(when(col("age") == offset, col("target")))

    columns = {f"lag_{k}": coalesce(lag_target(k), lag_target(1)) for k in spec.lags}
    for n in spec.frames:
        recent = when(col("age") <= n, col("target"))
        stddev = coalesce(stddev_samp(recent), lit(0.0))
        columns |= zip(
            rolling_names([n]), (avg(recent), stddev, F.min(recent), F.max(recent))
        )
    columns |= {
        f"diff_{d}": coalesce(lag_target(1) - lag_target(d + 1), lit(0.0))
        for d in spec.diffs
    }
    recent_by_key = (
        series.withColumn("age", recency_rank)
        .filter(col("age") <= spec.reach + 1)
        .groupBy(key)
    )
    df = recent_by_key.agg(
        frequency.label(frequency.slot(F.max(time)) + 1).alias(time),
        *(column.alias(name) for name, column in columns.items()),
    )
    return df.withColumns(calendar_columns(col(time))).select(key, time, *spec.names)


def with_external_features(
    series: DataFrame, meters: DataFrame, holidays: DataFrame, weather: DataFrame
) -> DataFrame:
    """Add ``is_holiday`` and ``temp_c`` for each row's day in its meter's district.

    Holidays and weather are first aggregated to one row per join key, so duplicates cannot cause
    join fan-out.
    """
    day = col("holiday_date").alias("day")
    global_holidays = holidays.filter(col("station_id").isNull()).groupBy(day)
    station_records = weather.select(
        "station_id", col("obs_date").alias("day"), "temp_c"
    ).unionByName(
        holidays.select("station_id", day, lit(1).alias("local")),
        allowMissingColumns=True,
    )
    station_features = station_records.groupBy("station_id", "day").agg(
        avg("temp_c").alias("temp_c"), F.max("local").alias("local")
    )
    joined = (
        series.join(meters.select("meter", "station_id"), "meter", "left")
        .join(station_features, ["station_id", "day"], "left")
        .join(global_holidays.agg(lit(1).alias("general")), "day", "left")
    )
    is_holiday = coalesce("general", "local", lit(0)).alias("is_holiday")
    return joined.select(*series.columns, is_holiday, "temp_c")
