"""Batch scoring and recursive multi-step forecasting with stored models.

Models are co-partitioned with their series in one shuffle; neither side is broadcast or collected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_max,
    array_min,
    coalesce,
    col,
    flatten,
    least,
    lit,
    regexp_extract,
    sequence,
    struct,
    transform,
    when,
)

from wattspan.functions.calendar import CALENDAR_FEATURES, calendar_columns
from wattspan.functions.periods import DayFrequency, Frequency
from wattspan.functions.values import from_log_scale, collect_ordered_list
from wattspan.operators.model_rows import MODEL_COLUMNS, Model, to_feature_matrix
from wattspan.operators.training import MODEL_NAME_COL
from wattspan.session import get_shuffle_partitions
from wattspan.sources.model_store import VERSION_KEYS

HORIZON = 30

_SIZED_FEATURE_PATTERN = (
    r"^(lag|diff|roll_mean|roll_std|roll_min|roll_max)_0*([1-9][0-9]*)$"
)
# Unrecognized features default to the latest value if their name contains one of these, else to 0.
_HISTORY_FEATURE_KEYWORDS = ("lag", "roll", "diff")


def check_horizon(horizon: int) -> None:
    if horizon < 1:
        raise ValueError("the horizon must be at least 1")


def uses_only_features(feature_names: Sequence[str]) -> Column:
    """Return a predicate that is true if all of a model's features are in ``feature_names``."""
    return F.size(array_except("features.feature_name", lit(list(feature_names)))) == 0


def _feature_window_size(feature: Column) -> Column:
    return regexp_extract(feature, _SIZED_FEATURE_PATTERN, 2).try_cast("double")


def required_history_length() -> Column:
    """Return the number of most recent values that a model's features can depend on."""
    return (
        coalesce(
            array_max(transform("features.feature_name", _feature_window_size)), lit(0)
        )
        + 1
    )


def required_history_ranges() -> Column:
    """Return the lookback ranges for a model's first step, as ``farthest`` and ``nearest`` offsets
    from the latest period. That period is always included as the fallback for missing history.
    """

    def get_lookback_range(feature: Column) -> Column:
        kind = regexp_extract(feature, _SIZED_FEATURE_PATTERN, 1)
        size = coalesce(_feature_window_size(feature), lit(1))
        farthest = when(kind == "diff", size).otherwise(size - 1)
        nearest = when(kind.startswith("roll"), 0).otherwise(farthest)
        return struct(farthest.alias("farthest"), nearest.alias("nearest"))

    return array_distinct(
        transform(array_append("features.feature_name", "lag_1"), get_lookback_range)
    )


def score_rows(
    df: DataFrame,
    models: DataFrame,
    feature_cols: Sequence[str],
    keys: Sequence[str] = (MODEL_NAME_COL,),
) -> DataFrame:
    """Score rows with the model matching their ``keys``, replacing features with ``forecast``.

    Rows without a matching model are dropped. All rows for a key are scored in one task, so a
    model shared by many series needs a salted key.
    """
    passthrough_cols = [name for name in df.columns if name not in feature_cols]
    schema = df.select(passthrough_cols).schema.toNullable().add("score", "double")

    def score_group(inputs: pa.Table, model_table: pa.Table) -> pa.Table:
        if not (len(inputs) and len(model_table)):
            return pa.table({})
        model = Model.from_row(model_table, 0)
        columns = {name: inputs[name] for name in passthrough_cols}
        return pa.table(
            columns | {"score": model.score(to_feature_matrix(inputs, model.names))}
        )

    model_keys = {name: f"model_{name}" for name in keys}
    keyed_models = models.select(*keys, *MODEL_COLUMNS).withColumnsRenamed(model_keys)
    cogrouped = df.groupBy(*keys).cogroup(keyed_models.groupBy(*model_keys.values()))
    scored = cogrouped.applyInArrow(score_group, schema)
    return scored.select(
        *passthrough_cols, from_log_scale(col("score")).alias("forecast")
    )


def histories(series: DataFrame) -> DataFrame:
    """Return each gap-free series' ``last`` period and ordered ``history`` of non-null targets."""
    history = array_compact(collect_ordered_list("period", "target")).alias("history")
    df = series.groupBy(MODEL_NAME_COL).agg(F.max("period").alias("last"), history)
    return df.filter(F.size("history") > 0)


def forecast_ahead(
    series: DataFrame,
    models: DataFrame,
    horizon: int = HORIZON,
    frequency: Frequency = DayFrequency(),
) -> DataFrame:
    """Forecast ``horizon`` periods after the end of every series that has a model."""
    required_lengths = models.select(
        *VERSION_KEYS, required_history_length().alias("needed")
    )
    tail_length = least("needed", F.size("history")).cast("int")
    tail_cols = {
        "history": F.slice("history", -tail_length, tail_length),
        "origins": array(tail_length),
    }
    origins_df = (
        histories(series)
        .join(required_lengths, MODEL_NAME_COL)
        .withColumns(tail_cols)
        .drop("needed")
    )
    forecasts = forecast_from(origins_df, models, horizon, frequency)
    return forecasts.select(MODEL_NAME_COL, "step", "period", "model_id", "forecast")


def backtest(
    series: DataFrame, models: DataFrame, n_observed: int, horizon: int = HORIZON
) -> DataFrame:
    """Run a rolling-origin backtest after the first ``n_observed`` days, in blocks of ``horizon``.

    Each block uses only the days before it. Output includes ``step``, ``actual`` and ``forecast``.
    """
    history_length = F.size("history")
    origins = sequence(lit(n_observed), history_length - 1, lit(horizon))
    origins_df = (
        histories(series)
        .filter(history_length > n_observed)
        .withColumn("origins", origins)
    )
    origins_df = origins_df.join(models.select(*VERSION_KEYS), MODEL_NAME_COL)
    return forecast_from(origins_df, models, horizon, DayFrequency()).filter(
        col("actual").isNotNull()
    )


def forecast_from(
    origins_df: DataFrame, models: DataFrame, horizon: int, frequency: Frequency
) -> DataFrame:
    """Forecast from each of ``origins``, given as counts of ``history`` values treated as observed.

    Each forecast is appended to the history before the next step. Window functions cannot express
    this recursion, so each series is forecast inside a task, using calendar features precomputed
    by Spark. ``origins_df`` must include ``model_id``: model versions are selected from the store
    by the same join key, so the models are shuffled only once.
    """
    check_horizon(horizon)

    def build_calendar_features(position: Column) -> Column:
        columns = calendar_columns(frequency.label(col("first_slot") + position))
        return array(*(columns[name].cast("double") for name in CALENDAR_FEATURES))

    forecast_positions = sequence(
        array_min("origins"), array_max("origins") + horizon - 1
    )
    inputs = (
        origins_df.repartition(
            get_shuffle_partitions(origins_df.sparkSession), *VERSION_KEYS
        )
        .join(models.select(*VERSION_KEYS, *MODEL_COLUMNS).hint("merge"), VERSION_KEYS)
        .withColumn("first_slot", frequency.slot(col("last")) - F.size("history") + 1)
        .withColumn(
            "calendar", flatten(transform(forecast_positions, build_calendar_features))
        )
    )
    passthrough_cols = [MODEL_NAME_COL, "model_id", "first_slot"]
    schema = (
        f"{MODEL_NAME_COL} string, model_id long, first_slot long, "
        "position long, step int, actual double, forecast double"
    )

    def forecast_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                forecast_arrays = _forecast_row(batch, row_index, horizon)
                n_steps = len(forecast_arrays["step"])
                key_arrays = {
                    name: pa.repeat(batch[name][row_index], n_steps)
                    for name in passthrough_cols
                }
                yield pa.record_batch(key_arrays | forecast_arrays)

    period = frequency.label(col("first_slot") + col("position"))
    return (
        inputs.mapInArrow(forecast_batches, schema)
        .withColumn("period", period)
        .drop("first_slot", "position")
    )


def _forecast_row(batch: pa.RecordBatch, row_index: int, horizon: int) -> dict:
    history, origins, calendar = (
        batch[name][row_index].values.to_numpy()
        for name in ("history", "origins", "calendar")
    )
    positions = origins[:, None] + np.arange(horizon)
    calendar_features = calendar.reshape(-1, len(CALENDAR_FEATURES))[
        positions - origins.min()
    ]
    positions = positions.ravel()
    return {
        "position": positions,
        "step": np.tile(np.arange(1, horizon + 1, dtype=np.int32), len(origins)),
        "actual": pa.array(
            history.take(positions, mode="clip"), mask=positions >= len(history)
        ),
        "forecast": _forecast_recursively(
            Model.from_row(batch, row_index), history, origins, calendar_features
        ).ravel(),
    }


def _forecast_recursively(
    model: Model,
    history: np.ndarray,
    origins: np.ndarray,
    calendar_features: np.ndarray,
) -> np.ndarray:
    """Return forecasts indexed by origin and step. Histories are right-aligned and NaN-padded."""
    horizon = calendar_features.shape[1]
    max_length = origins.max()
    paths = np.full((len(origins), max_length + horizon), np.nan)
    for path, origin in zip(paths, origins):
        path[max_length - origin : max_length] = history[:origin]
    parsed_features = [_parse_feature_name(name) for name in model.names]
    inputs = np.zeros((len(origins), len(parsed_features)))
    for step in range(horizon):
        past_values = paths[:, : max_length + step]
        history_lengths = origins + step
        for col_index, (kind, size) in enumerate(parsed_features):
            if kind == "calendar":
                inputs[:, col_index] = calendar_features[:, step, size]
            elif kind:
                inputs[:, col_index] = _compute_history_feature(
                    kind, size, past_values, history_lengths
                )
        paths[:, max_length + step] = np.expm1(model.score(inputs))
    return paths[:, max_length:]


def _parse_feature_name(name: str) -> tuple[str | None, int]:
    if name in CALENDAR_FEATURES:
        return "calendar", CALENDAR_FEATURES.index(name)
    if match := re.match(_SIZED_FEATURE_PATTERN, name):
        return match[1], int(match[2])
    return (
        "lag" if any(keyword in name for keyword in _HISTORY_FEATURE_KEYWORDS) else None
    ), 1


def _compute_history_feature(
    kind: str, size: int, past_values: np.ndarray, history_lengths: np.ndarray
) -> np.ndarray:
    """Compute one feature with the semantics of ``next_step_features``, vectorized over origins."""
    size = min(size, past_values.shape[1] + 1)
    if kind in ("lag", "diff"):
        offset = size if kind == "lag" else size + 1
        lagged = past_values[
            np.arange(len(past_values)),
            np.where(history_lengths >= offset, -offset, -1),
        ]
        return lagged if kind == "lag" else past_values[:, -1] - lagged
    window = past_values[:, -size:]
    n = np.minimum(history_lengths, size)
    if kind in ("roll_min", "roll_max"):
        return (np.fmin if kind == "roll_min" else np.fmax).reduce(window, axis=1)
    is_valid = ~np.isnan(window)
    mean = window.sum(axis=1, where=is_valid) / n
    if kind == "roll_mean":
        return mean
    return np.sqrt(
        np.square(window - mean[:, None]).sum(axis=1, where=is_valid)
        / np.maximum(n - 1, 1)
    )
