"""Chronological splits, so that models never train on rows later than their evaluation rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    row_number,
    when,
)
from pyspark.sql.types import StructType

from wattspan.functions.clock import floor_div
from wattspan.operators.model_rows import to_feature_matrix, to_single_row_list_array
from wattspan.sources.dataset import MODEL_SCHEMA

TEST_SHARE = 0.2
N_FOLDS = 3

# The rolling standard deviation of a strictly periodic series is constant apart from floating-point
# error. Scaling must not amplify that noise to unit variance.
ROUNDING_TOLERANCE = 1e-12


def chronological_split(
    df: DataFrame, test_share: float = TEST_SHARE, key: str = "meter", time: str = "day"
) -> DataFrame:
    """Add ``row_no``, ``n_train`` and ``split``, assigning each series' earliest rows to train."""
    if not 0 < test_share < 1:
        raise ValueError("the test share must lie between 0 and 1")
    time_window = Window.partitionBy(key).orderBy(time)
    full_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_df = df.withColumns(
        {
            "row_no": row_number().over(time_window).cast("long"),
            "n_train": floor(count("*").over(full_window) * (1.0 - test_share)),
        }
    )
    is_train = col("row_no") <= col("n_train")
    return numbered_df.withColumn("split", when(is_train, "train").otherwise("test"))


def expanding_folds(split_df: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Replicate training rows per ``fold`` and set their ``role`` to train or validate.

    The validation sets are consecutive, equal-sized blocks at the end of the training rows. Each
    fold trains on all rows before its validation block.
    """
    fold_size = floor_div(col("n_train"), n_folds + 1)
    train_end = col("n_train") - (n_folds - col("fold")) * fold_size
    return (
        split_df.filter((col("split") == "train") & (fold_size > 0))
        .withColumn("fold", explode(lit(list(range(n_folds)))))
        .filter(col("row_no") <= train_end + fold_size)
        .withColumn(
            "role", when(col("row_no") <= train_end, "train").otherwise("validate")
        )
    )


def fit_scalers(
    split_df: DataFrame, feature_cols: Sequence[str], key: str = "meter"
) -> DataFrame:
    """Return each feature's training mean and scale per series, in the model ``features`` format.

    The scale is the population standard deviation, or 1 for a feature that is constant in training.
    Nulls are ignored. Series length is bounded by the calendar, so each is loaded as one matrix.
    """

    def fit_series_scalers(series: pa.Table) -> pa.Table:
        x = to_feature_matrix(series, feature_cols)
        is_valid = np.column_stack(
            [series[name].is_valid().to_numpy() for name in feature_cols]
        )
        x_min = np.fmin.reduce(x)
        x_max = x.max(axis=0, where=is_valid, initial=-np.inf)
        has_variance = x_max - x_min > ROUNDING_TOLERANCE * np.abs(x_max)
        center = np.where(has_variance, x.mean(axis=0, where=is_valid), x_min)
        scalers = {
            "feature_name": list(feature_cols),
            "center": pa.array(center, mask=~is_valid.any(axis=0)),
            "spread": np.where(has_variance, x.std(axis=0, where=is_valid), 1.0),
        }
        return pa.table(
            {key: series[key][:1], "features": to_single_row_list_array(scalers)}
        )

    double_cols = (col(name).cast("double") for name in feature_cols)
    train_df = split_df.filter(col("split") == "train").select(key, *double_cols)
    features_field = StructType.fromDDL(MODEL_SCHEMA)["features"]
    return train_df.groupBy(key).applyInArrow(
        fit_series_scalers, StructType([train_df.schema[key], features_field])
    )


def apply_scalers(
    df: DataFrame,
    scalers_df: DataFrame,
    feature_cols: Sequence[str],
    key: str = "meter",
) -> DataFrame:
    """Standardize the features of historical or future rows, dropping series without a scaler."""
    scaler_exprs, scaled_cols = [], {}
    for position, name in enumerate(feature_cols):
        scaler_exprs += [
            f"features[{position}].{field} AS {field}_{position}"
            for field in ("center", "spread")
        ]
        scaled_cols[name] = expr(f"(`{name}` - center_{position}) / spread_{position}")
    return (
        df.join(scalers_df.selectExpr(key, *scaler_exprs), key)
        .withColumns(scaled_cols)
        .select(df.columns)
    )
