"""Tests for features, splits and scaling with non-default settings."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tests.support import assert_results_equal, date_range, create_df, collect_sorted
from wattspan.operators.features import (
    FeatureSpec,
    build_feature_table,
    next_step_features,
    with_features,
)
from wattspan.operators.splits import (
    apply_scalers,
    chronological_split,
    expanding_folds,
    fit_scalers,
)


def create_series_df(spark, values, start_date="2020-02-25"):
    rows = [
        ("m", day, value)
        for day, value in zip(date_range(start_date, len(values)), values)
    ]
    return create_df(spark, rows, "meter string, day date, target double")


@pytest.mark.parametrize("causal", [False, True])
@pytest.mark.parametrize("frames", [(1,), (2, 3), (5, 16, 17), (400,)])
def test_rolling_statistics_match_numpy(spark, frames, causal):
    rng = random.Random(1)
    values = [rng.choice([None, 1e9 + rng.random(), 1e9]) for _ in range(150)]
    values[40:70] = [None] * 30
    spec = FeatureSpec(lags=(), frames=frames, diffs=(), causal=causal)
    actual = (
        with_features(create_series_df(spark, values), spec)
        .orderBy("day")
        .select(spec.rolling_names)
    )
    for index, row in enumerate(actual.collect()):
        end, expected = index + 1 - causal, []
        for n in frames:
            non_null_values = [
                value for value in values[max(0, end - n) : end] if value is not None
            ]
            stddev = np.std(non_null_values, ddof=1) if len(non_null_values) > 1 else 0
            mean = np.mean(non_null_values) if non_null_values else None
            expected += [
                mean,
                stddev,
                min(non_null_values, default=None),
                max(non_null_values, default=None),
            ]
        assert list(row) == pytest.approx(expected, abs=1e-6)


def test_drops_rows_with_all_null_rolling_window(spark):
    spec = FeatureSpec(lags=(), frames=(2,), diffs=(), causal=True)
    features_df = build_feature_table(
        create_series_df(spark, [1.0, 2.0, None, None, 3.0, 4.0]), spec
    )
    assert collect_sorted(features_df, "target", "roll_mean_2") == [(2, 1), (4, 3)]


def test_next_step_features_use_fallbacks_for_short_history(spark):
    spec = FeatureSpec(lags=(1, 3, 7), frames=(3,), diffs=(1, 7))
    row = next_step_features(
        create_series_df(spark, [1.0, 2.0, 4.0, 8.0]), spec
    ).first()
    assert (str(row.day), row.dayofweek, row.dayofyear) == ("2020-02-29", 5, 60)
    assert (row.is_weekend, row.is_month_end) == (1, 1)
    assert (row.lag_1, row.lag_3, row.lag_7, row.diff_1, row.diff_7) == (8, 2, 8, 4, 0)
    assert (row.roll_mean_3, row.roll_std_3) == pytest.approx((4.666667, 3.055050))


def test_causal_features_match_next_step_features(spark):
    spec = FeatureSpec(lags=(1, 9), frames=(4, 11), diffs=(1, 12), causal=True)
    values = [float(n * n % 17) for n in range(30)]
    last_row_df = (
        build_feature_table(create_series_df(spark, values), spec)
        .orderBy(desc("day"))
        .limit(1)
    )
    assert_results_equal(
        last_row_df.drop("target"),
        next_step_features(create_series_df(spark, values[:-1]), spec),
    )


def test_rejects_invalid_lag_and_test_share(spark):
    with pytest.raises(ValueError, match="at least 1"):
        FeatureSpec(lags=(0,))
    with pytest.raises(ValueError, match="between 0 and 1"):
        chronological_split(create_series_df(spark, [1.0]), test_share=1)


def test_split_and_fold_boundaries_for_four_year_series(spark):
    split_df = chronological_split(
        build_feature_table(create_series_df(spark, [1.0] * 1462))
    )
    assert collect_sorted(split_df.groupBy("split").count()) == [
        ("test", 220),
        ("train", 877),
    ]
    fold_ranges_df = (
        expanding_folds(split_df)
        .groupBy("fold", "role")
        .agg(F.min("row_no"), F.max("row_no"))
    )
    assert [row[2:] for row in collect_sorted(fold_ranges_df)] == [
        (1, 220),
        (221, 439),
        (1, 439),
        (440, 658),
        (1, 658),
        (659, 877),
    ]


def test_split_size_uses_floating_point_arithmetic(spark):
    split_df = chronological_split(create_series_df(spark, [1.0] * 90), test_share=0.3)
    assert split_df.where("split = 'train'").count() == 62


def test_scalers_fit_on_training_rows_and_ignore_rounding_noise(spark):
    spec = FeatureSpec(lags=(21,), frames=(21,), diffs=())
    weekly_pattern = [0.1, 0.7, 1.3, 0.2, 9.9, 4.4, 0.3]
    split_df = chronological_split(
        build_feature_table(create_series_df(spark, weekly_pattern * 12 + [1e6]), spec)
    )
    feature_names = ["lag_21", "roll_std_21"]
    scaled_df = apply_scalers(
        split_df, fit_scalers(split_df, feature_names), feature_names
    ).where("split = 'train'")
    actual = pd.DataFrame(collect_sorted(scaled_df, *feature_names))
    assert list(actual.mean()) == pytest.approx([0, 0], abs=1e-9)
    assert list(actual.std(ddof=0)) == pytest.approx([1, 0], abs=1e-9)


def test_fit_scalers_avoids_explode_and_skips_nulls(spark, capsys):
    values = [
        (1, 5.0, None),
        (None, 5.0, None),
        (3, None, None),
        (3, 5.0, None),
        (1, 5.0, None),
    ]
    rows = [(meter, "train", *row) for meter in ("m", None) for row in values]
    rows += [(meter, "test", 90, 90.0, 90.0) for meter in ("m", "new")]
    rows = create_df(
        spark, rows, "meter string, split string, a int, b double, c double"
    )
    scalers_df = fit_scalers(rows, ["b", "a", "c"])
    scalers_df.explain()
    assert "Generate" not in capsys.readouterr().out
    expected = [("b", 5, 1), ("a", 2, 1), ("c", None, 1)]
    assert dict(scalers_df.collect()) == {"m": expected, None: expected}
