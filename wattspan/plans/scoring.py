"""Jobs that score daily meter usage with stored models and compute error metrics."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, count, lit, when

from wattspan.functions.errors import mae, rmse, error_metrics
from wattspan.operators import evaluation
from wattspan.operators.daily import DailyUsage
from wattspan.operators.features import FeatureSpec, build_feature_table
from wattspan.operators.forecasting import (
    HORIZON,
    backtest,
    forecast_ahead,
    score_rows,
    uses_only_features,
)
from wattspan.operators.segments import representatives
from wattspan.operators.splits import (
    TEST_SHARE,
    apply_scalers,
    chronological_split,
    fit_scalers,
)
from wattspan.operators.training import MODEL_NAME_COL, as_series, summarize_splits
from wattspan.sources.outputs import Outputs
from wattspan.sources.scratch import materialize

METER_DAY_RENAMES = {MODEL_NAME_COL: "meter", "period": "day"}


def count_days_before_test(
    usage: DailyUsage, spec: FeatureSpec, test_share: float
) -> int:
    """Count the lag warm-up and training days. All meters share a calendar, so one count applies."""
    n_feature_rows = max(0, usage.span.n_days - spec.reach)
    return spec.reach + math.floor(n_feature_rows * (1.0 - test_share))


def build_holdout_features(
    usage: DailyUsage, spec: FeatureSpec = FeatureSpec(), test_share: float = TEST_SHARE
) -> DataFrame:
    """Build the test rows of the feature table, using only the history they require."""
    n_test = max(0, usage.span.n_days - count_days_before_test(usage, spec, test_share))
    return build_feature_table(
        usage.last_days(spec.reach + n_test).dense("target"), spec
    )


def holdout_forecasts(
    usage: DailyUsage,
    models: DataFrame,
    spec: FeatureSpec = FeatureSpec(),
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Forecast each test day from observed features, skipping models that use unknown features."""
    compatible_models = models.filter(uses_only_features(spec.names)).withColumnRenamed(
        MODEL_NAME_COL, "meter"
    )
    test_df = build_holdout_features(usage, spec, test_share).withColumnRenamed(
        "target", "actual"
    )
    model_keys = ["meter", "model_id"]
    scored = score_rows(
        test_df.join(compatible_models.select(model_keys), "meter"),
        compatible_models,
        spec.names,
        model_keys,
    )
    return scored.select("meter", "day", "model_id", "actual", "forecast")


def report_unscored(
    usage: DailyUsage,
    models: DataFrame,
    out: Outputs,
    spec: FeatureSpec = FeatureSpec(),
) -> DataFrame:
    """Write the meters skipped by ``holdout_forecasts`` to ``unscored_meters``, with the reason."""
    compatibility = models.select(
        col(MODEL_NAME_COL).alias("meter"),
        uses_only_features(spec.names).alias("usable"),
    )
    reason = (
        when(col("usable").isNull(), "no_model")
        .when(~col("usable"), "unknown_feature")
        .when(usage.n_days <= spec.reach, "too_short")
    )
    meters = (
        usage.totals.select("meter").distinct().join(compatibility, "meter", "left")
    )
    return out.report(
        "unscored_meters", meters.select("meter", reason.alias("reason")).dropna()
    )


def model_metadata(usage: DailyUsage, models: DataFrame) -> DataFrame:
    """Reconstruct training metadata for models that were imported without it.

    Returns one row per model. Models that can't be scored have null metrics and a ``reason``.
    """
    features = build_feature_table(usage.dense("target")).withColumnsRenamed(
        {"meter": MODEL_NAME_COL, "day": "period"}
    )
    split_summary = summarize_splits(
        chronological_split(features, key=MODEL_NAME_COL, time="period")
    )
    forecasts = holdout_forecasts(usage, models).withColumnRenamed(
        "meter", MODEL_NAME_COL
    )
    reason = (
        when(col("meter").isNull(), "no_history")
        .when(~col("usable"), "unknown_feature")
        .when(col("n_test").isNull(), "too_short")
    )
    feature_names = array_join("features.feature_name", ",").alias("feature_names")
    return (
        models.select(
            MODEL_NAME_COL,
            "model_id",
            feature_names,
            uses_only_features(FeatureSpec().names).alias("usable"),
        )
        .join(
            usage.totals.select("meter").distinct(),
            col("meter") == col(MODEL_NAME_COL),
            "left",
        )
        .join(split_summary.drop("baseline", "learnable"), MODEL_NAME_COL, "left")
        .join(
            forecasts.groupBy(MODEL_NAME_COL).agg(*error_metrics()),
            MODEL_NAME_COL,
            "left",
        )
        .withColumn("reason", reason)
        .drop("meter", "usable")
    )


def seasonal_naive_errors(
    usage: DailyUsage, test_share: float = TEST_SHARE
) -> DataFrame:
    """Compute test errors for the seasonal naive baseline, which predicts the 7-day lag."""
    by_meter = build_holdout_features(usage, test_share=test_share).groupBy("meter")
    return by_meter.agg(count("*").alias("n_test"), *error_metrics("target", "lag_7"))


def report_errors_by_band(
    errors: DataFrame, activity: DataFrame, out: Outputs
) -> DataFrame:
    """Write ``meter_errors`` with each meter's zero-ratio band and return mean errors per band."""
    meter_errors = errors.join(activity, "meter").select(
        "meter", "band", "band_label", *evaluation.METRICS
    )
    return evaluation.mean_errors_by_band(out.write("meter_errors", meter_errors))


def forecast_meters(
    usage: DailyUsage, models: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Forecast ``horizon`` days beyond the usage history for every meter that has a model."""
    series = as_series(usage.dense(), "meter", "day", "kwh")
    return forecast_ahead(series, models, horizon).withColumnsRenamed(METER_DAY_RENAMES)


def example_forecasts(
    usage: DailyUsage, models: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return test and future forecasts for one example meter per cluster, for plotting.

    The example is the member closest to the centroid of the whole cluster, among those whose model
    can be scored. If there are none, the closest member is used, with null test forecasts.
    """
    scorable_meters = models.filter(uses_only_features(FeatureSpec().names)).select(
        col(MODEL_NAME_COL).alias("meter")
    )
    examples = representatives(usage, assignments, preferred=scorable_meters)
    examples = materialize(examples.select("cluster", "meter"), "examples")
    example_usage = usage.only(examples).stored()
    models = models.join(
        examples.select(col("meter").alias(MODEL_NAME_COL)), MODEL_NAME_COL, "left_semi"
    )
    actuals = build_holdout_features(example_usage).select(
        "meter", "day", col("target").alias("actual")
    )
    forecasts = holdout_forecasts(example_usage, models).drop("actual")
    test_df = actuals.join(forecasts, ["meter", "day"], "left")
    test_df = test_df.withColumn("phase", lit("test"))
    future_df = forecast_meters(example_usage, models).withColumn("phase", lit("ahead"))
    combined_df = test_df.unionByName(future_df, allowMissingColumns=True).join(
        examples, "meter"
    )
    return combined_df.select("cluster", "meter", "day", "phase", "actual", "forecast")


def backtest_errors(
    usage: DailyUsage,
    models: DataFrame,
    horizon: int = HORIZON,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Backtest over the test period and return MAE and RMSE per meter and forecast step."""
    series = as_series(usage.dense(), "meter", "day", "kwh")
    forecasts = backtest(
        series,
        models,
        count_days_before_test(usage, FeatureSpec(), test_share),
        horizon,
    )
    metric_inputs = col("actual"), col("forecast")
    return forecasts.groupBy(col(MODEL_NAME_COL).alias("meter"), "step").agg(
        count("*").alias("n_blocks"),
        mae(*metric_inputs).alias("mae"),
        rmse(*metric_inputs).alias("rmse"),
    )


def scale_features(
    usage: DailyUsage,
    out: Outputs,
    spec: FeatureSpec = FeatureSpec(),
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Standardize features using training statistics, and write those statistics to ``scalers``."""
    features = chronological_split(
        build_feature_table(usage.stored().dense("target"), spec), test_share
    )
    scalers = out.write("scalers", fit_scalers(features, spec.names))
    features = features.select("meter", "day", "split", "target", *spec.names)
    return apply_scalers(features, scalers, spec.names)
