"""Storage, forecasting and evaluation queries for pretrained models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattspan.operators import evaluation
from wattspan.operators.activity import meter_activity
from wattspan.operators.forecasting import HORIZON
from wattspan.operators.profiling import level_and_volatility
from wattspan.plans import deliveries, modelling, scoring
from wattspan.queries.shared import read_daily_usage, load_group_clusters, saved_models
from wattspan.sources.dataset import read_table
from wattspan.sources.model_store import describe_models
from wattspan.sources.outputs import Outputs


def _holdout_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.holdout_forecasts(
        read_daily_usage(spark, data_dir), saved_models(spark, data_dir)
    )


def model_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full log of saved models into a model store and summarize its contents."""
    store = modelling.get_model_store(Outputs(spark))
    deliveries.load_saves(read_table(spark, data_dir, "saved_models"), store)
    return describe_models(store.models())


def holdout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each meter's test days from observed features using its stored model."""
    usage = read_daily_usage(spark, data_dir)
    models = saved_models(spark, data_dir)
    scoring.report_unscored(usage, models, Outputs(spark))
    return scoring.holdout_forecasts(usage, models)


def holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and MAPE for each stored model on its meter's test set."""
    return evaluation.model_errors(_holdout_forecasts(spark, data_dir))


def model_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's feature order, split sizes and dates, last training target and errors."""
    return scoring.model_metadata(
        read_daily_usage(spark, data_dir), saved_models(spark, data_dir)
    )


def relative_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SMAPE, weighted MAPE and NRMSE (RMSE / mean absolute actual) per stored model."""
    return evaluation.relative_errors(_holdout_forecasts(spark, data_dir))


def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test errors for the seasonal naive baseline, which predicts the 7-day lag."""
    return scoring.seasonal_naive_errors(read_daily_usage(spark, data_dir))


def errors_by_zero_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the stored models' errors, banding meters by their fraction of zero-usage days."""
    usage = read_daily_usage(spark, data_dir)
    models = saved_models(spark, data_dir)
    errors = evaluation.model_errors(scoring.holdout_forecasts(usage, models))
    return scoring.report_errors_by_band(errors, meter_activity(usage), Outputs(spark))


def error_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the stored models' errors with each meter's zero ratio, volatility and mean usage."""
    usage = read_daily_usage(spark, data_dir)
    models = saved_models(spark, data_dir)
    errors = evaluation.model_errors(scoring.holdout_forecasts(usage, models))
    meter_stats = errors.join(meter_activity(usage), "meter").join(
        level_and_volatility(usage), "meter"
    )
    return evaluation.error_correlations(
        meter_stats, ["zero_ratio", "volatility", "mean_kwh"]
    )


def recursive_forecast(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON
) -> DataFrame:
    """Forecast ``horizon`` days per meter, using each prediction in the next day's features."""
    usage = read_daily_usage(spark, data_dir)
    models = saved_models(spark, data_dir)
    return Outputs(spark).write(
        "forecasts", scoring.forecast_meters(usage, models, horizon)
    )


def recursive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's backtest errors at each step of a 30-day recursive forecast."""
    return scoring.backtest_errors(
        read_daily_usage(spark, data_dir), saved_models(spark, data_dir)
    )


def cluster_example_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actuals, test forecasts and a month-ahead forecast for a typical meter per load group."""
    usage, assignments = load_group_clusters(spark, data_dir)
    return scoring.example_forecasts(usage, saved_models(spark, data_dir), assignments)
