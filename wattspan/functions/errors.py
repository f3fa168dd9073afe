"""Forecast error metrics, as aggregate expressions over actual and forecast columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, greatest, lit, sqrt, try_divide


def mse(actual: Column, forecast: Column) -> Column:
    error = actual - forecast
    return avg(error * error)


def rmse(actual: Column, forecast: Column) -> Column:
    return sqrt(mse(actual, forecast))


def mae(actual: Column, forecast: Column) -> Column:
    return avg(F.abs(actual - forecast))


def mape(actual: Column, forecast: Column) -> Column:
    """Return the mean absolute percentage error over non-zero actuals, or null if none exist."""
    return 100 * avg(F.abs(try_divide(actual - forecast, actual)))


def smape(actual: Column, forecast: Column) -> Column:
    """Return the symmetric MAPE (0 to 200). Rows where both values are zero count as zero error."""
    ratio = try_divide(2 * F.abs(actual - forecast), F.abs(actual) + F.abs(forecast))
    return 100 * avg(coalesce(ratio, lit(0.0)))


def wmape(actual: Column, forecast: Column) -> Column:
    """Return the total absolute error as a percentage of the sum of absolute actuals."""
    return 100 * try_divide(F.sum(F.abs(actual - forecast)), F.sum(F.abs(actual)))


def nrmse(actual: Column, forecast: Column) -> Column:
    """Return the RMSE normalized by the mean absolute actual value."""
    return try_divide(rmse(actual, forecast), avg(F.abs(actual)))


def error_metrics(
    actual_col: str = "actual", forecast_col: str = "forecast"
) -> list[Column]:
    """Return RMSE, MAE and MAPE. RMSE is clamped to MAE against rounding when errors are equal."""
    columns = col(actual_col), col(forecast_col)
    return [
        greatest(rmse(*columns), mae(*columns)).alias("rmse"),
        mae(*columns).alias("mae"),
        mape(*columns).alias("mape"),
    ]
