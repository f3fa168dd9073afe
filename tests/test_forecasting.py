"""Tests for recursive forecasts with stored models against a pure-Python reference."""

import calendar
import math
import statistics
from collections import defaultdict
from datetime import date, timedelta

import pytest

from tests.support import (
    parse_timestamp,
    date_range,
    create_df,
    get_sample_data_dir,
    run_duckdb_query,
    collect_sorted,
)
from wattspan.operators.daily import DailyUsage
from wattspan.plans import scoring
from wattspan.queries import stored_models
from wattspan.queries.stored_models_sql import MODELS
from wattspan.queries.usage_sql import CLUSTER_REPRESENTATIVES, DAILY


def feature(name: str, day: date, history: list[float]) -> float:
    day_of_year = day.timetuple().tm_yday
    calendar_features = {
        "dayofweek": day.weekday(),
        "month": day.month,
        "quarter": (day.month + 2) // 3,
        "year": day.year,
        "dayofyear": day_of_year,
        "is_weekend": day.isoweekday() in (6, 7),
        "is_month_start": day.day == 1,
        "is_month_end": day.day == calendar.monthrange(day.year, day.month)[1],
    }
    for field, cycle_fraction in (
        ("dayofyear", day_of_year / 365.25),
        ("month", day.month / 12),
    ):
        calendar_features |= {
            f"{trig_fn.__name__}_{field}": trig_fn(math.tau * cycle_fraction)
            for trig_fn in (math.sin, math.cos)
        }
    if name in calendar_features:
        return calendar_features[name]
    kind, _, size = name.rpartition("_")
    if not size.isdigit():
        return history[-1] * any(keyword in name for keyword in ("lag", "roll", "diff"))
    n = int(size)
    values_by_lag = dict(enumerate(reversed(history), 1))
    return {
        "lag": lambda: values_by_lag.get(n, history[-1]),
        "diff": lambda: history[-1] - values_by_lag.get(n + 1, history[-1]),
        "roll_mean": lambda: statistics.fmean(history[-n:]),
        "roll_std": lambda: (
            statistics.stdev(history[-n:]) if len(history[-n:]) > 1 else 0
        ),
        "roll_min": lambda: min(history[-n:]),
        "roll_max": lambda: max(history[-n:]),
    }[kind]()


def reference_forecast(
    model: dict, history: list[float], days: list[date]
) -> list[float]:
    nodes = {(node["tree_no"], node["node_no"]): node for node in model["nodes"]}
    series = list(history)
    for day in days:
        scaled_features = [
            (feature(f["feature_name"], day, series) - f["center"]) / f["spread"]
            for f in model["features"]
        ]
        score = model["base_score"]
        for tree_no in {tree_no for tree_no, _ in nodes}:
            node = nodes[tree_no, 0]
            while node["leaf_value"] is None:
                goes_left = scaled_features[node["feature_no"]] <= node["threshold"]
                node = nodes[tree_no, node["left_no" if goes_left else "right_no"]]
            score += node["leaf_value"]
        series.append(math.exp(score) - 1)
    return series[len(history) :]


@pytest.fixture(params=["odd", "sample"])
def fleet(request, odd_dir):
    """Return the data directory, its dates, and the meters with both a model and daily totals."""
    data_dir = odd_dir if request.param == "odd" else get_sample_data_dir("sf0.001")
    sql = f"""
        WITH {DAILY}, {MODELS}
        SELECT * FROM models JOIN (
            SELECT meter, list(day ORDER BY day) AS days, list(kwh ORDER BY day) AS totals
            FROM daily GROUP BY meter) ON meter = model_name
        ORDER BY meter"""
    meters = run_duckdb_query(sql, data_dir).to_pylist()
    return data_dir, meters[0]["days"], meters


def test_recursive_forecast_matches_reference(spark, fleet):
    data_dir, days, meters = fleet
    forecast_days = [days[-1] + timedelta(step) for step in range(1, 41)]
    expected = [
        (
            meter["meter"],
            step,
            forecast_days[step - 1],
            meter["model_id"],
            pytest.approx(forecast),
        )
        for meter in meters
        for step, forecast in enumerate(
            reference_forecast(meter, meter["totals"], forecast_days), 1
        )
    ]
    assert (
        collect_sorted(stored_models.recursive_forecast(spark, data_dir, horizon=40))
        == expected
    )


def test_backtest_does_not_leak_future_data(spark, fleet):
    data_dir, days, meters = fleet
    abs_errors = defaultdict(list)
    for meter in meters:
        for start in range(365 + (len(days) - 365) * 4 // 5, len(days), 30):
            forecasts = reference_forecast(
                meter, meter["totals"][:start], days[start : start + 30]
            )
            for step, (forecast, actual) in enumerate(
                zip(forecasts, meter["totals"][start:]), 1
            ):
                abs_errors[meter["meter"], step].append(abs(forecast - actual))
    assert collect_sorted(stored_models.recursive_backtest(spark, data_dir)) == [
        (
            *key,
            len(errors),
            pytest.approx(statistics.fmean(errors)),
            pytest.approx(math.hypot(*errors) / math.sqrt(len(errors))),
        )
        for key, errors in abs_errors.items()
    ]


def test_cluster_examples_match_per_meter_forecasts(spark, odd_dir):
    examples_df = stored_models.cluster_example_forecasts(spark, odd_dir)
    clusters = run_duckdb_query(CLUSTER_REPRESENTATIVES, odd_dir)["cluster"].to_pylist()
    assert collect_sorted(examples_df.select("cluster").distinct()) == [
        (cluster,) for cluster in sorted(clusters)
    ]
    representatives_df = (
        examples_df.filter("phase = 'test'")
        .dropna()
        .select("cluster", "meter")
        .distinct()
    )
    assert collect_sorted(representatives_df) == [(-1, "closed"), (0, "shop")]
    for phase, query in (
        ("test", stored_models.holdout_forecast),
        ("ahead", stored_models.recursive_forecast),
    ):
        actual, expected = (
            collect_sorted(
                df.filter("meter IN ('closed', 'shop')"), "meter", "day", "forecast"
            )
            for df in (examples_df.filter(f"phase = '{phase}'"), query(spark, odd_dir))
        )
        assert actual == expected


@pytest.fixture(scope="module")
def flat_fleet(spark):
    """Return 370 days of constant usage per meter, and models that always forecast 4 kWh."""
    kwh_by_meter = {"a": 1.0, "b": 5.0, "c": 6.0, "d": 12.0, "e": 3.0}
    days = date_range("2023-01-01", 370)
    readings = [
        (name, parse_timestamp(str(day)), kwh, day)
        for name, kwh in kwh_by_meter.items()
        for day in days
    ]
    single_leaf_tree = [(0, 0, None, None, None, None, 0.0)]
    feature_by_model = {"a": "lag_1", "b": "lag_1", "c": "holiday", "gone": "lag_1"}
    models = [
        (
            model_id,
            name,
            parse_timestamp("2024-01-01"),
            math.log(5),
            [(feature_name, 0.0, 1.0)],
            single_leaf_tree,
        )
        for model_id, (name, feature_name) in enumerate(feature_by_model.items())
    ]
    return DailyUsage.of(create_df(spark, readings, "usage_history")), create_df(
        spark, models, "saved_models"
    )


def test_model_metadata_reports_metrics_or_failure_reason(flat_fleet):
    expected_split = (
        4,
        1,
        date(2024, 1, 1),
        date(2024, 1, 4),
        date(2024, 1, 5),
        date(2024, 1, 5),
    )
    assert collect_sorted(scoring.model_metadata(*flat_fleet)) == [
        ("a", 0, "lag_1", *expected_split, 1.0, *map(pytest.approx, (3, 3, 300)), None),
        ("b", 1, "lag_1", *expected_split, 5.0, *map(pytest.approx, (1, 1, 20)), None),
        ("c", 2, "holiday", *expected_split, 6.0, None, None, None, "unknown_feature"),
        ("gone", 3, "lag_1", *[None] * 10, "no_history"),
    ]


def test_example_selection_uses_mean_of_all_cluster_members(spark, flat_fleet):
    members = [(name, "MA", int(name == "e")) for name in "abcde"]
    assignments_df = create_df(
        spark, members, "meter string, status string, cluster int"
    )
    examples_df = scoring.example_forecasts(*flat_fleet, assignments_df).filter(
        "phase = 'test'"
    )
    assert collect_sorted(examples_df, "cluster", "meter", "actual", "forecast") == [
        (0, "b", 5.0, pytest.approx(4)),
        (1, "e", 3.0, None),
    ]
