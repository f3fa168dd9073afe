"""Tests for PCA against NumPy's SVD, and k-means against synthetic clusters."""

import math
import random
from datetime import datetime

import numpy as np
import pytest

from tests.support import (
    assert_results_equal,
    date_range,
    create_df,
    get_sample_data_dir,
    run_duckdb_query,
    collect_sorted,
)
from wattspan.operators import clustering
from wattspan.operators.daily import DailyUsage
from wattspan.queries import usage, usage_sql

DAYS = [datetime(*day.timetuple()[:3]) for day in date_range("2023-01-01", 60)]


def create_daily_usage(
    spark, profiles: dict[str, list[float]], n_partitions: int = 2
) -> DailyUsage:
    rows = [
        (meter, ts, kwh)
        for meter, values in profiles.items()
        for ts, kwh in zip(DAYS, values)
    ]
    readings_df = create_df(spark, rows, "meter string, ts timestamp_ntz, kwh double")
    return DailyUsage.of(readings_df.repartition(n_partitions))


@pytest.fixture(scope="module")
def planted():
    """Return five usage-level clusters of ten meters, named by cluster, plus ten mostly inactive meters."""
    rng = random.Random(4)

    def generate_profile(level):
        return [
            level * (1 + 0.2 * math.sin(n) + rng.gauss(0, 0.02))
            for n in range(len(DAYS))
        ]

    profiles = {
        f"{cluster} {n}": generate_profile(100 + 400 * cluster)
        for cluster in range(5)
        for n in range(10)
    }
    return profiles | {
        f"-1 {n}": [0.0] * 42 + generate_profile(300)[42:] for n in range(10)
    }


@pytest.fixture(scope="module")
def exact_scores():
    z_scores = run_duckdb_query(
        usage_sql.STANDARDIZE_PROFILES, get_sample_data_dir("sf0.01")
    ).to_pandas()
    matrix = z_scores.pivot(index="meter", columns="day", values="z").to_numpy()
    u, singular_values, _ = np.linalg.svd(matrix, full_matrices=False)
    return (u * singular_values)[:, :20], (
        singular_values**2 / np.sum(singular_values**2)
    )[:20]


def assert_converged(
    points: np.ndarray, labels: np.ndarray, k: int, spread_left: float
) -> None:
    assert set(labels) == set(range(k))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(k)]
    )
    squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert np.array_equal(squared_distances.argmin(axis=1), labels)
    assert (
        squared_distances.min(axis=1).sum()
        <= spread_left * np.square(points - points.mean(axis=0)).sum()
    )


def test_pca_matches_numpy_svd(spark, exact_scores):
    actual = usage.profile_pca(spark, get_sample_data_dir("sf0.01")).toPandas()
    scores = actual.pivot(index="meter", columns="component", values="score").to_numpy()
    expected, variance_ratios = exact_scores
    assert scores == pytest.approx(
        expected * np.sign((scores * expected).sum(axis=0)), abs=1e-6
    )
    assert actual.groupby("component").variance_share.max().to_numpy() == pytest.approx(
        variance_ratios
    )


def test_segment_meters_converges_on_sample_data(spark, exact_scores):
    rows = collect_sorted(usage.segment_meters(spark, get_sample_data_dir("sf0.01")))
    assert all((status == "MI") == (cluster == -1) for _, status, cluster in rows)
    labels = np.array([cluster for _, status, cluster in rows if status == "MA"])
    assert_converged(exact_scores[0], labels, 5, spread_left=0.25)


def test_cluster_by_level_converges_on_sample_data(spark):
    actual = (
        usage.cluster_by_level(spark, get_sample_data_dir("sf0.01"))
        .toPandas()
        .sort_values("mean_kwh")
    )
    assert_converged(
        actual[["mean_kwh"]].to_numpy(), actual.cluster.to_numpy(), 4, spread_left=0.15
    )
    assert actual.cluster.is_monotonic_increasing
    assert actual.cluster_size.equals(actual.groupby("cluster").meter.transform("size"))


def test_clusters_do_not_depend_on_partitioning(spark):
    rng = random.Random(9)
    random_profiles = {f"m{n}": [rng.randrange(4000) / 4] for n in range(200)}
    single_partition_df, multi_partition_df = (
        clustering.cluster_by_level(create_daily_usage(spark, random_profiles, n), 6)
        for n in (1, 7)
    )
    assert_results_equal(single_partition_df, multi_partition_df)


def test_identical_profiles_have_zero_variance_components(spark):
    scores_df = clustering.component_scores(
        create_daily_usage(spark, dict.fromkeys("abcd", [1, 2]))
    )
    assert collect_sorted(scores_df) == [
        (meter, component, 0, 0) for meter in "abcd" for component in (1, 2)
    ]


def test_outliers_do_not_reduce_cluster_count(spark):
    profiles = {f"m{n}": [float(n)] for n in range(30)} | {
        "giant": [1e12],
        "large": [1e6],
    }
    assert (
        clustering.cluster_by_level(create_daily_usage(spark, profiles))
        .select("cluster")
        .distinct()
        .count()
        == 4
    )


def test_segment_report_reconciles_with_fleet_totals(spark):
    report = usage.segment_load_report(spark, get_sample_data_dir("sf0.001")).toPandas()
    assert list(report) == [
        "cluster",
        "day",
        "label",
        "n_meters",
        "mean_kwh",
        "overall_mean_kwh",
    ]
    assert not report.duplicated(["cluster", "day"]).any()
    daily = run_duckdb_query(
        f"WITH {usage_sql.DAILY} FROM daily", get_sample_data_dir("sf0.001")
    ).to_pandas()
    totals = (report.n_meters * report.mean_kwh).groupby(report.day).sum()
    assert list(totals) == pytest.approx(list(daily.groupby("day").kwh.sum()))
    assert set(report.groupby("day").n_meters.sum()) == {daily.meter.nunique()}
