"""Tests for cleaning and profiling the long-format readings feed."""

import math
import random

import pytest
from pyspark.sql.functions import col

from tests.support import parse_timestamp, create_df, collect_sorted
from wattspan.operators.activity import filter_readings
from wattspan.queries import feed

VALUES_SCHEMA = "meter string, kw double"


@pytest.fixture(scope="module")
def long_meters():
    """Return meters whose cardinality exceeds the sketch capacity, plus degenerate cases."""
    rng = random.Random(5)
    return {
        "spread": [rng.lognormvariate(0, 2) for _ in range(30_000)],
        "leaning": [3.0 if rng.random() < 0.4 else rng.random() for _ in range(30_000)],
        "stuck": [0.0, -0.0] * 995 + [rng.random() for _ in range(10)],
        "mostly null": [None] * 995 + [1.0] * 5,
        "blank": [None] * 4,
        "single": [-2.0],
    }


def create_values_df(spark, values_by_meter):
    rows = [
        (meter, value) for meter, values in values_by_meter.items() for value in values
    ]
    return create_df(spark, rows, VALUES_SCHEMA).repartition(5)


def test_sketches_treat_nan_as_missing(spark, odd_dir):
    is_blank_meter = col("meter") == "blank"
    assert (
        feed.approx_describe_meters(spark, odd_dir).filter(is_blank_meter).first().n
        == 0
    )
    assert (
        feed.approx_screen_meters(spark, odd_dir)
        .filter(is_blank_meter)
        .first()
        .distinct_estimate
        == 0
    )


def test_filters_readings_by_status_or_cluster(spark):
    meters_df = create_df(
        spark,
        [("a", "MA", 0), ("b", "MA", 1), ("c", "MI", -1)],
        "meter string, status string, cluster int",
    )
    readings_df = create_values_df(
        spark, {"a": [1.0, 1.0], "b": [None], "c": [0.0], "unknown": [2.0]}
    )
    assert collect_sorted(filter_readings(readings_df, meters_df, cluster=0)) == [
        ("a", 1),
        ("a", 1),
    ]
    assert collect_sorted(filter_readings(readings_df, meters_df, status="MI")) == [
        ("c", 0)
    ]
