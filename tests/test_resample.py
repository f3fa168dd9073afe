"""Tests for resampling to calendar periods and filtering by date or meter."""

import math
import random
from datetime import date, timedelta

import pandas as pd
import pytest

from tests.support import parse_timestamp, create_df, collect_sorted
from wattspan.functions.periods import parse_frequency
from wattspan.operators.daily import DailyUsage
from wattspan.operators.resample import TimeSpan, resample
from wattspan.operators.selection import filter_date_range, select_meters
from wattspan.plans.modelling import build_meter_series

READINGS_SCHEMA = "meter string, ts timestamp_ntz, kwh double"
LEAP_DAY_GAP_ROWS = [
    ("m", parse_timestamp("2020-02-28"), 1.0),
    ("m", parse_timestamp("2020-02-28 23:45"), 3.0),
    ("m", parse_timestamp("2020-03-01"), 5.0),
]


@pytest.mark.parametrize(
    ("freq", "start", "days"),
    [
        *(
            (freq, "2024-03-30 05:00", 3)
            for freq in ("15min", "50min", "h", "7h", "36h")
        ),
        *(
            (freq, "1969-02-27 05:00", 800)
            for freq in ("D", "3D", "W", "ME", "QE", "YE", "MS", "QS")
        ),
    ],
)
def test_resample_matches_pandas(spark, freq, start, days):
    rng = random.Random(freq)
    rows = [
        (
            "m",
            parse_timestamp(start) + timedelta(seconds=rng.randrange(days * 86_400)),
            rng.choice([None, 1.0, 2.5]),
        )
        for _ in range(60)
    ]
    readings_df = create_df(spark, rows, READINGS_SCHEMA)
    actual = (
        resample(readings_df, freq, "kwh", TimeSpan.of(readings_df))
        .orderBy("period")
        .toArrow()
        .to_pandas()
    )
    series = pd.Series(
        [row[2] for row in rows], pd.DatetimeIndex([row[1] for row in rows])
    )
    expected = series.sort_index().resample(freq).agg(["sum", "mean", "count"])
    assert list(pd.to_datetime(actual["period"])) == list(expected.index)
    assert actual[["sum", "mean", "n_values"]].to_numpy() == pytest.approx(
        expected.to_numpy(), nan_ok=True
    )


@pytest.mark.parametrize("code", ["", "0h", "fortnight", "2M", "1.5h"])
def test_rejects_unknown_frequencies(code):
    with pytest.raises(ValueError, match="unknown frequency"):
        parse_frequency(code)


def test_sums_do_not_depend_on_row_order(spark):
    rng = random.Random(3)
    values = [rng.choice([1, 1, -1]) * rng.lognormvariate(0, 4) for _ in range(5000)]
    sums = set()
    for n_partitions in (1, 3, 8):
        rng.shuffle(values)
        readings_df = create_df(
            spark,
            [("m", parse_timestamp("2024-01-01"), value) for value in values],
            READINGS_SCHEMA,
        )
        sums.add(
            resample(readings_df.repartition(n_partitions), "D", "kwh", None).first()[
                "sum"
            ]
        )
    assert list(sums) == [pytest.approx(math.fsum(values), rel=1e-15)]


def test_nan_energy_is_treated_as_missing(spark):
    readings_df = create_df(
        spark,
        [*LEAP_DAY_GAP_ROWS, ("m", parse_timestamp("2020-03-01"), math.nan)],
        READINGS_SCHEMA,
    )
    assert [row[2] for row in collect_sorted(DailyUsage.of(readings_df).dense())] == [
        4,
        0,
        5,
    ]
    assert [
        row[2] for row in collect_sorted(build_meter_series(readings_df, method="mean"))
    ] == [2, None, 5]


def test_date_range_includes_entire_end_date(spark):
    day = date(2020, 2, 28)
    assert collect_sorted(
        filter_date_range(
            create_df(spark, LEAP_DAY_GAP_ROWS, READINGS_SCHEMA), day, day
        ),
        "kwh",
    ) == [(1,), (3,)]


def test_select_meters_applies_include_and_exclude_lists(spark):
    meters_df = create_df(spark, [("a",), ("b",), ("B",)], "meter string")
    assert collect_sorted(select_meters(meters_df)) == [("B",), ("a",), ("b",)]
    assert collect_sorted(select_meters(meters_df, ["b", "absent"])) == [("b",)]
    assert collect_sorted(select_meters(meters_df, exclude=["b", "absent"])) == [
        ("B",),
        ("a",),
    ]
    assert collect_sorted(select_meters(meters_df, [])) == []
