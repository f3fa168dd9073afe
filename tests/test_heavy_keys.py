"""Data skew tests: a hot key with a third of all rows must be split across tasks without changing results."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    last,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from tests.support import assert_results_equal, date_range, create_df, collect_sorted
from wattspan.operators import skew
from wattspan.operators.blocks import (
    BLOCK,
    assign_range_blocks,
    with_neighbours,
    with_running_count,
)
from wattspan.operators.features import FeatureSpec
from wattspan.operators.training import TrainingSet
from wattspan.plans import scoring
from wattspan.queries import feed
from wattspan.queries.shared import read_daily_usage, saved_models

N_ROWS = 60_000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame whose hot key has sparse values, so some blocks are entirely null."""
    is_hot_key = col("id") % 3 == 0
    key = when(is_hot_key, "heavy").otherwise((col("id") % 997).cast("string"))
    has_value = when(is_hot_key, col("id") % 21_000 == 9000).otherwise(
        col("id") % 7 == 0
    )
    value = when(has_value, col("id").cast("double"))
    return spark.range(N_ROWS, numPartitions=8).select(
        "id", key.alias("key"), value.alias("value")
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield
    for name in conf_overrides:
        spark.conf.unset(name)


def get_max_hot_key_share(df, partition_col) -> float:
    counts_df = (
        df.withColumn("piece", partition_col)
        .filter("key = 'heavy'")
        .groupBy("piece")
        .count()
    )
    return counts_df.agg(F.max("count") / F.sum("count")).first()[0]


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_range_blocks_split_hot_key_and_preserve_row_count(rows):
    blocks_df = assign_range_blocks(rows, "key", ["id"])
    assert blocks_df.count() == N_ROWS
    assert get_max_hot_key_share(blocks_df, col(BLOCK)) < 0.3


def test_blockwise_windows_match_per_key_windows(rows, as_if_large):
    blocks_df = assign_range_blocks(rows, "key", ["id"])
    actual = with_running_count(
        with_neighbours(blocks_df, ["key"], ["id"], "value"),
        ["key"],
        ["id"],
        "place",
        "size",
    )

    def get_preceding_non_null(order_by):
        window = (
            Window.partitionBy("key")
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last("value", ignorenulls=True).over(window)

    expected = rows.select(
        "id",
        get_preceding_non_null(asc("id")).alias("previous"),
        get_preceding_non_null(desc("id")).alias("next"),
        count("*").over(Window.partitionBy("key").orderBy("id")).alias("place"),
        count("*").over(Window.partitionBy("key")).alias("size"),
    )
    assert_results_equal(actual.select(expected.columns), expected)


def test_salted_join_distributes_hot_key(rows, as_if_large):
    lookup_df = rows.groupBy("key").agg(F.max("id").alias("last_id"))
    joined_df = skew.skew_aware_join(rows, lookup_df, "key")
    assert_results_equal(joined_df, rows.join(lookup_df, "key"))
    assert get_max_hot_key_share(joined_df, spark_partition_id()) <= 0.5


def test_salted_join_distributes_null_keys(rows, as_if_large):
    rows = rows.withColumn("name", nullif("key", lit("heavy")))
    joined_df = skew.skew_aware_join(
        rows, rows.select("name").distinct(), "name", "left"
    )
    assert joined_df.count() == N_ROWS
    assert get_max_hot_key_share(joined_df, spark_partition_id()) <= 0.5


@pytest.mark.parametrize("job", [scoring.forecast_meters, scoring.holdout_forecasts])
def test_model_trees_are_shuffled_once(spark, odd_dir, as_if_large, capsys, job):
    job(read_daily_usage(spark, odd_dir), saved_models(spark, odd_dir)).explain(
        "formatted"
    )
    assert (
        len(re.findall(r"\) Exchange\nInput.*\bnodes#", capsys.readouterr().out)) == 1
    )


def test_date_range_filter_is_pushed_down(spark, odd_dir, capsys):
    assert "GreaterThanOrEqual(ts" in get_query_plan(
        feed.time_slice(spark, odd_dir), capsys
    )


def test_preview_applies_window_group_limit_before_shuffle(spark, odd_dir, capsys):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_query_plan(feed.ordered_preview(spark, odd_dir), capsys),
    )


def test_filters_trainable_series_without_shuffle(spark, as_if_large, capsys):
    targets = {
        "good": [1.0] * 6,
        "negative_in_test": [1.0] * 5 + [-2.0],
        "negative": [1.0, -1.0] * 3,
        "infinite": [1.0, float("inf")] * 3,
        "short": [1.0] * 5,
        None: [1.0] * 6,
    }
    days = date_range("2024-01-01", 6)
    rows = [
        (name, *row) for name, values in targets.items() for row in zip(days, values)
    ]
    series_df = create_df(spark, rows, "model_name string, period date, target double")
    training_set = TrainingSet.of(
        series_df, FeatureSpec(lags=(1,), frames=(), diffs=()), min_train_rows=4
    )
    assert "Exchange" not in get_query_plan(training_set.rows, capsys)
    assert collect_sorted(training_set.rows.groupBy("model_name").count()) == [
        ("good", 5),
        ("negative_in_test", 5),
    ]
    expected_statuses = ["trained"] * 2 + ["bad_target"] * 2 + ["too_short"] * 2
    assert dict(collect_sorted(training_set.summary, "model_name", "status")) == dict(
        zip(targets, expected_statuses)
    )
