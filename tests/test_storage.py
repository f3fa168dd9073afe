"""Tests for versioned tables, scratch storage and the model store."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, floor

from tests.support import create_df, collect_sorted
from wattspan.plans.modelling import get_model_store
from wattspan.session import run_concurrently
from wattspan.sources.scratch import materialize, new_scratch_path, temporary_scratch
from wattspan.sources.versioned import CommitLog, split_by_partition

SCHEMA = "key int, value string"


def make_mock_session(master: str, checkpoint_dir: str | None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_scratch_path_requires_shared_storage_on_cluster():
    assert new_scratch_path(
        make_mock_session("yarn", "hdfs:///shared/"), "x"
    ).startswith("hdfs:///shared/w")
    assert Path(
        new_scratch_path(make_mock_session("local[2]", None), "x")
    ).parent.is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_mock_session("yarn", None), "x")


def test_temporary_scratch_removes_only_its_own_tables(spark, scratch_dir):
    existing_df = materialize(spark.range(3), "earlier")
    initial_paths = set(scratch_dir.iterdir())
    with pytest.raises(LookupError), temporary_scratch():
        outer_df = materialize(existing_df, "outer")
        with temporary_scratch():
            run_concurrently(spark, [lambda: materialize(outer_df, "inner")])
        assert (len(set(scratch_dir.iterdir()) - initial_paths), outer_df.count()) == (
            1,
            3,
        )
        raise LookupError
    assert (set(scratch_dir.iterdir()), existing_df.count()) == (initial_paths, 3)


def test_upsert_rewrites_only_affected_partitions_and_retains_old_files(spark, out):
    table = out.table("t", floor(col("key") / 10))
    table.replace(create_df(spark, [(1, "a"), (11, "b"), (12, "c")], SCHEMA))
    original_df = table.read()
    updates_df = create_df(spark, [(12, None), (25, "d")], SCHEMA)
    table.upsert(updates_df, ["key"], table.partitions_of(updates_df))
    assert collect_sorted(out.read("t")) == [(1, "a"), (11, "b"), (12, None), (25, "d")]
    assert set(table.read(["0"]).inputFiles()) < set(original_df.inputFiles())
    assert collect_sorted(original_df) == [(1, "a"), (11, "b"), (12, "c")]
    assert [name.partition("/")[2] for name in table.retired_folders()] == ["part=1"]
    table.replace(table.read())
    assert len(table.retired_folders()) == 2


def test_append_is_idempotent_per_batch_id(spark, out):
    for batch_id in (0, 1, 1, 0, "june", "may", "june"):
        out.table("t").append(create_df(spark, [(1, str(batch_id))], SCHEMA), batch_id)
    assert collect_sorted(out.read("t"), "value") == [
        ("0",),
        ("1",),
        ("june",),
        ("may",),
    ]


def test_interrupted_write_preserves_previous_version(spark, out, stop_before_commit):
    out.write("t", create_df(spark, [(1, "old")], SCHEMA))
    with pytest.raises(stop_before_commit("t")):
        out.write("t", create_df(spark, [(1, "new")], SCHEMA))
    assert collect_sorted(out.read("t")) == [(1, "old")]


def test_conflicting_commit_is_rejected(spark, out):
    first_log = CommitLog(spark, out.path("t"))
    second_log = CommitLog(spark, out.path("t"))
    first_log.commit({"writer": 1})
    with pytest.raises(FileExistsError):
        second_log.commit({"writer": 2})


def test_split_by_partition_writes_before_input_is_exhausted(spark, scratch_dir):
    def repeat_until_partitions_exist(batches):
        batch = next(batches)
        for _ in range(200):
            yield batch
            if len(list(scratch_dir.rglob("part=*"))) == 2:
                return
        raise AssertionError("the task holds its rows back")

    df = spark.range(10_000, numPartitions=1).mapInArrow(
        repeat_until_partitions_exist, "id long"
    )
    assert list(split_by_partition(df, col("id") % 2)) == ["0", "1"]


def test_split_into_many_partitions_preserves_rows_and_session_config(spark):
    partitions = split_by_partition(spark.range(90, numPartitions=1), col("id") % 30)
    assert {
        name: sorted(row.id for row in df.collect()) for name, df in partitions.items()
    } == {str(n): [n, n + 30, n + 60] for n in range(30)}
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
